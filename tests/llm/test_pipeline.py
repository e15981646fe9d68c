from collections import Counter

import pytest

import corpus_pipeline
from marketspark.sources.workspace import scratch_table
from tests.llm.brute_force import (
    cluster_by_jaccard,
    passes_quality_rules,
    without_repeated_bytes,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    sha256,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, docs):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[len(text or "") % 3], text and len(text) or None)
        for doc_id, text in docs
    ]
    return create_docs_df(spark, rows, DOCS_SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tokenizer):
    stage_dfs = [documents(spark, generate_edge_case_docs(long_words=3000))]
    for stage in STAGES.values():
        stage_dfs.append(scratch_table(stage(spark, stage_dfs[-1], sample_dir)))
    *text_dfs, tokens_df = stage_dfs
    for df in text_dfs:
        assert df.dtypes == stage_dfs[0].dtypes
        assert_extra_columns_preserved(df)
    raw, filtered, deduped, trimmed, resampled = (
        [row[:2] for row in df.collect()] for df in text_dfs
    )

    assert Counter(filtered) == Counter(
        row for row in raw if passes_quality_rules(row[1])
    )
    representatives = {
        row
        for row, assignment in zip(filtered, cluster_by_jaccard(filtered))
        if assignment[0] == assignment[2]
    }
    assert Counter(deduped) == Counter(representatives)
    expected_trimmed = [
        (row[0], row[-1].decode(errors="ignore"))
        for row in without_repeated_bytes(deduped)
    ]
    assert Counter(trimmed) == Counter(row for row in expected_trimmed if row[1])
    assert text_dfs[3].filter("n_chars <> length(text)").isEmpty()
    assert set(resampled) <= set(trimmed) and 1 < max(Counter(resampled).values()) <= 3
    decoded = [
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokens_df.collect()
    ]
    assert Counter(decoded) == Counter(resampled)
    assert len(raw) > len(filtered) > len(deduped) and set(trimmed) != set(deduped)


def test_null_id_rows_are_dropped_only_as_exact_duplicates(spark, sample_dir):
    distinct_docs = [
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (None, None),
        (2, ""),
        (3, ""),
    ]
    docs_df = documents(spark, [*distinct_docs, (None, "a b"), (None, None)])
    deduped_df = corpus_pipeline.drop_near_copies(spark, docs_df, sample_dir)
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(distinct_docs)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_unfiltered_and_empty_input(spark, sample_dir, name):
    edge_cases_df = documents(spark, generate_edge_case_docs(long_words=3000))
    assert STAGES[name](spark, edge_cases_df, sample_dir).collect()
    assert STAGES[name](spark, documents(spark, []), sample_dir).collect() == []


def test_pipeline_leaves_most_retained_documents_unchanged(
    spark, sample_dir, sample_docs
):
    digests = {doc_id: sha256(text) for doc_id, text in sample_docs}
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    n_unchanged = sum(digests[row.doc_id] == row.decoded_sha256 for row in rows)
    assert len(rows) > n_unchanged > len(rows) / 2
