import math
import random
from collections import Counter, defaultdict

import pytest

from marketspark.llm import queries
from marketspark.llm.mixing import assign_round_robin_weights, compute_mixture, resample
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_docs_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, get_executed_plan, frame

DOCS_SCHEMA = "doc_id long, text string, source string"


def make_skewed_docs() -> list[tuple]:
    """Build documents that include a dominant, an upsampling-capped, an empty and a null source."""
    rng = random.Random(0)
    sources = (
        ["big"] * 300
        + ["Zed"] * 60
        + ["é"] * 70
        + ["small"] * 4
        + [None] * 50
        + ["😀"] * 40
    )
    docs = [
        (i, generate_text(rng, int(rng.lognormvariate(3, 1))), s)
        for i, s in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "void"),
        (901, " ", "void"),
        (None, "a b", "é"),
        (902, "w " * 9000, "big"),
    ]
    return [*docs, *edge_cases, docs[310]]


def assert_near_targets(rows) -> dict:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_mix_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(0 <= row.copies <= 3 for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
    return by_source


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(
    spark, as_on_a_cluster
):
    docs_df = create_docs_df(spark, make_skewed_docs(), DOCS_SCHEMA)
    mixture_df = compute_mixture(
        docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))
    )
    rows = mixture_df.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(
        make_skewed_docs()
    )
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
    )
    by_source = assert_near_targets(rows)
    for source_rows in by_source.values():
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert {row.copies for row in by_source["small"]} == {3}
    assert {row.copies for row in by_source["void"]} == {0}
    assert_extra_columns_preserved(mixture_df, "size")
    assert not any(
        keyword in get_executed_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )

    resampled_df = resample(
        docs_df.repartition(3), assign_round_robin_weights(docs_df, (1, 2, 3))
    )
    assert_rows(
        resampled_df.select("doc_id"),
        [(row.doc_id,) for row in rows for _ in range(row.copies)],
    )
    assert_extra_columns_preserved(resampled_df)


def test_source_without_weight_is_not_sampled(spark):
    docs_df = create_docs_df(
        spark, [(i, "a b", "ab"[i % 2]) for i in range(40)], DOCS_SCHEMA
    )
    mixture_df = compute_mixture(
        docs_df, frame(spark, "source string, weight double", [("a", 1.0)]), share=0.25
    )
    assert_rows(mixture_df.groupBy("source").sum("copies"), [("a", 10), ("b", 0)])


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_input_without_words_yields_no_samples(spark, rows):
    docs_df = create_docs_df(spark, rows, DOCS_SCHEMA)
    assert_rows(
        compute_mixture(docs_df, assign_round_robin_weights(docs_df, (1,))).select(
            "copies"
        ),
        [(0,)] * len(rows),
    )


def test_query_meets_targets_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        i: len(split_words(text)) for i, text in sample_docs
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)
