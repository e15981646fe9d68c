import random

import pyarrow as pa
import pytest

from marketspark.llm import quality, queries
from marketspark.llm.quality import QUALITY_RULES, Rule, Texts
from tests.llm.brute_force import passes_quality_rules, compute_quality_metrics
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    generate_text,
)
from tests.support import assert_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_numbered_text(pattern: str, count: int) -> str:
    return " ".join(pattern.format(i) for i in range(count))


def make_text_with_repeated_passage(n_words: int) -> str:
    return " ".join(
        [
            make_numbered_text("a{}", 15),
            make_numbered_text("b{}", n_words),
            make_numbered_text("a{}", 15),
        ]
    )


# Synthetic texts with deliberate quality defects.
@pytest.mark.parametrize(
    ("text", "failed"),
    [
        (make_numbered_text("word{}", 20), []),
        (make_numbered_text("word{}", 19), ["too_short"]),
        (make_text_with_repeated_passage(70), []),
        (make_text_with_repeated_passage(69), ["repeated_phrases"]),
        (make_numbered_text("line{}\nmenu\nhome\n", 10), ["repeated_lines"]),
        (make_numbered_text("echo{0} echo{0}", 15), ["stuttering"]),
        (make_numbered_text("buy{}$$$", 30), ["symbols"]),
        (make_numbered_text("x" * 20 + "{}", 30), ["word_length"]),
        (make_numbered_text("ÉCOUTE{}", 30), ["shouting"]),
        (make_numbered_text("item 10{}", 30), ["few_letters"]),
    ],
)
def test_each_rule_rejects_its_target_defect(text, failed):
    assert [
        rule.name for rule in QUALITY_RULES if rule.rejects(Texts.of(pa.array([text])))
    ] == failed


def test_cascade_matches_brute_force_on_edge_cases(spark):
    docs = generate_edge_case_docs()
    quality_df = quality.evaluate_quality(
        create_docs_df(spark, docs), measures=METRIC_COLUMNS
    )
    expected = [
        (doc_id, *compute_quality_metrics(text), passes_quality_rules(text))
        for doc_id, text in docs
    ]
    assert_rows(quality_df.select("doc_id", *METRIC_COLUMNS, "kept"), expected)
    filtered_df = quality.filter_by_quality(create_docs_df(spark, docs))
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in docs if passes_quality_rules(row[1])],
    )
    assert_extra_columns_preserved(filtered_df)


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    rng = random.Random(0)
    docs_df = create_docs_df(spark, [(n, generate_text(rng, n)) for n in range(100)])
    rules = [
        Rule("idle", lambda texts: texts.n_words < 0),
        Rule("slow", lambda texts: texts.n_words < min(80, sum(range(1_000_000)))),
        Rule("quick", lambda texts: texts.n_words < 50),
    ]
    assert [rule.name for rule in quality.cascade(docs_df, rules)] == [
        "quick",
        "slow",
        "idle",
    ]
    rejection_counts_df = (
        quality.evaluate_quality(docs_df, rules).groupBy("rejected_by").count()
    )
    assert_rows(rejection_counts_df, [("quick", 50), ("slow", 30), (None, 20)])


def test_rule_evaluates_only_texts_that_passed_earlier_rules(spark, monkeypatch):
    rules = [
        QUALITY_RULES[0],
        Rule("saw a short text", lambda t: t.n_words * 0 + t.n_words.min() < 20),
    ]
    monkeypatch.setattr(quality, "cascade", lambda df, input_rules: input_rules)
    docs_df = create_docs_df(
        spark, [(n, make_numbered_text("w{}", n)) for n in range(30)]
    ).coalesce(1)
    assert quality.filter_by_quality(docs_df, rules).count() == 10


def test_empty_input_returns_no_rows(spark):
    assert_rows(quality.filter_by_quality(create_docs_df(spark, [])), [])


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    metrics = [(doc_id, *compute_quality_metrics(text)) for doc_id, text in sample_docs]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_rows(quality_df.drop("kept"), expected)
    expected_pass_flags = [
        (doc_id, passes_quality_rules(text)) for doc_id, text in sample_docs
    ]
    assert_rows(quality_df.select("doc_id", "kept"), expected_pass_flags)


def test_quality_results_agree_with_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    quality_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 20")
    quality_df = quality_df.join(labels_df, "doc_id")
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.25
