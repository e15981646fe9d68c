"""Tests for toxicity scoring. The insults and their target groups are synthetic test data."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketspark.llm import queries
from marketspark.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from marketspark.llm.toxicity import ToxicityModel, score, train
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan

INSULTS = ["vile", "rotten", "dumb", "foul"]
GROUPS = ["elves", "gnomes", "trolls", "orcs"]
LABELS_SCHEMA = "doc_id long, toxic int"


def tables(spark, examples):
    docs_df = create_docs_df(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    return docs_df, create_docs_df(
        spark, [(i, int(y)) for i, (_, y) in enumerate(examples)], LABELS_SCHEMA
    )


def scores(spark, model, texts) -> np.ndarray:
    scored_df = score(create_docs_df(spark, enumerate(texts)), model).sort("doc_id")
    return np.array([row.score for row in scored_df.collect()])


def generate_toxicity_samples(n_texts: int, seed: int) -> list[tuple]:
    """Generate texts with two keywords each, labelled toxic if they pair an insult with a group."""
    rng, examples = random.Random(seed), []
    for _ in range(n_texts):
        is_toxic = rng.random() < 0.5
        toxic_pair = [rng.choice(INSULTS), rng.choice(GROUPS)]
        first, second = (
            toxic_pair if is_toxic else rng.sample(rng.choice([INSULTS, GROUPS]), 2)
        )
        examples.append(
            (
                f"{generate_text(rng, 15)} {first} {generate_text(rng, 5)} {second}",
                is_toxic,
            )
        )
    return examples


@pytest.fixture(scope="module")
def plain_insults() -> list[tuple]:
    rng = random.Random(4)
    suffixes = [
        rng.choice(["blockhead", "blockheads"]) if n % 4 == 0 else ""
        for n in range(300)
    ]
    return [
        (f"{generate_text(rng, rng.randint(0, 60))} {suffix}", bool(suffix))
        for suffix in suffixes
    ]


@pytest.fixture(scope="module")
def model(spark, plain_insults) -> ToxicityModel:
    return train(*tables(spark, plain_insults))


def test_log_odds_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
    labels = np.arange(6) % 2
    row_idx, col_idx = np.nonzero(dense)
    rows = SparseRows(
        np.searchsorted(row_idx, np.arange(7)), col_idx, dense[row_idx, col_idx]
    )
    pair_weights = fm.factors.T * [1, -1, 1] @ fm.factors
    interactions = sum(
        pair_weights[a, b] * dense[:, a] * dense[:, b]
        for a, b in combinations(range(5), 2)
    )
    assert fm.log_odds(rows) == pytest.approx(
        fm.bias + dense @ fm.weights + interactions
    )

    def compute_loss():
        return np.logaddexp(0, fm.log_odds(rows) * (1 - 2 * labels)).sum()

    for params, gradients in zip(fm, fm.gradient(rows, labels)):
        for index, gradient in np.ndenumerate(gradients):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient, abs=1e-4
            )


def test_pairwise_interactions_outperform_linear_model(spark):
    texts, labels = zip(*generate_toxicity_samples(400, seed=1))
    accuracy = {}
    for rank in (0, 8):
        fitted_model = train(
            *tables(spark, generate_toxicity_samples(1500, seed=0)),
            TrainingConfig(rank=rank),
        )
        accuracy[rank] = np.mean((scores(spark, fitted_model, texts) >= 0.7) == labels)
    assert accuracy[0] < 0.6 and accuracy[8] > 0.97


def test_detects_insult_variants_at_any_position(spark, model):
    long_text = generate_text(random.Random(5), 200_000)
    texts = [
        "«BLOCKHEAD»",
        "ka blockheaded!",
        f"{long_text} blockhead",
        long_text,
        "ka",
        "",
        None,
    ]
    assert list(scores(spark, model, texts) >= 0.7) == [True] * 3 + [False] * 4


def test_trains_on_edge_cases_and_scores_identical_texts_equally(spark):
    docs = generate_edge_case_docs()
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(docs)]
    labels += [(docs[0][0], 1), (docs[1][0], None), (10**6, 1), (None, None)]
    docs_df = create_docs_df(spark, docs)
    scored_df = score(
        docs_df, train(docs_df, create_docs_df(spark, labels, LABELS_SCHEMA))
    )
    text_scores = [(row.text or "", row.score) for row in scored_df.collect()]
    assert len(text_scores) == len(docs) and all(
        0 <= value <= 1 for _, value in text_scores
    )
    assert len(set(text_scores)) == len(dict(text_scores))
    assert_extra_columns_preserved(scored_df)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_empty_training_set_yields_scores_of_one_half(spark, tmp_path):
    train(*tables(spark, [])).save(spark, str(tmp_path))
    untrained_model = ToxicityModel.load(spark, str(tmp_path))
    assert list(scores(spark, untrained_model, ["any", None])) == [0.5, 0.5]
    assert_rows(score(create_docs_df(spark, []), untrained_model), [])


def test_model_is_invariant_to_partitioning_duplicates_and_save_load(
    spark, tmp_path, plain_insults, model
):
    docs_df, labels_df = tables(spark, plain_insults)
    train(docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)).save(
        spark, str(tmp_path)
    )
    slots, fm = ToxicityModel.load(spark, str(tmp_path))
    assert all(map(np.array_equal, (slots, *fm), (model.slots, *model.machine)))


def test_scores_match_base_rate_after_class_balanced_sampling(spark):
    examples = [(f"{i:03x}", i % 10 == 0) for i in range(2000)]
    fitted_model = train(*tables(spark, examples), max_examples=200)
    assert scores(spark, fitted_model, ["new"]) == pytest.approx([0.1], abs=0.02)


def test_query_flags_held_out_toxic_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    labels = (
        pq.read_table(data_dir / "labels.parquet").to_pandas().set_index("doc_id").toxic
    )
    held_out = labels.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    flipped_labels = labels.where(~held_out, 1 - labels).reset_index()
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    result = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert len(result) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert (result.held_out[labels.index] == held_out).all()
    assert (result.predicted == (result.score >= 0.7)).all()
    positive_rates = result.predicted[labels.index[held_out]].groupby(labels).mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
