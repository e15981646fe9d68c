import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from marketspark.llm import queries
from marketspark.llm.token_counts import (
    PieceCountLookup,
    count_tokens,
    compute_piece_counts,
)
from tests.llm.corpora import generate_edge_case_docs, create_docs_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_vocabulary_path(queries.PIECE_VOCABULARY)


def reference_token_counts(model_path, docs):
    model = SentencePieceProcessor(model_file=model_path)
    return [
        (i, len((text or "").encode()), len(model.encode(text or "")))
        for i, text in docs
    ]


@pytest.mark.parametrize("max_broadcast", [1, 300, 1 << 22])
def test_token_counts_match_sentencepiece_for_any_broadcast_limit(
    spark, as_on_a_cluster, model_path, max_broadcast
):
    rng = random.Random(0)
    parts = [" ", " " * 9, "▁", "\n", "\r", "\t", ";", "the", "1", "😀", "</s>"]
    docs = [
        (1000 + i, "".join(rng.choices(parts, k=rng.randint(1, 12))))
        for i in range(500)
    ]
    docs += generate_edge_case_docs()
    counts_df = count_tokens(create_docs_df(spark, docs), model_path, max_broadcast)
    assert_rows(counts_df, reference_token_counts(model_path, docs))


def test_piece_counts_have_one_row_per_distinct_pre_token(spark, model_path):
    docs_df = create_docs_df(spark, [(1, "the  the\nthe"), (2, "the")])
    expected = [(b" the", 2, 1), (b"  the", 1, 2), (b"\n", 1, 1), (b"the", 1, 1)]
    assert_rows(compute_piece_counts(docs_df, model_path), expected)


def test_piece_count_lookup_has_no_padding_or_truncation_collisions():
    counts = {b"a": 1, b"a\x00": 2, b"x" * 24: 3, b"\xff" * 24: 4}
    lookup = PieceCountLookup.of(
        pa.table({"pre_token": list(counts), "n_pieces": list(counts.values())})
    )
    keys = [
        *counts,
        b"a\x00\x00",
        b"x" * 23,
        b"x" * 25,
        b"x" * 280,
        b"\xff" * 40,
        b"\x00",
    ]
    assert list(lookup.n_pieces(pa.array(keys))) == [counts.get(key, 0) for key in keys]


def test_empty_input_returns_no_counts(spark, model_path):
    assert_rows(count_tokens(create_docs_df(spark, []), model_path), [])


def test_document_token_counts_match_reference_on_sample(
    spark, sample_dir, sample_docs, model_path
):
    expected = [
        (*row, row[2] > 4096) for row in reference_token_counts(model_path, sample_docs)
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected)
