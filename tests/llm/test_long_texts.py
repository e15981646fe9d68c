"""Tests that multi-megabyte documents produce exact results with bounded memory per task."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from marketspark.llm import quality, repeats
from marketspark.llm.jaccard import find_near_duplicates
from marketspark.llm.relative_lz import remove_copied_passages
from marketspark.llm.suffix_array import remove_repeated_bytes
from tests.support import assert_rows, frame

N_WORDS = 750_000
N_BYTES = 8 * N_WORDS


@pytest.fixture(scope="module")
def docs(spark):
    """Build three synthetic documents: random words, an excerpt of them, and one repeated word."""
    rng = np.random.default_rng(0)
    letters = rng.integers(ord("a"), ord("z") + 1, (N_WORDS, 8), np.uint8)
    letters[:, -1] = ord(" ")
    random_text = letters.tobytes().decode()
    rows = [
        (1, random_text),
        (2, random_text[400_000:600_000]),
        (3, "a " * (N_BYTES // 2)),
    ]
    return frame(spark, "doc_id long, text string", rows).repartition(3)


@pytest.fixture
def longest_excerpt(monkeypatch) -> list[int]:
    max_lengths = []
    original_with_census = repeats.with_census

    def with_census_spy(excerpts_df, *args):
        max_lengths.append(excerpts_df.agg(F.max(length("text"))).first()[0])
        return original_with_census(excerpts_df, *args)

    monkeypatch.setattr(repeats, "with_census", with_census_spy)
    return max_lengths


def test_detects_copied_passages_across_chunk_boundaries(docs, longest_excerpt):
    deduped_df = remove_copied_passages(docs).select("doc_id", "n_words", "n_removed")
    assert_rows(
        deduped_df, [(1, N_WORDS, 0), (2, 25_000, 25_000), (3, N_BYTES // 2, 0)]
    )
    assert max(longest_excerpt) < 600_000


def test_detects_repeated_bytes_across_chunk_boundaries(docs, longest_excerpt):
    deduped_df = remove_repeated_bytes(docs).select("doc_id", "n_removed")
    assert_rows(deduped_df, [(1, 0), (2, 200_000), (3, N_BYTES - 2)])
    assert max(longest_excerpt) < 300_000


def test_shingle_sets_and_quality_metrics_cover_full_text(docs):
    assert_rows(
        find_near_duplicates(docs), [(1, N_WORDS - 4, 1), (2, 24_996, 2), (3, 1, 3)]
    )
    quality_df = quality.evaluate_quality(docs, measures=["n_repeat_words"]).select(
        "n_repeat_words", "kept"
    )
    assert_rows(quality_df, [(0, True), (0, True), (N_BYTES // 2, False)])
