from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from marketspark.llm import packing, queries
from marketspark.llm.packing import (
    PackFormat,
    best_fit_decreasing,
    pack_sequences,
    write_packs,
)
from marketspark.sources.tables import Table
from tests.llm.corpora import create_docs_df

TOKENS_SCHEMA = "doc_id long, token_ids array<int>"


def validate_and_extract_segments(packs_df, layout) -> list[tuple]:
    """Validate position IDs and padding, then return (doc_id, offset, tokens) for each segment."""
    table, segments = packs_df.toArrow(), []
    matrices = layout.matrix(table["input_ids"]), layout.matrix(table["position_ids"])
    assert len(set(zip(table["shard"].to_pylist(), table["row"].to_pylist()))) == len(
        table
    )
    for row, input_ids, position_ids in zip(table.to_pylist(), *matrices, strict=True):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (input_ids[row["n_tokens"] :] == layout.pad_id).all()
        bounds = pairwise(row["cu_seqlens"])
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], bounds, strict=True
        ):
            assert list(position_ids[start:end]) == list(range(end - start))
            segments.append((doc_id, offset, input_ids[start:end].tolist()))
    return segments


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_brute_force(lengths):
    bin_ids = best_fit_decreasing(np.array(lengths, int), 16)
    assert sorted(np.bincount(bin_ids, lengths)) == best_fit_loads(lengths, 16)


def test_single_pool_across_partitions_matches_global_best_fit(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(packing, "POOL_TOKENS", 3000)
    lengths = np.random.default_rng(0).integers(1, 70, 900).tolist()
    docs_df = create_docs_df(
        spark, [(i, [i] * n) for i, n in enumerate(lengths)], TOKENS_SCHEMA
    ).repartition(6)
    packs_df = write_packs(
        docs_df, PackFormat(100, 1000), str(tmp_path), pool_tokens=None
    )
    assert sorted(row.n_tokens for row in packs_df.collect()) == best_fit_loads(
        lengths, 100
    )
    assert packs_df.select("shard").distinct().count() > 5


@pytest.mark.parametrize(
    "layout", [PackFormat(8, 1000, 7, 999), PackFormat(8, 100_000)]
)
def test_splits_only_oversized_documents_and_preserves_all_tokens(
    spark, tmp_path, layout
):
    docs = [(n, list(range(n))) for n in (0, 1, 3, 3, 5, 7, 8, 9, 16, 900)]
    docs += [(None, [1, 2]), (20, None), (21, [4, None, layout.vocabulary_size - 1])]
    expected = []
    for doc_id, token_ids in docs:
        tokens = [
            token for token in [*(token_ids or []), layout.end_id] if token is not None
        ]
        expected += [
            (doc_id, offset, tokens[offset : offset + 8])
            for offset in range(0, len(tokens), 8)
        ]
    docs_df = create_docs_df(spark, docs, TOKENS_SCHEMA)
    write_packs(docs_df, layout, str(tmp_path))
    stored_df = Table(spark, str(tmp_path)).read()
    for packs_df in (
        stored_df,
        pack_sequences(docs_df.coalesce(1), layout, 50),
        pack_sequences(docs_df, layout, None),
    ):
        assert PackFormat.of(packs_df) == layout
        assert sorted(
            validate_and_extract_segments(packs_df, layout), key=str
        ) == sorted(expected, key=str)


def test_empty_input_returns_no_packs(spark, tmp_path):
    assert write_packs(
        create_docs_df(spark, [], TOKENS_SCHEMA), PackFormat(8, 10), str(tmp_path)
    ).isEmpty()
    assert pack_sequences(
        create_docs_df(spark, [], TOKENS_SCHEMA), PackFormat(8, 10), None
    ).isEmpty()


def test_rejects_out_of_vocabulary_token_id(spark):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        pack_sequences(
            create_docs_df(spark, [(1, [70_000])], TOKENS_SCHEMA), PackFormat(8, 10)
        ).collect()


def test_sample_corpus_round_trips_through_packing(
    spark, sample_dir, sample_docs, tokenizer
):
    packs_df = queries.packed_sequences(spark, sample_dir)
    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(
        validate_and_extract_segments(packs_df, PackFormat(4096, 50257, 50256))
    ):
        tokens_by_doc[doc_id] += tokens
    assert tokens_by_doc == {
        i: [*tokenizer.encode(text).ids, 50256] for i, text in sample_docs
    }
    assert sum(map(len, tokens_by_doc.values())) > 0.98 * 4096 * packs_df.count()
