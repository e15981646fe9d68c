"""Exact top-k keyword search with BM25 scoring.

The text is read once and never shuffled. Each batch of documents becomes a shard of posting lists,
and corpus statistics are aggregated from the shards. Queries are hash-partitioned into blocks of
bounded size. A task searches several shards for one block with ``range_maxima``, using the scores
from one shard to prune the next. The per-task top-k results are then merged per query.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from marketspark.functions.values import alias_columns, total
from marketspark.llm.arrays import list_array, lengths_to_offsets, row_sums
from marketspark.llm.frames import Columns, map_batches, text_bytes
from marketspark.llm.range_maxima import PostingLists, TopKHits, search_shard
from marketspark.llm.units import TermCounts, hash_strings
from marketspark.operators.joins import lookup_join, fan_out_join
from marketspark.session import get_shuffle_partitions
from marketspark.sources.workspace import ScratchTables, scratch_table

# ``docs`` and ``counts`` hold the concatenated postings of all ``terms``, packed as int32.
_SHARD_SCHEMA = """
    n_docs long, n_terms long, doc_ids array<long>, lengths array<long>,
    terms array<binary>, sizes array<long>, docs binary, counts binary
"""
# Keep row groups small: readers load a whole row group, and each row is an entire shard.
_WRITER_OPTIONS = {
    "parquet.block.row.count.limit": 8,
    "parquet.enable.dictionary": False,
}
_QUERY_TERM_SCHEMA = "query_id long, term binary, slot long"
_FILTER_BITS = 1 << 22
# Overhead per query term in a block, in addition to the term's own bytes.
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores sum exactly. k1 is in tenths and b is in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, ``1 - b + b * length / mean_length``, in percent."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // max(n_terms, 1)
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation, ``tf / (tf + k1 * norm)``, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    *,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an integer ``query_id`` and a ``text``; other columns of both inputs are
    ignored. Terms are runs of ASCII letters and digits and of any other script's characters, with A
    to Z lowercased. A term that occurs in df of the N documents with terms has an IDF weight of
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and counts once per query. Only positive scores are
    returned, and ties are broken by ascending id.

    A null or empty text has no terms, and rows with a null id are ignored. Documents that share an
    id are counted and ranked separately. Queries that share an id are merged into one query with
    all their terms. A task needs up to 25 times the size of its longest text in memory, and
    ``block_bytes`` is the approximate size of a query block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchTables() as scratch:
        raw_terms = map_batches(
            _select_texts(queries, "query_id"), _extract_query_terms, _QUERY_TERM_SCHEMA
        )
        query_terms = scratch.table(raw_terms.distinct())
        build_index = partial(
            _build_inverted_index, wanted=_build_term_filter(query_terms)
        )
        shards = map_batches(_select_texts(docs, "doc_id"), build_index, _SHARD_SCHEMA)
        shards_with_id = shards.withColumn("shard", monotonically_increasing_id())
        shards = scratch.table(shards_with_id, **_WRITER_OPTIONS)
        n_docs, n_terms = shards.agg(total("n_docs"), total("n_terms")).first()

        (n_bytes,) = query_terms.agg(total(length("term") + _ENTRY_BYTES)).first()
        n_blocks = max(ceil(n_bytes / block_bytes), 1)
        pairs = _cross_join_query_blocks(
            shards, _blocks(query_terms, shards, n_docs, n_blocks), n_blocks
        )
        search_pairs = partial(
            _search_pairs, k=k, scoring=scoring, n_docs=n_docs, n_terms=n_terms
        )
        hits = map_batches(
            pairs, search_pairs, "query_id long, doc_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
        ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        return scratch_table(ranked.select("query_id", "rank", "doc_id", "score"))


def _select_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        *alias_columns(id=col(id_column).cast("long"), text=text_bytes())
    ).dropna(subset="id")


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of the query terms, so that few other terms are indexed."""
    bit = expr("shiftleft(1L, CAST(slot % 64 AS int))")
    word_masks = (
        query_terms.groupBy(expr("slot div 64").alias("word"))
        .agg(bit_or(bit))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bitset


def _blocks(
    query_terms: DataFrame, shards: DataFrame, n_docs: int, n_blocks: int
) -> DataFrame:
    """Return one row per ``block``, with its IDF-weighted terms in ``asked``, sorted by query."""
    doc_freqs = shards.select(
        inline(arrays_zip("terms", "sizes")).alias("term", "size")
    )
    idf = floor(1000 * ln((2 * n_docs + 2) / (2 * F.sum("size") + 1))).alias("weight")
    weighted = lookup_join(
        query_terms, doc_freqs.groupBy("term").agg(idf).filter("weight > 0"), "term"
    )
    entries = sort_array(collect_list(struct("query_id", "term", "weight")))
    block = pmod(F.hash("query_id"), lit(n_blocks))
    return weighted.groupBy(block.alias("block")).agg(entries.alias("asked"))


def _cross_join_query_blocks(
    shards: DataFrame, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Cross join shards with blocks. Broadcast a single block; otherwise shuffle both sides."""
    replicated = shards.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    if n_blocks == 1:
        return replicated.join(broadcast(blocks), "block")
    n_salts = ceil(4 * get_shuffle_partitions(shards.sparkSession) / n_blocks)
    salted_blocks = blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    replicated = replicated.withColumn("lane", pmod(F.hash("shard"), lit(n_salts)))
    return fan_out_join(replicated, salted_blocks, ["block", "lane"])


def _hash_to_slots(terms: pa.Array) -> np.ndarray:
    return (hash_strings(terms) % _FILTER_BITS).astype(np.int64)


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        vocabulary, term_ids, rows, _ = TermCounts.of(batch["text"])
        yield batch["id"].take(rows), vocabulary.take(term_ids), _hash_to_slots(
            vocabulary
        )[term_ids]


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        vocabulary, term_ids, rows, term_freqs = TermCounts.of(batch["text"])
        lengths = np.bincount(rows, term_freqs, len(batch)).astype(np.int64)
        slots = _hash_to_slots(vocabulary)
        in_filter = (wanted[slots // 64] >> slots % 64 & 1).astype(bool)
        postings = [
            [values[in_filter[term_ids]].astype(np.int32).tobytes()]
            for values in (rows, term_freqs)
        ]
        list_values = (
            batch["id"],
            lengths,
            vocabulary.filter(in_filter),
            np.bincount(term_ids)[in_filter],
        )
        list_columns = [list_array(values, [0, len(values)]) for values in list_values]
        yield [np.count_nonzero(lengths)], [lengths.sum()], *list_columns, *postings


def _search_pairs(
    batches: Iterable[pa.RecordBatch], k: int, scoring: Bm25, n_docs: int, n_terms: int
) -> Iterator[Columns]:
    pairs = chain.from_iterable(batch.to_struct_array() for batch in batches)
    for _, shards in groupby(pairs, lambda pair: pair["block"]):
        first_shard = next(shards)
        query_ids, terms, weights = first_shard["asked"].values.flatten()
        query_ids, query_lengths = np.unique(query_ids, return_counts=True)
        top_hits = TopKHits(len(query_ids), k)
        for shard in chain([first_shard], shards):
            doc_ids, lengths, sizes = (
                shard[name].values.to_numpy()
                for name in ("doc_ids", "lengths", "sizes")
            )
            doc_indices, term_freqs = (
                np.frombuffer(shard[name].as_py(), np.int32).astype(np.int64)
                for name in ("docs", "counts")
            )
            term_ids = (
                pc.index_in(terms, shard["terms"].values)
                .fill_null(-1)
                .to_numpy()
                .astype(int)
            )
            term_weights = np.zeros(len(sizes) + 1, np.int64)
            term_weights[term_ids] = weights
            saturation = scoring.saturation(
                term_freqs, scoring.norms(lengths, n_docs, n_terms)[doc_indices]
            )
            impacts = np.repeat(term_weights[:-1], sizes) * saturation
            offsets = lengths_to_offsets(
                row_sums(term_ids >= 0, lengths_to_offsets(query_lengths))
            )
            index = PostingLists(sizes, doc_indices, impacts, len(doc_ids))
            search_shard(index, doc_ids, term_ids[term_ids >= 0], offsets, top_hits)
        yield query_ids[top_hits.queries], top_hits.doc_ids, top_hits.scores
