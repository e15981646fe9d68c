"""Exact top-k inner-product search.

Queries are partitioned into blocks and the corpus into shards, both of bounded size, so nothing is
broadcast. Each task runs a tiled matrix multiplication of one block and one shard, keeping only
each query's top candidates per tile. Per-shard results are then merged in a tree of bounded fan-in.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import list_array, lengths_to_offsets
from marketspark.llm.frames import Columns, dealt, map_groups

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
# The cost is the negated score, so that ascending order is best first with ties to the smaller id.
_TOP_K_SCHEMA = (
    "query_id long, shard long, hits array<struct<cost: long, vec_id: long>>"
)


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    exclude_self: bool = True,
    unique_ids: bool = False,
    block_components: int = 1 << 21,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to ``floor(scale * x)`` and the score is the integer inner product, so it does not
    depend on summation order. Values that overflow 64 bits raise an error. Ties go to the lower id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector; set
    ``unique_ids`` to skip that shuffle if ids are known to be unique. A block or shard holds about
    ``block_components`` vector components.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = corpus.sparkSession
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    n_blocks = _parts(queries, block_components)
    n_shards = max(
        _parts(corpus, block_components),
        spark.sparkContext.defaultParallelism // n_blocks,
    )

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))

    query_cols = alias_columns(
        is_query=lit(True), block=hash_partition(n_blocks), shard=replicate(n_shards)
    )
    corpus_cols = alias_columns(
        is_query=lit(False), block=replicate(n_blocks), shard=hash_partition(n_shards)
    )
    if not unique_ids:
        queries = _deduplicate_by_id(queries)
        corpus = _deduplicate_by_id(corpus)
    combined = queries.select("*", *query_cols).union(corpus.select("*", *corpus_cols))
    combined = dealt(combined, ["block", "shard"], n_blocks * n_shards)
    search = partial(_search_shard, k=k, scale=scale, exclude_self=exclude_self)
    shard_hits = map_groups(combined, ["block", "shard"], search, _TOP_K_SCHEMA)

    top_k_agg = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_shards > 1:
        n_shards = ceil(n_shards / fan_in)
        shard_hits = shard_hits.groupBy(
            "query_id", (col("shard") % n_shards).alias("shard")
        ).agg(top_k_agg)
    hits = shard_hits.select("query_id", posexplode("hits").alias("place", "hit"))
    return hits.select(
        "query_id",
        *alias_columns(
            rank=col("place") + 1, vec_id="hit.vec_id", score=-col("hit.cost")
        ),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite)
    return valid_rows.select(
        *alias_columns(vec_id=col("vec_id").cast("long"), vector="embedding")
    )


def _parts(rows: DataFrame, block_components: int) -> int:
    return ceil(
        (rows.agg(F.sum(size("vector") + 1)).first()[0] or 1) / block_components
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the smallest vector per id before sharding, as duplicate ids could overload a shard."""
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_shard(rows: pa.Table, k: int, scale: float, exclude_self: bool) -> Columns:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), np.int64)
    components = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = _to_int64(components)
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    query_ids, queries = _sort_by_id(ids[is_query], matrix[is_query])
    candidate_ids, candidates = _sort_by_id(ids[~is_query], matrix[~is_query])

    # Fetch one extra hit in case the query matches itself.
    n_hits = min(k + 1, len(candidates))
    scores, hit_ids = np.empty((2, len(queries), n_hits), np.int64)
    for start in range(0, len(queries), _TILE_QUERIES):
        tile = slice(start, start + _TILE_QUERIES)
        scores[tile], hit_ids[tile] = _rank_candidates(
            queries[tile], candidates, candidate_ids, n_hits
        )

    hit_mask = ~(exclude_self & (hit_ids == query_ids[:, None]))
    hit_mask &= hit_mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [-scores[hit_mask], hit_ids[hit_mask]], ["cost", "vec_id"]
    )
    shard_ids = np.full(len(query_ids), rows["shard"][0].as_py())
    return (
        query_ids,
        shard_ids,
        list_array(hits, lengths_to_offsets(hit_mask.sum(axis=1))),
    )


def _sort_by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids)
    return ids[order], vectors[order]


def _rank_candidates(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, n_hits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top candidates, by descending score."""
    scores = hit_ids = np.empty((len(queries), 0), np.int64)
    for start in range(0, len(candidates), _TILE_CANDIDATES):
        tile = slice(start, start + _TILE_CANDIDATES)
        products = _exact_inner_products(queries, candidates[tile])
        top_scores, top_ids = _select_top_scores(
            products, np.broadcast_to(ids[tile], products.shape), n_hits
        )
        scores, hit_ids = _select_top_scores(
            np.hstack([scores, top_scores]), np.hstack([hit_ids, top_ids]), n_hits
        )
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), np.take_along_axis(hit_ids, order, 1)


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats when lossless and Python integers otherwise."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).sum(axis=1).max() * np.abs(b).max(initial=0) < 2**52:
        return (a @ b.T).astype(np.int64)
    return _to_int64(left.astype(object) @ right.astype(object).T)


def _to_int64(values: np.ndarray) -> np.ndarray:
    if np.abs(values).max(initial=0) >= 2**63:
        raise OverflowError(
            "a component or a score does not fit into 64 bits; lower the scale"
        )
    return values.astype(np.int64)


def _select_top_scores(
    scores: np.ndarray, ids: np.ndarray, n_hits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top scores without sorting. Column order is preserved and breaks ties."""
    if scores.shape[1] <= n_hits:
        return scores, ids
    threshold = np.partition(scores, -n_hits, axis=1)[:, [-n_hits]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = n_hits - is_above.sum(axis=1, keepdims=True)
    hit_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
    return scores[hit_mask].reshape(-1, n_hits), ids[hit_mask].reshape(-1, n_hits)
