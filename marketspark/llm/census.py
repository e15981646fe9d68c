"""Compute corpus-wide occurrence counts for each document's fingerprints.

A join with one row per fingerprint would be many times larger than the text. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprints and sends
them to hash buckets as packed arrays, and each bucket returns counts only for those that occur more
than once. However frequent a fingerprint is, its bucket receives at most one entry per block.

With very many blocks, each block-to-bucket message would be almost empty. Messages are then shuffled
in two stages, through an intermediate group for each pair of block group and bucket group.
"""

from collections.abc import Callable
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import (
    binary_array,
    to_byte_buffers,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from marketspark.llm.frames import Columns, OutputSchema, dealt, map_groups
from marketspark.llm.units import mix_bits
from marketspark.sources.workspace import ScratchTables

BLOCK_BYTES = 4 << 20
# Per-row overhead in addition to the text, so that empty texts also count toward the block size.
_ROW_BYTES = 64
# Above this many blocks, per-message overhead rivals the payload, so a two-stage shuffle is used.
DIRECT_BLOCKS = 1 << 14
_MESSAGE_SCHEMA = (
    "block long, bucket long, places binary, keys binary, counts binary, tags binary"
)
_MAX_COUNT = 2**32 - 1


class FingerprintCounts(NamedTuple):
    """The occurrence count and minimum tag for each fingerprint key."""

    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray


Lookup = Callable[[np.ndarray], FingerprintCounts]


class _MessageGrouping(NamedTuple):
    """The number of consecutive blocks and buckets per message. At most one may exceed 1.

    A message is keyed by its first block and bucket, and ``places`` holds each entry's offset
    within the range.
    """

    blocks: int = 1
    buckets: int = 1

    def packed(self, blocks: np.ndarray, entries: FingerprintCounts) -> Columns:
        """Serialize each run of entries with the same message key into one message."""
        buckets = entries.keys >> 32
        base_ids = (
            blocks // self.blocks * self.blocks,
            buckets // self.buckets * self.buckets,
        )
        runs = run_offsets(*base_ids)
        id_offsets = blocks + buckets - sum(base_ids)
        arrays = [
            id_offsets.astype(self._place_type),
            *(column.astype(np.uint32) for column in entries),
        ]
        return *(ids[runs[:-1]] for ids in base_ids), *(
            binary_array(a, runs) for a in arrays
        )

    def unpacked(self, messages: pa.Table) -> tuple[np.ndarray, FingerprintCounts]:
        keys, counts, tags = (
            to_byte_buffers(messages[n])[0].view(np.uint32)
            for n in FingerprintCounts._fields
        )
        id_offsets, byte_offsets = to_byte_buffers(messages["places"])
        sizes, id_offsets = np.diff(
            byte_offsets
        ) // self._place_type.itemsize, id_offsets.view(self._place_type)
        blocks, buckets = (
            np.repeat(messages[name].to_numpy(), sizes) + id_offsets * (group_size > 1)
            for name, group_size in zip(("block", "bucket"), self)
        )
        return blocks, FingerprintCounts(buckets << 32 | keys, counts, tags)

    @property
    def _place_type(self) -> np.dtype:
        return np.min_scalar_type(max(self))


def with_census(
    docs: DataFrame,
    report: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    use: Callable[[pa.Table, Lookup], Columns],
    columns: str,
    scratch: ScratchTables,
) -> DataFrame:
    """Count fingerprints across all blocks, then return the result of applying ``use`` to each.

    ``docs`` has ``doc_id``, ``version`` and binary ``text`` columns. ``report`` returns a block's
    fingerprints, each with a 32-bit tag. ``use`` receives the same block and a fingerprint lookup
    function. A key is a bucket id plus 32 hash bits, so about one fingerprint in ten thousand
    collides with another at any corpus size. Counts are therefore upper bounds, but they are
    consistent across blocks.

    Each row of a block represents ``repeats`` identical rows of ``docs``.
    """
    docs, n_bytes = collapse_skewed_duplicates(docs, scratch)
    # Beyond a few terabytes, blocks grow so their number never exceeds the fingerprints per block.
    n_blocks = min(ceil(n_bytes / BLOCK_BYTES), isqrt(n_bytes // 8))
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    group_size = isqrt(n_blocks) if n_blocks > DIRECT_BLOCKS else 1
    schema = OutputSchema(columns)
    by_block = _MessageGrouping(buckets=group_size)
    by_bucket = _MessageGrouping(blocks=group_size)

    def partition_docs() -> DataFrame:
        """Partition by block. Both consumers plan the same shuffle, so Spark runs it only once."""
        block = pmod(xxhash64(*docs.drop("text", "repeats").columns), n_blocks).alias(
            "block"
        )
        return dealt(docs.select("*", block), ["block"], n_blocks)

    def hash_to_keys(fingerprints: np.ndarray) -> np.ndarray:
        return (mix_bits(fingerprints) % np.uint64(n_blocks << 32)).astype(np.int64)

    def aggregate_block(block: pa.Table) -> Columns:
        fingerprints, tags = report(block)
        local_counts, _ = _aggregate_by_key(
            FingerprintCounts(
                hash_to_keys(fingerprints), np.ones(len(tags), np.uint32), tags
            )
        )
        return by_block.packed(
            np.full(len(local_counts.keys), block["block"][0].as_py()), local_counts
        )

    def aggregate_bucket(requests: pa.Table) -> Columns:
        source_blocks, partial_counts = by_bucket.unpacked(requests)
        totals, inverse = _aggregate_by_key(partial_counts)
        is_duplicate = totals.counts[inverse] > 1
        return by_bucket.packed(
            source_blocks[is_duplicate],
            FingerprintCounts(*(column[inverse[is_duplicate]] for column in totals)),
        )

    def apply_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        _, duplicates = by_block.unpacked(responses)
        index = pd.Index(duplicates.keys)

        def look_up(fingerprints: np.ndarray) -> FingerprintCounts:
            positions = index.get_indexer(keys := hash_to_keys(fingerprints))
            return FingerprintCounts(
                keys,
                np.append(duplicates.counts, 1)[positions],
                np.append(duplicates.tags, 0)[positions],
            )

        return schema.table(use(block, look_up))

    requests_df = map_groups(
        partition_docs(), ["block"], aggregate_block, _MESSAGE_SCHEMA
    )
    requests_df = _regroup_messages(requests_df, by_block, by_bucket, n_blocks)
    responses_df = map_groups(
        dealt(requests_df, ["bucket"], n_blocks),
        ["bucket"],
        aggregate_bucket,
        _MESSAGE_SCHEMA,
    )
    responses_df = _regroup_messages(responses_df, by_bucket, by_block, n_blocks)
    cogrouped = partition_docs().groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(apply_counts, schema.spark)


def collapse_skewed_duplicates(
    docs: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Collapse heavily duplicated rows. Return all rows with ``repeats`` and their size in bytes.

    Identical rows hash to the same block. If they would exceed the block size, they are combined
    into a single row before the shuffle. All other rows pass through without a shuffle.
    """
    keyed_df = docs.withColumn(
        "row", struct(*(name for name in docs.columns if name != "text"))
    )
    size_aggs = alias_columns(
        repeats=count("*"), weight=F.max(length("text") + _ROW_BYTES)
    )
    repeats = col("repeats")
    row_bytes = col("weight")
    is_skewed = (repeats > 1) & (repeats * row_bytes > BLOCK_BYTES)
    n_bytes = F.sum(when(is_skewed, row_bytes).otherwise(repeats * row_bytes))
    sizes_df = scratch.table(
        keyed_df.groupBy("row")
        .agg(*size_aggs)
        .groupBy(when(is_skewed, col("row")).alias("row"))
        .agg(*alias_columns(repeats=F.sum(repeats), n_bytes=n_bytes))
    )
    skewed_keys_df = sizes_df.where(isnotnull("row")).drop("n_bytes")
    unskewed_df = keyed_df.join(skewed_keys_df, "row", "left_anti").withColumn(
        "repeats", lit(1).cast("long")
    )
    collapsed_df = unskewed_df.unionByName(
        keyed_df.join(skewed_keys_df, "row").distinct()
    ).drop("row")
    return collapsed_df, sizes_df.agg(F.sum("n_bytes")).first()[0] or 0


def _regroup_messages(
    messages: DataFrame,
    current: _MessageGrouping,
    wanted: _MessageGrouping,
    n_blocks: int,
) -> DataFrame:
    """Repack messages into the ``wanted`` grouping, with about one block's entries per group."""
    if current == wanted:
        return messages

    def repack(group: pa.Table) -> Columns:
        blocks, entries = current.unpacked(group)
        order = np.argsort(entries.keys if wanted.buckets == 1 else blocks)
        return wanted.packed(
            blocks[order], FingerprintCounts(*(column[order] for column in entries))
        )

    group_keys = {
        f"{name}s": expr(f"{name} div {max(current)}") for name in ("block", "bucket")
    }
    partitioned_df = dealt(messages.withColumns(group_keys), list(group_keys), n_blocks)
    return map_groups(partitioned_df, list(group_keys), repack, _MESSAGE_SCHEMA)


def _aggregate_by_key(
    entries: FingerprintCounts,
) -> tuple[FingerprintCounts, np.ndarray]:
    """Return one aggregate per key, sorted by key, and each input entry's index in that result."""
    order = np.argsort(entries.keys)
    keys, counts, tags = (column[order] for column in entries)
    runs = run_offsets(keys)
    inverse = np.empty_like(order)
    inverse[order] = offsets_to_row_indices(runs)
    sums = np.minimum(row_sums(counts, runs), _MAX_COUNT)
    return (
        FingerprintCounts(keys[runs[:-1]], sums, np.minimum.reduceat(tags, runs[:-1])),
        inverse,
    )
