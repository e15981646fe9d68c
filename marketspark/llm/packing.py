"""Pack tokenised documents into fixed-length rows with best-fit decreasing (Ding et al., 2024).

Only documents longer than a row are split. The chunks are placed longest first, each into the
fullest row that can still hold it, found in logarithmic time with a segment tree over the free
capacities. Each partition packs its own documents in pools of bounded size, which avoids a
shuffle; a pool of a few hundred rows is enough to eliminate almost all padding.

Alternatively, all chunks can form one global pool. Chunks of equal length are placed together, so
the plan depends only on the count per length. The chunks are then shuffled to their assigned rows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from marketspark.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    row_sums,
    find_row_indices,
    run_offsets,
)
from marketspark.llm.frames import (
    Columns,
    dealt,
    map_batches,
    map_groups,
    with_arrow_columns,
)
from marketspark.operators.ordered import scan
from marketspark.sources.tables import Table
from marketspark.sources.workspace import temporary_table

POOL_TOKENS = 1 << 21
_PIECE_SCHEMA = "doc_id long, offset long, tokens binary, length long"
_PACK_SCHEMA = """
    shard int, row long, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>
"""
# Keep row groups small because writers and readers buffer a whole one in memory.
# Rows are unique, so dictionary encoding would not help.
_WRITER_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.enable.dictionary": False}


@dataclass(frozen=True)
class PackFormat:
    """Rows of ``length`` ids, padded with ``pad_id``. If set, ``end_id`` ends each document."""

    length: int
    vocabulary_size: int
    pad_id: int = 0
    end_id: int | None = None

    def __post_init__(self) -> None:
        special_ids = (self.pad_id, self.end_id or 0)
        if self.length < 1 or not all(
            0 <= token_id < self.vocabulary_size for token_id in special_ids
        ):
            raise ValueError(
                "length must be positive, and pad_id and end_id in the vocabulary"
            )

    @classmethod
    def of(cls, packed_df: DataFrame) -> Self:
        """Read the format from the schema metadata, which is stored in every Parquet file."""
        return cls(**packed_df.schema["input_ids"].metadata)

    @property
    def dtype(self) -> np.dtype:
        """The dtype of ids and positions: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size, self.length) <= 1 << 16 else "<u4"
        )

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an ``input_ids`` or ``position_ids`` column to a NumPy matrix for training."""
        return to_byte_buffers(column)[0].view(self.dtype).reshape(-1, self.length)


def pack_sequences(
    docs: DataFrame, layout: PackFormat, pool_tokens: int | None = POOL_TOKENS
) -> DataFrame:
    """Pack the ``token_ids`` of each ``doc_id`` into rows keyed by ``shard`` and ``row``.

    ``input_ids`` is a row of the id matrix and ``position_ids`` restarts at 0 in each segment; both
    are raw arrays of ``layout.dtype``. ``cu_seqlens`` holds the cumulative segment lengths from 0
    to ``n_tokens``, where the padding starts. Segment i is the chunk of document ``doc_ids[i]``
    that starts at token ``doc_offsets[i]``, so every document can be reconstructed.

    A null list is treated as empty and null tokens are skipped. An empty document contributes only
    its ``end_id``, if set. Rows with a null or duplicate id are packed like any other, chunks of
    equal length keep their input order, and other columns are ignored. An out-of-vocabulary id
    raises an error, since it could not be stored reliably. If ``pool_tokens`` is None, all chunks
    are packed as one global pool.
    """
    tokens = docs.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    if pool_tokens:
        pack_fn = partial(_pack_partition, layout=layout, limit=pool_tokens)
        packed_df = map_batches(tokens, pack_fn, _PACK_SCHEMA)
    else:
        packed_df = _shuffle_and_pack(tokens, layout)
    return packed_df.withMetadata("input_ids", asdict(layout))


def write_packs(
    docs: DataFrame,
    layout: PackFormat,
    output_dir: str,
    pool_tokens: int | None = POOL_TOKENS,
) -> DataFrame:
    """Overwrite the table in ``output_dir`` with the ``pack_sequences`` output and read it back."""
    packed_df = pack_sequences(docs, layout, pool_tokens)
    return Table(docs.sparkSession, output_dir).replace(packed_df, **_WRITER_OPTIONS)


class Placement(NamedTuple):
    """A plan that assigns chunks, ranked by descending length, to rows.

    Step i assigns the chunks from rank ``ranks[i]`` onwards to consecutive rows starting at
    ``rows[i]``, with ``per_row[i]`` chunks in each row.
    """

    ranks: np.ndarray
    rows: np.ndarray
    per_row: np.ndarray

    @classmethod
    def best_fit(cls, counts: dict[int, int], capacity: int) -> Self:
        """Build a plan from the chunk count per length. Lengths must be from 1 to ``capacity``.

        A row that receives a chunk remains the best fit as long as another of that length fits.
        """
        free_space = _FreeSpaceTree(capacity)
        steps = []
        rank = 0
        free_space.add(range(sum(counts.values())), capacity)
        for length, remaining in sorted(counts.items(), reverse=True):
            while remaining:
                rows, free_capacity = free_space.take(length)
                per_row = min(free_capacity // length, remaining)
                n_rows = min(len(rows), remaining // per_row)
                free_space.add(rows[n_rows:], free_capacity)
                free_space.add(rows[:n_rows], free_capacity - per_row * length)
                steps.append((rank, rows.start, per_row))
                rank = rank + n_rows * per_row
                remaining = remaining - n_rows * per_row
        return cls(*np.array(steps, np.int64).reshape(-1, 3).T)

    def rows_of(self, ranks: np.ndarray) -> np.ndarray:
        steps = find_row_indices(self.ranks, ranks)
        return self.rows[steps] + (ranks - self.ranks[steps]) // self.per_row[steps]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the row index assigned to each chunk."""
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    return Placement.best_fit(Counter(lengths.tolist()), capacity).rows_of(ranks)


class _FreeSpaceTree:
    """Segment tree of row ranges keyed by free capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: dict[int, list[range]] = {}

    def add(self, rows: range, free_capacity: int) -> None:
        if rows and free_capacity:
            self._rows.setdefault(free_capacity, []).append(rows)
            self._update(free_capacity)

    def take(self, length: int) -> tuple[range, int]:
        """Pop a row range that best fits ``length`` and return it with its free capacity."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_capacity = node - self._leaves
        rows = self._rows[free_capacity].pop()
        self._update(free_capacity)
        return rows, free_capacity

    def _update(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._most[node] = free_capacity if self._rows[free_capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _pack_partition(
    batches: Iterable[pa.RecordBatch], layout: PackFormat, limit: int
) -> Iterator[Columns]:
    shard, n_rows = TaskContext.get().partitionId(), 0
    for pool in _iter_piece_pools(batches, layout, limit):
        lengths = np.array([len(chunk) for _, _, chunk in pool])
        rows = n_rows + best_fit_decreasing(lengths, layout.length)
        n_rows = rows.max() + 1
        yield _filled(shard, rows, pool, layout)


def _shuffle_and_pack(tokens: DataFrame, layout: PackFormat) -> DataFrame:
    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for pool in _iter_piece_pools(batches, layout, POOL_TOKENS):
            doc_ids, offsets, chunks = map(list, zip(*pool))
            yield doc_ids, offsets, [chunk.tobytes() for chunk in chunks], list(
                map(len, chunks)
            )

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("place")
        chunks = [
            np.frombuffer(chunk, layout.dtype) for chunk in shard["tokens"].to_pylist()
        ]
        pool = list(
            zip(shard["doc_id"].to_pylist(), shard["offset"].to_pylist(), chunks)
        )
        return _filled(shard["shard"][0].as_py(), shard["row"].to_numpy(), pool, layout)

    indexed_df = map_batches(tokens, split_documents, _PIECE_SCHEMA).withColumn(
        "age", -monotonically_increasing_id()
    )
    with temporary_table(indexed_df) as chunks_df:
        plan = Placement.best_fit(
            dict(chunks_df.groupBy("length").count().collect()), layout.length
        )
        ranked_df = scan(
            chunks_df, [], ["length", "age"], descending=True, running={"place": lit(1)}
        )
        n_shards = (chunks_df.agg(F.sum("length")).first()[0] or 0) // POOL_TOKENS
    rank_cols = [col("place") - 1]
    assigned_df = with_arrow_columns(
        ranked_df, lambda ranks: [plan.rows_of(ranks.to_numpy())], rank_cols, "row long"
    )
    sharded_df = assigned_df.withColumn(
        "shard", expr(f"row div {POOL_TOKENS // layout.length + 1}")
    )
    return map_groups(
        dealt(sharded_df, ["shard"], n_shards), ["shard"], pack_shard, _PACK_SCHEMA
    )


def _iter_piece_pools(
    batches: Iterable[pa.RecordBatch], layout: PackFormat, limit: int
) -> Iterator[list[tuple]]:
    """Yield pools of chunks, each pool a list of ``(doc_id, offset, tokens)`` tuples."""
    pool, n_tokens = [], 0
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), _extract_document_tokens(batch, layout)
        ):
            for offset in range(0, len(tokens), layout.length):
                chunk = tokens[offset : offset + layout.length]
                pool.append((doc_id, offset, chunk))
                if (n_tokens := n_tokens + len(chunk)) >= limit:
                    yield pool
                    pool, n_tokens = [], 0
    if pool:
        yield pool


def _extract_document_tokens(
    batch: pa.RecordBatch, layout: PackFormat
) -> list[np.ndarray]:
    flat_tokens = batch["token_ids"].flatten()
    offsets = lengths_to_offsets(
        batch["token_ids"].value_lengths().fill_null(0).to_numpy()
    )
    lengths = row_sums(flat_tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
    tokens = flat_tokens.drop_null().to_numpy()
    if tokens.min(initial=0) < 0 or tokens.max(initial=0) >= layout.vocabulary_size:
        raise ValueError(
            f"a token id lies outside the vocabulary of {layout.vocabulary_size}"
        )
    tokens = tokens.astype(layout.dtype)
    if layout.end_id is not None:
        tokens = np.insert(tokens, np.cumsum(lengths), layout.end_id)
        lengths = lengths + 1
    return np.split(tokens, np.cumsum(lengths)[:-1])


def _filled(
    shard: int, rows: np.ndarray, pool: list[tuple], layout: PackFormat
) -> Columns:
    """Build the packed columns by copying each chunk of a pool into its assigned row."""
    lengths = np.array([len(chunk) for _, _, chunk in pool])
    row_ids, rows = np.unique(rows, return_inverse=True)
    order = np.lexsort([-lengths, rows])
    doc_ids, doc_offsets, chunks = zip(*(pool[index] for index in order))
    rows, lengths = rows[order], lengths[order]
    segment_offsets = run_offsets(rows)
    token_offsets = lengths_to_offsets(lengths)
    ends = token_offsets[1:] - token_offsets[segment_offsets[rows]]

    shape = (len(segment_offsets) - 1, layout.length)
    input_ids = np.full(shape, layout.pad_id, layout.dtype)
    position_ids = np.zeros(shape, layout.dtype)
    for row, start, end, chunk in zip(rows, ends - lengths, ends, chunks):
        input_ids[row, start:end], position_ids[row, start:end] = chunk, np.arange(
            len(chunk)
        )
    row_offsets = np.arange(len(segment_offsets))
    return (
        np.full(len(row_ids), shard),
        row_ids,
        np.diff(token_offsets[segment_offsets]),
        binary_array(input_ids.ravel(), row_offsets * layout.length),
        binary_array(position_ids.ravel(), row_offsets * layout.length),
        list_array(
            np.insert(ends, segment_offsets[:-1], 0), segment_offsets + row_offsets
        ),
        list_array(pa.array(doc_ids, pa.int64()), segment_offsets),
        list_array(np.array(doc_offsets), segment_offsets),
    )
