"""Absorb high-dimensional fixed effects from columns without building dummy variables.

Weighted demeaning by level absorbs a single factor. Multiple factors are absorbed by alternating
projections until every level of every factor has zero mean, with conjugate gradient acceleration
choosing the step size of each iteration (Correia, 2016).

Rows are partitioned into blocks by the first factor once and are never reshuffled. Each block
demeans its local levels independently. All other levels are shared: each is assigned to a reducer
partition (its "home"), which receives one partial sum per iteration from every block containing the
level. Skewed levels of the first factor are spread across blocks and treated as shared too, so
there is no limit on the number or size of levels.

Each row has a ``weight`` and a ``score``. The last column implicitly includes ``score / weight``.
That ratio is never computed, as it would cause a severe loss of precision for poorly fitted rows.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketspark.operators.joins import lookup_join
from marketspark.sources.workspace import shared_folder

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Named arrays whose last axis indexes the rows of a block or the levels of a reducer.
Block = dict[str, np.ndarray]
Message = tuple[int, np.ndarray]

BLOCK_ROWS = 1 << 19
# Maximum factor by which the block size is reduced to keep all cores busy.
_FINEST = 32
_BLOCKS_PER_REDUCER = 4
_CHECKPOINT_INTERVAL = 10
# Each absorb() call stops when at most this fraction of the imbalance remains, or at _MAX_SWEEPS.
_REDUCTION = 1e-2
_MAX_SWEEPS = 200


class Panel:
    """A materialized table partitioned into blocks, which are cached until the context exits.

    Each block holds one array per non-factor column: NumPy for doubles and Arrow for other types.
    Level names must be unique across factors.
    """

    def __init__(self, rows: DataFrame, factors: Sequence[str]):
        self._spark = rows.sparkSession
        n_rows = rows.count()
        shared_folder(self._spark)
        parallelism = min(
            self._spark.sparkContext.defaultParallelism, n_rows * _FINEST // BLOCK_ROWS
        )
        self._n_blocks = max(ceil(n_rows / BLOCK_ROWS), parallelism, 1)
        self._n_homes = n_reducers = ceil(self._n_blocks / _BLOCKS_PER_REDUCER)
        tables = _partition_into_blocks(rows, factors, self._n_blocks)
        self._blocks = tables.mapValues(
            lambda table: _encode_block(table, factors, n_reducers)
        )
        shared_levels = tables.mapValues(
            lambda table: _get_shared_levels(table, factors, n_reducers)
        )
        self._homes = (
            _shuffle_messages(shared_levels, n_reducers)
            .groupByKey(n_reducers)
            .mapValues(_build_reducer_index)
        )
        self._cached_blocks = _IterationCache()
        self._cached_homes = _IterationCache()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached_blocks.release()
        self._cached_homes.release()

    def update(self, change: Callable[[Block], Block]) -> None:
        self._blocks = self._blocks.mapValues(change)

    def total(self, block_statistic: Callable[[Block], np.ndarray]) -> np.ndarray:
        return self._blocks.values().map(block_statistic).sum()

    def frame(self, columns: Callable[[Block], list], schema: StructType) -> DataFrame:
        """Build a DataFrame from the arrays that ``columns`` returns for each block."""

        def serialize(block: Block) -> tuple[bytes]:
            return (pickle.dumps(pa.record_batch(columns(block), names=schema.names)),)

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch[0]
            )

        blocks = self._spark.createDataFrame(
            self._blocks.values().map(serialize), "rows binary"
        )
        return blocks.mapInArrow(deserialize, schema)

    def absorb(self, abs_tolerance: np.ndarray) -> np.ndarray:
        """Remove most of the fixed effects from the ``columns`` matrix.

        Return each column's imbalance: the weighted sum of squares still explained by level means.
        """
        self._blocks = self._cached_blocks.add(self._blocks.mapValues(_demean_block))
        self._tell_homes(
            self._blocks.mapValues(_weight_and_sum_messages), _init_solver_state
        )
        imbalance = (
            np.zeros(len(abs_tolerance))
            + self._homes.values().map(_residual_dot_direction).sum()
        )
        threshold = np.maximum(imbalance * _REDUCTION, abs_tolerance)
        if (imbalance <= threshold).all():
            return imbalance

        # Corrections are scaled and shuffled as float32. The next call corrects the rounding error.
        scale = np.sqrt(np.where(imbalance, imbalance, 1))[:, None]
        for _ in range(_MAX_SWEEPS):
            if not (is_active := imbalance > threshold).any():
                break
            slope, cross_term, quadratic_term = self._sweep(is_active, scale[is_active])
            is_descending = is_active & (slope < 0)
            threshold[~is_descending] = np.inf
            step = np.divide(
                imbalance, -slope, out=np.zeros_like(slope), where=is_descending
            )
            remaining = (
                imbalance + 2 * step * cross_term + step**2 * quadratic_term
            ).clip(0)
            self._move(
                step,
                np.divide(
                    remaining,
                    imbalance,
                    out=np.zeros_like(remaining),
                    where=is_descending,
                ),
            )
            imbalance = remaining

        def subtract_effects(block: Block, effects: np.ndarray) -> Block:
            return _demean_block(
                block | {"columns": block["columns"] - effects * scale}
            )

        absorbed = self._tell_blocks(
            lambda home: home["effect"], scale, subtract_effects
        )
        self._blocks = self._cached_blocks.add(absorbed)
        return imbalance

    def _sweep(self, is_active: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Compute the active columns' residual ``change`` along the search direction (``way``).

        Return the three inner products needed for the step size and the updated imbalance.
        """

        def compute_partial_changes(
            block: Block, directions: np.ndarray
        ) -> list[Message]:
            sums = _sum_by_level(
                block,
                _apply_weights(
                    _demean_block(block | {"columns": -directions, "score": 0})
                ),
            )
            return _split_by_reducer(block, sums.astype(np.float32))

        def store_change(home: Block, sums: np.ndarray) -> Block:
            change = np.zeros_like(home["way"])
            change[is_active] = sums * scale
            return home | {"change": change}

        def compute_inner_products(home: Block) -> np.ndarray:
            mean_change = home["change"] / home["weight"]
            terms = (
                home["way"] * home["change"],
                home["sum"] * mean_change,
                home["change"] * mean_change,
            )
            return np.sum(terms, axis=-1)

        partial_changes = self._tell_blocks(
            lambda home: home["way"][is_active], scale, compute_partial_changes
        )
        self._tell_homes(partial_changes, store_change)
        return self._homes.values().map(compute_inner_products).sum()

    def _move(self, step: np.ndarray, beta: np.ndarray) -> None:
        def update_state(home: Block) -> Block:
            residual = home["sum"] + step[:, None] * home["change"]
            effect = home["effect"] + step[:, None] * home["way"]
            direction = residual / home["weight"] + beta[:, None] * home["way"]
            return home | {"sum": residual, "effect": effect, "way": direction}

        self._homes = self._homes.mapValues(update_state)

    def _tell_blocks(
        self, get_level_values: Callable, scale: np.ndarray, func: Callable
    ) -> RDD:
        """Apply ``func`` to each block and the per-row sums of its shared levels' scaled values."""

        def build_messages(home: Block) -> list[Message]:
            level_values = (get_level_values(home) / scale).astype(np.float32)
            return [
                (block_id, level_values[:, indices])
                for block_id, indices in home["places"].items()
            ]

        def apply_messages(block: Block, messages: list[Message]) -> object:
            padding = np.zeros((len(scale), 1))
            level_values = np.hstack([*(payload for _, payload in messages), padding])
            return func(
                block,
                sum(level_values.take(indices, axis=1) for indices in block["shared"]),
            )

        return _join_messages(
            self._blocks,
            self._homes.mapValues(build_messages),
            self._n_blocks,
            apply_messages,
        )

    def _tell_homes(
        self, messages: RDD, func: Callable[[Block, np.ndarray], Block]
    ) -> None:
        """Update each reducer by applying ``func`` to its state and level sums across blocks."""

        def apply_messages(home: Block, messages: list[Message]) -> Block:
            indices = np.concatenate(
                [home["places"][block_id] for block_id, _ in messages]
            )
            return func(
                home,
                _sum_by_index(indices, np.hstack([payload for _, payload in messages])),
            )

        reducers = _join_messages(self._homes, messages, self._n_homes, apply_messages)
        self._homes = self._cached_homes.add(reducers)


class _IterationCache:
    """Cache the last two iterations of an RDD and checkpoint periodically to truncate lineage."""

    def __init__(self):
        self._cached: list[RDD] = []
        self._count = 0

    def add(self, version: RDD) -> RDD:
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._cached.append(version.persist(StorageLevel.MEMORY_AND_DISK))
        self._count += 1
        if self._count % _CHECKPOINT_INTERVAL == 0:
            version.checkpoint()
        return version

    def release(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()


def _partition_into_blocks(
    rows: DataFrame, factors: Sequence[str], n_blocks: int
) -> RDD:
    """Build one Arrow table per block, moving the first factor's non-shared levels to ``own``."""
    first_factor = factors[0]
    is_shared = isnotnull("count")
    rows = rows.withColumns({factor: col(factor).cast("binary") for factor in factors})
    # There are only a few skewed levels per block, so they are safe to broadcast.
    skewed_levels = (
        rows.groupBy(first_factor).count().filter(col("count") > BLOCK_ROWS // _FINEST)
    )
    partition_key = when(is_shared, monotonically_increasing_id()).otherwise(
        xxhash64(first_factor)
    )
    level_columns = {
        "own": when(~is_shared, col(first_factor)),
        first_factor: when(is_shared, col(first_factor)),
    }
    flagged = lookup_join(rows, broadcast(skewed_levels), first_factor, "left")
    assigned = flagged.withColumns(
        level_columns | {"block": pmod(partition_key, lit(n_blocks))}
    ).drop("count")

    def serialize(key: tuple, table: pa.Table) -> pa.Table:
        payload = pickle.dumps(table.drop_columns("block").combine_chunks())
        return pa.table({"block": [key[0].as_py()], "rows": [payload]})

    tables = assigned.groupBy("block").applyInArrow(
        serialize, "block long, rows binary"
    )
    return tables.rdd.map(tuple).partitionBy(n_blocks).mapValues(pickle.loads)


def _get_shared_levels(
    table: pa.Table, factors: Sequence[str], n_reducers: int
) -> list[Message]:
    """Return the sorted names of a block's shared levels, grouped by reducer."""
    chunks = [chunk for factor in factors for chunk in table[factor].chunks]
    names = pa.concat_arrays(chunks).unique().drop_null().sort()
    reducer_ids = np.fromiter(map(crc32, names.to_pylist()), np.int64) % n_reducers
    order = np.argsort(reducer_ids, kind="stable")
    unique_ids, starts = np.unique(reducer_ids[order], return_index=True)
    return list(zip(unique_ids.tolist(), map(names.take, np.split(order, starts[1:]))))


def _encode_block(table: pa.Table, factors: Sequence[str], n_reducers: int) -> Block:
    """Encode levels as indices. Nulls map to 0 in ``own`` and to one past the end in ``shared``."""
    levels = _get_shared_levels(table, factors, n_reducers)
    names = pa.chunked_array([names for _, names in levels], table["own"].type)
    shared_indices = [
        pc.index_in(table[factor], names).fill_null(len(names)) for factor in factors
    ]
    local_indices = (
        table["own"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    non_factors = table.drop_columns([*factors, "own"])
    block = {
        name: (
            column.to_numpy()
            if column.type == pa.float64()
            else column.combine_chunks()
        )
        for name, column in zip(non_factors.column_names, non_factors.columns)
    }
    return block | {
        "own": local_indices.to_numpy() + 1,
        "shared": np.array([indices.to_numpy() for indices in shared_indices]),
        "homes": np.array([reducer_id for reducer_id, _ in levels]),
        "bounds": np.cumsum([0, *(len(names) for _, names in levels)]),
    }


def _build_reducer_index(messages: Iterable[Message]) -> Block:
    """Build ``places``, which maps each block to the indices of its levels in this reducer."""
    levels_by_block = dict(messages)
    all_levels = pa.concat_arrays(list(levels_by_block.values()))
    indices = pc.index_in(all_levels, all_levels.unique().sort()).to_numpy()
    return {
        "places": dict(
            zip(
                levels_by_block,
                np.split(indices, np.cumsum([*map(len, levels_by_block.values())])),
            )
        )
    }


def _shuffle_messages(outgoing: RDD, n_receivers: int) -> RDD:
    """Partition messages by receiver, tagging each one with its sender's ID."""
    keyed_messages = outgoing.flatMap(
        lambda kv: [(receiver_id, (kv[0], payload)) for receiver_id, payload in kv[1]]
    )
    return keyed_messages.partitionBy(n_receivers)


def _join_messages(
    receivers: RDD, outgoing: RDD, n_receivers: int, func: Callable
) -> RDD:
    """Apply ``func`` to each receiver and its messages. Only the messages are shuffled."""
    cogrouped = receivers.cogroup(_shuffle_messages(outgoing, n_receivers), n_receivers)
    return cogrouped.mapValues(
        lambda groups: func(*groups[0], sorted(groups[1], key=lambda m: m[0]))
    )


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.array([np.bincount(places, column, size) for column in values])


def _apply_weights(block: Block) -> np.ndarray:
    weighted = block["columns"] * block["weight"]
    weighted[-1] += block["score"]
    return weighted


def _demean_block(block: Block) -> Block:
    """Subtract the weighted mean of each local level from the block's columns."""
    weights = np.bincount(block["own"], block["weight"])
    weights[0] = np.inf
    means = _sum_by_index(block["own"], _apply_weights(block)) / weights
    return block | {"columns": block["columns"] - means.take(block["own"], axis=1)}


def _sum_by_level(block: Block, values: np.ndarray) -> np.ndarray:
    return sum(
        _sum_by_index(indices, values, block["bounds"][-1] + 1)
        for indices in block["shared"]
    )


def _split_by_reducer(block: Block, sums: np.ndarray) -> list[Message]:
    payloads = (sums[:, start:end] for start, end in pairwise(block["bounds"]))
    return list(zip(block["homes"].tolist(), payloads))


def _weight_and_sum_messages(block: Block) -> list[Message]:
    return _split_by_reducer(
        block, _sum_by_level(block, np.vstack([block["weight"], _apply_weights(block)]))
    )


def _init_solver_state(home: Block, totals: np.ndarray) -> Block:
    """Initialize a reducer's residual sum, effect and search direction per level and column."""
    weight, sums = totals[0], totals[1:]
    state = {
        "weight": weight,
        "sum": sums,
        "effect": np.zeros_like(sums),
        "way": sums / weight,
    }
    return {"places": home["places"]} | state


def _residual_dot_direction(home: Block) -> np.ndarray:
    return (home["sum"] * home["way"]).sum(axis=1)
