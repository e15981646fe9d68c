"""Custom Python aggregates that never load a whole group into one task.

A pandas aggregate needs all of a group's values in memory at once, which does not scale. A
``MergeableAggregate`` splits the work into three steps: build a partial state from some values,
merge two states, and compute the final result from a state. Rows are pre-aggregated within each
partition, so only the states are shuffled, and these are merged in two stages.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl, spark_partition_id
from pyspark.sql.types import StructType

from marketspark.functions.values import quoted

# A group's partial states are merged in this many salt buckets before the final merge.
_NUM_SALTS = 256
# A task flushes its partial states once it has buffered this many groups.
_GROUPS_HELD = 10_000


class MergeableAggregate(NamedTuple):
    """An aggregate whose result does not depend on how its input is partitioned or ordered.

    ``partial`` receives a pandas Series of doubles with NaN for missing values. The state it returns
    can be any picklable object, and should not grow with the number of values.
    """

    partial: Callable[[pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | None]


def mean_of_largest(count: int) -> MergeableAggregate:
    """Build an aggregate that averages a group's ``count`` largest values, or all if it has fewer."""

    def top_k(*arrays: Sequence[float]) -> np.ndarray:
        return np.sort(np.concatenate(arrays))[-count:]

    def mean(values: np.ndarray) -> float | None:
        return values.mean() if len(values) else None

    return MergeableAggregate(lambda series: top_k(series.dropna()), top_k, mean)


def aggregate_by_key(
    rows: DataFrame, key: str, columns: Sequence[str], aggregate: MergeableAggregate
) -> DataFrame:
    """Aggregate each column to a double per ``key``, including null keys. NaN results become null."""
    # Ship only plain functions to tasks so that executors do not need this package installed.
    partial, merge, finish = aggregate

    def merge_states(left: list, right: list) -> list:
        return list(map(merge, left, right))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = {}

        def flush() -> pa.RecordBatch:
            keys, states = zip(*(buffer.popitem() for _ in range(len(buffer))))
            pickled = list(map(cloudpickle.dumps, states))
            return pa.record_batch(
                {"key": pa.array(keys, batch[0].type), "states": pickled}
            )

        for batch in batches:
            keys = batch[0].dictionary_encode(null_encoding="encode")
            values_pdf = batch.drop_columns("key").to_pandas()
            for key_index, group_pdf in values_pdf.groupby(keys.indices.to_numpy()):
                group_key, states = keys.dictionary[key_index].as_py(), [
                    partial(group_pdf[c]) for c in group_pdf
                ]
                buffer[group_key] = (
                    merge_states(buffer[group_key], states)
                    if group_key in buffer
                    else states
                )
            if len(buffer) >= _GROUPS_HELD:
                yield flush()
        if buffer:
            yield flush()

    def reduce_states(group: pa.Table) -> list:
        return reduce(
            merge_states, (pickle.loads(states.as_py()) for states in group["states"])
        )

    def merge_bucket(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "key": group["key"][:1],
                "states": [cloudpickle.dumps(reduce_states(group))],
            }
        )

    def finalise_group(group: pa.Table) -> pa.Table:
        results = np.array(list(map(finish, reduce_states(group))), float)
        return pa.table({"key": group["key"][:1], "results": [results]})

    value_cols = [
        col(quoted(name)).cast("double").alias(f"v{i}")
        for i, name in enumerate(columns)
    ]
    values = rows.select(col(quoted(key)).alias("key"), *value_cols)
    key_ddl = f"key {values.schema['key'].dataType.simpleString()}"
    state_schema = StructType.fromDDL(f"{key_ddl}, states binary")
    salted_states = values.mapInArrow(aggregate_partition, state_schema).withColumn(
        "lane", spark_partition_id() % _NUM_SALTS
    )
    groups = (
        salted_states.groupBy("key", "lane")
        .applyInArrow(merge_bucket, state_schema)
        .groupBy("key")
    )
    results = groups.applyInArrow(finalise_group, f"{key_ddl}, results array<double>")
    result_cols = [nanvl(col("results")[i], lit(None)) for i in range(len(columns))]
    return results.select("key", *result_cols).toDF(key, *columns)
