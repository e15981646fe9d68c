"""Adapters between Spark DataFrames and the NumPy code that runs in their tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark.session import get_shuffle_partitions

Columns = Sequence[np.ndarray | pa.Array | list]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
GROUPS_PER_TASK = 16
_COPIES_PER_CHUNK = 1 << 16


class OutputSchema:
    """A task's output schema, declared once for both Spark and Arrow."""

    def __init__(self, columns: str):
        self.spark = StructType.fromDDL(columns)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=self.arrow)

    def table(self, columns: Columns) -> pa.Table:
        return pa.table(list(columns), schema=self.arrow)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced, treating null as empty."""
    return make_valid_utf8(text_bytes().cast("string"))


def text_version() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` but different text."""
    return xxhash64(text_bytes())


def get_unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing
    )


def join_as_struct(
    rows: DataFrame, table: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join ``table`` on null-safe ``keys``, adding the matching row as the struct ``name``."""
    join_conditions = [value.eqNullSafe(col(name)[key]) for key, value in keys.items()]
    return rows.join(table.select(struct("*").alias(name)), join_conditions, "left")


def explode_repeats(rows: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, distributing large repeat counts across tasks."""
    chunk_starts = sequence(
        lit(0).cast("long"), col("repeats") - 1, lit(_COPIES_PER_CHUNK)
    )
    chunks_df = rows.withColumn("made", explode(chunk_starts))
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
    )
    chunk_size = least(col("repeats") - col("made"), lit(_COPIES_PER_CHUNK)).cast("int")
    exploded_df = chunks_df.withColumn(
        "copy", explode(array_repeat(lit(True), chunk_size))
    )
    return exploded_df.drop("repeats", "made", "copy")


def dealt(rows: DataFrame, keys: Sequence[str], n_groups: int) -> DataFrame:
    """Repartition by ``keys``, scaling with ``n_groups`` so each task gets only a few groups."""
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), ceil(n_groups / GROUPS_PER_TASK)
    )
    return rows.repartition(n_partitions, *keys)


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    inputs: Sequence[Column],
    columns: str,
) -> DataFrame:
    """Add ``columns`` by applying ``compute`` to ``inputs`` as an Arrow UDF."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = OutputSchema(columns)
    temp_name = get_unused_column_name(rows)

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        return schema.batch(compute(*arrays)).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    result = arrow_udf(compute_struct, schema.spark).asNondeterministic()(*inputs)
    fields = {field: col(temp_name)[field] for field in schema.spark.names}
    return rows.withColumn(temp_name, result).withColumns(fields).drop(temp_name)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply ``work`` to each partition, passed as Arrow batches of a few megabytes."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = OutputSchema(columns)
    return rows.mapInArrow(
        lambda batches: map(schema.batch, work(batches)), schema.spark
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``work`` to each group. The caller must ensure that group sizes are bounded."""
    schema = OutputSchema(columns)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: schema.table(work(group)), schema.spark
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    A task needs about 20 times its batch size in memory, so Spark's default is too large.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
