"""A static lookup table held in streaming state, so each micro-batch reads only the keys it needs.

State store cost is dominated by entry count rather than size, so keys are hashed into buckets of a
few dozen rows, with one entry per bucket. A heavily skewed key spans multiple entries.
"""

from collections.abc import Iterator
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketspark.operators.joins import union_by_name
from marketspark.sources.workspace import temporary_table
from marketspark.streaming.runtime import StreamJob
from marketspark.streaming.state import BATCHES_AT_ONCE

_ROWS_PER_BUCKET = 32
_MAX_ROWS_PER_ENTRY = 1024
# Without a watermark, a stream-stream join emits only matched rows. Pass-through rows are
# therefore joined to one of this many empty buckets, which have negative IDs.
_EMPTY_BUCKETS = 1024


class StaticLookupTable:
    """A snapshot of ``rows``, indexed by ``key`` and taken on the job's first run."""

    def __init__(self, job: StreamJob, name: str, rows: DataFrame, key: str):
        self._key = key
        self._values = rows.drop(key).columns
        snapshot = job.table(f"seed/{name}")
        if not snapshot.exists():
            with temporary_table(rows) as materialized:
                snapshot.replace(_bucket_by_key(materialized, key))
        (self._n_bundles,) = snapshot.read().select("_n_bundles").first()
        self._bundles = job.seed(name, snapshot.read()).drop("_n_bundles")
        self.rows = snapshot.read().select(inline("_rows"))

    def join(self, stream: DataFrame) -> DataFrame:
        """Inner join with ``stream``, which should have few rows per key in each micro-batch."""
        joined = self._meet(stream, _bucket_id(self._key, self._n_bundles))
        return joined.select(*stream.columns, explode("_rows").alias("_row")).select(
            *stream.columns, *self._fields()
        )

    def beside(self, stream: DataFrame) -> DataFrame:
        """Return the union of ``stream`` and its matching lookup rows, which may be duplicated.

        For a key that is skewed on both sides, this costs O(n + m) rather than O(n * m).
        """
        key = self._key
        tagged = stream.withColumn("_passes", lit(True))

        def append_lookup_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(batches, BATCHES_AT_ONCE):
                rows = pa.Table.from_batches(chunk)
                keys = pa.table({key: rows[key].unique()})
                yield from pa.concat_tables(
                    [rows, keys], promote_options="default"
                ).to_batches()

        is_passthrough = isnotnull("_passes")
        empty_bucket = -1 - pmod(xxhash64(*stream.columns), lit(_EMPTY_BUCKETS))
        bucket = when(is_passthrough, empty_bucket).otherwise(
            _bucket_id(key, self._n_bundles)
        )
        joined = self._meet(
            tagged.mapInArrow(append_lookup_keys, tagged.schema.toNullable()), bucket
        )
        exploded = joined.withColumn("_row", explode_outer("_rows")).filter(
            is_passthrough | isnotnull("_row")
        )
        return exploded.select(*stream.columns, *self._fields())

    def _meet(self, stream: DataFrame, bucket: Column) -> DataFrame:
        joined = stream.withColumn("_bundle", bucket).join(self._bundles, "_bundle")
        matching_rows = F.filter("_rows", lambda row: row[self._key] == col(self._key))
        return joined.withColumn("_rows", matching_rows)

    def _fields(self) -> list[Column]:
        return [col("_row")[name].alias(name) for name in self._values]


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(n_buckets))


def _bucket_by_key(rows: DataFrame, key: str) -> DataFrame:
    n_buckets = max(ceil(rows.count() / _ROWS_PER_BUCKET), 1)
    row_number = F.row_number().over(Window.partitionBy("_bundle").orderBy(key))
    entries = (
        rows.withColumn("_bundle", _bucket_id(key, n_buckets))
        .withColumn("_entry", F.ceil(row_number / _MAX_ROWS_PER_ENTRY))
        .groupBy("_bundle", "_entry")
        .agg(collect_list(struct(*rows.columns)).alias("_rows"))
    )
    empty_buckets = rows.sparkSession.range(-_EMPTY_BUCKETS, 0, numPartitions=1).toDF(
        "_bundle"
    )
    return union_by_name([entries.drop("_entry"), empty_buckets]).withColumn(
        "_n_bundles", lit(n_buckets)
    )
