"""Utilities for running streaming jobs and replaying stored tables as streams.

Late rows are always processed, so the jobs set no watermark and their state grows without bound.
State is therefore stored on disk in RocksDB. Jobs are exactly-once: Spark retries an uncommitted
micro-batch with the same batch ID, and the tables skip batch IDs they have already written.
"""

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from marketspark.sources.files import HadoopFileSystem, escape_glob
from marketspark.sources.tables import KeyedTable, Table
from marketspark.sources.workspace import ScratchTables

# Number of salt values used to spread the rows of a hot key across tasks.
NUM_SALT_BUCKETS = 64

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This format keeps both sides of a join in one state store instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_LOW_OVERHEAD_STATE_CONF = {
    # Tracking the state row count costs a read before every write and only feeds progress reports.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each stateful operator preallocates 4 MB of disk, even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_QUERY_START_LOCK = threading.RLock()
# Upper bound on the files in a replay micro-batch, regardless of table size.
_MAX_FILES_PER_BATCH = 1000
_RELAY_TRIGGER_INTERVAL = "200 milliseconds"


class LiveTable(NamedTuple):
    """A running streaming query and a reader for its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    follower: StreamingQuery | None = None

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in filter(None, (self.query, self.follower)):
            query.stop()


class StreamJob:
    """A streaming job whose checkpoint and tables share a folder. A restart resumes the job.

    With a trigger ``interval``, such as "1 minute", the job runs until it is stopped. Without one
    it processes all available data and then terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def keyed_table(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", key_columns)

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its batch label."""
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**self._trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
            )
        )
        with _QUERY_START_LOCK, _with_default_conf(
            self.spark, _get_state_conf(self.spark)
        ):
            return writer.start()

    def maintain(
        self,
        name: str,
        key_columns: Sequence[str],
        agg_df: DataFrame,
        delete: Column | None = None,
    ) -> LiveTable:
        """Keep a table in sync with a streaming aggregate by merging each batch's changed rows."""
        table = self.keyed_table(name, key_columns)

        def merge_batch(changes_df: DataFrame, label: str) -> None:
            table.merge(changes_df, delete, label)

        return LiveTable(self.start(agg_df, "update", merge_batch), table.read)

    def replay(self, name: str, df: DataFrame, n_batches: int) -> DataFrame:
        """Replay stored rows as a stream of at least ``n_batches`` micro-batches, for a backfill.

        The rows are copied to the job's folder once, so a resumed job reads the same files.
        """
        snapshot = self.table(f"replay/{name}")
        if not snapshot.exists():
            snapshot.replace(df, maxRecordsPerFile=math.ceil(df.count() / n_batches))
        pattern = escape_glob(snapshot.folders()[0])
        max_files = compute_files_per_batch(self.spark, f"{pattern}/part-*", n_batches)
        reader = self.spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(pattern)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Stream a whole table in the first micro-batch, so a join loads it into keyed state."""
        snapshot = self.table(f"seed/{name}")
        if not snapshot.exists():
            snapshot.replace(df)
        return self.spark.readStream.schema(df.schema).parquet(
            escape_glob(snapshot.folders()[0])
        )


class MicroBatchRelay:
    """Forwards the output of each micro-batch to a downstream query, which can be stateful.

    Start the downstream query on ``stream`` using ``job``. It stays in sync with the upstream one.
    """

    def __init__(self, upstream: StreamJob, name: str, schema: str):
        spark = upstream.spark
        folder = f"{upstream.folder}/{name}"
        self.job = StreamJob(spark, folder, _RELAY_TRIGGER_INTERVAL)
        self._sender = upstream
        self._inbox = f"{folder}/inbox"
        self._files = HadoopFileSystem(spark, folder)
        self._files.touch(f"{self._inbox}/_open")
        self.stream = spark.readStream.schema(schema).parquet(escape_glob(self._inbox))

    def feed(
        self,
        downstream: LiveTable,
        stream: DataFrame,
        transform: Callable[[DataFrame, str, ScratchTables], DataFrame],
    ) -> LiveTable:
        """Start the upstream query, forwarding each batch's ``transform`` output exactly once."""

        def forward_batch(batch_df: DataFrame, label: str) -> None:
            outbox = self.job.table(f"outbox/{label}")
            with ScratchTables(self.job.spark) as scratch:
                # Materialize even an already forwarded batch: state is saved only on evaluation.
                materialized_df = scratch.table(batch_df)
                if not outbox.exists():
                    outbox.replace(transform(materialized_df, label, scratch))
            for file in self._files.matching(
                f"{escape_glob(outbox.folders()[0])}/part-*"
            ):
                self._files.move(
                    file.path, f"{self._inbox}/{file.path.rpartition('/')[2]}"
                )
            downstream.query.processAllAvailable()

        try:
            query = self._sender.start(stream, "append", forward_batch)
        except Exception:
            downstream.stop()
            raise
        return LiveTable(query, downstream.read, downstream.query)


def parse_batch_number(label: str) -> int:
    """Return the zero-based batch ID in a batch label."""
    return int(label.removeprefix("batch"))


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark shuffles a stream before dropping any duplicates. To avoid skew, deduplicate on a salted
    key first, so only a few rows per key reach the final task.
    """
    salted_df = stream.withColumn(
        "_salt", pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS))
    )
    return (
        salted_df.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )


def compute_files_per_batch(spark: SparkSession, pattern: str, n_batches: int) -> int:
    """Return the capped batch size that splits files matching ``pattern`` into ``n_batches``."""
    n_files = HadoopFileSystem(spark, pattern).count(pattern)
    return min(max(math.ceil(n_files / n_batches), 1), _MAX_FILES_PER_BATCH)


@contextmanager
def lean_state(spark: SparkSession) -> Iterator[None]:
    """Disable state row counting and disk preallocation for queries started in this block."""
    with _QUERY_START_LOCK, _with_default_conf(spark, _LOW_OVERHEAD_STATE_CONF):
        yield


def _get_state_conf(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _STATE_STORE_DEFAULTS
    # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
    return _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
    }


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
