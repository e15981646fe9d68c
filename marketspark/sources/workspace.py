"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketspark.sources.files import HadoopFileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketspark-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/marketspark/{prefix}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """Return a job's state directory. Without ``output_dir``, each run starts from scratch."""
    return f"{output_dir}/{name}" if output_dir else new_folder(spark, name)


def result_folder(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> str:
    """Return the path of a result that each run replaces. It is stable for a given ``data_dir``."""
    if not output_dir:
        digest = hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]
        output_dir = f"{shared_folder(spark)}/marketspark/results-{digest}"
    return f"{output_dir}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage.

    Use this for expensive results that are read more than once.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, **options: object) -> DataFrame:
    """Like ``materialize``, but write Parquet so the optimizer sees the actual data size.

    This lets Spark broadcast a small result without first shuffling the other side. It also suits
    iterative jobs: a checkpoint retains its plan's size estimate, which joins multiply until
    planning stalls. The table is deleted on exit; use ``ScratchTables`` for earlier cleanup.
    """
    path = new_folder(rows.sparkSession, "scratch")
    table = _write_and_reload(rows, path, rows.sparkSession, **options)
    HadoopFileSystem(rows.sparkSession, path).remove_on_exit(path)
    return table


class ScratchTables:
    """Context manager for intermediate tables, deleted on release or when the block exits.

    Tables are read back in the ``spark`` session, if given. This moves a micro-batch out of its
    streaming session, where Spark may have disabled adaptive query execution.
    """

    def __init__(self, spark: SparkSession | None = None):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def table(
        self, rows: DataFrame, replacing: DataFrame | None = None, **options: object
    ) -> DataFrame:
        """Materialize ``rows``, then release ``replacing`` (the last iteration's table), if any."""
        path = new_folder(rows.sparkSession, "temporary")
        table = _write_and_reload(
            rows, path, self._spark or rows.sparkSession, **options
        )
        self._folders[table] = path
        if replacing is not None:
            self.release(replacing)
        return table

    def observed(self, rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
        """Materialize ``rows`` (must be non-empty) and observe ``aggregates`` during the write."""
        observation = Observation()
        metrics = [a.alias(str(i)) for i, a in enumerate(aggregates)]
        table = self.table(rows.observe(observation, *metrics))
        return table, [observation.get[str(i)] for i in range(len(metrics))]

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._folders.pop(table)
            HadoopFileSystem(table.sparkSession, path).remove(path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block. Intended for per-batch work."""
    with ScratchTables() as scratch:
        yield scratch.table(rows)


def _write_and_reload(
    rows: DataFrame, path: str, spark: SparkSession, **options: object
) -> DataFrame:
    try:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            rows.write.options(**options).parquet(path)
    except Exception:
        HadoopFileSystem(spark, path).remove(path)
        raise
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless it is explicitly configured.

    A table's shuffle files are never read again once it is written, so they can be deleted.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
