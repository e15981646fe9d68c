"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered subdirectory of the table and is committed once Spark writes its
``_SUCCESS`` marker. An interrupted job therefore leaves the table unchanged, and a job can read a
table while writing its next version.

Data is never overwritten, and versions from earlier runs are never deleted. A run only expires the
unlabelled snapshots that it both wrote and superseded. The most recent of these is deleted on exit,
since it may still have readers; the rest are deleted immediately.
"""

import re
import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, split_part, struct

from marketspark.operators.joins import null_safe_join, union_by_name
from marketspark.sources.files import HadoopFileSystem, escape_glob
from marketspark.sources.workspace import result_folder

# Write types: full snapshot, appended rows, and upserts or deletes by key.
_SNAPSHOT = "snapshot"
_APPEND = "append"
_MERGE = "merge"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d+)-({_SNAPSHOT}|{_APPEND}|{_MERGE})-[0-9a-f]+(?:-(.+))?"
)
_DELETED = "_deleted"
# Unlabelled snapshots written by this run and not yet deleted, keyed by table path.
_OWN_SNAPSHOTS: dict[str, list[str]] = {}


class _Version(NamedTuple):
    number: int
    kind: str
    label: str | None
    folder: str


class _VersionedTable:
    """Base class for versioned tables. Assumes a single writer at a time.

    A write may have a label, such as a batch ID. An append or merge whose label is already
    committed is skipped, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self._current())

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        active_versions = self._current()
        return active_versions[-1].label if active_versions else None

    def folders(self) -> list[str]:
        """Return the table's active Parquet directories. Its other directories can be deleted."""
        return [version.folder for version in self._current()]

    def replace(
        self, rows: DataFrame, label: str | None = None, **options: object
    ) -> DataFrame:
        """Write ``rows`` as a full snapshot and read it back. ``options`` go to the writer."""
        return self._write(rows, _SNAPSHOT, label, **options)

    def _write(
        self, rows: DataFrame, kind: str, label: str | None, **options: object
    ) -> DataFrame:
        versions = self._versions()
        if label and kind != _SNAPSHOT:
            committed = [
                v for v in versions if v.label == label and self._is_complete(v)
            ]
            if committed:
                # Force evaluation: a micro-batch only commits its state when it is computed.
                rows.write.format("noop").mode("append").save()
                return self._read(committed)
        next_version = versions[-1].number + 1 if versions else 1
        # The random suffix prevents path collisions if two runs accidentally overlap.
        name = f"{next_version:09d}-{kind}-{secrets.token_hex(4)}"
        version_dir = f"{self.path}/{name}-{label}" if label else f"{self.path}/{name}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(version_dir)
        if kind == _SNAPSHOT and not label:
            self._expire_before(version_dir)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(version_dir))

    def _expire_before(self, new_snapshot_dir: str) -> None:
        snapshot_dirs = sorted([*_OWN_SNAPSHOTS.get(self.path, []), new_snapshot_dir])
        _OWN_SNAPSHOTS[self.path] = snapshot_dirs[-2:]
        for snapshot_dir in snapshot_dirs[:-2]:
            self._files.remove(snapshot_dir)
        for snapshot_dir in snapshot_dirs[-2:-1]:
            self._files.remove_on_exit(snapshot_dir)

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no finished table in {self.path}")
        return self.spark.read.parquet(
            *[escape_glob(version.folder) for version in versions]
        )

    def _versions(self) -> list[_Version]:
        """List all versions, including uncommitted ones, oldest first."""
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, self._files.names_in(self.path)),
        )
        return [_Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches]

    def _current(self) -> list[_Version]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        active_versions = []
        for version in filter(self._is_complete, reversed(self._versions())):
            active_versions.append(version)
            if version.kind == _SNAPSHOT:
                break
        return active_versions[::-1]

    def _is_complete(self, version: _Version) -> bool:
        return self._files.exists(f"{version.folder}/_SUCCESS")


class Table(_VersionedTable):
    """A versioned table that supports full replacement and appends."""

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` to the table and read them back."""
        return self._write(rows, _APPEND, label)

    def read(self) -> DataFrame:
        active_versions = self._current()
        if any(version.kind == _MERGE for version in active_versions):
            raise ValueError(
                f"{self.path} holds merged changes; read it as a KeyedTable"
            )
        return self._read(active_versions)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    A merge writes only the changed rows, so its cost is independent of the table size. Reads
    apply the changes to the latest snapshot, and every ``compact_after`` merges the changes are
    compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.compact_after = compact_after

    def merge(
        self, rows: DataFrame, delete: Column | None = None, label: str | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete`` are deleted."""
        is_deleted = lit(False) if delete is None else coalesce(delete, lit(False))
        self._apply(rows.withColumn(_DELETED, is_deleted), label)

    def accumulate(
        self, deltas: DataFrame, aggregates: Sequence[Column], label: str
    ) -> None:
        """Aggregate ``deltas`` with the existing rows for the same keys and upsert the result."""
        if self.exists():
            existing = null_safe_join(
                self.read(), deltas.select(*self.key), self.key, "left_semi"
            )
            deltas = union_by_name([existing, deltas])
        self.merge(deltas.groupBy(*self.key).agg(*aggregates), label=label)

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, label: str | None = None
    ) -> None:
        """Overwrite ``groups``, given as distinct values of key columns, with ``rows``."""
        changes = rows.withColumn(_DELETED, lit(False))
        if self.exists():
            existing_keys = self.read().select(*self.key)
            replaced_keys = null_safe_join(
                existing_keys, groups, groups.columns, "left_semi"
            )
            changes = union_by_name(
                [changes, replaced_keys.withColumn(_DELETED, lit(True))]
            )
        self._apply(changes, label)

    def read(self) -> DataFrame:
        active_versions = self._current()
        snapshot = self._read(active_versions[:1])
        if len(active_versions) == 1:
            return snapshot
        changes = self._read(active_versions[1:])
        # The latest version takes precedence. Within a version, an upsert overrides a tombstone.
        version_dir = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        precedence = struct(version_dir, ~col(_DELETED))
        latest_row = max_by(struct(*changes.columns), precedence).alias("row")
        latest_changes = changes.groupBy(*self.key).agg(latest_row).select("row.*")
        unchanged = null_safe_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(
            latest_changes.filter(~col(_DELETED)).drop(_DELETED)
        )

    def _apply(self, changes: DataFrame, label: str | None) -> None:
        active_versions = self._current()
        if not active_versions:
            self.replace(changes.filter(~col(_DELETED)).drop(_DELETED), label)
            return
        self._write(changes, _MERGE, label)
        if len(active_versions) >= self.compact_after:
            self.replace(self.read())


def publish(
    rows: DataFrame, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the result table ``name`` for ``data_dir`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    return Table(spark, result_folder(spark, name, data_dir, output_dir)).replace(rows)
