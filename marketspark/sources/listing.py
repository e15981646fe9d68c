"""File listing backed by Spark's file index, so large file counts add no Python overhead."""

import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, substring_index

from marketspark.functions.values import alias_columns, total
from marketspark.session import create_small_dataframe
from marketspark.sources.csv_ranges import HIDDEN_FILE_PREFIX
from marketspark.sources.files import FileInfo, HadoopFileSystem, escape_glob
from marketspark.sources.workspace import new_folder


class FileStats(NamedTuple):
    """File count, total size and maximum file size for a set of files."""

    n_files: int
    n_bytes: int
    largest: int

    @staticmethod
    def aggregates() -> list[Column]:
        return alias_columns(
            n_files=count("*"), n_bytes=total("size"), largest=F.max("size")
        )

    @classmethod
    def of(cls, partial_stats: Iterable[tuple[int, int, int]]) -> Self:
        file_counts, byte_counts, max_sizes = zip((0, 0, 0), *partial_stats)
        return cls(sum(file_counts), sum(byte_counts), max(max_sizes))


class FileListing(NamedTuple):
    """Files at or under ``locations`` whose names match ``names``. Both take glob patterns."""

    locations: Sequence[str]
    names: str = "*"
    depth: int | None = None
    hidden: Sequence[FileInfo] = ()

    @classmethod
    def directly_in(cls, spark: SparkSession, dir_glob: str, suffix: str) -> Self:
        """List files ending in ``suffix`` in directories matching ``dir_glob``, non-recursively.

        Spark skips files whose names start with a dot or an underscore, so those are copied.
        """
        fs = HadoopFileSystem(spark, dir_glob)
        hidden = fs.matching(f"{dir_glob}/[._]*{suffix}")
        copy_globs = (
            [_copy_hidden_files(spark, [file.path for file in hidden])]
            if hidden
            else []
        )
        locations = [dir_glob, *copy_globs] if fs.count(dir_glob) else []
        return cls(locations, f"*{suffix}", fs.depth(dir_glob) + 1, hidden)

    def only(self, names: Iterable[str]) -> Self:
        escaped_names = (escape_glob(name).replace(",", r"\,") for name in names)
        return self._replace(
            names=f"{{,{HIDDEN_FILE_PREFIX}}}{{{','.join(escaped_names)}}}"
        )

    def scan(self, spark: SparkSession, file_format: str, **options: str) -> DataFrame:
        """Read the listed files, using recursive lookup to disable partition discovery."""
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self.names, **options
        )
        df = reader.load(list(self.locations), file_format)
        if self.depth is None:
            return df
        depth_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{self.depth}}}\z"
        is_copy = col("_metadata.file_name").startswith(HIDDEN_FILE_PREFIX)
        return df.filter(col("_metadata.file_path").rlike(depth_pattern) | is_copy)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return the ``path``, ``name``, ``size`` and ``modified`` time of each non-empty file."""
        name = regexp_replace(
            substring_index("path", "/", -1), f"^{HIDDEN_FILE_PREFIX}", ""
        )
        metadata_columns = alias_columns(
            name=name, size="length", modified="modificationTime"
        )
        return (
            self.scan(spark, "binaryFile")
            .select("path", *metadata_columns)
            .filter("size > 0")
        )


def _copy_hidden_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Copy hidden files to names that Spark will read, and return a glob matching the copies.

    The original names can be recovered from the new paths. Python tasks can only access mounted
    directories, so on other file systems the copy runs on the driver.
    """
    staging_dir = new_folder(spark, "visible")
    source_fs = HadoopFileSystem(spark, paths[0])
    target_fs = HadoopFileSystem(spark, staging_dir)
    targets = {}
    for index, path in enumerate(paths):
        parent, name = path.split("/")[-2:]
        targets[path] = f"{staging_dir}/{index:09}/{parent}/{HIDDEN_FILE_PREFIX}{name}"
    if source_fs.mounted_at(paths[0]) and target_fs.mounted_at(staging_dir):
        pairs = zip(
            map(source_fs.mounted_at, targets),
            map(target_fs.mounted_at, targets.values()),
        )
        _copy_in_tasks(
            create_small_dataframe(spark, "source string, target string", pairs)
        )
    else:
        for path, target in targets.items():
            source_fs.copy(path, target)
    target_fs.remove_on_exit(staging_dir)
    return f"{escape_glob(staging_dir)}/*/*/{HIDDEN_FILE_PREFIX}*"


def _copy_in_tasks(path_pairs: DataFrame) -> None:
    """Copy files on executors, renaming each once complete so tasks can safely fail or rerun."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                temp_path = Path(target).with_name(f".{uuid.uuid4().hex}")
                temp_path.parent.mkdir(parents=True, exist_ok=True)
                shutil.copyfile(source, temp_path)
                temp_path.rename(target)
        return iter(())

    path_pairs.mapInArrow(copy_files, "target string").collect()
