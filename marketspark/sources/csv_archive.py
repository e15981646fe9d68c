"""Restore CSV exports that were archived as a table with one row per record."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    concat,
    expr,
    lit,
    split,
    xxhash64,
)

from marketspark.operators.joins import union_by_name
from marketspark.session import get_shuffle_partitions
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_exports import table_name_column
from marketspark.sources.files import FILE_THREADS, HadoopFileSystem, escape_glob
from marketspark.sources.workspace import new_folder

DROP_FOLDER_GLOB = "drop_*"
_RENAME_BATCH_SIZE = 1024


def restore_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str | None = None,
) -> str:
    """Restore the files in the ``csv_records`` table of ``data_dir``, optionally for one ``table``.

    Without a ``target``, files are written to the shared folder and deleted on application exit.
    """
    records = Marketplace.from_parquet(spark, data_dir).table("csv_records")
    if table:
        records = records.filter(table_name_column("file_path") == table)
    if target:
        return restore_files(records, target)
    folder = new_folder(spark, "exports")
    pattern = restore_files(records, folder)
    HadoopFileSystem(spark, folder).remove_on_exit(folder)
    return pattern


def archive_checksum(records: DataFrame) -> str:
    """Return a hex checksum of the archive that changes when any record changes."""
    checksum = records.agg(bit_xor(xxhash64(*records.columns))).first()[0] or 0
    return f"{checksum % 2**64:016x}"


def restore_files(
    records: DataFrame, target: str, records_per_volume: int = 1_000_000
) -> str:
    """Write the archived files under ``target`` and return a glob pattern for their drop folders.

    Each file is written to ``volume_0/<file_path>``. Large files are split across additional
    volumes, each with a copy of the header, so that no single task has to write or read the whole
    file. Each file is written atomically, and existing files are never overwritten.
    """
    if unsafe_record := records.filter(
        array_contains(split("file_path", "/"), "..")
    ).first():
        raise ValueError(
            f"the archived path {unsafe_record.file_path} leads out of its folder"
        )
    with_volume = records.withColumn(
        "volume", expr(f"record_no div {records_per_volume}")
    )
    overflow_records = with_volume.filter(col("record_no") >= records_per_volume)
    overflow_volumes = overflow_records.select("file_path", "volume").distinct()
    headers = records.filter(col("record_no") == 0).join(overflow_volumes, "file_path")
    path = concat(lit("volume_"), col("volume").cast("string"), lit("/"), "file_path")
    lines = union_by_name([with_volume, headers]).select(
        path.alias("path"), "record_no", "record_text"
    )

    fs = HadoopFileSystem(records.sparkSession, target)
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    try:
        if local_path := fs.mounted_at(target):
            _write_from_tasks(lines, Path(local_path), staging_dir)
        else:
            _write_and_rename(lines, target, staging_dir)
    finally:
        fs.remove(f"{target}/{staging_dir}")
    return f"{escape_glob(target)}/volume_*/{DROP_FOLDER_GLOB}"


def _partition_and_sort(lines: DataFrame, key: str) -> DataFrame:
    partitioned = lines.repartition(get_shuffle_partitions(lines.sparkSession), key)
    return partitioned.sortWithinPartitions(key, "record_no").select(key, "record_text")


def _write_from_tasks(lines: DataFrame, target: Path, staging_dir: str) -> None:
    """Write and rename files directly from tasks. ``target`` must be mounted on every node."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, records in groupby(rows, itemgetter(0)):
            temp_path = target / staging_dir / uuid.uuid4().hex
            final_path = target / path
            if not final_path.exists():
                for file in (temp_path, final_path):
                    file.parent.mkdir(parents=True, exist_ok=True)
                with temp_path.open("w", encoding="utf-8", newline="") as output:
                    output.writelines(f"{text}\n" for _, text in records)
                temp_path.rename(final_path)
        return iter(())

    _partition_and_sort(lines, "path").mapInArrow(
        write_partition, "path string"
    ).collect()


def _write_and_rename(lines: DataFrame, target: str, staging_dir: str) -> None:
    """Write part files with Spark, then rename them to their final paths.

    Only Spark can write to a file system that is not mounted, and it picks its own file names.
    """
    fs = HadoopFileSystem(lines.sparkSession, target)
    staging_path = f"{target}/{staging_dir}"
    keyed_lines = lines.withColumn("piece", xxhash64("path"))
    writer = (
        _partition_and_sort(keyed_lines, "piece")
        .write.partitionBy("piece")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(staging_path, lineSep="\n")

    def commit_file(file: Row) -> None:
        if not fs.exists(path := f"{target}/{file.path}"):
            (part_file,) = fs.matching(
                f"{escape_glob(staging_path)}/piece={file.piece}/part-*"
            )
            fs.move(part_file.path, path)

    staged_files = keyed_lines.select("piece", "path").distinct().toLocalIterator()
    with ThreadPoolExecutor(FILE_THREADS) as pool:
        for batch in batched(staged_files, _RENAME_BATCH_SIZE):
            list(pool.map(commit_file, batch))
