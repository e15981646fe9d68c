"""Read CSV files of any number and size, with differing headers and multiline fields.

Spark's CSV reader matches columns by position and reads a multiline file in a single task. This
module instead scans files as lines, in fixed-size byte ranges, and each task matches columns by
header name. A range in the middle of a file has no header and may start inside a quoted field, so
split files are pre-scanned: each range reports its ending quote state for both possible starting
states, and a prefix scan over the file's ranges resolves the actual state.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    first,
    inline_outer,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketspark.functions.parsing import null_if_missing
from marketspark.functions.values import alias_columns, total
from marketspark.session import (
    clone_session,
    get_shuffle_partitions,
    get_conf_bytes,
    create_small_dataframe,
)
from marketspark.sources.csv_ranges import (
    COUNTS_SCHEMA,
    LINES_SCHEMA,
    RANGE_SCAN_SCHEMA,
    count_values,
    positional_column_names,
    read_fields,
    survey,
)
from marketspark.sources.listing import FileListing, FileStats
from marketspark.sources.workspace import scratch_table

# Extra column holding the folder and name of each row's source file.
SOURCE_FILE_COLUMN = "file_path"
# Range prefixes are broadcast up to this total size. Above it, they are shuffled with the lines.
MAX_BROADCAST_BYTES = 64 << 20

_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


class _FileSplits(NamedTuple):
    """The lines of all files, and the resolved ranges of split files (None if no file is split)."""

    lines: DataFrame
    ranges: DataFrame | None


class CsvFiles:
    """Reader for a set of CSV files, usually belonging to one table.

    Quoting follows Python's ``csv`` module, and the header determines the line terminator. A blank
    line after the header is read as a record with no values.
    """

    def __init__(self, spark: SparkSession, listing: FileListing, stats: FileStats):
        self._spark = spark
        self._listing = listing
        self._volume = stats

    def headers(self) -> DataFrame:
        """Return each file's ``path`` and ``columns``. Duplicate names get suffixes .1, .2, etc."""
        lines, ranges = self._cut
        unsplit = _scan_ranges(lines.where(~col("is_split"))).select("path", "columns")
        return (
            unsplit.union(ranges.where("start = 0")[unsplit.columns])
            if ranges
            else unsplit
        )

    @cached_property
    def columns(self) -> list[str]:
        """The distinct column names across all headers, in order of first appearance."""
        positions = self.headers().select(
            "path", posexplode("columns").alias("place", "name")
        )
        first_seen = positions.groupBy("name").agg(
            F.min(struct("path", "place")).alias("first")
        )
        return [
            name for name, _ in sorted(first_seen.collect(), key=lambda row: row.first)
        ]

    def text(self, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` as strings, followed by ``SOURCE_FILE_COLUMN``.

        Absent fields and missing-value markers become null. The job fails on an unclosed quote or
        a record with more fields than its header.
        """
        (lines, prefixes), selected = self._noted_lines, list(columns)
        *fields, source = positional_column_names(len(selected) + 1)
        schema = ", ".join(f"{name} string" for name in (*fields, source))
        df = lines.mapInArrow(
            lambda batches: read_fields(batches, selected, prefixes.value), schema
        )
        return df.select(*map(null_if_missing, fields), source).toDF(
            *selected, SOURCE_FILE_COLUMN
        )

    def value_counts(self, label: Column) -> DataFrame:
        """Return the ``count`` of each ``value`` by ``column_name`` and header position (``place``).

        ``label`` must be derived from ``SOURCE_FILE_COLUMN``. This runs in one pass without knowing
        the headers in advance. Counts are partial, so a value may appear in several rows.
        """
        (lines, prefixes), schema = self._noted_lines, from_arrow_schema(COUNTS_SCHEMA)
        df = lines.mapInArrow(
            lambda batches: count_values(batches, prefixes.value), schema
        )
        df = df.select(label, "column_name", "place", "counts")
        exploded_df = df.select(
            *df.columns[:-1], inline_outer("counts").alias("value", "count")
        )
        return exploded_df.withColumn("value", null_if_missing("value"))

    @cached_property
    def _cut(self) -> _FileSplits:
        """Split the files at Spark's split size, increasing it if a record spans a whole range."""
        spark, (n_files, n_bytes, max_file_size) = self._spark, self._volume
        open_cost = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
        bytes_per_core = (
            n_bytes + n_files * open_cost
        ) // spark.sparkContext.defaultParallelism
        split_size = min(
            get_conf_bytes(spark, _SPLIT_SIZE_SETTING),
            max(open_cost, bytes_per_core, 1),
        )
        while split_size < max_file_size:
            lines = self._lines(split_size)
            ranges = scratch_table(
                _resolve_range_boundaries(_scan_ranges(lines.where("is_split")))
            )
            unclosed_quote_path = when(col("is_last") & col("ends_inside"), col("path"))
            too_short = isnull("rest") | (length("header") == 0)
            malformed_path, needs_resize = ranges.agg(
                F.min(unclosed_quote_path), bool_or(too_short)
            ).first()
            if malformed_path:
                raise ValueError(f"a quote in {malformed_path} is never closed")
            if not needs_resize:
                return _FileSplits(lines, ranges)
            split_size *= 4
        return _FileSplits(self._lines(split_size), None)

    @cached_property
    def _noted_lines(self) -> tuple[DataFrame, Broadcast]:
        """The lines, and a broadcast of any prefixes that tasks still need to parse split files."""
        (lines, ranges), broadcast = self._cut, self._spark.sparkContext.broadcast
        if ranges is None:
            return lines, broadcast({})
        prefix = when(col("start") == 0, col("header")).otherwise(col("begun"))
        prefixes = ranges.select("path", "start", prefix.alias("note")).where(
            length("note") > 0
        )
        if (
            prefixes.agg(total(length("path") + length("note"))).first()[0]
            > MAX_BROADCAST_BYTES
        ):
            return _prepend_range_prefixes(lines, ranges), broadcast({})
        return lines, broadcast(
            {(path, start): bytes(prefix) for path, start, prefix in prefixes.collect()}
        )

    def _lines(self, split_size: int) -> DataFrame:
        """Scan lines in a cloned session, since a scan takes its split size from its session."""
        split_conf = {
            _SPLIT_SIZE_SETTING: split_size,
            "spark.sql.files.minPartitionNum": 1,
        }
        scan_session = clone_session(self._spark, split_conf)
        start = "_metadata.file_block_start"
        lines = self._listing.scan(scan_session, "text", lineSep="\n").selectExpr(
            "_metadata.file_path",
            f"if({start} % {split_size} = 0, {start}, raise_error('a file was cut elsewhere'))",
            f"_metadata.file_size > {split_size}",
            "binary(value)",
        )
        return create_small_dataframe(self._spark, LINES_SCHEMA, []).union(lines)


def _scan_ranges(lines: DataFrame) -> DataFrame:
    return lines.mapInArrow(survey, from_arrow_schema(RANGE_SCAN_SCHEMA))


def _resolve_range_boundaries(scanned_ranges: DataFrame) -> DataFrame:
    """Resolve each range's ``header`` and its incoming (``begun``) and trailing (``rest``) remainders.

    A range either preserves its starting quote state, toggles it, or ends in a fixed state. Its
    actual ending state therefore follows from the last fixed-state range and the toggles since.
    """
    window = Window.partitionBy("path").orderBy("start")
    remainders = col("rest_from_outside"), col("rest_from_inside")
    open_if_outside, open_if_inside = (~length(c).eqNullSafe(0) for c in remainders)
    is_toggled = col("n_flips") % 2 == 1
    base_state = last(
        when(open_if_outside == open_if_inside, open_if_outside != is_toggled),
        ignorenulls=True,
    )
    remainder = when(lag("ends_inside").over(window), remainders[1]).otherwise(
        remainders[0]
    )
    ranges = (
        scanned_ranges.withColumn(
            "n_flips", count_if(open_if_outside & ~open_if_inside).over(window)
        )
        .withColumn("ends_inside", base_state.over(window) != is_toggled)
        .withColumn("rest", remainder)
    )
    context_columns = alias_columns(
        header=first("header").over(window),
        begun=lag("rest").over(window),
        is_last=isnull(lead("start").over(window)),
    )
    return ranges.select(
        "path", "start", "columns", "ends_inside", "rest", *context_columns
    )


def _prepend_range_prefixes(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Prepend the header and any partial record to each mid-file range, preserving line order."""
    prefix = concat("header", "begun")
    prefix_line = substring(prefix, 1, length(prefix) - 1)
    prefixes = ranges.where("start > 0").select(
        "path", "start", lit(True), prefix_line, lit(-1)
    )
    combined = lines.withColumn("place", monotonically_increasing_id()).union(prefixes)
    partitioned = combined.repartition(
        get_shuffle_partitions(lines.sparkSession), "path", "start"
    )
    return partitioned.sortWithinPartitions("path", "start", "place").drop("place")
