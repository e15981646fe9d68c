"""Running sums, ranks and quantiles over ordered groups of any size.

A window function sends a whole group to one task. Instead, rows are range-partitioned into roughly
equal partitions, each partition is scanned independently, and offsets from the preceding partitions
are added afterwards.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from marketspark.functions.values import ColumnOrName, as_column, alias_columns, total
from marketspark.operators.joins import null_safe_join
from marketspark.sources.workspace import materialize

_RANGE_ID = "_range"


def scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    running: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums, totals and lagged values within each group, sorted by ``order``.

    Each mapping pairs an output column name with its input: ``running`` sums the input up to and
    including the current row, ``totals`` sums it over the whole group, and ``previous`` lags it by
    one row. Sums treat null as 0. Tied rows stay in one partition, so ``order`` should be unique
    within a group. An empty ``group`` scans the whole table.
    """
    running, totals, previous = running or {}, totals or {}, previous or {}
    segment_keys = [*group, _RANGE_ID]
    sort_keys = [desc(name) if descending else asc(name) for name in order]
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group, *sort_keys).withColumn(
            _RANGE_ID, spark_partition_id()
        )
    )

    segment_window = Window.partitionBy(*segment_keys)
    ordered_window = segment_window.orderBy(*sort_keys)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_scan = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
        | {name: F.sum(value).over(segment_window) for name, value in totals.items()}
        | {
            name: lag(_wrap_in_struct(value)).over(ordered_window)
            for name, value in previous.items()
        }
    )

    sum_inputs = {**running, **totals}
    last_by = min_by if descending else max_by
    segments = partitioned.groupBy(*segment_keys).agg(
        *[total(value).alias(name) for name, value in sum_inputs.items()],
        *[
            last_by(_wrap_in_struct(value), struct(*order)).alias(name)
            for name, value in previous.items()
        ],
    )
    offsets = _compute_range_offsets(segments, group, running, totals, previous)
    joined = null_safe_join(local_scan, broadcast(offsets), segment_keys, "left")
    sums = {
        name: zeroifnull(name) + zeroifnull(f"_carry.{name}") for name in sum_inputs
    }
    lags = {name: coalesce(name, f"_carry.{name}")["value"] for name in previous}
    return joined.withColumns(sums | lags).drop(_RANGE_ID, "_carry")


def value_positions(
    df: DataFrame, group: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its sorted position in the group.

    ``n_below`` counts the rows with a smaller value, ``n_equal`` those with the same value, and
    ``n_values`` all non-null rows in the group. ``copies`` is an optional frequency weight column.
    """
    n_equal = (F.sum(copies) if copies else count("*")).alias("n_equal")
    counts = df.dropna(subset=[value_col]).groupBy(*group, value_col).agg(n_equal)
    cumulative_counts = scan(
        counts,
        group,
        [value_col],
        running={"n_up_to": "n_equal"},
        totals={"n_values": "n_equal"},
    )
    return cumulative_counts.withColumn(
        "n_below", col("n_up_to") - col("n_equal")
    ).drop("n_up_to")


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate expression for an exact quantile over the output of ``value_positions``.

    For n sorted values, it interpolates linearly at the zero-based index ``probability * (n - 1)``.
    """
    position = (col("n_values") - 1) * probability

    def value_at(index: Column) -> Column:
        contains_index = (index - col("n_below")).between(0, col("n_equal") - 1)
        return F.max(when(contains_index, col(value_col).cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def column_medians(
    df: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact median of each column per group. Groups with only nulls are omitted."""
    values = df.unpivot(list(group), list(columns), "_column", "_value")
    medians = (
        value_positions(values, [*group, "_column"], "_value")
        .groupBy(*group, "_column")
        .agg(quantile("_value", 0.5).alias("_median"))
    )
    return medians.groupBy(*group).agg(*pivot_aggregates("_column", "_median", columns))


def pivot_aggregates(
    label_col: str, value_col: str, labels: Sequence[str]
) -> list[Column]:
    """Return aggregate expressions that pivot one row per label into one column per label."""
    return [
        F.max(when(col(label_col) == name, col(value_col))).alias(name)
        for name in labels
    ]


def _compute_range_offsets(
    segments: DataFrame,
    group: Sequence[str],
    running: Iterable[str],
    totals: Iterable[str],
    previous: Iterable[str],
) -> DataFrame:
    """Compute the sum offsets and lag values that each segment needs from the rest of its group.

    A segment is the part of a group within one range partition. Each boundary splits at most one
    group, so the result averages fewer than two rows per partition regardless of table size.
    """
    ordered_window = Window.partitionBy(*group).orderBy(_RANGE_ID)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in running],
        *[(F.sum(name).over(group_window) - col(name)).alias(name) for name in totals],
        *[lag(name).over(ordered_window).alias(name) for name in previous],
    )
    offsets = segments.select(
        *group,
        _RANGE_ID,
        *alias_columns(_carry=offset, _pieces=count("*").over(group_window)),
    )
    return offsets.filter(col("_pieces") > 1).drop("_pieces")


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap a value in a struct to distinguish a null lagged value from a missing previous row."""
    return struct(as_column(value).alias("value"))
