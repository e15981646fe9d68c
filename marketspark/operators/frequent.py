"""Find the most frequent values of a column in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from marketspark.functions.values import alias_columns

# The sketches of all input partitions are merged in this many tasks before the final merge.
_MERGE_TASKS = 256


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return the values whose relative frequency among non-null rows is at least ``support``.

    There are no false negatives, and no value below ``support / 2`` is returned. A value's count
    ``estimate`` is accurate to within ``support * total / 4``; ``total`` is exact.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(4 * 3.5 / support)
    k = math.ceil(2 / support)
    values = df.select(
        *alias_columns(value=column, task=spark_partition_id() % _MERGE_TASKS)
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(max_items_tracked)
    )
    sketches = (
        values.dropna()
        .groupBy("task")
        .agg(*alias_columns(sketch=sketch, total=count("*")))
    )

    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    summary = sketches.groupBy(lit("all")).agg(
        *alias_columns(top=top_k, total=F.sum("total"))
    )
    candidates = summary.select(inline("top").alias(column, "estimate"), "total")
    return candidates.filter(col("estimate") >= 0.75 * support * col("total"))
