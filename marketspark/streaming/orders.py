"""Streaming materialized views over the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from marketspark.functions.lifecycle import is_abandoned, is_delivered, wait_columns
from marketspark.functions.times import days_between, hour_start, seconds_between
from marketspark.functions.values import alias_columns
from marketspark.jobs.order_feed import filter_changes_with_order_id, get_latest_changes
from marketspark.sources.schemas import DELIVERED_AT, ESTIMATED_AT
from marketspark.streaming.runtime import LiveTable, StreamJob, deduplicate_stream

# A change counts as late if its ingestion delay exceeds this threshold.
LATE_AFTER_SECONDS = 3600


def wait_times(job: StreamJob, feed: DataFrame) -> LiveTable:
    """Maintain wait times and delivery delay for orders whose latest status is "delivered".

    An order is deleted from the ``wait_times`` table if it later changes to another status.
    """
    order_waits = get_latest_changes(filter_changes_with_order_id(feed)).select(
        "order_id",
        col("change_id").alias("last_change_id"),
        *wait_columns(),
        "order_status"
    )
    live_table = job.maintain(
        "wait_times", ["order_id"], order_waits, delete=~is_delivered()
    )
    return LiveTable(live_table.query, lambda: live_table.read().drop("order_status"))


def overdue_orders(job: StreamJob, feed: DataFrame) -> LiveTable:
    """Maintain a table of open orders that are past their estimated delivery date.

    The current time is the latest event time seen, never processing time. As it advances, orders
    can become overdue without receiving an update. Changes are therefore merged into the
    ``awaited`` table, and ``overdue`` is recomputed from it after each micro-batch.
    """
    # Also emit each change under a null order ID. This sentinel row tracks the current event time.
    with_sentinel = feed.withColumn("order_id", explode(array("order_id", lit(None))))
    latest_changes = get_latest_changes(with_sentinel).select(
        "order_id", "changed_at", "order_status", DELIVERED_AT, ESTIMATED_AT
    )
    is_order = col("order_id").isNotNull()
    is_closed = is_delivered() | is_abandoned() | col(DELIVERED_AT).isNotNull()
    open_table = job.keyed_table("awaited", ["order_id"])
    overdue_table = job.table("overdue")

    def write_batch(changes: DataFrame, label: str) -> None:
        open_table.merge(changes, delete=is_order & is_closed, label=label)
        orders = open_table.read()
        latest_event_time = orders.filter(~is_order).agg(F.max("changed_at")).scalar()
        days_overdue = days_between(ESTIMATED_AT, latest_event_time).alias(
            "days_overdue"
        )
        rows = orders.filter(is_order).select(
            "order_id", "order_status", ESTIMATED_AT, days_overdue
        )
        overdue_table.replace(rows.filter(col("days_overdue") > 0), label)

    return LiveTable(
        job.start(latest_changes, "update", write_batch), overdue_table.read
    )


def hourly_changes(job: StreamJob, feed: DataFrame) -> LiveTable:
    """Count total and late changes per hour and status, deduplicated by ``change_id``."""
    is_late = seconds_between("changed_at", "received_at") > LATE_AFTER_SECONDS
    changes = feed.select("change_id", "changed_at", "received_at", "order_status")
    counts = (
        deduplicate_stream(changes, ["change_id"])
        .groupBy(hour_start("changed_at").alias("hour_start"), "order_status")
        .agg(*alias_columns(n_changes=count("*"), n_late=count_if(is_late)))
    )
    return job.maintain("hourly_changes", ["hour_start", "order_status"], counts)
