"""Incrementally update stored tables from the order change data capture (CDC) feed.

Each change contains the full after-image of the order. Changes may arrive late or be duplicated, so
they are ordered by ``changed_at`` and then ``change_id``, never by arrival time.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketspark.functions.parsing import cast_to_schema
from marketspark.functions.times import clock_time, days_between
from marketspark.functions.values import alias_columns
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.operators.ordered import scan
from marketspark.plans import sellers
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import ORDERS
from marketspark.sources.tables import KeyedTable
from marketspark.sources.workspace import ScratchTables, scratch_table, temporary_table
from marketspark.tariff import STANDARD_TARIFF, Tariff

CHANGE_SORT_KEYS = ("changed_at", "change_id")
_ORDER_FIELDS = [name for name in ORDERS.names if name != "order_id"]


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change per order, with parsed timestamps. Supports batch and streaming."""
    latest = F.max(struct(*CHANGE_SORT_KEYS, *_ORDER_FIELDS)).alias("latest")
    return (
        cast_to_schema(feed, ORDERS)
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "latest.*")
    )


def filter_changes_with_order_id(feed: DataFrame) -> DataFrame:
    """Return the changes with a non-null ``order_id``."""
    return feed.filter(col("order_id").isNotNull())


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into ``n_batches`` equal-length arrival-time windows, earliest first."""
    received_at = col("received_at")
    first_arrival, last_arrival = feed.agg(
        F.min(received_at), F.max(received_at)
    ).first()
    if first_arrival is None:
        return []
    interval = (last_arrival - first_arrival) / n_batches + timedelta(seconds=1)
    boundaries = [
        clock_time(first_arrival + i * interval) for i in range(n_batches + 1)
    ]
    return [
        feed.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(boundaries)
    ]


class OrderStore:
    """Current order state, stored in ``<output_dir>/orders`` and maintained by batch upserts.

    Each row records its last applied change and is only replaced by a newer one. Merges are
    therefore idempotent, and an interrupted job can safely be rerun.
    Changes with a null order id are written to ``<output_dir>/quarantine``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._orders = KeyedTable(spark, f"{output_dir}/orders", ["order_id"])
        self.quarantine = KeyedTable(spark, f"{output_dir}/quarantine", ["change_id"])

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial snapshot of the orders, unless the table already exists."""
        if not self._orders.exists():
            initial_metadata = {
                "last_changed_at": lit(None).cast("timestamp_ntz"),
                "last_change_id": lit(None).cast("bigint"),
                "outcome": lit("kept"),
            }
            self._orders.replace(orders.withColumns(initial_metadata))

    def merge(self, batch: DataFrame) -> None:
        self.quarantine.merge(batch.filter(col("order_id").isNull()).distinct())
        with temporary_table(
            get_latest_changes(filter_changes_with_order_id(batch))
        ) as changes:
            self._orders.merge(self._newer_than_stored(changes))

    def read(self) -> DataFrame:
        """Return orders with their last change id and outcome ("inserted", "updated" or "kept")."""
        return self._orders.read().select(*ORDERS.names, "last_change_id", "outcome")

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        existing_df = (
            self._orders.read()
            .select("order_id", "last_changed_at", "last_change_id", "outcome")
            .join(changes, "order_id", "left_semi")
        )
        # Nulls sort first, so any change counts as newer for an order with no previous change.
        is_newer = struct(*CHANGE_SORT_KEYS) > struct(
            "last_changed_at", "last_change_id"
        )
        outcome = when(col("outcome").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        metadata_columns = alias_columns(
            last_changed_at="changed_at", last_change_id="change_id", outcome=outcome
        )
        upserts_df = changes.join(existing_df, "order_id", "left").filter(is_newer)
        return upserts_df.select(*ORDERS.names, *metadata_columns)


class SellerStore:
    """The seller economics table, stored in ``<folder>/seller_economics`` and refreshed in part.

    The column ``refreshed`` tells which rows a refresh has computed anew.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, tariff: Tariff = STANDARD_TARIFF
    ):
        self._table = KeyedTable(
            spark, f"{output_dir}/seller_economics", sellers.LOCATION_COLUMNS
        )
        self._tariff = tariff

    def start_from(self, market: Marketplace) -> None:
        """Build the table from the initial snapshot, unless it already exists."""
        if not self._table.exists():
            economics = sellers.economics(market, self._tariff)
            self._table.replace(economics.withColumn("refreshed", lit(False)))

    def refresh(self, market: Marketplace, changed_orders: DataFrame) -> None:
        """Insert, update or delete rows for sellers with an item in ``changed_orders``.

        ``market`` must contain the current orders. Rows for all other sellers are left unchanged.
        """
        items = market.items("order_id", "seller_id", "shipping_limit_date", "price")
        changed_items = lookup_join(
            items, changed_orders.select("order_id").distinct(), "order_id"
        )
        with ScratchTables() as scratch:
            affected_seller_ids = scratch.table(
                changed_items.select("seller_id").distinct()
            )
            affected_items = scratch.table(
                lookup_join(items, affected_seller_ids, "seller_id", "left_semi")
            )
            affected_order_ids = scratch.table(
                affected_items.select("order_id").distinct()
            )
            scores = market.reviews("order_id", "review_score")
            market_subset = market.replacing(
                order_items=affected_items,
                orders=market.orders(*sellers.ORDER_INPUT_COLUMNS).join(
                    affected_order_ids, "order_id", "semi"
                ),
                order_reviews=lookup_join(
                    scores, affected_order_ids, "order_id", "left_semi"
                ),
                sellers=lookup_join(
                    market.sellers(*sellers.LOCATION_COLUMNS),
                    affected_seller_ids,
                    "seller_id",
                ),
            )
            recomputed_df = sellers.economics(market_subset, self._tariff)
            self._table.replace_groups(
                affected_seller_ids, recomputed_df.withColumn("refreshed", lit(True))
            )

    def read(self) -> DataFrame:
        return self._table.read()


def upsert_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest change for each order into ``orders`` and return the result."""
    changes = scratch_table(
        get_latest_changes(filter_changes_with_order_id(feed)).select(*orders.columns)
    )
    return union_by_name([orders.join(changes, "order_id", "left_anti"), changes])


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period an order spent in a status.

    The latest period of each order is open-ended, with a null ``valid_to``.
    """
    changes = (
        filter_changes_with_order_id(feed)
        .select("order_id", *CHANGE_SORT_KEYS, "order_status")
        .distinct()
    )
    numbered_changes = scan(
        changes,
        group=["order_id"],
        order=CHANGE_SORT_KEYS,
        running={"change_no": lit(1)},
        totals={"all_changes": lit(1)},
        previous={"status_before": "order_status"},
    )
    is_period_start = (col("change_no") == 1) | ~col("order_status").eqNullSafe(
        col("status_before")
    )
    # Scan in descending order so that the previous row is the chronologically next period.
    periods = scan(
        numbered_changes.filter(is_period_start),
        group=["order_id"],
        order=["change_no"],
        descending=True,
        running={"periods_left": lit(1)},
        totals={"all_periods": lit(1)},
        previous={"valid_to": "changed_at", "next_start": "change_no"},
    )
    return periods.select(
        "order_id",
        *alias_columns(
            period_no=(col("all_periods") - col("periods_left") + 1).cast("int"),
            order_status="order_status",
            valid_from="changed_at",
            valid_to="valid_to",
            n_changes=coalesce("next_start", col("all_changes") + 1) - col("change_no"),
            days_in_status=days_between("changed_at", "valid_to"),
        ),
    )
