"""Per-seller metrics and alerts computed from the review stream."""

import json
from collections.abc import Iterator
from itertools import chain, repeat
from operator import add

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from marketspark.functions.scores import review_counts, review_metrics
from marketspark.functions.times import SECONDS_PER_DAY, days_interval, epoch_seconds
from marketspark.functions.values import alias_columns
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.plans import orders
from marketspark.session import create_small_dataframe
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import ANSWERED_AT
from marketspark.sources.workspace import ScratchTables
from marketspark.streaming.directory import StaticLookupTable
from marketspark.streaming.runtime import (
    LiveTable,
    MicroBatchRelay,
    StreamJob,
    lean_state,
)
from marketspark.streaming.state import combined, folded, with_earlier
from marketspark.tariff import STANDARD_TARIFF, Tariff

# Deduplication key that identifies a review, even across different orders.
_REVIEW_KEY = ("review_id", ANSWERED_AT)
# Average number of sellers sharing a state key, as each Python state key costs several round trips.
_SELLERS_PER_GROUP = 32
# JSON schema of a group's counts. IDs are hex and times are microseconds for a lossless round trip.
_REVIEW_COUNTS_SCHEMA = (
    "array<struct<seller string, period long, first long, last long, n_reviews long>>"
)
_GROUPS_SCHEMA = "group long, tallies string"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def seller_review_cost(
    job: StreamJob,
    reviews: DataFrame,
    market: Marketplace,
    tariff: Tariff = STANDARD_TARIFF,
    history: DataFrame | None = None,
) -> LiveTable:
    """Maintain the count, mean score, star rating shares and cost of scored reviews per seller.

    The order-to-seller mapping and per-seller totals are held in keyed state, so a micro-batch
    reads only the small groups containing its orders and sellers. Totals are seeded from
    ``history``, so those reviews need not be replayed. Reviews are pre-aggregated by order before
    the seller join, so an order with n reviews and m sellers costs O(n + m) rather than O(n * m).
    """
    order_sellers = orders.distinct_order_entities(market, "seller_id")
    counts = review_counts(tariff)
    sums = [F.sum(name).alias(name) for name in counts]
    table = job.keyed_table("seller_review_cost", ["seller_id"])
    seed = job.table("seed/tallies")

    def select_counts(df: DataFrame) -> DataFrame:
        return df.dropna(subset=["order_id", "review_score"]).select(
            "order_id", *alias_columns(**counts)
        )

    def compute_metrics(totals: DataFrame) -> DataFrame:
        return totals.groupBy("seller_id").agg(
            sums[0], *review_metrics(count_unscored=False)
        )

    def update_state(state: tuple | None, rows: Iterator[Row]) -> tuple:
        totals = {seller_id: values for seller_id, *values in chain(*state or ())}
        for _, seller_id, *values in rows:
            totals[seller_id] = list(map(add, totals.get(seller_id, repeat(0)), values))
        return ([(seller_id, *values) for seller_id, values in totals.items()],)

    def write_batch(batch: DataFrame, label: str) -> None:
        changed_totals = array_except(
            "after.tallies", coalesce("before.tallies", array())
        )
        table.merge(compute_metrics(batch.select(inline(changed_totals))), label=label)

    if not table.exists():
        seed_reviews = history or create_small_dataframe(job.spark, reviews.schema, [])
        seller_counts = lookup_join(
            order_sellers,
            select_counts(seed_reviews).groupBy("order_id").agg(*sums),
            "order_id",
        )
        table.replace(
            compute_metrics(seed.replace(seller_counts.groupBy("seller_id").agg(*sums)))
        )

    seller_lookup = StaticLookupTable(job, "shipments", order_sellers, "order_id")
    seller_counts = seller_lookup.join(
        combined(select_counts(reviews), ["order_id"])
    ).drop("order_id")
    # The state update runs row by row, so pre-aggregate each seller across partitions first.
    deltas = combined(
        combined(seller_counts, ["seller_id"]).repartition("seller_id"), ["seller_id"]
    )
    group_id = pmod(
        xxhash64("seller_id"), lit(_get_seller_group_count(job, seller_lookup.rows))
    )
    group_totals = collect_list(struct("seller_id", *counts)).alias("tallies")
    initial_state = seed.read().groupBy(group_id.alias("group")).agg(group_totals)
    state_changes = folded(
        deltas.select(group_id.alias("group"), "*"), initial_state, update_state
    )
    return LiveTable(job.start(state_changes, "append", write_batch), table.read)


def one_star_bursts(
    job: StreamJob, reviews: DataFrame, market: Marketplace, gap_days: int = 7
) -> LiveTable:
    """Maintain an alert for each burst of a seller's one-star reviews at most ``gap_days`` apart.

    Reviews in the same period (a tumbling window of ``gap_days``) always belong to the same burst,
    so state holds one aggregate per seller and period. Each micro-batch sessionizes the periods of
    its sellers. This lets a late review merge two alerts and keeps high-volume sellers cheap.
    A micro-batch looks up only its reviews and the small groups containing its orders and sellers.
    """
    order_sellers = orders.distinct_order_entities(market, "seller_id")
    n_groups = _get_seller_group_count(job, market.items("seller_id"))
    one_star_reviews = (
        reviews.filter(col("review_score") == 1)
        .select("order_id", *_REVIEW_KEY)
        .dropna()
    )
    with_history = with_earlier(one_star_reviews, _REVIEW_KEY)
    with_sellers = StaticLookupTable(
        job, "shipments", order_sellers, "order_id"
    ).beside(with_history)
    relay = MicroBatchRelay(job, "bursts", _GROUPS_SCHEMA)

    def compute_deltas(
        batch: DataFrame, label: str, scratch: ScratchTables
    ) -> DataFrame:
        grouped = batch.filter(isnull("seller_id")).groupBy("order_id", *_REVIEW_KEY)
        period = floor(epoch_seconds(ANSWERED_AT) / (gap_days * SECONDS_PER_DAY)).cast(
            "long"
        )
        order_reviews = scratch.table(
            grouped.agg(*alias_columns(is_new=bool_and("is_new"), period=period))
        )
        batch_sellers = scratch.table(
            batch.select("order_id", "seller_id").dropna().distinct()
        )
        order_aggs = alias_columns(
            first=F.min(ANSWERED_AT), last=F.max(ANSWERED_AT), n_reviews=count("*")
        )
        by_order = (
            order_reviews.filter("is_new")
            .groupBy("order_id", "period")
            .agg(*order_aggs)
        )
        deltas = union_by_name(
            [
                lookup_join(batch_sellers, by_order, "order_id"),
                _double_count_corrections(order_reviews, batch_sellers),
            ]
        )
        seller_aggs = alias_columns(
            first=F.min("first"), last=F.max("last"), n_reviews=F.sum("n_reviews")
        )
        return _pack_periods(
            deltas.groupBy("seller_id", "period").agg(*seller_aggs), n_groups
        )

    with lean_state(job.spark):
        alerts = _start_alert_query(
            relay, dict(order_sellers.dtypes)["seller_id"], gap_days
        )
        return relay.feed(alerts, with_sellers, compute_deltas)


def _get_seller_group_count(job: StreamJob, sales: DataFrame) -> int:
    """Return the number of seller state groups, which is fixed on the job's first run."""
    count_table = job.table("seed/seller_groups")
    if not count_table.exists():
        n_groups = ceil(approx_count_distinct("seller_id") / _SELLERS_PER_GROUP)
        count_table.replace(sales.agg(greatest(n_groups, lit(1)).alias("count")))
    return count_table.read().first()[0]


def _pack_periods(periods: DataFrame, n_groups: int) -> DataFrame:
    """Serialize period aggregates into one JSON ``tallies`` array per seller ``group``."""
    seller_hex = F.hex(col("seller_id").cast("string"))
    micros = {
        name: expr(f"(`{name}` - {_EPOCH}) div {_MICROSECOND}")
        for name in ("first", "last")
    }
    stats = struct(
        seller_hex.alias("seller"), "period", *alias_columns(**micros), "n_reviews"
    )
    group_id = pmod(xxhash64(seller_hex), lit(n_groups)).alias("group")
    return periods.groupBy(group_id).agg(to_json(collect_list(stats)).alias("tallies"))


def _unpack_periods(groups: DataFrame, id_type: str) -> DataFrame:
    """Deserialize ``tallies`` into one row per seller and period, preserving other columns."""
    timestamps = {
        name: expr(f"{_EPOCH} + {_MICROSECOND} * `{name}`")
        for name in ("first", "last")
    }
    decoded_id = {"seller_id": unhex("seller").cast("string").cast(id_type)}
    periods = groups.select("*", inline(from_json("tallies", _REVIEW_COUNTS_SCHEMA)))
    return periods.withColumns(timestamps | decoded_id).drop("tallies", "seller")


def _start_alert_query(
    relay: MicroBatchRelay, id_type: str, gap_days: int
) -> LiveTable:
    """Start the stateful query that tracks each seller's periods and updates its alerts."""
    alerts = relay.job.keyed_table("alerts", ["seller_id", "first_review_at"])

    def update_state(state: tuple | None, rows: Iterator[Row]) -> tuple:
        periods = {}
        for stats in chain(
            *map(json.loads, chain(state or (), (row[1] for row in rows)))
        ):
            merged = periods.setdefault((stats["seller"], stats["period"]), stats)
            if merged is not stats:
                merged["first"] = min(merged["first"], stats["first"])
                merged["last"] = max(merged["last"], stats["last"])
                merged["n_reviews"] += stats["n_reviews"]
        return (json.dumps(list(periods.values()), separators=(",", ":")),)

    def write_batch(batch: DataFrame, label: str) -> None:
        states = batch.select(
            *alias_columns(before="before.tallies", after="after.tallies")
        )
        with ScratchTables(relay.job.spark) as scratch:
            groups = states.unpivot([], states.columns, "state", "tallies")
            periods = scratch.table(_unpack_periods(groups, id_type))
            before, after = (
                _sessionize_bursts(periods.filter(col("state") == state), gap_days)
                for state in states.columns
            )
            alerts.merge(_diff_alerts(before, after), col("n_reviews").isNull(), label)

    state_changes = folded(
        relay.stream,
        create_small_dataframe(relay.job.spark, _GROUPS_SCHEMA, []),
        update_state,
    )
    return LiveTable(relay.job.start(state_changes, "append", write_batch), alerts.read)


def _double_count_corrections(
    order_reviews: DataFrame, order_sellers: DataFrame
) -> DataFrame:
    """Return negative counts for new reviews that map to the same seller through multiple orders.

    ``order_reviews`` has one row per review and order. A double-counted seller must appear in one
    of the review's smaller orders, so the largest order is only probed and never expanded.
    """
    order_sizes = order_sellers.groupBy("order_id").agg(count("*").alias("n_sellers"))
    with_sizes = lookup_join(order_reviews, order_sizes, "order_id", "left")
    largest_order = F.max(struct("n_sellers", "order_id", "is_new")).alias("largest")
    multi_order_reviews = (
        with_sizes.groupBy(*_REVIEW_KEY)
        .agg(largest_order, count("*").alias("n"))
        .filter(col("n") > 1)
    )
    smaller_orders = lookup_join(
        order_reviews, multi_order_reviews, _REVIEW_KEY
    ).filter(col("order_id") != col("largest.order_id"))
    seller_counts = (
        lookup_join(order_sellers, smaller_orders, "order_id")
        .groupBy(
            "seller_id", "period", *_REVIEW_KEY, "largest.order_id", "largest.is_new"
        )
        .agg(*alias_columns(n_all=count("*"), n_new=count_if("is_new")))
    )
    membership = order_sellers.withColumn("in_largest", lit(1))
    in_largest = zeroifnull("in_largest")
    n_new = col("n_new") + in_largest * col("is_new").cast("int")
    is_first_occurrence = n_new == col("n_all") + in_largest
    return (
        lookup_join(seller_counts, membership, ["order_id", "seller_id"], "left")
        .select(
            "seller_id",
            "period",
            (is_first_occurrence.cast("int") - n_new).alias("n_reviews"),
        )
        .filter(col("n_reviews") < 0)
    )


def _sessionize_bursts(periods: DataFrame, gap_days: int) -> DataFrame:
    # Each seller's window partition has at most one row per period.
    seller_window = Window.partitionBy("seller_id").orderBy("period")
    is_after_gap = col("first") > lag("last").over(seller_window) + days_interval(
        gap_days
    )
    return (
        periods.withColumn("is_after_gap", is_after_gap)
        .withColumn("burst", count_if("is_after_gap").over(seller_window))
        .groupBy("seller_id", "burst")
        .agg(
            F.min("first").alias("first_review_at"),
            F.max("last").alias("last_review_at"),
            F.sum("n_reviews").alias("n_reviews"),
        )
        .filter(col("n_reviews") >= 2)
        .drop("burst")
    )


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus null-valued tombstones for those that no longer exist."""
    join_keys = ["seller_id", "first_review_at"]
    joined = after.join(
        before.select(*join_keys, col("n_reviews").alias("n_before")), join_keys, "full"
    )
    return joined.filter(~col("n_reviews").eqNullSafe(col("n_before"))).drop("n_before")
