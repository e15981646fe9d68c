"""Delivery reports: wait times, stage durations and causes of late deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lead,
    lit,
    log1p,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)

from marketspark.functions.lifecycle import (
    days_past_estimate,
    is_abandoned,
    is_delivered,
    wait_days,
)
from marketspark.functions.scores import mean_score
from marketspark.functions.times import days_between, month_start
from marketspark.functions.values import alias_columns, ratio_of_sums, total
from marketspark.operators.joins import lookup_join
from marketspark.operators.ordered import quantile, value_positions
from marketspark.plans import orders, places, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketspark.tariff import STANDARD_TARIFF, Tariff

# Start and end timestamp columns for each order stage.
STAGES = {
    "payment": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def state_lanes(market: Marketplace) -> DataFrame:
    """Return volume, freight, wait time, late rate and review score per state-to-state lane.

    A seller listed in multiple states is counted in the lanes from each of them.
    """
    shipments = (
        turnover.items_for_entity(market, "seller_id", "order_id", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("units"),
            F.sum("freight_value").alias("freight"),
            count("freight_value").alias("paid"),
        )
    )
    origins = market.sellers("seller_id", "seller_state").dropna().distinct()
    shipments_by_origin = (
        lookup_join(shipments, origins, "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(*[F.sum(name).alias(name) for name in ("units", "freight", "paid")])
    )
    delivered = market.orders("customer_id", *orders.WAIT_INPUT_COLUMNS).filter(
        is_delivered()
    )
    destinations = market.customers("customer_id", "customer_state").dropna()
    delivery_columns = alias_columns(
        wait=wait_days(), late=(days_past_estimate() > 0).cast("int")
    )
    deliveries = delivered.select("order_id", "customer_id", *delivery_columns)
    deliveries_with_state = lookup_join(deliveries, destinations, "customer_id")
    order_facts = deliveries_with_state.join(
        orders.aggregate_reviews_by_order(market), "order_id", "left"
    )
    return (
        lookup_join(shipments_by_origin, order_facts, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("units").alias("quantity"),
            ratio_of_sums("freight", "paid").alias("freight_per_item"),
            count("*").alias("n_orders"),
            avg("wait").alias("wait_time"),
            avg("late").alias("late_share"),
            mean_score().alias("review_score"),
        )
    )


def stage_durations(market: Marketplace) -> DataFrame:
    """Return the mean, median and p90 duration of each delivery stage per purchase month."""
    orders_df = market.orders(
        "order_status", PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT
    )
    durations = (
        orders_df.filter(is_delivered() & col(PURCHASED_AT).isNotNull())
        .select(
            month_start(PURCHASED_AT).alias("month_start"),
            *[
                days_between(start, end).alias(stage)
                for stage, (start, end) in STAGES.items()
            ],
        )
        .unpivot("month_start", list(STAGES), "stage", "days")
    )
    group_keys = ["month_start", "stage"]
    is_valid = col("days") >= 0
    summary = durations.groupBy(*group_keys).agg(
        count_if(is_valid).alias("n_valid"),
        count_if(col("days").isNull()).alias("n_missing"),
        count_if(~is_valid).alias("n_negative"),
        avg(when(is_valid, col("days"))).alias("mean_days"),
    )
    quantiles = (
        value_positions(durations.filter(is_valid), group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                p50_days=quantile("days", 0.5), p90_days=quantile("days", 0.9)
            )
        )
    )
    return summary.join(quantiles, group_keys, "left")


def late_causes(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return late order count, mean delay and review cost per seller and cause.

    The cause is "seller" if the carrier handoff missed the seller's earliest shipping deadline in
    the order, "carrier" if the handoff was on time, and "unknown" if either timestamp is null.
    """
    late_orders = (
        market.orders(
            "order_id", "order_status", SHIPPED_AT, DELIVERED_AT, ESTIMATED_AT
        )
        .filter(is_delivered() & (col(DELIVERED_AT) > col(ESTIMATED_AT)))
        .join(orders.aggregate_reviews_by_order(market, tariff), "order_id", "left")
    )
    deadlines = (
        turnover.items_for_entity(
            market, "seller_id", "order_id", "shipping_limit_date"
        )
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    missed_deadline = col(SHIPPED_AT) > col("deadline")
    cause = (
        when(missed_deadline, "seller")
        .when(~missed_deadline, "carrier")
        .otherwise("unknown")
    )
    return (
        lookup_join(deadlines, late_orders, "order_id")
        .groupBy("seller_id", cause.alias("cause"))
        .agg(
            count("*").alias("n_orders"),
            avg(days_past_estimate()).alias("mean_delay"),
            total("review_cost").alias("cost_of_reviews"),
        )
    )


def open_orders(market: Marketplace) -> DataFrame:
    """Return daily counts of open orders, and of those overdue, per customer state.

    To avoid exploding orders into one row per day, each order emits +1 when it opens or becomes
    overdue and -1 on delivery. The counts are running totals of these deltas.
    """
    orders_df = market.orders(
        "customer_id", "order_status", PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT
    )
    cutoff_date = orders_df.agg(F.max(PURCHASED_AT).cast("date")).scalar()
    purchased_on, delivered_on, due_on = (
        to_date(name) for name in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT)
    )
    is_undated_delivery = is_delivered() & delivered_on.isNull()
    eligible_orders = orders_df.filter(
        purchased_on.isNotNull() & ~is_abandoned() & ~is_undated_delivery
    )

    overdue_from = when(due_on.isNotNull(), greatest(due_on, purchased_on))
    events = array(
        *_interval_events("open", purchased_on, delivered_on),
        *_interval_events("overdue", overdue_from, delivered_on),
    )
    daily_deltas = (
        places.with_customer(market, eligible_orders, "customer_state")
        .select("customer_state", inline(events))
        .filter(col("day") <= cutoff_date)
        .groupBy("customer_state", "day")
        .agg(
            total(when(col("kind") == "open", col("change"))).alias("open"),
            total(when(col("kind") == "overdue", col("change"))).alias("overdue"),
        )
    )
    # Window partitions stay small: at most one row per day for each state.
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "n_open": F.sum("open").over(state_window),
            "n_overdue": F.sum("overdue").over(state_window),
            "next_change": lead("day").over(state_window),
        }
    )
    forward_fill_dates = sequence(
        "day", coalesce(date_sub("next_change", 1), cutoff_date)
    )
    return (
        running_totals.filter(col("n_open") > 0)
        .withColumn("days", forward_fill_dates)
        .select(
            explode("days").alias("report_date"),
            "customer_state",
            "n_open",
            "n_overdue",
        )
    )


def survival_curves(market: Marketplace) -> DataFrame:
    """Estimate the cumulative share of orders delivered by days since purchase, per customer state.

    Uses the Kaplan-Meier estimator. Open orders are right-censored at their current wait time, so
    slow deliveries are not excluded as they would be from a mean wait time.
    """
    orders_df = market.orders("customer_id", "order_status", PURCHASED_AT, DELIVERED_AT)
    cutoff_time = orders_df.agg(F.max(greatest(PURCHASED_AT, DELIVERED_AT))).scalar()
    has_delivery_date = col(DELIVERED_AT).isNotNull()
    eligible_orders = (
        orders_df.filter(~is_abandoned() & (has_delivery_date | ~is_delivered()))
        .withColumn(
            "wait", days_between(PURCHASED_AT, coalesce(DELIVERED_AT, cutoff_time))
        )
        .filter(col("wait") >= 0)
    )
    event_counts = (
        places.with_customer(market, eligible_orders, "customer_state")
        .groupBy("customer_state", ceil("wait").cast("int").alias("wait_days"))
        .agg(
            *alias_columns(
                n_delivered=count_if(has_delivery_date),
                n_waiting=count_if(~has_delivery_date),
            )
        )
    )
    # Window partitions stay small: at most one row per day for each state.
    state_window = Window.partitionBy("customer_state")
    n_delivered_or_censored = col("n_delivered") + col("n_waiting")
    hazard = col("n_delivered") / col("n_at_risk")
    survival_probability = exp(
        F.sum(log1p(-hazard)).over(state_window.orderBy("wait_days"))
    )
    return event_counts.select(
        "customer_state",
        "wait_days",
        F.sum(n_delivered_or_censored)
        .over(state_window.orderBy(desc("wait_days")))
        .alias("n_at_risk"),
        "n_delivered",
        "n_waiting",
    ).withColumn(
        "delivered_share", when(hazard < 1, 1 - survival_probability).otherwise(1.0)
    )


def wait_percentiles(
    market: Marketplace, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate wait time percentiles per customer state, with a rank error of at most 0.02%."""
    orders_df = market.orders("customer_id", "order_status", PURCHASED_AT, DELIVERED_AT)
    wait_times = orders_df.filter(is_delivered()).select(
        "customer_id", wait_days().alias("wait")
    )
    estimates = percentile_approx(
        "wait", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    state_percentiles = (
        places.with_customer(
            market, wait_times.dropna(subset=["wait"]), "customer_state"
        )
        .groupBy("customer_state")
        .agg(
            *alias_columns(
                n_orders=count("*"),
                percent_point=lit(list(percentiles)),
                wait_time=estimates,
            )
        )
    )
    percentile_columns = inline(arrays_zip("percent_point", "wait_time"))
    exploded = state_percentiles.select(
        "customer_state", "n_orders", percentile_columns
    )
    return exploded.select("customer_state", "percent_point", "n_orders", "wait_time")


def _interval_events(kind: str, start_date: Column, end_date: Column) -> list[Column]:
    """Build an interval's +1 start and -1 end events. Both dates are null for an empty interval."""
    is_nonempty = start_date.isNotNull() & (end_date.isNull() | (end_date > start_date))
    return [
        struct(
            *alias_columns(
                kind=lit(kind), day=when(is_nonempty, day), change=lit(delta)
            )
        )
        for day, delta in ((start_date, 1), (end_date, -1))
    ]
