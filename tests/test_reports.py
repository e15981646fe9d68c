"""Test each report's edge cases on small synthetic datasets with hand-computed expected results."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from marketspark.registry import QUERIES
from tests import brute_force
from tests.support import assert_rows, at, write_market

KM_PER_DEGREE = 111.19492664455873
# One microsecond, in days.
MICROSECOND_IN_DAYS = 1 / 86_400e6
JAN, FEB, MAR, APR = (date(2023, month, 1) for month in (1, 2, 3, 4))
SINGLE_CATEGORY_TABLES = {
    "products": [("p", "a")],
    "product_category_name_translation": [("a", "A")],
}


def day(number: float | None):
    return None if number is None else at("2023-01-01") + timedelta(days=number)


def order(order_id, bought=0, arrived=1, due=9, *, by="c", status="delivered", **times):
    approved = times.get("approved", bought)
    shipped = times.get("shipped")
    return order_id, by, status, *map(day, (bought, approved, shipped, arrived, due))


def item(order_id, seller="s", price=10.0, *, product="p", deadline=None, freight=1.0):
    return order_id, product, seller, day(deadline), price, freight


def review(order_id, score, comment=None, answered=None):
    return "r", order_id, score, comment, day(answered)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_market(tmp_path / name, **tables)
    )


def test_integrity_audit(report):
    result = report(
        "catalog_integrity_audit",
        orders=[
            order("o1", 0, 0),
            order("o2", arrived=None, by=None),
            order("o3", arrived=None, by="unknown", status="Delivered"),
            order("o4", 1, 1 - MICROSECOND_IN_DAYS, status="canceled"),
        ],
        order_items=[item("o1"), item(None, None, product=None), item("o9", "S")],
        order_reviews=[
            ("r", "o1", 5),
            ("r", "o2", 0),
            ("q", "o9", 6),
            ("t", "o1"),
            ("u", "o1", 1),
        ],
        customers=[("c", 1), ("d", None)],
        sellers=[("s", 1), ("s", 2), ("t", 1)],
        geolocation=[(1, None, None)],
        products=[("p", "a"), ("q", "A")],
        product_category_name_translation=[("a", None)],
    )
    assert {name: (checked, failed) for name, checked, failed in result.collect()} == {
        "item_without_order": (3, 2),
        "item_without_product": (3, 1),
        "item_without_seller": (3, 2),
        "review_without_order": (5, 1),
        "order_without_customer": (4, 2),
        "order_without_item": (4, 3),
        "order_without_review": (4, 2),
        "product_without_translation": (2, 1),
        "customer_without_geolocation": (2, 1),
        "seller_without_geolocation": (3, 1),
        "seller_id_repeated": (3, 2),
        "review_id_repeated": (5, 2),
        "order_delivered_without_date": (4, 1),
        "order_delivered_before_purchase": (4, 1),
        "review_score_out_of_range": (5, 2),
    }


def test_seller_concentration_80_percent_threshold_is_inclusive(report):
    prices = {"a": 7.0, "b": 1.0, "c": 1.0, "d": 1.0, "free": 0.0, None: 50.0}
    items = [item("o", seller, price) for seller, price in prices.items()]
    result = report(
        "category_seller_concentration", order_items=items, **SINGLE_CATEGORY_TABLES
    )
    assert_rows(result, [("A", 4, 10, 0.7, 0.52, 2)])


def test_top_products_limits_to_ten_and_breaks_ties_by_lowest_id(report):
    profits = {f"p{n:02}": max(n, 1) for n in range(12)}
    result = report(
        "category_top_products",
        orders=[order("o")],
        order_items=[
            item("o", price=10.0 * profit, product=p) for p, profit in profits.items()
        ],
        order_reviews=[review("o", 4)],
        products=[(product, "a") for product in profits],
        product_category_name_translation=[("a", "A")],
    )
    rankings = {"best": list(profits)[:1:-1], "worst": list(profits)[:10]}
    expected = [
        ("A", side, rank, product, profits[product], 10 * profits[product], 1, 4)
        for side, ranked_products in rankings.items()
        for rank, product in enumerate(ranked_products, 1)
    ]
    assert_rows(result, expected)


def test_geolocation_outliers_are_over_50_km_from_median(report):
    longitudes = {
        1: [0.0] * 5 + [0.449, 0.45, 0.45, None],
        2: [0.0, 1.0],
        None: [0.0, 9.0],
    }
    points = [(prefix, 0.0, lng) for prefix, lngs in longitudes.items() for lng in lngs]
    equidistant_outliers = [(2, 0, lng, 1, KM_PER_DEGREE / 2) for lng in (0, 1)]
    result = report("geolocation_outliers", geolocation=points)
    assert_rows(result, [(1, 0, 0.45, 2, 0.45 * KM_PER_DEGREE), *equidistant_outliers])


def test_grouped_density_requires_two_distinct_wait_times(report):
    samples = {"a": (1, 5), "b": (3, 5), "c": (2, 4), "d": (2, 4)}
    result = report(
        "grouped_density",
        orders=[
            order(order_id, arrived=wait) for order_id, (wait, _) in samples.items()
        ],
        order_items=[item(order_id) for order_id in samples],
        order_reviews=[
            review(order_id, score) for order_id, (_, score) in samples.items()
        ],
    )
    curve = zip(*brute_force.density_curve([1, 3]))
    assert_rows(result, [(5, index, *point) for index, point in enumerate(curve)])


def test_late_delivery_is_attributed_to_carrier_when_shipped_at_deadline(report):
    deadlines = [
        ("punctual", 2),
        ("slow", 2 - MICROSECOND_IN_DAYS),
        ("slow", 5),
        ("undated", None),
    ]
    result = report(
        "late_delivery_causes",
        orders=[order("late", 0, 11, 9, shipped=2), order("just", 0, 9, 9, shipped=8)],
        order_items=[
            item(o, s, deadline=due) for o in ("late", "just") for s, due in deadlines
        ],
        order_reviews=[review("late", 1), review("late", 3), review("just", 1)],
    )
    causes = [("punctual", "carrier"), ("slow", "seller"), ("undated", "unknown")]
    assert_rows(result, [(*cause, 1, 2, 140) for cause in causes])


def test_nearest_seller_breaks_ties_by_lowest_zip_prefix(report):
    result = report(
        "nearest_seller_zip",
        geolocation=[(5, 0.0, 0.0), (7, 0.0, -1.0), (6, 0.0, 1.0), (1, 0.0, None)],
        customers=[("a", 5), ("b", 5), ("c", 7), ("d", 1)],
        sellers=[("s", 7), ("t", 6), ("t", 6), ("u", 6), ("v", 1)],
    )
    assert_rows(result, [(5, 2, 6, KM_PER_DEGREE, 2), (7, 1, 7, 0, 1)])


def test_counts_distinct_sellers_within_25_km(report):
    result = report(
        "sellers_within_radius",
        geolocation=[
            (1, 0.0, 0.0),
            (2, 0.0, 0.2248),
            (3, 0.0, -0.2249),
            (4, 50.0, 0.0),
        ],
        customers=[("a", 1), ("b", 4)],
        sellers=[("chain", 1), ("chain", 2), ("near", 2), ("far", 3)],
    )
    assert_rows(result, [(1, 1, 2, 2), (4, 1, 0, 0)])


def test_order_is_overdue_on_due_date_and_closed_on_delivery_date(report):
    result = report(
        "open_orders_daily",
        orders=[
            order("slow", 0.9, 2.9, 1.9),
            order("open", 2, None, None, by=None, status=None),
            order("undated", 0, None),
            order("last", 3, None, status="canceled"),
        ],
        customers=[("c", 1, None, "N")],
    )
    expected = [(1, "N", 1, 0), (2, "N", 1, 1), (3, None, 1, 0), (4, None, 1, 0)]
    assert_rows(result, [(date(2023, 1, number), *rest) for number, *rest in expected])


def test_order_feature_profile_and_correlations(report):
    wait_times, scores = [1, 2, 3, 10], [5, 4, 4, 1]
    tables = {
        "orders": [order(f"o{n}", arrived=wait) for n, wait in enumerate(wait_times)],
        "order_items": [item(f"o{n}") for n in range(4)],
        "order_reviews": [review(f"o{n}", score) for n, score in enumerate(scores)],
        "customers": [("c", 1)],
        "sellers": [("s", 1)],
        "geolocation": [(1, 0.0, 0.0)],
    }
    profile = report("order_feature_profile", **tables).filter(
        "variable IN ('wait_time', 'price')"
    )
    wait_time_stats = ("wait_time", 4, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10)
    assert_rows(profile, [wait_time_stats, ("price", 4, 10, 0, 10, 10, 10, 10, 10)])
    correlations = {
        row[:2]: row[2:]
        for row in report("order_feature_correlations", **tables).collect()
    }
    assert len(correlations) == 36 and correlations["price", "wait_time"] == (
        None,
        None,
    )
    assert correlations["review_score", "wait_time"] == pytest.approx(
        (-21 / 450**0.5, -(0.9**0.5))
    )


def test_zero_stage_duration_is_valid_and_negative_is_invalid(report):
    orders = [
        order(f"o{n}", 1, approved=approved)
        for n, approved in enumerate([1, 3, 1 - MICROSECOND_IN_DAYS, None])
    ]
    result = report(
        "order_stage_durations", orders=[*orders, order("x", status="shipped")]
    )
    missing_timestamp_rows = [
        (JAN, stage, 0, 4, 0, None, None, None) for stage in ("handling", "transit")
    ]
    assert_rows(result, [(JAN, "payment", 2, 1, 1, 1, 1, 1.8), *missing_timestamp_rows])


def test_training_losses_reports_first_matching_exclusion_reason(report):
    scores = [("a", 1), ("c", 2), ("e", None), ("f", 5), ("f", 4), ("f", None)]
    result = report(
        "order_training_losses",
        orders=[
            order("a", due=None, status=None),
            order("b", None),
            *map(order, "cdef"),
        ],
        order_items=[item(order_id) for order_id in "def"],
        order_reviews=[review(*score) for score in scores],
    )
    expected = [
        (JAN, "not_delivered", 1, 1, 1),
        (None, "missing_time", 1, 0, None),
        (JAN, "no_items", 1, 1, 2),
        (JAN, "no_review", 1, 0, None),
        (JAN, "no_score", 1, 0, None),
        (JAN, "kept", 1, 2, 4.5),
    ]
    assert_rows(result, expected)


def test_75_days_are_billed_as_two_months_thirty_days_apart(report):
    result = report(
        "platform_profit_monthly",
        orders=[order("first", 0), order("last", 75)],
        order_items=[
            item("first"),
            item("last"),
            item("last"),
            item("last", "t", None),
        ],
        order_reviews=[review("last", 2)],
    )
    assert_rows(
        result, [(JAN, 10, 160, 0, 161, 161, 161), (MAR, 20, 80, 100, 82, -18, 143)]
    )


def test_break_even_product_is_not_delisted(report):
    result = report(
        "product_removal_impact",
        orders=[order("a"), order("b")],
        order_items=[
            item("a", price=400.0),
            *[item("b", s, product="q") for s in "st"],
        ],
        order_reviews=[review("a", 3), review("b", 1)],
        sellers=[("s",), ("t",)],
        products=[("p", "a"), ("q", "a")],
        product_category_name_translation=[("a", "A")],
    )
    expected = [
        ("s", True, 410, 140, -19, 400, 40, 80),
        ("t", False, 10, 100, -19, 0, 0, 0),
    ]
    assert_rows(result, expected)


def test_optimal_removal_cutoff_retains_break_even_seller(report):
    prices = {"b": 100.0, "a": 100.0, "even": 200.0, "good": 300.0}
    result = report(
        "seller_removal_curve",
        orders=[order("o")],
        order_items=[item("o", seller, price) for seller, price in prices.items()],
        order_reviews=[review("o", 1)],
        sellers=[*zip(prices), ("a", 1, "elsewhere")],
    )
    expected = [
        ("a", 1, -10, 3, 300, 300, 0, False),
        ("b", 2, -10, 2, 210, 200, 10, True),
        ("even", 3, 0, 1, 110, 100, 10, False),
        ("good", 4, 10, 0, 0, 0, 0, False),
    ]
    assert_rows(result, expected)


def test_product_pair_requires_two_shared_orders_regardless_of_quantity(report):
    baskets = ["ab", "abbcc", "a", "d"]
    items = [
        item(str(n), product=p) for n, basket in enumerate(baskets) for p in basket
    ]
    assert_rows(
        report("products_bought_together", order_items=items),
        [("a", "b", 2, 3, 2, 4 / 3)],
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_purchase_families_match_brute_force_connected_components(report, seed):
    sample = random.Random(seed).sample
    baskets = [
        set(sample(range(300), size)) for size in [60, 40, 40, 9, 9, *[2, 3, 4] * 50]
    ]
    baskets += [{0, product} for product in sample(range(300), 70) * 2][:90]
    families = {product: {product} for basket in baskets for product in basket}
    for first, second in combinations(baskets, 2):
        merged_family = set().union(*(families[product] for product in first & second))
        families |= dict.fromkeys(merged_family, merged_family)
    items = [
        item(str(n), product=f"{p:03}")
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    expected = [
        (f"{p:03}", f"{min(family):03}", len(family)) for p, family in families.items()
    ]
    assert len({row[2] for row in expected}) > 2
    assert_rows(report("product_purchase_families", order_items=items), expected)


def test_repeat_purchase_180_day_window_is_inclusive(report):
    purchase_days = {
        "just": (0, 180),
        "late": (0, 180 + MICROSECOND_IN_DAYS),
        "tied": (1, 1),
        "new": (1 + MICROSECOND_IN_DAYS, 181),
    }
    result = report(
        "repeat_purchase_by_score",
        orders=[
            order(f"{c} {n}", offset, by=c)
            for c in purchase_days
            for n, offset in enumerate(purchase_days[c])
        ],
        order_reviews=[review("just 0", 2), review("just 0", 5), review("tied 1", 1)],
    )
    assert_rows(result, [(2, 1, 1, 1, 180), (None, 2, 0, 0, None)])


def test_review_costs_are_allocated_by_unit_count(report):
    order_sellers = [
        *[("bad", "s")] * 3,
        ("bad", "t"),
        ("bad", None),
        ("fine", "s"),
        ("fine", "u"),
    ]
    result = report(
        "review_cost_allocation",
        order_items=[item(*row) for row in [*order_sellers, ("own", "t")]],
        order_reviews=[review("bad", 1), review("fine", 4), review("own", 2)],
    )
    assert_rows(result, [("s", 100, 75, 1), ("t", 150, 75, 1), ("u", 0, 0, 0)])


def test_review_length_includes_whitespace_and_excludes_empty_comments(report):
    comments = [review("o", 5, text) for text in (" ", "📦📦📦📦", "")]
    result = report(
        "review_length_by_category",
        order_items=[item("o")],
        order_reviews=[*comments, review("o", None), review("unknown", 1)],
        **SINGLE_CATEGORY_TABLES,
    )
    no_comment_rows = [
        ("a", None, 1, 0.25, 0, None, None),
        (None, 1, 1, 1, 0, None, None),
    ]
    assert_rows(result, [("a", 5, 3, 0.75, 2, 2.5, 2.5), *no_comment_rows])


def test_delay_of_exactly_24_hours_is_bucketed_as_one_day(report):
    scores = {
        -2: [5],
        0: [5, 2],
        1: [3],
        1 + MICROSECOND_IN_DAYS: [1],
        29 + MICROSECOND_IN_DAYS: [1],
        400: [4],
    }
    result = report(
        "review_score_by_delay",
        orders=[order(str(delay), 0, 9 + delay, 9) for delay in scores],
        order_items=[item(str(delay)) for delay in scores],
        order_reviews=[
            review(str(delay), score) for delay in scores for score in scores[delay]
        ],
    )
    expected = [
        (0, 3, 2, 4, 0, 2 / 3, 50 / 3),
        (1, 1, 1, 3, 0, 0, 40),
        (2, 1, 1, 1, 1, 0, 100),
        (30, 2, 2, 2.5, 0.5, 0, 50),
    ]
    assert_rows(result, expected)


def test_review_words_require_five_scored_reviews(report):
    comments = [(1, "Ótimo ótimo raro")] * 3 + [
        (5, "raro,ÓTIMO!"),
        (2, "1ótimo2"),
        (None, "raro"),
    ]
    result = report(
        "review_words_by_score", order_reviews=[review("o", *row) for row in comments]
    )
    assert_rows(result, [("ótimo", 5, 2, 0.6, 0.2)])


def test_sales_cube_distinguishes_null_dimensions_from_subtotals(report):
    result = report(
        "sales_cube",
        orders=[order("o", 31 - MICROSECOND_IN_DAYS)],
        order_items=[
            item("o"),
            item("o"),
            item("o", price=None, product="q"),
            item("unknown"),
        ],
        **SINGLE_CATEGORY_TABLES,
    )
    expected = []
    for level in ("total", "month", "state", "month+state"):
        expected.append(
            (level, JAN if "month" in level else None, None, None, 1, 3, 20, 3)
        )
    for level in (
        "category",
        "month+category",
        "category+state",
        "month+category+state",
    ):
        month = JAN if "month" in level else None
        expected += [
            (level, month, "A", None, 1, 2, 20, 2),
            (level, month, None, None, 1, 1, 0, 1),
        ]
    assert_rows(result, expected)


def test_cohort_retention_includes_inactive_months(report):
    result = report(
        "seller_cohort_retention",
        orders=[order("jan", 31 - MICROSECOND_IN_DAYS), order("mar", 59)],
        order_items=[
            item("jan"),
            item("jan", "t"),
            item("mar"),
            item("mar", "new", None),
        ],
    )
    jan_cohort = [(JAN, 0, 2, 2, 1, 20), (JAN, 1, 2, 0, 0, 0), (JAN, 2, 2, 1, 0.5, 10)]
    assert_rows(result, [*jan_cohort, (MAR, 0, 1, 1, 1, 0)])


def test_scorecard_uses_calendar_months_and_ranks_ties_equally(report):
    competitor_items = [item("jan", "t", 10.00001), item("jan", "u", 9.0)]
    result = report(
        "seller_monthly_scorecard",
        orders=[order("jan", 0), order("mar", 60), order("apr", 90)],
        order_items=[
            item("jan"),
            item("mar"),
            item("mar"),
            item("apr"),
            *competitor_items,
        ],
        order_reviews=[review("jan", 1), review("mar", 4)],
    )
    expected = [
        ("s", JAN, 1, 10, 0, 1, 1, 1),
        ("t", JAN, 1, 10.00001, 0, 1, 1, 1),
        ("u", JAN, 1, 9, 0, 3, 1, 1),
        ("s", MAR, 1, 20, 0, 1, 2, 2.5),
        ("s", APR, 1, 10, 20, 1, 1, 4),
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize(
    "copies", [1, 40], ids=["copied reviews", "a timeline of their own"]
)
def test_reputation_window_includes_90_day_boundary_and_excludes_purchase_time(
    report, copies
):
    responses = [
        (1, 10 - MICROSECOND_IN_DAYS),
        (2, 10),
        (4, 100 - MICROSECOND_IN_DAYS),
        (5, 100),
        (None, 50),
        (5, None),
    ]
    result = report(
        "seller_reputation_at_purchase",
        orders=[order("now", 100), order("first", 0)],
        order_items=[item("now"), item("now", "t"), item("first"), item("unlisted")],
        order_reviews=[
            review("unlisted", score, answered=offset) for score, offset in responses
        ]
        * copies,
    )
    no_history_rows = [
        (*key, 0, None, 0, None) for key in [("now", "t"), ("first", "s")]
    ]
    assert_rows(
        result, [("now", "s", 3 * copies, 7 / 3, 2 * copies, 3), *no_history_rows]
    )


def test_state_lanes_include_each_distinct_seller_state_and_exclude_nulls(report):
    known_state_orders = [
        order("a", 0, 2, 2),
        order("b", 0, 4, 3),
        order("c", 0, 6, None),
    ]
    result = report(
        "state_lane_delivery",
        orders=[*known_state_orders, order("d", by="x")],
        order_items=[
            item("a", freight=4.0),
            item("a", freight=None),
            *map(item, "bcd"),
        ],
        order_reviews=[review("a", 5), review("b", 2), review("b", 2)],
        customers=[("c", 1, None, "N"), ("x",)],
        sellers=[("s", 1, None, state) for state in ("E", "E", "W", None)],
    )
    assert_rows(result, [(state, "N", 4, 2, 3, 4, 0.5, 3) for state in "EW"])


def test_survival_curve_counts_open_order_at_risk_until_censored(report):
    excluded = [
        order("x", 2, 1),
        order("y", 0, None),
        order("z", 4, 5, status="canceled"),
    ]
    censored = order("waiting", 3, None, status=None)
    delivered = [
        order("a", 0, 1),
        order("b", 0, 1 + MICROSECOND_IN_DAYS),
        order("c", 0, 3),
    ]
    orders = [*delivered, censored, *excluded, order("d", 0, 0, by="n")]
    result = report(
        "delivery_survival_curve", orders=orders, customers=[("n", 1, None, "N")]
    )
    null_state_rows = [
        (None, 1, 4, 1, 0, 0.25),
        (None, 2, 3, 1, 1, 0.5),
        (None, 3, 1, 1, 0, 1),
    ]
    assert_rows(result, [*null_state_rows, ("N", 0, 1, 1, 0, 1)])


def test_customers_with_equal_spend_share_a_quintile(report):
    customer_a_orders = [
        order("a1", 0, 12, by="a"),
        order("a2", 4, 5, by="a", status="canceled"),
    ]
    other_orders = [
        order("b", by="b"),
        order("c"),
        order("undated", None),
        order("last", 10, by="x"),
    ]
    result = report(
        "customer_training",
        orders=[*customer_a_orders, *other_orders],
        order_items=[
            item("a1", price=0.1),
            item("a2", price=0.2),
            item("b", price=0.3),
        ],
        order_reviews=[review("a1", 1), review("a2", 10), review("undated", 1)],
        customers=[("a", 1, None, "N"), ("b",), ("c",), ("idle",)],
    )
    expected = [
        ("a", "N", 2, day(0), day(4), 6, 2, 0.3, 12, 3, 5.5, 100, -99.97, 2),
        ("b", None, 1, day(0), day(0), 10, 1, 0.3, 1, 0, None, 0, 0.03, 2),
        ("c", None, 1, day(0), day(0), 10, 0, 0, 1, 0, None, 0, 0, 1),
    ]
    assert_rows(result, expected)
