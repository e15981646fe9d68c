"""Test Kolmogorov-Smirnov distances against NumPy and feature drift against hand-computed values."""

import numpy as np

from marketspark.models.drift import order_feature_drift
from marketspark.operators.distributions import ks_distances
from tests.support import assert_rows, at, frame, create_market


def test_ks_distances_equal_max_ecdf_difference(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    baseline = rng.integers(0, 300, 4000)
    samples = [rng.integers(shift, 300, 500) for shift in (-40, 0, 90)] + [
        [0],
        [299],
        [999],
    ]
    rows = [
        ("g", i, int(v))
        for i, sample in [(None, baseline), *enumerate(samples)]
        for v in sample
    ]

    def compute_ecdf(values):
        return np.searchsorted(np.sort(values), np.arange(-50, 1000), "right") / len(
            values
        )

    expected = [
        (
            "g",
            i,
            len(sample),
            4000,
            abs(compute_ecdf(sample) - compute_ecdf(baseline)).max(),
        )
        for i, sample in enumerate(samples)
    ]
    df = frame(spark, "g string, s int, v int", [*rows, ("g", 0, None), ("new", 0, 1)])
    assert_rows(ks_distances(df, "g", "s", "v"), [*expected, ("new", 0, 1, 0, None)])


def test_monthly_drift_detects_price_shifts_and_ignores_rounding_error(spark):
    purchase_times = {
        "old": "2023-08-31 23:59:59",
        "same": "2023-09-01",
        "dear": "2023-10-31",
    }
    prices = {"old": [0.3], "same": [0.1, 0.2], "dear": [5.0]}
    orders = [(f"{cohort}{i}", cohort) for cohort in purchase_times for i in range(8)]
    market = create_market(
        spark,
        orders=[
            (order_id, "c", "delivered", *[at(purchase_times[cohort])] * 5)
            for order_id, cohort in orders
        ],
        order_items=[
            {"order_id": order_id, "price": p}
            for order_id, cohort in orders
            for p in prices[cohort]
        ],
        order_reviews=[("r", order_id, 5) for order_id, _ in orders],
    )
    september = at("2023-09-01").date()
    october = at("2023-10-01").date()
    expected = [(september, "price", 8, 8, 0, False), (october, "price", 8, 8, 1, True)]
    assert_rows(order_feature_drift(market, variables=["price"]), expected)
    no_baseline_df = order_feature_drift(market, "2020-01-01", ["price"])
    assert_rows(
        no_baseline_df.select("n_baseline", "ks_distance", "drifted"),
        [(0, None, None)] * 3,
    )
