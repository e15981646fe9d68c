"""Check that approximate reports stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from marketspark.reports import queries
from tests import brute_force
from tests.support import connect_duckdb, run_sql_definition


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_wait_percentiles_are_within_rank_error(spark, data_dir):
    order_customers = connect_duckdb(data_dir).sql(
        "FROM market_orders LEFT JOIN customers USING (customer_id)"
    )
    orders = run_sql_definition("order_wait_time", data_dir).dropna(subset="wait_time")
    waits_by_state = {}
    for order in orders.merge(order_customers.df(), on="order_id").itertuples():
        waits_by_state.setdefault(order.customer_state, []).append(order.wait_time)

    result = queries.approx_wait_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * len(waits_by_state)
    assert {row[:2] for row in result} == {
        (s, p) for s in waits_by_state for p in (50, 90, 95, 99)
    }
    for state, percentile, n, estimate in result:
        values = np.array(waits_by_state[state])
        assert n == len(values)
        assert (values < estimate - 1e-9).sum() <= (percentile / 100 + 0.002) * n + 1
        assert (values <= estimate + 1e-9).sum() >= (percentile / 100 - 0.002) * n - 1


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    purchases = connect_duckdb(data_dir).sql(
        "SELECT order_id, customer_id, date_trunc('month', order_purchase_timestamp) AS month"
        " FROM market_orders WHERE customer_id IS NOT NULL"
    )
    items = run_sql_definition("categorised_items", data_dir).merge(
        purchases.df(), on="order_id"
    )
    rows = queries.approx_distinct_customers(spark, data_dir).collect()
    result = {row[:2]: row[2:] for row in rows}
    groups = list(items.groupby(["category", "month"]))
    assert len(rows) == len(groups)
    cumulative_customers = {}
    for (category, month), group in groups:
        cumulative_customers.setdefault(category, set()).update(group.customer_id)
        quantity, monthly_count, cumulative_count = result[category, month.date()]
        assert quantity == len(group)
        assert monthly_count == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len(cumulative_customers[category]), rel=0.05, abs=2
        )


def test_popular_products_have_no_false_negatives(spark, data_dir):
    units = connect_duckdb(data_dir).sql(
        "SELECT product_id, count(*) FROM order_items GROUP BY ALL"
    )
    counts = {
        product: count for product, count in units.fetchall() if product is not None
    }
    total = sum(counts.values())
    result = queries.approx_popular_products(spark, data_dir).collect()
    assert {p for p, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in result
    }
    for product, estimate, total_units in result:
        assert counts[product] >= 0.0005 * total
        assert abs(estimate - counts[product]) <= 0.0005 * total
        assert total_units == total


def test_price_density_error_is_within_one_percent_of_peak(spark, data_dir):
    items = run_sql_definition("categorised_items", data_dir).dropna(subset="price")
    prices = {
        name: price
        for name, price in items.groupby("category").price
        if price.nunique() > 1
    }
    result = queries.approx_price_density(spark, data_dir).toPandas()
    assert set(result.category) == set(prices)
    for category, curve in result.sort_values("grid_index").groupby("category"):
        x, density = brute_force.density_curve(prices[category])
        assert curve.x.tolist() == pytest.approx(x, abs=1e-7)
        assert curve.density.tolist() == pytest.approx(
            density, abs=0.01 * density.max()
        )


def test_robust_centres_minimise_mean_distance(spark, data_dir):
    points = connect_duckdb(data_dir).sql(
        "FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL"
        " AND isfinite(geolocation_lat) AND isfinite(geolocation_lng)"
    )
    coords_by_prefix = {}
    for prefix, *coords in points.fetchall():
        coords_by_prefix.setdefault(prefix, []).append(coords)
    result = queries.zip_robust_centres(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (p, len(c)) for p, c in coords_by_prefix.items()
    )
    for prefix, _, lat, lng, mean_distance in result:
        distances = brute_force.great_circle_km((lat, lng), coords_by_prefix[prefix])
        assert mean_distance == pytest.approx(distances.mean(), abs=1e-6)
        min_mean_distance = brute_force.grid_search_min_mean_distance(
            coords_by_prefix[prefix]
        )
        assert mean_distance <= min_mean_distance + max(
            0.005 * min_mean_distance, 0.005
        )
