"""Tests for holdout accuracy of the predictive models and invariants of clusters and topics."""

import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest

from marketspark import Marketplace
from marketspark.models import (
    churn,
    delivery_forecast,
    one_star_risk,
    queries,
    sentiment,
)
from marketspark.models.training import TRAINING_CUTOFF, ModelStore
from marketspark.sources.schemas import APPROVED_AT, DELIVERED_AT, PURCHASED_AT
from tests import brute_force
from tests.support import (
    copy_market_with_overrides,
    assert_rows,
    at,
    connect_duckdb,
    run_sql_definition,
    frame,
    create_market,
    write_market,
)

POST_CUTOFF_ORDERS_SQL = f"(SELECT order_id FROM market_orders WHERE order_purchase_timestamp >= '{TRAINING_CUTOFF}')"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_one_star_risk_beats_base_rate_and_can_be_reloaded(
    spark, sample, sample_dir, tmp_path
):
    result = queries.one_star_risk(spark, sample_dir, str(tmp_path))
    scored = result.toPandas().set_index("order_id")
    labels = (
        run_sql_definition("order_training", sample_dir)
        .groupby("order_id")
        .dim_is_one_star.max()
    )
    is_holdout = labels.index.isin(
        connect_duckdb(sample_dir).sql(POST_CUTOFF_ORDERS_SQL).df().order_id
    )
    assert scored.is_one_star.to_dict() == labels[is_holdout].to_dict()
    assert len(scored) >= 500 and scored.probability.between(0, 1).all()
    brier_score = ((scored.probability - scored.is_one_star) ** 2).mean()
    assert (
        brier_score
        <= 0.92 * ((labels[~is_holdout].mean() - scored.is_one_star) ** 2).mean()
    )

    model = ModelStore(spark, f"{tmp_path}/one_star_risk").load()
    rescored_df = one_star_risk.predict(
        model, one_star_risk.build_delivery_inputs(sample)
    )
    assert (
        result.drop("is_one_star")
        .subtract(rescored_df.select("order_id", "probability"))
        .isEmpty()
    )


def test_one_star_risk_does_not_leak_holdout_labels(spark, awkward_dir, tmp_path):
    flipped_score_expr = f"if(order_id IN {POST_CUTOFF_ORDERS_SQL}, 6 - review_score, review_score) AS review_score"
    modified_dir = copy_market_with_overrides(
        awkward_dir, tmp_path, order_reviews=flipped_score_expr
    )
    before_df, after_df = (
        queries.one_star_risk(spark, path) for path in (awkward_dir, modified_dir)
    )
    assert_rows(after_df.drop("is_one_star"), before_df.drop("is_one_star").collect())


def test_forecast_beats_mean_baseline_and_can_be_reloaded(
    spark, sample, sample_dir, tmp_path
):
    result = queries.delivery_time_forecast(spark, sample_dir, str(tmp_path))
    forecasts = result.toPandas()
    orders = connect_duckdb(sample_dir).sql("FROM market_orders").df()
    holdout = orders[orders.order_purchase_timestamp >= TRAINING_CUTOFF]
    assert sorted(forecasts.order_id) == sorted(holdout.order_id)
    assert np.isfinite(forecasts.predicted_wait_time).all()
    assert (forecasts.predicted_wait_time >= 0).all()

    wait_times = run_sql_definition("order_wait_time", sample_dir).merge(
        orders, on="order_id"
    )
    is_train = (wait_times[PURCHASED_AT] < TRAINING_CUTOFF) & (
        wait_times[DELIVERED_AT] < TRAINING_CUTOFF
    )
    labelled = forecasts.dropna()
    rmse = np.sqrt(((labelled.predicted_wait_time - labelled.wait_time) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((wait_times.wait_time[is_train].mean() - labelled.wait_time) ** 2).mean()
    )
    assert len(labelled) >= 500 and rmse <= 0.97 * baseline_rmse

    model = ModelStore(spark, f"{tmp_path}/delivery_time_forecast").load()
    rescored_df = delivery_forecast.predict(model, delivery_forecast.examples(sample))
    assert result.subtract(rescored_df.select(*result.columns)).isEmpty()


def test_forecast_does_not_leak_post_purchase_data(spark, awkward_dir, tmp_path):
    post_purchase_fields = [
        "status",
        "approved_at",
        "delivered_carrier_date",
        "delivered_customer_date",
    ]
    mask_exprs = [
        f"if(order_id IN {POST_CUTOFF_ORDERS_SQL}, NULL, order_{c}) AS order_{c}"
        for c in post_purchase_fields
    ]
    modified_dir = copy_market_with_overrides(
        awkward_dir, tmp_path, market_orders=", ".join(mask_exprs)
    )
    before_df, after_df = (
        queries.delivery_time_forecast(spark, path).drop("wait_time")
        for path in (awkward_dir, modified_dir)
    )
    assert_rows(after_df, before_df.dropna().collect())


def test_churn_risk_beats_base_rate_and_can_be_reloaded(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    result = queries.seller_churn_risk(spark, data_dir, str(tmp_path))
    expected_labels = connect_duckdb(data_dir).sql(
        "SELECT seller_id, (count_if(days >= 0 AND days < 90) = 0)::INT"
        f" FROM (SELECT seller_id, epoch(order_approved_at - '{TRAINING_CUTOFF}'::TIMESTAMP) / 86400 AS days"
        "  FROM order_items JOIN market_orders USING (order_id) WHERE seller_id IS NOT NULL)"
        " GROUP BY seller_id HAVING bool_or(days >= -90 AND days < 0)"
    )
    assert_rows(result.drop("probability"), expected_labels.fetchall())
    scored = result.toPandas()
    assert len(scored) >= 500 and scored.probability.between(0, 1).all()
    assert (
        (scored.probability - scored.churned) ** 2
    ).mean() <= 0.92 * scored.churned.var(ddof=0)

    model = ModelStore(spark, f"{tmp_path}/seller_churn_risk").load()
    examples_df = churn.build_examples(
        Marketplace.from_parquet(spark, data_dir), [at(TRAINING_CUTOFF)]
    )
    assert_rows(
        churn.predict(model, examples_df).select(*result.columns), result.collect()
    )


def test_churn_risk_does_not_leak_post_cutoff_sales_or_deliveries(
    spark, sample_dir, tmp_path
):
    mask_exprs = [
        f"if({c} >= '{TRAINING_CUTOFF}', NULL, {c}) AS {c}"
        for c in (APPROVED_AT, DELIVERED_AT)
    ]
    modified_dir = copy_market_with_overrides(
        sample_dir, tmp_path, market_orders=", ".join(mask_exprs)
    )
    before_df, after_df = (
        queries.seller_churn_risk(spark, path) for path in (sample_dir, modified_dir)
    )
    assert_rows(after_df.drop("churned"), before_df.drop("churned").collect())
    assert after_df.where("churned = 0").isEmpty()


def test_churn_probability_defaults_to_half_without_history(spark, tmp_path):
    approval_dates = {
        "just": "2023-06-03",
        "next": "2023-09-01",
        "beyond": "2023-11-30",
    }
    sales = [
        ("just", "s"),
        ("next", "s"),
        ("just", "t"),
        ("beyond", "t"),
        ("next", "new"),
    ]
    data_dir = write_market(
        tmp_path,
        orders=[
            (order_id, None, None, None, at(date))
            for order_id, date in approval_dates.items()
        ],
        order_items=[(order_id, "p", seller_id) for order_id, seller_id in sales],
    )
    assert_rows(
        queries.seller_churn_risk(spark, data_dir), [("s", 0, 0.5), ("t", 1, 0.5)]
    )


def test_sentiment_beats_length_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    scored = queries.review_comment_sentiment(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    holdout = (
        connect_duckdb(sample_dir)
        .sql(
            "SELECT review_id, review_comment_message AS text, length(text) AS length,"
            " CASE WHEN review_score BETWEEN 1 AND 5 THEN (review_score <= 2)::INT END AS is_negative"
            " FROM order_reviews WHERE review_comment_message <> ''"
            f" AND (is_negative IS NOT NULL AND review_answer_timestamp < '{TRAINING_CUTOFF}') IS NOT TRUE"
        )
        .df()
    )
    assert sorted(scored.review_id) == sorted(holdout.review_id)
    assert scored.probability.between(0, 1).all()
    labelled = scored.dropna(subset="is_negative")
    baseline = holdout.dropna()
    model_auc = brute_force.roc_auc(labelled.probability, labelled.is_negative)
    assert (
        model_auc >= brute_force.roc_auc(baseline.length, baseline.is_negative) + 0.05
    )

    model = ModelStore(spark, f"{tmp_path}/review_comment_sentiment").load()
    comments_df = frame(spark, "review_comment_message string", zip(holdout.text))
    assert_rows(
        sentiment.predict(model, comments_df).select("probability"),
        zip(scored.probability),
    )


def test_sentiment_does_not_truncate_long_comments(spark):
    # The review comments are synthetic.
    rows = [("r", "o", 1, "broken box"), ("r", "o", 5, "lovely box")] * 5
    model = sentiment.train(
        sentiment.examples(create_market(spark, order_reviews=rows))
    )
    texts = ["box " * 10_000 + "BROKEN", "📦", "box " * 10_000 + "lovely"]
    scored_df = sentiment.predict(
        model, frame(spark, "review_comment_message string", zip(texts))
    )
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        [6 / 7, 1 / 2, 1 / 7]
    )


def test_model_store_skips_partially_saved_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    model = sentiment.train(sentiment.examples(create_market(spark)))
    store.save(model)
    (tmp_path / "000000002-stopped" / "metadata").mkdir(parents=True)
    assert store.load().uid == model.uid


def test_sellers_are_assigned_to_nearest_centroid(spark, data_dir):
    sellers = run_sql_definition("seller_training", data_dir).drop_duplicates(
        "seller_id"
    )
    sellers = sellers.set_index("seller_id").assign(
        quantity=lambda pdf: np.log(pdf.quantity)
    )
    feature_cols = [
        "delay_to_carrier",
        "wait_time",
        "review_score",
        "months_on_platform",
        "quantity",
    ]
    features = sellers[feature_cols].dropna().sort_index()
    scaled = ((features - features.mean()) / features.std()).fillna(0)

    result = (
        queries.seller_segments(spark, data_dir)
        .toPandas()
        .set_index("seller_id")
        .sort_index()
    )
    assert list(result.index) == list(scaled.index)
    sizes = result.groupby("segment_id").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    centroids = scaled.groupby(result.segment_id).mean()
    distances = np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2)
    assert (distances.argmin(axis=1) + 1 == result.segment_id).all()
    assert np.allclose(
        result.distance_to_centre, distances.min(axis=1), rtol=0, atol=1e-8
    )
    assert (result.distance_to_centre**2).sum() <= 0.6 * (scaled.values**2).sum()


def test_hubs_are_near_weighted_centroids_and_beat_top_prefix_baseline(spark, data_dir):
    order_counts = connect_duckdb(data_dir).sql(
        "SELECT customer_zip_code_prefix AS geolocation_zip_code_prefix, count(*) AS n_orders"
        " FROM market_orders JOIN customers USING (customer_id) GROUP BY ALL"
    )
    demand = (
        run_sql_definition("zip_centroids", data_dir).dropna().merge(order_counts.df())
    )
    demand = demand.set_index("geolocation_zip_code_prefix").sort_index()
    positions = demand[["geolocation_lat", "geolocation_lng"]]
    result = queries.delivery_hub_placement(spark, data_dir).toPandas()
    result = result.set_index("customer_zip_code_prefix").sort_index()
    assert result.n_orders.to_dict() == demand.n_orders.to_dict()

    def compute_nearest_hub_km(hubs):
        return brute_force.great_circle_km(positions.values[:, None], hubs.values).min(
            axis=1
        )

    hubs = (
        result[["hub_id", "hub_lat", "hub_lng"]].drop_duplicates().set_index("hub_id")
    )
    assert sorted(hubs.index) == list(
        range(1, 1 + min(10, len(positions.drop_duplicates())))
    )
    assert np.allclose(
        result.distance_km, compute_nearest_hub_km(hubs), rtol=0, atol=1e-6
    )
    for hub_id, cluster in result.groupby("hub_id"):
        centroid = np.average(
            positions.loc[cluster.index], axis=0, weights=cluster.n_orders
        )
        assert brute_force.great_circle_km(centroid, hubs.loc[hub_id]) <= 5
    baseline_km = compute_nearest_hub_km(
        positions.loc[demand.n_orders.nlargest(10).index]
    )
    assert (
        result.distance_km**2 @ result.n_orders
        <= baseline_km**2 @ result.n_orders + 1e-9
    )


def generate_words(prefix: str, count: int) -> list[str]:
    return [
        prefix + "".join(suffix)
        for suffix in islice(product(ascii_lowercase, repeat=2), count)
    ]


@pytest.mark.parametrize(
    "query", [queries.one_star_risk, queries.delivery_time_forecast]
)
def test_empty_training_set_raises(spark, empty_dir, query):
    with pytest.raises(ValueError, match="to learn from"):
        query(spark, empty_dir)


@pytest.mark.parametrize("n_known", [1, 3])
def test_models_train_on_a_few_identical_orders(spark, tmp_path, n_known):
    def make_order(order_id, year):
        purchased_at = at(f"{year}-01-01")
        delivered_at = at(f"{year}-01-05")
        return (
            order_id,
            None,
            "delivered",
            purchased_at,
            None,
            None,
            delivered_at,
            delivered_at,
        )

    orders = [
        *(make_order(f"known{n}", 2023) for n in range(n_known)),
        make_order("new", 2024),
    ]
    data_dir = write_market(
        tmp_path,
        orders=orders,
        order_items=[(row[0],) for row in orders],
        order_reviews=[("r", row[0], 5) for row in orders],
    )
    assert_rows(queries.one_star_risk(spark, data_dir), [("new", 0, 0)])
    assert_rows(queries.delivery_time_forecast(spark, data_dir), [("new", 4, 4)])
