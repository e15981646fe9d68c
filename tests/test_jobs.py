"""Tests for batch job restarts, replays and late-arriving data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marketspark import Marketplace
from marketspark.definitions import build_definition_sql
from marketspark.jobs import queries
from marketspark.jobs.feature_build import build_feature_tables
from marketspark.jobs.order_feed import (
    OrderStore,
    SellerStore,
    split_by_arrival_time,
    upsert_orders,
)
from marketspark.plans import categories
from marketspark.sources.schemas import MARKET_TABLES, UNIQUE_KEYS
from marketspark.sources.tables import Table
from tests.support import (
    assert_matches_definition,
    assert_rows,
    at,
    connect_duckdb,
    create_market,
    write_files,
    write_market,
)


def load_exported_tables(data_dir):
    """Load typed rows from the archived exports, dropping rows with null or conflicting keys."""
    connection = connect_duckdb(data_dir)
    lines_sql = f"SELECT table_name, file_path, record_no FROM ({build_definition_sql('csv_lines')})"
    records = {
        record_key: {}
        for record_key in connection.sql(f"{lines_sql} WHERE record_no > 0").fetchall()
    }
    fields = connection.sql(build_definition_sql("csv_typed_values")).fetchall()
    for (
        path,
        record_no,
        table,
        column,
        text,
        sql_type,
        timestamp,
        number,
        is_rejected,
    ) in fields:
        if not is_rejected:
            by_type = {"VARCHAR": text, "TIMESTAMP": timestamp, "DOUBLE": number}
            records[table, path, record_no][column] = (
                by_type[sql_type] if sql_type in by_type else int(number)
            )

    tables = {
        name: [row for record_key, row in records.items() if record_key[0] == name]
        for name in MARKET_TABLES
    }
    for name, key in UNIQUE_KEYS.items():
        rows_by_key = {}
        for row in tables[name]:
            rows_by_key.setdefault(row.get(key), set()).add(frozenset(row.items()))
        rows_by_key.pop(None, None)
        tables[name] = [dict(*rows) for rows in rows_by_key.values() if len(rows) == 1]
    return tables


def test_restarted_build_skips_completed_tables_unless_exports_change(
    spark, tmp_path, monkeypatch
):
    customers_csv = (
        "customer_id,customer_zip_code_prefix\nc1,1\nc1,1.0\nc2,1\nc2,2\n,3\n"
    )
    files = {"customers.csv": customers_csv, "order_reviews.csv": "review_id\nr1\n"}
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"

    def list_completed_dirs():
        return {
            marker.parent.relative_to(output_dir)
            for marker in output_dir.rglob("_SUCCESS")
        }

    failing_df = spark.sql("SELECT int(raise_error('stopped'))")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(categories, "summary", lambda _: failing_df)
        build_feature_tables(spark, input_dir, str(output_dir))
    assert not Table(spark, f"{output_dir}/category_summary").exists()
    completed_before = list_completed_dirs()

    build_feature_tables(spark, input_dir, str(output_dir))
    assert [path.parent for path in list_completed_dirs() - completed_before] == [
        Path("category_summary")
    ]
    quarantined_df = Table(spark, f"{output_dir}/quarantine/customers").read()
    assert_rows(
        quarantined_df.select(quarantined_df.columns[:2]),
        [("c2", 1), ("c2", 2), (None, 3)],
    )
    assert_rows(
        Table(spark, f"{output_dir}/unique/customers").read(), [("c1", 1, None, None)]
    )

    write_files(tmp_path / "in", {"order_reviews.csv": "review_id\nr1\nr2\n"})
    build_feature_tables(spark, input_dir, str(output_dir))
    assert Table(spark, f"{output_dir}/review_training").read().count() == 2


def test_archive_build_reruns_only_when_a_record_changes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/out/feature_tables_from_csv/review_training")
    versions = []
    for review_id in ("r1", "r1", "r2"):
        lines = enumerate(["review_id", review_id])
        records = [("drop_1/order_reviews.csv", *line) for line in lines]
        data_dir = write_market(tmp_path / "in", csv_records=records)
        queries.feature_tables_from_csv(spark, data_dir, f"{tmp_path}/out")
        assert_rows(table.read().select("review_id"), [(review_id,)])
        versions.append(table.folders())
    assert versions[0] == versions[1] != versions[2]


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    market = Marketplace.from_parquet(spark, awkward_dir)
    batches = split_by_arrival_time(market.order_feed(), 3)
    assert sum(batch.count() for batch in batches) == market.order_feed().count()
    for batch in [*reversed(batches), batches[-1]]:
        store = OrderStore(spark, str(tmp_path))
        store.start_from(market.orders())
        store.merge(batch)
    assert_matches_definition(store.read(), "order_feed_upsert", awkward_dir)
    null_key_rows = (
        market.order_feed().filter(col("order_id").isNull()).distinct().collect()
    )
    assert null_key_rows
    assert_rows(store.quarantine.read(), null_key_rows)


def test_refresh_inserts_updates_and_deletes_only_affected_sellers(spark, tmp_path):
    day = at("2024-01-01")
    old_statuses = {"enters": "shipped"} | dict.fromkeys(
        ["leaves", "changes", "rests"], "delivered"
    )
    new_statuses = {"enters": "delivered", "leaves": "canceled", "changes": "delivered"}
    timestamps = ["2024-01-01 00:00:00"] * 3 + ["2024-01-04 00:00:00"]
    market = create_market(
        spark,
        orders=[
            (name, "c", status, day, day, day, day)
            for name, status in old_statuses.items()
        ],
        order_items=[(name, "p", name) for name in old_statuses],
        sellers=zip(old_statuses),
        order_feed=[
            (1, day, day, name, "c", status, *timestamps)
            for name, status in new_statuses.items()
        ],
    )
    store = SellerStore(spark, str(tmp_path))
    store.start_from(market)
    assert_rows(store.read().select("seller_id"), zip(["leaves", "changes", "rests"]))

    feed_df = market.order_feed()
    for _ in range(2):
        store.refresh(
            market.replacing(orders=upsert_orders(market.orders(), feed_df)), feed_df
        )
        result = store.read().select("seller_id", "wait_time", "refreshed")
        assert_rows(
            result, [("enters", 3, True), ("changes", 3, True), ("rests", 0, False)]
        )
    written_df = spark.read.parquet(
        *Table(spark, f"{tmp_path}/seller_economics").folders()[1:]
    )
    assert {row.seller_id for row in written_df.collect()} == set(new_statuses)
