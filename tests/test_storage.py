"""Tests for table storage, the shared scratch directory and Parquet input loading."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from marketspark import Marketplace
from marketspark.jobs.product_tables import build_product_tables
from marketspark.plans import queries
from marketspark.sources.catalog import MissingInputError
from marketspark.sources.tables import KeyedTable, Table
from marketspark.sources.workspace import new_folder, shared_folder, temporary_table
from tests.support import assert_rows, at, frame, write_market

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "name with [brackets]"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])


def test_append_is_idempotent_on_replay(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), "first")
    table.append(spark.range(1), "second")
    assert_rows(table.append(spark.range(5), "first"), [(0,)])
    assert_rows(table.read(), [(0,), (0,)])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_merge_applies_latest_change_per_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    batches = [
        [("a", 1), ("b", 1), (None, 1), ("never", -1)],
        [("a", 2), ("b", -1), (None, 2)],
        [("b", 3), ("c", None)],
        [("a", -1)],
    ]
    for batch_id in (0, 1, 2, 3, 1):
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, batches[batch_id]),
            col("value") < 0,
            f"batch{batch_id}",
        )
    assert_rows(table.read(), [("b", 3), ("c", None), (None, 2)])
    assert len(table.folders()) <= compact_after


def test_replace_groups_deletes_stale_rows_in_replaced_groups(spark, tmp_path):
    schema = "team string, key int, value string"
    table = KeyedTable(spark, str(tmp_path), ["team", "key"])
    table.replace(
        frame(spark, schema, [(team, key, "old") for team in "abc" for key in (1, 2)])
    )
    teams_df = frame(spark, "team string", [("a",), ("b",)])
    table.replace_groups(teams_df, frame(spark, schema, [("a", 2, "new")]))
    assert_rows(table.read(), [("a", 2, "new"), ("c", 1, "old"), ("c", 2, "old")])
    with pytest.raises(ValueError, match="KeyedTable"):
        Table(spark, str(tmp_path)).read()


def test_inputs_are_cast_to_declared_types_and_missing_columns_raise(spark, tmp_path):
    columns = {
        "extra": [1],
        "price": pa.array([float("nan")], pa.float32()),
        "order_id": ["o"],
    }
    pq.write_table(pa.table(columns), tmp_path / "order_items.parquet")
    items_df = Marketplace.from_parquet(spark, str(tmp_path)).items("order_id", "price")
    assert items_df.dtypes == [("order_id", "string"), ("price", "double")]
    assert_rows(items_df, [("o", None)])
    with pytest.raises(MissingInputError, match="seller_id, freight_value"):
        queries.order_item_totals(spark, str(tmp_path))


def test_accepts_integer_ids_bigint_scores_and_timezone_aware_timestamps(
    spark, tmp_path
):
    timestamps = pa.array([at("2023-03-12 02:30")], pa.timestamp("us", "UTC"))
    columns = {
        "order_id": [7],
        "review_score": [5],
        "review_answer_timestamp": timestamps,
    }
    pq.write_table(pa.table(columns), tmp_path / "order_reviews.parquet")
    for use_source_schema, dtypes, order_id in [
        (False, ["string", "int"], "7"),
        (True, ["bigint"] * 2, 7),
    ]:
        reviews_df = Marketplace.from_parquet(
            spark, str(tmp_path), use_source_schema
        ).reviews(*columns)
        assert [dtype for _, dtype in reviews_df.dtypes] == [*dtypes, "timestamp_ntz"]
        assert_rows(reviews_df, [(order_id, 5, at("2023-03-12 02:30"))])


def test_custom_product_columns_propagate_to_output_tables_regardless_of_name(
    spark, tmp_path
):
    export_dir = write_market(
        tmp_path / "export",
        orders=[("o", "c", "delivered")],
        order_items=[("o", "1", "s", None, 10.0), ("o", "2", "s", None, 30.0)],
        order_reviews=[("r", "o", 5)],
        products=[("1", "a"), ("2", "a")],
        product_category_name_translation=[("a", "A")],
    )
    custom_columns = {
        "brand": ["x", None],
        "net `wt`.kg": [2.0, float("nan")],
        "Price": [1, 2],
    }
    for name, extra_columns in [("products", custom_columns), ("order_items", {})]:
        source = pq.read_table(f"{export_dir}/{name}.parquet")
        columns = (
            dict(zip(source.column_names, source.columns))
            | {"product_id": [1, 2]}
            | extra_columns
        )
        pq.write_table(pa.table(columns), f"{export_dir}/{name}.parquet")

    report_df = build_product_tables(spark, export_dir, str(tmp_path))
    actual = {name: tuple(stats) for _, name, *stats in report_df.collect()}
    expected = {
        "brand": (1, None),
        "net `wt`.kg": (2, 2),
        "own_Price": (2, 1.5),
        "price": (2, 20),
    }
    assert expected.items() <= actual.items() and len(actual) == 21
    economics_df = Table(spark, f"{tmp_path}/product_economics").read()
    assert_rows(economics_df.select("product_id", "brand"), [(1, "x"), (2, None)])
    assert (
        "product_id" not in Table(spark, f"{tmp_path}/category_summary").read().columns
    )
    assert "brand" not in queries.product_economics(spark, export_dir).columns


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_folder(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_table_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_table(spark.range(3)) as df:
        assert df.count() == 3
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert table_dir.exists()
        raise ZeroDivisionError
    assert table_dir.parent.exists() and not table_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_deletes_only_superseded_snapshots_from_current_run(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/000000001-snapshot-0a")
    table = Table(spark, str(tmp_path))
    *_, previous_df, latest_df = (
        table.replace(spark.range(n_rows)) for n_rows in (2, 3, 4, 5)
    )
    assert sorted(int(path.name[:9]) for path in tmp_path.iterdir()) == [1, 4, 5]
    assert (previous_df.count(), latest_df.count(), table.read().count()) == (4, 5, 5)
