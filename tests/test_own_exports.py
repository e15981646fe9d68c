"""Tests for exports with custom timestamp formats and extra columns. All records are synthetic."""

import pytest

from marketspark import Marketplace
from marketspark.functions.time_formats import TimeFormat
from marketspark.jobs import ingest
from marketspark.jobs.seller_table import build_seller_table
from marketspark.operators.format_vote import infer_time_formats
from marketspark.plans import sellers
from marketspark.sources.csv_exports import CsvExports
from marketspark.sources.schemas import SELLERS
from marketspark.sources.tables import Table
from tests.support import assert_rows, at, frame, write_files

# DST starts on this date in the session time zone, so clocks skip from 2:00 to 3:00.
TIMESTAMP_FORMAT_CASES = {
    "2023-03-12 02:30:15": "2023-03-12 02:30:15",
    "2023-03-12T02:30:15": "2023-03-12 02:30:15",
    "2023-03-12 02:30:15.250000": "2023-03-12 02:30:15.25",
    "2023-03-12T02:30:15.123456789Z": "2023-03-12 02:30:15.123456",
    "2023-03-12": "2023-03-12",
    "2023/3/12 2:30": "2023-03-12 02:30",
    "3/12/2023 2:30:15": "2023-03-12 02:30:15",
    "12.03.2023 02:30": "2023-03-12 02:30",
    "20230312": "2023-03-12",
}


def test_infers_timestamp_format_per_column(spark):
    columns = [f"c{index}" for index in range(len(TIMESTAMP_FORMAT_CASES))]
    invalid_rows = [
        [value] * len(columns)
        for value in (None, "soon", "2023-02-30", "0000-01-01", "12")
    ]
    raw_df = frame(
        spark,
        ", ".join(f"{name} string" for name in columns),
        [*invalid_rows, list(TIMESTAMP_FORMAT_CASES)],
    )
    formats = infer_time_formats(raw_df, columns)
    parsed_df = raw_df.select(*[formats[name].read(raw_df[name]) for name in columns])
    assert_rows(
        parsed_df,
        [
            map(at, TIMESTAMP_FORMAT_CASES.values()),
            *[[None] * len(columns)] * len(invalid_rows),
        ],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["01/02/2023"] * 500 + ["13/02/2023"], TimeFormat("d/M/yyyy", "")),
        (["01/02/2023"] * 500, TimeFormat("M/d/yyyy", "")),
        (
            ["1.2.2023", "2.2.2023"] + ["2023-01-05T10:00"] * 3,
            TimeFormat("yyyy-MM-dd", "THH:mm"),
        ),
        (
            ["2023-01-05 10:00:00"] * 9 + ["2023-01-05 10:00:00.5"],
            ("yyyy-MM-dd", " H:mm:ss[.S]"),
        ),
        (["never", None], None),
    ],
    ids=[
        "one day decides",
        "tie",
        "rows outvote spellings",
        "rare fraction",
        "no time",
    ],
)
def test_format_inference_uses_all_values(spark, values, expected):
    raw_df = frame(spark, "value string", zip(values)).repartition(4)
    assert infer_time_formats(raw_df, ["value"]).get("value") == expected


def test_loads_infer_formats_only_when_enabled(spark, tmp_path):
    items_csv = "shipping_limit_date\n2023-01-05\n2023-01-06\n2023-01-07 10:00:00\n"
    input_dir = write_files(tmp_path / "in", {"order_items.csv": items_csv})
    without_inference, with_inference = (
        CsvExports(spark, input_dir, infer_times=infer) for infer in (False, True)
    )
    assert_rows(
        without_inference.marketplace().items("shipping_limit_date").dropna(),
        [(at("2023-01-07 10"),)],
    )
    report_df = ingest.load_lenient(with_inference, f"{tmp_path}/lenient").filter(
        "n_rejected > 0"
    )
    assert report_df.first()[4:] == (1, None, at("2023-01-05"), at("2023-01-06"))
    bad_values_df = ingest.load_strict(with_inference, f"{tmp_path}/strict").bad_values
    assert_rows(bad_values_df.select("bad_value"), [("2023-01-07 10:00:00",)])


def test_extra_seller_columns_are_preserved_and_used_in_deduplication(spark):
    rows = [("s", 1, "c", "X", None), ("s", 2, "c", "X", None), ("s", 2, "c", "X", 7)]
    sellers_df = frame(spark, f"{SELLERS.toDDL()}, `floor.no` int", rows)
    features_df = sellers.features(
        Marketplace.from_frames(own_schema=True, sellers=sellers_df)
    )
    assert_rows(features_df, [("s", "c", "X", None), ("s", "c", "X", 7)])
    assert_rows(
        sellers.features(Marketplace.from_frames(sellers=sellers_df)), [("s", "c", "X")]
    )


def test_rerun_overwrites_seller_table_from_custom_export(spark, tmp_path):
    files = {
        "orders.csv": (
            "order_id,order_status,order_purchase_timestamp,order_approved_at,"
            "order_delivered_carrier_date,order_delivered_customer_date\n"
            "o,delivered,2023-01-05T12:00:00,5.1.2023,2023-01-07 12:00:00.000000,1/9/2023 0:00\n"
        ),
        "order_items.csv": "order_id,seller_id,shipping_limit_date,price\no,s,2023-01-06,10\n",
    }
    for seller_lines in (
        "gone,1,,,\ns,9,,,",
        "s,1,north,3,\ns,2,north,03,NA\ns,3,NA,3,",
    ):
        files["sellers.csv"] = (
            f"seller_id,seller_zip_code_prefix,zone,zone,note\n{seller_lines}\n"
        )
        build_seller_table(
            spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
        )
    economics_df = Table(spark, f"{tmp_path}/out/seller_economics").read()
    assert economics_df.dtypes[3:6] == [
        ("zone", "string"),
        ("zone.1", "bigint"),
        ("note", "string"),
    ]
    result = economics_df.select(
        "zone", "`zone.1`", "delay_to_carrier", "wait_time", "date_first_sale"
    )
    assert_rows(
        result, [(zone, 3, 1.5, 3.5, at("2023-01-05")) for zone in ("north", None)]
    )
