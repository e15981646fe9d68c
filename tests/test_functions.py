import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from marketspark.functions.parsing import MISSING_MARKERS, null_if_missing, parse
from marketspark.functions.sphere import EARTH_RADIUS_KM, Position, distance_km
from marketspark.functions.times import (
    billing_months_between,
    days_interval,
    days_between,
    hour_start,
)
from tests.support import assert_rows, at, frame

HALF_CIRCUMFERENCE = math.pi * EARTH_RADIUS_KM
A = Position("lat_a", "lng_a")
B = Position("lat_b", "lng_b")
COORDINATE_PAIRS_SCHEMA = "lat_a double, lng_a double, lat_b double, lng_b double"


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {
                "4.0": 4,
                "00100": 100,
                "+7": 7,
                "-2.": -2,
                "1e3": 1000,
                "2147483647": 2**31 - 1,
            },
            ["4.5", "2147483648", "3e9", "1e-30", " 4", "4\n", "0x10", "４", "five"],
        ),
        (
            LongType(),
            {"9223372036854775807": 2**63 - 1, "9007199254740993.0": 2**53 + 1},
            ["9223372036854775808", "9007199254740993.5", "1e999999999"],
        ),
        (
            DoubleType(),
            {".5": 0.5, "5.": 5.0, "-1.5E-2": -0.015},
            ["1d", "1f", "Infinity", "inf", "1e999", "1,5", "1.2.3", "$ 9", ".", "1e"],
        ),
        (
            TimestampNTZType(),
            {text: at(text) for text in ("2024-02-29 23:59:59", "2023-03-12 02:30:00")},
            [
                "2023-02-29 00:00:00",
                "2023-01-01 24:00:00",
                "0000-01-01 00:00:00",
                "2023-1-1 00:00:00",
                "2023-01-01T00:00:00",
                "2023-01-01 00:00:00.5",
                "2023-01-01",
            ],
        ),
    ],
)
def test_parsing(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    df = frame(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parse("text", data_type)).collect()) == expected


def test_only_exact_missing_markers_become_null(spark):
    non_markers = [" ", "NA ", "none", "Null"]
    df = frame(
        spark, "text string", [(text,) for text in (*MISSING_MARKERS, *non_markers)]
    )
    assert_rows(
        df.select(null_if_missing("text").alias("text")).dropna(), zip(non_markers)
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamps = [(at("2023-03-12 02:30"), at("2023-03-13 02:30:00.864"))]
    df = frame(spark, "a timestamp_ntz, b timestamp_ntz", timestamps)
    result = df.select(days_between("a", "b"), hour_start("a"))
    assert_rows(result, [(1.00001, at("2023-03-12 02:00"))])


def test_billing_months_round_half_to_even(spark):
    expected = {14: 0, 15: 0, 16: 1, 45: 2, 75: 2, 76: 3, 105: 4}
    df = frame(
        spark, "start timestamp_ntz, n int", [(at("2023-01-01"), n) for n in expected]
    )
    months = billing_months_between("start", col("start") + days_interval(col("n")))
    assert_rows(df.select("n", months), expected.items())


def test_distance_is_null_when_a_coordinate_is_null(spark):
    pairs = [(None, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None), (0.0, 0.0, 0.0, 90.0)]
    df = frame(spark, COORDINATE_PAIRS_SCHEMA, pairs)
    assert_rows(
        df.select(distance_km(A, B)), [(None,), (None,), (HALF_CIRCUMFERENCE / 2,)]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 2), min_size=30)
)
def test_distance_is_symmetric_and_bounded(spark, pairs):
    antipode = Position(-col(A.lat), col(A.lng) + 180)
    distances = [
        distance_km(*endpoints) for endpoints in [(A, B), (B, A), (A, A), (A, antipode)]
    ]
    for a_to_b, b_to_a, a_to_a, a_to_antipode in (
        frame(spark, COORDINATE_PAIRS_SCHEMA, pairs).select(*distances).collect()
    ):
        assert 0 <= a_to_b <= HALF_CIRCUMFERENCE
        assert (b_to_a, a_to_a) == (a_to_b, 0)
        assert a_to_antipode == pytest.approx(HALF_CIRCUMFERENCE, abs=1e-3)
