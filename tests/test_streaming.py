"""Tests for streaming jobs under crashes, restarts and late-arriving data."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketspark import Marketplace
from marketspark.registry import QUERIES
from marketspark.sources.schemas import ALL_TABLES
from marketspark.streaming import orders, reviews, sales
from marketspark.streaming.runtime import StreamJob
from tests.support import (
    assert_rows,
    at,
    create_market,
    settings,
    run_concurrently,
    write_files,
    write_table,
)

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
TWO_STAGE_QUERIES = ("stream_csv_seller_sales", "stream_seller_one_star_bursts")


def day(offset: float):
    return at("2024-01-01") + timedelta(days=offset)


def change(change_id, change_day, order_id, status, delivered=None, estimated=None):
    timestamps = [
        str(day(0)),
        None,
        None,
        *[offset and str(day(offset)) for offset in (delivered, estimated)],
    ]
    return (
        change_id,
        day(change_day),
        day(change_day),
        order_id,
        "c",
        status,
        *timestamps,
    )


class FileStreamSource:
    """A Parquet input directory for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir, table):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(ALL_TABLES[table]).parquet(
            str(self.folder)
        )

    def receive(self, *rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )
        return self.stream


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, FEW_PARTITIONS_CONF):
        yield


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"))


@pytest.fixture(scope="module")
def crashed_runs(spark, awkward_dir, tmp_path_factory):
    """Run each query, crashing every stage in its second micro-batch and then restarting.

    Return each query's final result and the batch labels processed by each of its stages.
    """
    original_start = StreamJob.start
    batch_labels = defaultdict(list)

    def start_with_injected_crash(job, stream, output_mode, write_batch):
        def write_batch_then_crash(batch_df, label):
            write_batch(batch_df, label)
            batch_labels[job.folder].append(label)
            if len(batch_labels[job.folder]) == 2:
                raise RuntimeError("crashed")

        return original_start(job, stream, output_mode, write_batch_then_crash)

    def run_with_restarts(name: str):
        query_dir = str(root / name)
        for _ in range(2 if name in TWO_STAGE_QUERIES else 1):
            with pytest.raises(StreamingQueryException, match="crashed"):
                QUERIES[name](spark, awkward_dir, query_dir)
        result = QUERIES[name](spark, awkward_dir, query_dir)
        return result, [
            labels
            for job_dir, labels in dict(batch_labels).items()
            if job_dir.startswith(f"{query_dir}/")
        ]

    root = tmp_path_factory.mktemp("crashes")
    with pytest.MonkeyPatch.context() as patch, settings(spark, FEW_PARTITIONS_CONF):
        patch.setattr(StreamJob, "start", start_with_injected_crash)
        return run_concurrently(run_with_restarts, STREAMING_QUERIES)


def test_running_job_applies_corrections_and_ignores_stale_changes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "order_feed")
    live_table = orders.wait_times(
        StreamJob(spark, str(tmp_path / "job"), "0 seconds"), source.stream
    )
    steps = [
        (change(2, 5, "o", "delivered", 5, 3), [("o", 2, 5, 3, 2)]),
        (change(3, 4, "o", "shipped"), [("o", 2, 5, 3, 2)]),
        (change(4, 5, "o", "canceled"), []),
    ]
    try:
        for row, expected in steps:
            source.receive(row)
            live_table.query.processAllAvailable()
            assert_rows(live_table.read(), expected)
    finally:
        live_table.query.stop()


def test_order_becomes_overdue_as_event_time_advances_and_clears_when_postponed(
    spark, tmp_path, job
):
    source = FileStreamSource(spark, tmp_path, "order_feed")
    steps = [
        (change(1, 3, "o", None, estimated=3), []),
        (change(2, 4.5, None, "created"), [("o", None, day(3), 1.5)]),
        (change(3, 4, "o", "shipped", estimated=9), []),
    ]
    for row, expected in steps:
        assert_rows(orders.overdue_orders(job, source.receive(row)).final(), expected)


def test_late_review_merges_two_bursts(spark, tmp_path, job):
    market = create_market(spark, order_items=[("o", "p", "s")] * 2)
    source = FileStreamSource(spark, tmp_path, "order_reviews")

    def process_reviews(*days):
        stream = source.receive(*[(f"r{n}", "o", 1, None, day(n)) for n in days])
        return reviews.one_star_bursts(job, stream, market).final()

    two_bursts = [("s", day(0), day(1), 2), ("s", day(15), day(22), 2)]
    assert_rows(process_reviews(0, 1, 15, 22, 29.001), two_bursts)
    assert_rows(process_reviews(8, 8, 1), [("s", day(0), day(22), 5)])


@pytest.mark.parametrize("in_first_order", ["s", "ijklmnopqs"])
def test_review_of_multiple_orders_is_deduplicated_per_seller(
    spark, tmp_path, job, in_first_order
):
    sellers_by_order = {"a": in_first_order, "b": "st", "c": "stu"}
    items = [
        (order, "p", seller)
        for order in sellers_by_order
        for seller in sellers_by_order[order]
    ]
    market = create_market(spark, order_items=items)
    source = FileStreamSource(spark, tmp_path, "order_reviews")

    def process_reviews(*order_ids):
        rows = [
            (f"r{n}", order, 1, None, day(n)) for order in order_ids for n in (0, 1)
        ]
        return reviews.one_star_bursts(job, source.receive(*rows), market).final()

    burst = (day(0), day(1), 2)
    assert_rows(process_reviews("a"), [(seller, *burst) for seller in in_first_order])
    assert_rows(
        process_reviews("b", "c"),
        [(seller, *burst) for seller in in_first_order + "tu"],
    )


@pytest.mark.parametrize(
    ("keep", "n_orders", "reads_per_order"),
    [
        (reviews.seller_review_cost, 3_000_000, 10),
        (reviews.one_star_bursts, 300_000, 60),
    ],
)
def test_micro_batch_reads_only_its_own_keys_from_state_store(
    spark, tmp_path, job, keep, n_orders, reads_per_order
):
    items_df = spark.range(n_orders).selectExpr(
        "string(id) order_id", "string(id % 499) seller_id"
    )
    market = Marketplace.from_frames(order_items=items_df)
    source = FileStreamSource(spark, tmp_path, "order_reviews")
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        keep(job, source.receive(), market).final()
    batch = [(f"r{n}", str(n * 293), 1, None, day(0)) for n in range(1000)]
    live_table = keep(job, source.receive(*batch), market)
    assert live_table.final().agg(F.sum("n_reviews")).first()[0] == 1000

    def sum_state_metric(metric: str) -> int:
        return sum(
            op.customMetrics[metric]
            for op in live_table.query.lastProgress.stateOperators
        )

    (seed_progress,) = [
        src
        for src in live_table.query.lastProgress.sources
        if "/seed/" in src.description
    ]
    assert (
        seed_progress.numInputRows == 0
        and sum_state_metric("rocksdbTotalBytesReadThroughIterator") == 0
    )
    assert 1000 <= sum_state_metric("rocksdbGetCount") <= 1000 * reads_per_order


def test_order_and_seller_state_is_bucketed(spark, tmp_path, job):
    # Order 0 has all sellers, and each of the other orders has one.
    columns = "string(greatest(id - 2999, 0)) order_id", "string(id % 3000) seller_id"
    market = Marketplace.from_frames(
        order_items=spark.range(60_000).selectExpr(*columns)
    )
    first_ts = at("1969-12-31 23:59:59.999999")
    last_ts = at("1970-01-03 02:30:00.000001")
    rows = (
        ("a", "0", 1, None, first_ts),
        ("b", "0", 1, None, last_ts),
        ("c", "8", 1, None, last_ts),
    )
    stream = FileStreamSource(spark, tmp_path, "order_reviews").receive(
        *rows, ("d", "none", 1, None, last_ts)
    )
    live_table = reviews.one_star_bursts(job, stream, market)
    assert_rows(
        live_table.final(),
        [(str(n), first_ts, last_ts, 2 + (n == 7)) for n in range(3000)],
    )

    def count_state_updates(query) -> int:
        batches = query.recentProgress
        return sum(
            op.numRowsUpdated for batch in batches for op in batch.stateOperators
        )

    assert (
        0 < count_state_updates(live_table.query) < 60_000 / 8
        and 0 < count_state_updates(live_table.follower) < 3000 / 8
    )


def test_state_updates_avoid_read_before_write(spark, tmp_path, job):
    market = create_market(
        spark, order_items=[(f"o{n}", "p", f"s{n % 5}") for n in range(500)]
    )
    rows = [(f"r{n}", f"o{n}", 1, None, day(0)) for n in range(500)]
    stream = FileStreamSource(spark, tmp_path, "order_reviews").receive(*rows)
    live_table = reviews.one_star_bursts(job, stream, market)
    assert_rows(live_table.final(), [(f"s{n}", day(0), day(0), 100) for n in range(5)])
    state_operators = [
        op for batch in live_table.query.recentProgress for op in batch.stateOperators
    ]
    reads, writes = (
        sum(op.customMetrics[metric] for op in state_operators)
        for metric in ("rocksdbGetCount", "rocksdbPutCount")
    )
    assert 0 < reads < 1.5 * writes


def test_bursts_ignore_incomplete_and_duplicate_reviews(spark, tmp_path, job):
    items = [
        ("o", "p", "s"),
        ("o", "p", "s"),
        ("o", "p", None),
        (None, "p", "t"),
        ("", "p", ""),
    ]
    market = create_market(spark, order_items=items)
    source = FileStreamSource(spark, tmp_path, "order_reviews")
    rows = [
        (f"r{n}", order, 1, None, day(n))
        for n in (0, 1)
        for order in ("o", "", None, "none")
    ]
    rows += [("undated", "o", 1, None, None), ("unscored", "o", None, None, day(2))]
    assert_rows(reviews.one_star_bursts(job, source.receive(), market).final(), [])
    for _ in range(2):
        result = reviews.one_star_bursts(
            job, source.receive(*rows, *rows), market
        ).final()
        assert_rows(result, [(seller, day(0), day(1), 2) for seller in ("s", "")])


def test_review_cost_buckets_state_and_writes_only_updated_sellers(
    spark, tmp_path, job
):
    market = create_market(
        spark, order_items=[(f"o{n}", "p", f"s{n}") for n in range(800)]
    )
    source = FileStreamSource(spark, tmp_path, "order_reviews")
    stream = source.receive(*[("r", f"o{n}", 1) for n in range(800)])
    live_table = reviews.seller_review_cost(job, stream, market)
    assert_rows(
        live_table.final(), [(f"s{n}", 1, 1.0, 1.0, 0.0, 100.0) for n in range(800)]
    )
    state_operators = live_table.query.lastProgress.stateOperators
    (aggregation_op,) = [
        op for op in state_operators if "transformWithState" in op.operatorName
    ]
    assert 0 < aggregation_op.numRowsUpdated < 800 / 8

    live_table = reviews.seller_review_cost(job, source.receive(("r", "o7", 5)), market)
    assert live_table.final().count() == 800
    written_df = spark.read.parquet(job.table("seller_review_cost").folders()[-1])
    assert_rows(written_df.drop("_deleted"), [("s7", 2, 3.0, 0.5, 0.5, 100.0)])


def test_review_cost_skips_nulls_and_counts_duplicates_and_out_of_range_scores(
    spark, tmp_path, job
):
    items = [
        ("o", "p", "s"),
        ("o", "p", "s"),
        ("o", "p", None),
        (None, "p", "t"),
        ("", "p", ""),
    ]
    market = create_market(spark, order_items=items)
    source = FileStreamSource(spark, tmp_path, "order_reviews")
    rows = [
        ("r", "o", 1),
        ("r", "o", 1),
        ("r", "o", None),
        ("r", None, 1),
        ("r", "none", 1),
    ]
    assert_rows(reviews.seller_review_cost(job, source.receive(), market).final(), [])
    stream = source.receive(*rows, ("r", "", -7), ("r", "", 7))
    expected = [("s", 2, 1.0, 1.0, 0.0, 200.0), ("", 2, 0.0, 0.0, 0.0, 0.0)]
    assert_rows(reviews.seller_review_cost(job, stream, market).final(), expected)


def test_review_cost_initializes_state_from_history_only_once(spark, tmp_path, job):
    historical_reviews = [("r", "o1", 1), ("r", "o2", 5)]
    items = [("o1", "p", "busy"), ("o2", "p", "quiet")]
    market = create_market(spark, order_items=items, order_reviews=historical_reviews)
    source = FileStreamSource(spark, tmp_path, "order_reviews")
    for score, n_reviews, cost in [(2, 2, 150), (3, 3, 190)]:
        stream = source.receive(("r", "o1", score))
        result = reviews.seller_review_cost(
            job, stream, market, history=market.reviews()
        ).final()
        expected = [("busy", n_reviews, cost), ("quiet", 1, 0)]
        assert_rows(
            result.select("seller_id", "n_reviews", "cost_of_reviews"), expected
        )


def test_item_files_are_ingested_once_and_orders_can_span_files(tmp_path, job):
    def process_files(files):
        input_glob = f"{write_files(tmp_path / 'landing', files)}/drop_*"
        return sales.seller_sales_from_files(job, input_glob, files_per_batch=5).final()

    first_drop = {"drop_1/order_items.csv": "order_id,seller_id,price\no1,s,2\n,s,3\n"}
    assert_rows(process_files(first_drop), [("s", 1, 1, 5)])
    second_drop = {"drop_2/order_items.csv": "seller_id,order_id\ns,o1\ns,o2\n"}
    assert_rows(
        process_files(second_drop | {"drop_2/other.csv": "a\n1\n"}), [("s", 2, 3, 5)]
    )
    assert job.table("order_items").read().count() == 4
