"""Tests for the streaming jobs. Recovery is tested by failing after a batch is written but before Spark commits it, forcing a replay."""

import os
from collections import defaultdict
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from marketmart.sources.tables import DataFrameTables, RawTables
from marketmart.streaming import queries
from marketmart.streaming.feeds import replay_in_batches, read_feed, replay_export
from marketmart.streaming.job import STATE_STORE_SETTINGS
from marketmart.streaming.orders import (
    LateDeliveryMonitor,
    OrderStatusTracker,
    build_status_histories,
)
from marketmart.streaming.reviews import ReviewFileIngest
from marketmart.streaming.sales import DailyRevenue
from tests.marketplace import item, order, make_silver, update, write_export
from tests.support import (
    LARGE_DATA_SETTINGS,
    read_review_file,
    collect_sorted,
    settings,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_and_resume(make_job, feeds):
    """Fail a job after it writes its second micro-batch, then restart from the same checkpoint and return the new job."""
    failing_job = make_job()
    original_store = failing_job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("made-up outage")

    failing_job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        failing_job.catch_up(*feeds)
    restarted_job = make_job()
    restarted_job.catch_up(*feeds)
    return restarted_job


def test_review_files_are_ingested_exactly_once(spark, sample_dir, sample_db, tmp_path):
    def parse_timestamp(text):
        try:
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
            )
        except (TypeError, ValueError):
            return None

    csv_texts = sample_db.sql("SELECT csv_text FROM raw_review_files").fetchall()
    records = [
        record for (csv_text,) in csv_texts for record in read_review_file(csv_text)
    ]
    reviews_by_order = defaultdict(list)
    for _, review_id, order_id, score, _, _, created_at, answered_at in records:
        if order_id is not None:
            reviews_by_order[order_id].append(
                (
                    parse_timestamp(created_at),
                    parse_timestamp(answered_at),
                    review_id,
                    score,
                )
            )
    expected = []
    for order_id, candidates in sorted(reviews_by_order.items()):
        created_at, _, review_id, score = max(
            candidates, key=lambda review: [(v is not None, v) for v in review]
        )
        expected.append((order_id, len(candidates), review_id, score, created_at))

    feed = replay_in_batches(RawTables(spark, sample_dir), "review_files")
    job = crash_and_resume(lambda: ReviewFileIngest(spark, str(tmp_path)), [feed])
    valid_count = sum(record[0] for record in records)
    assert (job.bronze.read().count(), job.quarantine.read().count()) == (
        valid_count,
        len(records) - valid_count,
    )
    assert collect_sorted(job.result()) == expected
    assert (
        collect_sorted(queries.stream_review_file_ingest(spark, sample_dir)) == expected
    )


def test_updates_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_export(
        tmp_path / "feed" / "1.parquet",
        "order_updates",
        [update(1, 1, order("o1"))] * 50_000,
    )
    job = LateDeliveryMonitor(spark, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(tmp_path / "feed"), "order_updates"))
    query.awaitTermination()
    (dedupe_operator,) = [
        operator
        for operator in query.recentProgress[0].stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted(job.result(), "reports") == [(1,)] * 7


def test_status_path_orders_late_updates_by_event_time(spark, tmp_path):
    def ingest_updates(file_name, modified_at, *status_events):
        updates = [
            update(day, day, order("o1", status=status))
            for day, status in status_events
        ]
        write_export(tmp_path / "feed" / file_name, "order_updates", updates)
        os.utime(tmp_path / "feed" / file_name, (modified_at.timestamp(),) * 2)
        feed = read_feed(spark, str(tmp_path / "feed"), "order_updates")
        return collect_sorted(
            OrderStatusTracker(spark, str(tmp_path / "job")).catch_up(feed),
            "updates",
            "status_path",
        )

    initial_result = ingest_updates(
        "1.parquet",
        datetime(2017, 6, 1),
        (1, "approved"),
        (3, "approved"),
        (4, "delivered"),
    )
    assert initial_result == [(3, "approved>delivered")]
    result_after_backfill = ingest_updates(
        "2.parquet", datetime(2017, 4, 1), (2, None), (4, "delivered")
    )
    assert result_after_backfill == [(4, "approved>unknown>approved>delivered")]
    history = OrderStatusTracker(spark, str(tmp_path / "job")).history
    assert [history.row_count([part_id]) for part_id in history.parts()] == [3, 1]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_replay_export_gives_same_result_for_single_and_multiple_files(
    spark, tmp_path, monkeypatch
):
    updates = [
        update(day, day, order(order_id, status=str(day)))
        for day, order_id in enumerate(["o1", "o2", "o1"], 1)
    ]
    write_export(
        tmp_path / "one" / "raw_order_updates.parquet", "order_updates", updates
    )
    for file_index, row in enumerate(updates):
        write_export(
            tmp_path / "many" / "raw_order_updates.parquet" / f"{file_index}.parquet",
            "order_updates",
            [row],
        )

    for layout, batch_count in ("one", 1), ("many", 3):
        job = OrderStatusTracker(spark, str(tmp_path / layout / "job"))
        monkeypatch.setattr(job.history, "read", Mock(wraps=job.history.read))
        result_df = job.catch_up(
            replay_export(
                RawTables(spark, str(tmp_path / layout)), "order_updates", batch_bytes=1
            )
        )
        assert collect_sorted(result_df, "order_id", "status_path") == [
            ("o1", "1>3"),
            ("o2", "2"),
        ]
        # Each batch reads its own history part. The only extra read is the part containing o1's other update.
        assert sum(
            len(call.args[0]) for call in job.history.read.call_args_list
        ) == batch_count + (batch_count > 1)


def test_status_history_handles_skewed_order_without_collecting_all_updates(spark):
    updates_df = spark.range(0, 12_000_000, numPartitions=8).selectExpr(
        "'o1' AS order_id",
        "timestamp_ntz'2017-03-01 10:00:00' AS updated_at",
        "id AS update_id",
        "if(id = 7000000, NULL, 'shipped') AS order_status",
    )
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "8"}):
        assert collect_sorted(
            build_status_histories(updates_df), "updates", "status_path"
        ) == [(12_000_000, "shipped>unknown>shipped")]


def test_daily_revenue_includes_unmatched_item_once_its_order_arrives(spark, tmp_path):
    def write_feed_file(file_name, *items):
        write_export(tmp_path / file_name, "order_items", list(items))
        (tmp_path / "feed").mkdir(exist_ok=True)
        os.link(tmp_path / file_name, tmp_path / "feed" / file_name)

    def set_silver_orders(*order_ids):
        table_overrides["orders"] = make_silver(
            spark, orders=list(map(order, order_ids))
        ).read("orders")

    def make_job():
        silver = DataFrameTables(table_overrides, make_silver(spark))
        return DailyRevenue(
            spark,
            str(tmp_path / "job"),
            silver,
            silver_version=lambda: table_overrides["orders"],
        )

    table_overrides = {}
    set_silver_orders("o1")
    write_feed_file(
        "1.parquet", item("o1", price=1), item("o2", price=20), item("o3", price=300)
    )
    feed = read_feed(spark, str(tmp_path / "feed"), "order_items")
    assert collect_sorted(make_job().catch_up(feed), "total_revenue") == [(1,)]

    set_silver_orders("o1", "o2")
    job = make_job()
    query = job.start(feed, every="100 milliseconds")
    try:
        assert collect_sorted(job.result(), "total_revenue") == [(21,)]
        set_silver_orders("o1", "o2", "o3")
        write_feed_file("2.parquet", item("o2", price=20), item("o3", 2, price=4000))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "total_items_sold", "total_revenue") == [
        (4, 4321)
    ]
