"""Entry points that replay raw tables through the streaming jobs in micro-batches. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.session import map_concurrently
from marketmart.silver.clean import Silver
from marketmart.sources.scratch import create_scratch_folder
from marketmart.sources.tables import RawTables
from marketmart.streaming.feeds import replay_in_batches
from marketmart.streaming.orders import LateDeliveryMonitor, OrderStatusTracker
from marketmart.streaming.reviews import ReviewFileIngest
from marketmart.streaming.sales import DailyRevenue, PaymentReconciliation


def stream_review_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files as they land, quarantine invalid records and keep each order's latest review."""
    job = ReviewFileIngest(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(replay_in_batches(RawTables(spark, data_dir), "review_files"))


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's status and status history, handling duplicate and out-of-order updates."""
    job = OrderStatusTracker(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(replay_in_batches(RawTables(spark, data_dir), "order_updates"))


def stream_late_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the share of late deliveries over sliding seven-day windows."""
    job = LateDeliveryMonitor(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(replay_in_batches(RawTables(spark, data_dir), "order_updates"))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by purchase date and category from the order items stream."""
    raw = RawTables(spark, data_dir)
    job = DailyRevenue(spark, create_scratch_folder(spark, "stream"), Silver(raw))
    return job.catch_up(replay_in_batches(raw, "order_items"))


def stream_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order items and payments streams and maintain each order's balance."""
    raw = RawTables(spark, data_dir)
    feeds = map_concurrently(
        spark,
        lambda export: replay_in_batches(raw, export),
        ["order_items", "payments"],
    )
    return PaymentReconciliation(
        spark, create_scratch_folder(spark, "stream")
    ).catch_up(*feeds.values())
