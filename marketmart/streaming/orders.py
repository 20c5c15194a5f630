"""Streaming jobs that track order status and late deliveries from the order updates feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collect_set,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    to_date,
    unix_millis,
    when,
    window,
)

from marketmart.gold.orders import is_late
from marketmart.operators.dedupe import drop_streamed_copies
from marketmart.operators.joins import lookup_join
from marketmart.operators.ordering import (
    RANGE_COLUMN,
    SEQUENCE_COLUMN,
    range_partition_and_sort,
)
from marketmart.silver.clean import parse_timestamp_columns
from marketmart.sources.incremental import AppendTable, MergeTable
from marketmart.sources.schemas import DELIVERED
from marketmart.sources.scratch import materialize, short_lived_tables
from marketmart.streaming.job import StreamJob

HISTORY_SCHEMA = (
    "order_id string, updated_at timestamp_ntz, update_id bigint, order_status string"
)
STATUS_SCHEMA = (
    "order_id string, updates bigint, first_updated_at timestamp_ntz, last_updated_at timestamp_ntz,"
    " order_status string, status_path string"
)
WINDOW_SCHEMA = (
    "window_start date, reports bigint, late_reports bigint, late_share double"
)


class OrderStatusTracker(StreamJob):
    """Maintains each order's current status and its sequence of status transitions.

    A late update can fall in the middle of a sequence, so all updates are retained: each micro-batch appends its new
    updates to ``history``, in a part numbered by the batch timestamp. The streaming state tracks only which parts
    contain each order, so a micro-batch reads just those parts and its cost doesn't grow with the total history.
    """

    exports = ("order_updates",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = AppendTable(spark, f"{folder}/history", HISTORY_SCHEMA)
        self.statuses = MergeTable(
            spark, f"{folder}/statuses", STATUS_SCHEMA, ["order_id"]
        )

    def transform(self, order_updates: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is replayed.
        updates = order_updates.select(
            *self.history.schema.names, unix_millis(current_timestamp()).alias("part")
        )
        part_index = updates.groupBy("order_id").agg(collect_set("part").alias("parts"))
        return updates.unionByName(part_index, allowMissingColumns=True)

    @short_lived_tables()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        updates = batch_df.filter("parts IS NULL")
        part_index = batch_df.filter("parts IS NOT NULL")
        if not (first_row := updates.select("part").first()):
            return
        parts = (
            part_index.select(explode(array_remove("parts", first_row.part)))
            .distinct()
            .collect()
        )
        prior_df = lookup_join(
            self.history.read([part for (part,) in parts]),
            part_index.select("order_id"),
            "order_id",
            "semi",
        )
        new_df = (
            updates.select(prior_df.columns)
            .distinct()
            .join(prior_df, "update_id", "anti")
        )
        self.statuses.upsert(
            build_status_histories(
                prior_df.unionByName(self.history.append(new_df, first_row.part))
            )
        )

    def result(self) -> DataFrame:
        return self.statuses.read()


class LateDeliveryMonitor(StreamJob):
    """Maintains the share of delivery reports that show a late delivery, per midnight-aligned 7-day sliding window."""

    exports = ("order_updates",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.windows = MergeTable(
            spark, f"{folder}/windows", WINDOW_SCHEMA, ["window_start"]
        )

    def transform(self, order_updates: DataFrame) -> DataFrame:
        return (
            parse_timestamp_columns(order_updates, "order_updates")
            .filter(isnotnull(DELIVERED))
            .select("update_id", "updated_at", is_late().alias("is_late"))
            .transform(drop_streamed_copies, ["update_id"])
            .groupBy(window("updated_at", "7 days", "1 day"))
            .agg(count("*").alias("reports"), F.sum("is_late").alias("late_reports"))
            .withColumns(
                {
                    "window_start": to_date("window.start"),
                    "late_share": expr("late_reports / reports"),
                }
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()


def build_status_histories(updates: DataFrame) -> DataFrame:
    """Aggregate deduplicated, possibly out-of-order updates into one status history row per order.

    Range partitioning mitigates skew by spreading the updates of a hot order across many tasks. Only status
    transitions and the order's first status in each range are collected.
    """
    sorted_df = range_partition_and_sort(
        updates, ["order_id", "updated_at", "update_id"]
    )
    status = coalesce("order_status", lit("unknown"))
    is_repeat = (
        lag(status).over(
            Window.partitionBy(RANGE_COLUMN, "order_id").orderBy(SEQUENCE_COLUMN)
        )
        == status
    )
    changes = sorted_df.withColumn(
        "change",
        when(is_repeat, None).otherwise(
            struct(SEQUENCE_COLUMN, status.alias("status"))
        ),
    )
    orders = changes.groupBy("order_id").agg(
        expr("count(*) AS updates"),
        expr("min(updated_at) AS first_updated_at"),
        expr("max(struct(updated_at, update_id, order_status)) AS last_step"),
        expr("sort_array(collect_list(change)).status AS statuses"),
    )
    return orders.select(
        "order_id",
        "updates",
        "first_updated_at",
        expr("last_step.updated_at AS last_updated_at"),
        "last_step.order_status",
        array_join(_drop_consecutive_duplicates("statuses"), ">").alias("status_path"),
    )


def _drop_consecutive_duplicates(array_column: str) -> Column:
    return expr(
        f"filter({array_column}, (element, i) -> element IS DISTINCT FROM get({array_column}, i - 1))"
    )
