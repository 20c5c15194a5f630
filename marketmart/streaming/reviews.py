"""Streaming ingestion of review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from marketmart.bronze.review_files import (
    BRONZE_SCHEMA,
    QUARANTINE_SCHEMA,
    select_invalid_records,
    parse_review_files,
    select_valid_records,
)
from marketmart.gold.orders import review_recency
from marketmart.silver.clean import parse_timestamp_columns
from marketmart.sources.incremental import AppendTable, MergeTable
from marketmart.sources.scratch import materialize, short_lived_tables
from marketmart.streaming.job import StreamJob

LATEST_SCHEMA = (
    "order_id string, records bigint, review_id string, review_score int,"
    " review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
)


class ReviewFileIngest(StreamJob):
    """Appends valid records to ``bronze`` and invalid ones to ``quarantine``, and upserts each order's latest review.

    The stream emits both the records and the updated per-order aggregates, so no micro-batch reads a stored table.
    """

    exports = ("review_files",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bronze = AppendTable(spark, f"{folder}/bronze", BRONZE_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.latest = MergeTable(spark, f"{folder}/latest", LATEST_SCHEMA, ["order_id"])

    def transform(self, review_files: DataFrame) -> DataFrame:
        records = parse_review_files(review_files)
        latest_reviews = (
            parse_timestamp_columns(select_valid_records(records), "reviews")
            .filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(count("*").alias("records"), F.max(review_recency()).alias("review"))
        )
        return records.unionByName(latest_reviews, allowMissingColumns=True)

    @short_lived_tables()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.bronze.append(select_valid_records(batch_df), batch_id)
        self.quarantine.append(select_invalid_records(batch_df), batch_id)
        self.latest.upsert(
            batch_df.filter(isnotnull("records")).select(
                "order_id", "records", "review.*"
            )
        )

    def result(self) -> DataFrame:
        return self.latest.read().drop("review_answer_timestamp")
