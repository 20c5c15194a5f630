"""Apply update feeds, either during a full rebuild or incrementally to the stored orders and fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct

from marketmart.bronze.review_files import parse_review_files, select_valid_records
from marketmart.gold.fact import FACT_TYPES, fact_order_items
from marketmart.operators.dedupe import first_per_key
from marketmart.operators.joins import lookup_join
from marketmart.rules import Calendar
from marketmart.silver.clean import Silver, parse_timestamp_columns
from marketmart.sources.incremental import MergeTable
from marketmart.sources.schemas import FEEDS, ORDER_TIMES, SOURCES, to_ddl
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import DataFrameTables, Tables, project

# The Silver order columns, plus the ID and timestamp of the last applied update.
VERSIONED_ORDER_TYPES = {
    **SOURCES["orders"].types,
    **dict.fromkeys(ORDER_TIMES, "timestamp_ntz"),
    "update_id": "bigint",
    "updated_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class SilverWithFeeds:
    """Silver tables built from ``raw`` with the Parquet feeds at ``paths`` applied.

    The latest record per order in ``order_updates`` is upserted into the orders. Valid records in ``review_files``
    are appended to the raw reviews before cleaning.
    """

    spark: SparkSession
    raw: Tables
    paths: Mapping[str, str]

    def __post_init__(self) -> None:
        if unknown_feeds := self.paths.keys() - FEEDS.keys():
            raise ValueError(
                f"Unknown feeds {sorted(unknown_feeds)}; choose from {list(FEEDS)}"
            )

    def read(self, name: str, *columns: str) -> DataFrame:
        silver = Silver(self.raw, find_repeats_first=True)
        if name == "orders" and "order_updates" in self.paths:
            updates = self._feed("order_updates")
            orders = silver.read(name)
            latest_updates = parse_timestamp_columns(
                get_latest_updates(updates), name
            ).select(*SOURCES[name].types)
            unchanged_orders = lookup_join(
                orders, updates.select("order_id").distinct(), "order_id", "anti"
            )
            return project(
                unchanged_orders.unionByName(latest_updates, allowMissingColumns=True),
                columns,
            )
        if name == "reviews" and "review_files" in self.paths:
            feed_reviews = select_valid_records(
                parse_review_files(self._feed("review_files"))
            ).drop("file_name")
            reviews = self.raw.read(name).unionByName(
                feed_reviews, allowMissingColumns=True
            )
            return replace(silver, raw=DataFrameTables({name: reviews})).read(
                name, *columns
            )
        return silver.read(name, *columns)

    def _feed(self, name: str) -> DataFrame:
        return self.spark.read.schema(FEEDS[name].schema).parquet(
            self.paths[name], recursiveFileLookup=True
        )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, breaking ties by the highest ``update_id``."""
    return first_per_key(updates, ["order_id"], [desc("updated_at"), desc("update_id")])


def open_orders_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the merge target for order updates. Initialize it by overwriting it with the Silver orders."""
    return MergeTable(spark, path, to_ddl(VERSIONED_ORDER_TYPES), ["order_id"])


def open_fact_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the fact table for incremental refresh by order. Initialize it by overwriting it with the Gold fact."""
    return MergeTable(spark, path, to_ddl(FACT_TYPES), ["order_id"])


def merge_order_updates(orders: MergeTable, updates: DataFrame) -> None:
    """Upsert the latest update for each order, unless the stored version is the same or newer.

    The merge is idempotent, and batches can be applied in any order.
    """
    latest_updates = get_latest_updates(updates)
    version = struct("updated_at", "update_id")
    existing = (
        orders.read()
        .filter(isnotnull("update_id"))
        .select("order_id", version.alias("stored"))
    )
    upserts = latest_updates.join(existing, "order_id", "left").filter(
        isnull("stored") | (col("stored") < version)
    )
    orders.upsert(parse_timestamp_columns(upserts, "order_updates"))


def refresh_fact(
    fact: MergeTable,
    orders: MergeTable,
    updates: DataFrame,
    silver: Tables,
    dimensions: Tables,
    calendar: Calendar = Calendar(),
) -> None:
    """Merge ``updates`` into ``orders``, then recompute the fact rows for the affected orders only.

    Items are inserted, replaced or deleted depending on whether their order now qualifies. Rows are derived from the
    merged orders rather than the updates, so a refresh interrupted at any point is safe to rerun.
    """
    merge_order_updates(orders, updates)
    changed = materialize(orders.read(keys=updates.select("order_id").distinct()))
    child_dfs = {
        name: lookup_join(
            silver.read(name), changed.select("order_id"), "order_id", "semi"
        )
        for name in ("order_items", "payments", "reviews")
    }
    fact.upsert(
        fact_order_items(
            DataFrameTables({"orders": changed, **child_dfs}), dimensions, calendar
        ),
        remove=changed,
    )
