"""Reporting interface to the star schema: order items with any fact or dimension columns."""

from collections.abc import Set
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, to_date

from marketmart.functions.times import date_parts
from marketmart.gold.dimensions import ATTRIBUTES, ENTITY_TYPES, dim_date, members
from marketmart.gold.fact import FACT_TABLE, FACT_PARTITIONS, join_items
from marketmart.gold.orders import (
    DELIVERY_COLUMNS,
    PAYMENT_COLUMNS,
    get_latest_reviews,
    summarize_payments,
    with_delivery_features,
)
from marketmart.operators.joins import lookup_join
from marketmart.rules import Calendar
from marketmart.silver.clean import Silver
from marketmart.sources.schemas import PURCHASED, SOURCES
from marketmart.sources.tables import DataFrameTables, Tables

DATE_COLUMNS = (
    "date",
    "year",
    "month",
    "month_name",
    "quarter",
    "weekday_name",
    "is_weekend",
    "day_of_month",
)


class Star(Protocol):
    """Read interface used by measures, reports and models."""

    def items(self, *columns: str) -> DataFrame:
        """Return the requested fact and dimension columns, with one row per fact row."""

    def dates(self) -> DataFrame:
        """Return the date dimension, including days without sales."""

    def during(self, date_filter: Column) -> "Star":
        """Return a star that may prune items by a predicate on the date columns. Filtering is not guaranteed."""


@dataclass(frozen=True)
class StoredStar:
    """Star schema backed by stored Gold tables. Joins only the dimensions needed for the requested columns."""

    gold: Tables

    def items(self, *columns: str) -> DataFrame:
        df = self.gold.read(FACT_TABLE)
        dimension_columns = set(columns) - set(df.columns)
        for entity_type in ENTITY_TYPES:
            if attributes := [
                name
                for name in (f"{entity_type}_id", *ATTRIBUTES[entity_type])
                if name in dimension_columns
            ]:
                df = lookup_join(
                    df,
                    self.gold.read(
                        f"dim_{entity_type}", f"{entity_type}_key", *attributes
                    ),
                    f"{entity_type}_key",
                )
        if date_columns := [name for name in DATE_COLUMNS if name in dimension_columns]:
            # Safe to broadcast: the date dimension has one row per day regardless of the fact table's size.
            calendar = broadcast(
                self.dates().selectExpr("date_key AS order_date_key", *date_columns)
            )
            df = df.join(calendar, "order_date_key")
        return df.select(*columns)

    def dates(self) -> DataFrame:
        return self.gold.read("dim_date")

    def during(self, date_filter: Column) -> "StoredStar":
        """Resolve the filter to partition values and a date key range, and push both down to the fact table scan."""
        fact = self.gold.read(FACT_TABLE)
        partition_columns = [name for name in FACT_PARTITIONS if name in fact.columns]
        aggregates = (
            F.min("date_key"),
            F.max("date_key"),
            *map(collect_set, partition_columns),
        )
        min_key, max_key, *partition_values = (
            self.dates().filter(date_filter).agg(*aggregates).first()
        )
        fact = fact.filter(col("order_date_key").between(lit(min_key), lit(max_key)))
        for name, values in zip(partition_columns, partition_values, strict=True):
            fact = fact.filter(col(name).isin(values))
        return replace(self, gold=DataFrameTables({FACT_TABLE: fact}, self.gold))


@dataclass(frozen=True)
class LiveStar:
    """Star schema computed directly from Silver, for ad hoc queries that don't justify building Gold.

    Reads only the tables needed for the requested columns and uses natural keys instead of generating
    surrogate keys. Also exposes the Silver order and item columns that Gold omits.
    """

    spark: SparkSession
    silver: Tables
    calendar: Calendar = Calendar()

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> "LiveStar":
        """Create a star from a directory of raw tables."""
        return cls(spark, Silver.from_raw(spark, data_dir))

    def items(self, *columns: str) -> DataFrame:
        requested_columns = set(columns)
        items = self._read(
            "order_items", requested_columns | {"order_id", "product_id", "seller_id"}
        )
        lookups = {
            entity_type: members(self.silver, entity_type, requested_columns)
            for entity_type in ENTITY_TYPES
        }
        column_exprs = {
            f"{entity_type}_key": f"{entity_type}_id" for entity_type in ENTITY_TYPES
        } | {"order_item_id": "string(order_item_id)"}
        df = join_items(items, self._orders(requested_columns), lookups)
        return df.selectExpr(
            *(f"{column_exprs.get(name, name)} AS {name}" for name in columns)
        )

    def dates(self) -> DataFrame:
        return dim_date(self.spark, self.calendar)

    def during(self, date_filter: Column) -> "LiveStar":
        """Return self without pruning, since raw purchase timestamps are strings and may have multiple versions."""
        return self

    def _orders(self, requested_columns: Set[str]) -> DataFrame:
        if requested_columns.isdisjoint(DELIVERY_COLUMNS):
            orders = self._read(
                "orders", requested_columns | {"order_id", "customer_id", PURCHASED}
            )
        else:
            orders = with_delivery_features(self.silver.read("orders"))
        orders = orders.filter(self.calendar.contains(PURCHASED))
        if not requested_columns.isdisjoint({*DATE_COLUMNS, "order_date_key"}):
            orders = orders.withColumn("date", to_date(PURCHASED)).withColumns(
                date_parts("date")
            )
            orders = orders.withColumnRenamed("date_key", "order_date_key")
        if "review_score" in requested_columns:
            orders = orders.join(
                get_latest_reviews(self.silver.read("reviews")), "order_id", "left"
            )
        if not requested_columns.isdisjoint(PAYMENT_COLUMNS):
            orders = orders.join(
                summarize_payments(self.silver.read("payments")), "order_id", "left"
            )
        return orders

    def _read(self, table: str, requested_columns: Set[str]) -> DataFrame:
        return self.silver.read(
            table, *(name for name in SOURCES[table].types if name in requested_columns)
        )
