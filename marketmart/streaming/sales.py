"""Streaming jobs for daily revenue and payment reconciliation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.aggregates import sum_money
from marketmart.functions.numbers import MONEY_TOTAL, differs
from marketmart.gold.dimensions import members
from marketmart.gold.orders import order_value
from marketmart.operators.dedupe import drop_streamed_copies
from marketmart.operators.joins import lookup_join
from marketmart.rules import DEFAULT_RULES, BusinessRules
from marketmart.session import map_concurrently
from marketmart.sources.incremental import AppendTable, MergeTable
from marketmart.sources.schemas import MONEY_TYPE, PURCHASED, SOURCES
from marketmart.sources.scratch import materialize, release
from marketmart.sources.tables import Tables
from marketmart.streaming.job import StreamJob

ITEM_SCHEMA = f"order_id string, order_item_id bigint, product_id string, seller_id string, price {MONEY_TYPE}, freight_value {MONEY_TYPE}"
TOTALS_SCHEMA = (
    "purchase_date date, product_category string, total_items_sold bigint,"
    f" total_revenue {MONEY_TOTAL}, total_freight {MONEY_TOTAL}"
)
BALANCE_SCHEMA = (
    "order_id string, items bigint, payments bigint,"
    f" items_total {MONEY_TOTAL}, paid_total {MONEY_TOTAL}, balance_state string"
)


class DailyRevenue(StreamJob):
    """Maintains item counts, revenue and freight by purchase date and category, for items eligible for the fact table.

    The order, product and seller lookups are loaded from ``silver`` at startup and refreshed for a micro-batch if
    ``silver_version`` returns a new value. Each load recomputes the totals from all stored items, so an item that
    arrives before its order is counted once the order is available. The stream only deduplicates items. The joins run
    as a batch job, because only in batch mode can Spark split the skewed partition of a hot seller or product.
    """

    exports = ("order_items",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silver: Tables,
        rules: BusinessRules = DEFAULT_RULES,
        silver_version: Callable[[], object] = lambda: None,
    ) -> None:
        super().__init__(spark, folder)
        self.items = AppendTable(spark, f"{folder}/items", ITEM_SCHEMA)
        self.totals = MergeTable(
            spark,
            f"{folder}/totals",
            TOTALS_SCHEMA,
            ["purchase_date", "product_category"],
        )
        self._silver = silver
        self._rules = rules
        self._silver_version = silver_version
        self._version: object = None
        self._lookups: dict[str, DataFrame] = {}

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        self._follow_silver()
        return super().start(*feeds, every=every)

    def transform(self, order_items: DataFrame) -> DataFrame:
        return drop_streamed_copies(
            order_items.select(self.items.schema.names), SOURCES["order_items"].key
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed micro-batch must be fully consumed, or the streaming state isn't committed.
        new_items = self.items.append(batch_df, batch_id)
        if self._silver_version() != self._version:
            self._follow_silver()
        elif self.totals.last_batch_id() != batch_id:
            self._store_totals(
                self._sold(new_items).unionByName(self.totals.read()), batch_id
            )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _follow_silver(self) -> None:
        """Refresh the lookup tables from Silver and recompute the totals from all stored items."""
        self._version, silver = self._silver_version(), self._silver
        orders = silver.read("orders", "order_id", "customer_id", PURCHASED)
        eligible_orders = lookup_join(
            orders, members(silver, "customer", ()), "customer_id"
        )
        eligible_orders = eligible_orders.filter(
            self._rules.calendar.contains(PURCHASED)
        )
        order_dates = eligible_orders.select(
            "order_id", to_date(PURCHASED).alias("purchase_date")
        )
        lookup_builders = {
            "order_id": lambda: materialize(order_dates, bucket_by="order_id"),
            "product_id": lambda: materialize(
                members(silver, "product", ["product_category"])
            ),
            "seller_id": lambda: materialize(members(silver, "seller", ())),
        }
        for stale_lookup in self._lookups.values():
            release(stale_lookup)
        self._lookups = map_concurrently(
            self.spark, lambda join_key: lookup_builders[join_key](), lookup_builders
        )
        if parts := self.items.parts():
            self._store_totals(self._sold(self.items.read(parts)), parts[-1])

    def _sold(self, items: DataFrame) -> DataFrame:
        """Return sales totals per order and category, with the purchase date.

        Pre-aggregating removes hot keys from the join with the orders, so the bucketed lookup needs no shuffle.
        """
        for join_key in "product_id", "seller_id":
            items = lookup_join(items, self._lookups[join_key], join_key)
        order_totals = items.groupBy("order_id", "product_category").agg(
            count("*").alias("total_items_sold"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight"),
        )
        return order_totals.join(self._lookups["order_id"], "order_id").drop("order_id")

    def _store_totals(self, partial_totals: DataFrame, batch_id: int) -> None:
        totals = partial_totals.groupBy(*self.totals.key).agg(
            F.sum("total_items_sold").alias("total_items_sold"),
            sum_money("total_revenue").alias("total_revenue"),
            sum_money("total_freight").alias("total_freight"),
        )
        # With one row per day and category, the table is cheaper to overwrite than to upsert.
        self.totals.overwrite(totals, batch_id=batch_id)


class PaymentReconciliation(StreamJob):
    """Maintains each order's balance by reconciling its item total against its payments.

    The two streams are unioned and aggregated rather than joined. This allows arbitrarily late data on either side
    and avoids join fan-out between an order's items and payments.
    """

    exports = ("order_items", "payments")
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, rules: BusinessRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.balances = MergeTable(
            spark, f"{folder}/balances", BALANCE_SCHEMA, ["order_id"]
        )

    def transform(self, order_items: DataFrame, payments: DataFrame) -> DataFrame:
        entries = order_items.select(
            "order_id", "order_item_id", "price", "freight_value"
        ).unionByName(
            payments.select("order_id", "payment_sequential", "payment_value"),
            allowMissingColumns=True,
        )
        totals = (
            drop_streamed_copies(
                entries, ["order_id", "order_item_id", "payment_sequential"]
            )
            .groupBy("order_id")
            .agg(
                count("order_item_id").alias("items"),
                count("payment_sequential").alias("payments"),
                order_value().alias("items_total"),
                F.sum("payment_value").alias("paid_total"),
            )
        )
        items_total = col("items_total")
        paid_total = col("paid_total")
        balance_state = (
            when(col("items") == 0, "no_items")
            .when(col("payments") == 0, "unpaid")
            .when(isnull(items_total) | isnull(paid_total), "unknown")
            .when(
                ~differs(paid_total, items_total, self.rules.payment_tolerance),
                "matched",
            )
            .when(paid_total > items_total, "overpaid")
            .otherwise("underpaid")
        )
        return totals.withColumn("balance_state", balance_state)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.balances.read()
