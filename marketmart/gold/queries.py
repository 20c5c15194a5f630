"""Gold jobs that read a directory of raw tables. The ``gold_*`` jobs write their table and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from marketmart.functions.numbers import bucketize
from marketmart.gold import dimensions
from marketmart.gold.fact import (
    FACT_TABLE,
    fact_order_items,
    get_item_rejection_reasons,
)
from marketmart.gold.orders import (
    DELIVERY_COLUMNS,
    get_latest_reviews,
    summarize_payments,
    with_delivery_features,
)
from marketmart.gold.stable_keys import SurrogateKeyStore
from marketmart.rules import Calendar
from marketmart.silver.clean import Silver
from marketmart.sources.schemas import PURCHASED
from marketmart.sources.scratch import materialize, create_scratch_folder, store_result

# Yearly customer backfill loads, as minimum first-purchase year -> load number. Customers
# with no purchases are included in the last load.
BACKFILL_LOADS = {0: 1, 2017: 2, 2018: 3, 2019: 4}


def gold_dim_date_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, covering all years in which orders were placed."""
    calendar = dimensions.derive_calendar(Silver.from_raw(spark, data_dir))
    return store_result("dim_date", dimensions.dim_date(spark, calendar))


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension, with one row and surrogate key per zip prefix."""
    return store_result(
        "dim_location", dimensions.dim_location(Silver.from_raw(spark, data_dir))
    )


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, with consecutive surrogate keys and zip prefix coordinates."""
    return store_result(
        "dim_customer",
        dimensions.build_entity_dimension(Silver.from_raw(spark, data_dir), "customer"),
    )


def gold_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seller dimension, with consecutive surrogate keys and zip prefix coordinates."""
    return store_result(
        "dim_seller",
        dimensions.build_entity_dimension(Silver.from_raw(spark, data_dir), "seller"),
    )


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, with consecutive surrogate keys and English category names."""
    return store_result(
        "dim_product",
        dimensions.build_entity_dimension(Silver.from_raw(spark, data_dir), "product"),
    )


def gold_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order item fact table, with dimension keys and order-level review, payment and delivery columns."""
    silver = Silver.from_raw(spark, data_dir)
    return store_result(
        FACT_TABLE,
        fact_order_items(
            silver, dimensions.build_key_lookups(spark, silver), Calendar()
        ),
    )


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's primary payment type, total paid, payment count and maximum installments."""
    return summarize_payments(Silver.from_raw(spark, data_dir).read("payments"))


def order_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order."""
    return get_latest_reviews(Silver.from_raw(spark, data_dir).read("reviews"))


def order_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery flags, days to delivery and delivery estimate accuracy."""
    orders = Silver.from_raw(spark, data_dir).read("orders")
    return with_delivery_features(orders).select("order_id", *DELIVERY_COLUMNS)


def rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items excluded from the fact table, with their rejection reasons."""
    return get_item_rejection_reasons(
        Silver.from_raw(spark, data_dir), Calendar()
    ).filter("reason IS NOT NULL")


def dim_customer_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer surrogate keys in loads by first-purchase year, without changing existing keys."""
    silver = Silver.from_raw(spark, data_dir)
    orders = silver.read("orders", "customer_id", PURCHASED)
    first_purchase_years = orders.groupBy("customer_id").agg(
        F.min(year(PURCHASED)).alias("first_year")
    )
    load_expr = coalesce(
        bucketize(col("first_year"), BACKFILL_LOADS), lit(max(BACKFILL_LOADS.values()))
    )
    customers = silver.read("customers", "customer_id").join(
        first_purchase_years, "customer_id", "left"
    )
    customer_loads = materialize(
        customers.select("customer_id", load_expr.alias("load"))
    )

    key_store = SurrogateKeyStore(
        spark, create_scratch_folder(spark, "customer-keys"), "customer"
    )
    for load_number in BACKFILL_LOADS.values():
        key_store.add(customer_loads.filter(col("load") <= load_number), load_number)
    return key_store.read()
