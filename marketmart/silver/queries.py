"""Jobs that build Silver tables from a directory of raw tables. Each writes its table and returns the stored data."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.silver.clean import Silver
from marketmart.sources.scratch import store_result


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders table, parsing its five timestamps and keeping one intact version per order."""
    return _build_silver_table(spark, data_dir, "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order items table with one row per unit sold and the shipping limit parsed as a timestamp."""
    return _build_silver_table(spark, data_dir, "order_items")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments table with one row per order payment."""
    return _build_silver_table(spark, data_dir, "payments")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reviews table, parsing its two timestamps and keeping one intact version per review and order."""
    return _build_silver_table(spark, data_dir, "reviews")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table with one row per customer."""
    return _build_silver_table(spark, data_dir, "customers")


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sellers table with one row per seller."""
    return _build_silver_table(spark, data_dir, "sellers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table with one row per product."""
    return _build_silver_table(spark, data_dir, "products")


def silver_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the translation table with one English name per category, so joins to products never fan out."""
    return _build_silver_table(spark, data_dir, "category_translation")


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geolocation table with one city, state and average coordinate pair per zip prefix."""
    return _build_silver_table(spark, data_dir, "geolocation")


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return store_result(name, Silver.from_raw(spark, data_dir).read(name))
