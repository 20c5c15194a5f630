"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from marketmart.functions.aggregates import sum_counts
from marketmart.gold.star import Star
from marketmart.operators.joins import append_null_row
from marketmart.sources.tables import Tables

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Tracking this many items keeps the count error within 0.03% of the total row count.
MAX_TRACKED_ITEMS = 10_000
MERGE_GROUPS = 256


def daily_summaries(star: Star) -> DataFrame:
    """Return the exact item count and HyperLogLog sketches of orders and customers per purchase day."""
    return (
        star.items("date", "order_id", "customer_id")
        .groupBy("date")
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("order_id", HLL_REGISTER_BITS).alias("orders"),
            hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("customers"),
        )
    )


def estimate_period_counts(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to item counts and approximate order and customer counts by month, year and ``all``."""
    daily = summaries.withColumns(
        {"year": date_format("date", "yyyy"), "month": date_format("date", "yyyy-MM")}
    )
    return (
        append_null_row(daily)
        .rollup("year", "month")
        .agg(
            expr("if(grouping(year) = 1, 'all', coalesce(month, year)) AS period"),
            sum_counts("items").alias("items"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .filter(isnotnull("period"))
        .drop("year", "month")
    )


def estimate_delivery_percentiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of delivery days, returning one row per customer state and percentile."""
    estimates = percentile_approx(
        "delivery_days", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), estimates)
    state_stats = (
        star.items("customer_state", "delivery_days")
        .filter(isnotnull("delivery_days"))
        .groupBy("customer_state")
        .agg(count("*").alias("delivered_items"), percentile_map.alias("days"))
    )
    exploded = state_stats.select(
        "*", explode("days").alias("percentile", "delivery_days")
    )
    return exploded.select(
        "customer_state", "percentile", "delivered_items", "delivery_days"
    )


def find_heavy_hitters(silver: Tables, min_share: float = 0.0015) -> DataFrame:
    """Find the sellers and products estimated to account for at least ``min_share`` of all units sold.

    Each task builds a frequent-items sketch, so individual rows are never shuffled. The sketches are merged in two
    stages so that no single task has to read a sketch from every other task.
    """
    items = silver.read("order_items", "seller_id", "product_id").toDF(
        "seller", "product"
    )
    sketches = (
        items.unpivot([], ["seller", "product"], "kind", "member")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(member, {MAX_TRACKED_ITEMS}) AS sketch"),
            count("*").alias("units"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
            F.sum("units").alias("total_items"),
        )
    )
    frequent = sketches.selectExpr(
        "kind",
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS}))",
        "total_items",
    )
    candidates = frequent.toDF("kind", "member_id", "approx_items", "total_items")
    return candidates.filter(
        isnotnull("member_id") & (col("approx_items") >= col("total_items") * min_share)
    )
