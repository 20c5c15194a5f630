"""Seller location and performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr

from marketmart.functions.aggregates import sum_money
from marketmart.functions.numbers import money_or_zero, safe_divide
from marketmart.gold.star import LiveStar, Star
from marketmart.operators.ordering import add_running_total
from marketmart.sources.schemas import DISPATCHED


def seller_revenue_by_place(star: Star) -> DataFrame:
    """Return revenue and average coordinates per seller state and city, weighting sellers equally in the average.

    The grouping key includes the state because many city names occur in multiple states.
    """
    location_cols = ["seller_state", "seller_city"]
    coordinate_cols = ["seller_latitude", "seller_longitude"]
    sellers = (
        star.items("seller_key", *location_cols, *coordinate_cols, "price")
        .groupBy("seller_key", *location_cols)
        .agg(
            F.sum("price").alias("revenue"),
            *(F.max(name).alias(name) for name in coordinate_cols),
        )
    )
    return sellers.groupBy(*location_cols).agg(
        sum_money("revenue").alias("total_revenue"),
        count("*").alias("sellers"),
        avg("seller_latitude").alias("latitude"),
        avg("seller_longitude").alias("longitude"),
    )


def seller_scorecard(star: LiveStar) -> DataFrame:
    """Rank all sellers by revenue, with dispatch, delivery and review metrics and cumulative revenue share.

    Gold does not include dispatch deadlines, so this report reads a star schema backed by Silver.
    """
    items = star.items(
        "seller_id",
        "order_id",
        "price",
        "is_late_delivery",
        "review_score",
        DISPATCHED,
        "shipping_limit_date",
    )
    sellers = items.groupBy("seller_id").agg(
        money_or_zero(F.sum("price")).alias("revenue"),
        count_distinct("order_id").alias("orders"),
        count("*").alias("items"),
        F.sum("is_late_delivery").alias("late_items"),
        expr(f"count_if({DISPATCHED} > shipping_limit_date) AS missed_dispatch_items"),
        avg("review_score").alias("average_review_score"),
    )
    ranked = add_running_total(sellers, [desc("revenue"), "seller_id"], "revenue")
    cumulative_share = safe_divide(col("running_total"), col("grand_total"))
    return ranked.select(
        *sellers.columns, "position", cumulative_share.alias("cumulative_share")
    )
