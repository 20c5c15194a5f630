"""Logistics reports on delivery times, freight costs and late delivery rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    date_add,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    to_date,
    trunc,
    try_divide,
)

from marketmart.functions.aggregates import sum_counts
from marketmart.functions.geo import ROUTE_COLUMNS, route_distance_km
from marketmart.functions.numbers import bucketize
from marketmart.functions.times import seconds_between
from marketmart.gold.dimensions import members
from marketmart.gold.star import Star
from marketmart.measures.evaluation import evaluate
from marketmart.operators.joins import lookup_join
from marketmart.operators.percentiles import exact_percentiles
from marketmart.operators.ranking import top_k
from marketmart.rules import Calendar
from marketmart.sources.schemas import (
    APPROVED,
    DELIVERED,
    DISPATCHED,
    PROMISED,
    PURCHASED,
)
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables

DISTANCE_BANDS_KM = (0, 100, 500, 1000, 2000)
WEIGHT_BANDS_G = (0, 500, 2000, 10_000)

STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, DISPATCHED),
    "transit": (DISPATCHED, DELIVERED),
}

# Orders with these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_time_by_state(star: Star) -> DataFrame:
    """Return the average delivery days and delivered item count per customer state."""
    return evaluate(
        star, ["average_delivery_days", "delivered_items"], ["customer_state"]
    )


def punctuality_trend(star: Star) -> DataFrame:
    """Return late and on-time delivery rates per purchase year."""
    return evaluate(
        star,
        ["total_delivered", "late_delivery_rate", "on_time_delivery_rate"],
        ["year"],
    )


def estimate_accuracy(star: Star) -> DataFrame:
    """Return delivery estimate accuracy as an ``All`` total row, then one row per bucket in display order."""
    bucket_cols = ["estimate_accuracy_bucket", "bucket_sort_order"]
    return (
        evaluate(
            star,
            ["delivered_items", "avg_estimate_accuracy_days"],
            bucket_cols,
            subtotals=[()],
        )
        .filter("totalled > 0 OR bucket_sort_order IS NOT NULL")
        .drop("totalled")
        .fillna({"estimate_accuracy_bucket": "All", "bucket_sort_order": 0})
        .orderBy("bucket_sort_order")
    )


def top_category_lateness(star: Star, k: int = 10) -> DataFrame:
    """Return the late delivery rate for the top ``k`` categories by revenue."""
    categories = evaluate(
        star, ["total_revenue", "late_delivery_rate"], ["product_category"]
    )
    return top_k(categories, [desc("total_revenue"), asc("product_category")], k)


def freight_by_distance_and_weight(star: Star) -> DataFrame:
    """Return average freight and delivery days, bucketed by seller-to-customer distance and product weight."""
    items = star.items(
        *ROUTE_COLUMNS, "product_weight_g", "freight_value", "delivery_days"
    )
    return (
        items.withColumn("distance", route_distance_km())
        .groupBy(
            bucketize(col("distance"), {km: km for km in DISTANCE_BANDS_KM}).alias(
                "distance_from_km"
            ),
            bucketize(col("product_weight_g"), {g: g for g in WEIGHT_BANDS_G}).alias(
                "weight_from_g"
            ),
        )
        .agg(
            count("*").alias("items"),
            avg("distance").alias("average_distance_km"),
            avg(col("freight_value").cast("double")).alias("average_freight"),
            avg("delivery_days").alias("average_delivery_days"),
        )
    )


def order_stage_durations(silver: Tables) -> DataFrame:
    """Return the mean, median and 90th percentile duration in seconds per order stage and purchase month.

    Negative durations are excluded from these statistics and counted in ``negative_orders``.
    """
    group_cols = ["purchase_month", "stage"]
    duration_cols = [
        seconds_between(col(start), col(end)).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    durations = (
        silver.read("orders")
        .select(
            trunc(to_date(PURCHASED), "month").alias("purchase_month"), *duration_cols
        )
        .unpivot("purchase_month", list(STAGES), "stage", "seconds")
        .dropna()
    )
    histogram = materialize(durations.groupBy(*group_cols, "seconds").count())
    summary = histogram.groupBy(*group_cols).agg(
        sum_counts("count", expr("seconds >= 0")).alias("orders"),
        sum_counts("count", expr("seconds < 0")).alias("negative_orders"),
        expr("sum(double(seconds) * count) FILTER (WHERE seconds >= 0) AS all_seconds"),
    )
    percentiles = exact_percentiles(
        histogram.filter("seconds >= 0"),
        group_cols,
        "seconds",
        "count",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    with_mean = summary.withColumn(
        "mean_seconds", try_divide("all_seconds", "orders")
    ).drop("all_seconds")
    return with_mean.join(percentiles, group_cols, "left")


def open_order_backlog(silver: Tables, calendar: Calendar = Calendar()) -> DataFrame:
    """Count open orders, and those past their promised date, per day and customer state.

    To avoid exploding each order into daily rows, emit a +1 delta when it opens or becomes overdue and a -1 delta
    on delivery. The deltas are aggregated to at most one row per state and day; their running sum is the backlog.
    """
    orders = silver.read("orders").filter(
        isnotnull(PURCHASED)
        & (isnull("order_status") | ~col("order_status").isin(*ABANDONED_STATUSES))
    )
    open_date = greatest(to_date(PURCHASED), lit(calendar.first_day))
    close_date = least(to_date(DELIVERED), date_add(lit(calendar.last_day), 1))
    overdue_date = greatest(
        open_date, least(date_add(to_date(PROMISED), 1), close_date)
    )
    deltas = (
        lookup_join(
            orders, members(silver, "customer", ["customer_state"]), "customer_id"
        )
        .withColumns(
            {"opens": open_date, "falls_overdue": overdue_date, "closes": close_date}
        )
        .filter("opens < closes")
        .selectExpr(
            "*",
            "stack(3, opens, 1, 0, falls_overdue, 0, 1, closes, -1, -1) AS (day, open, overdue)",
        )
        .groupBy("customer_state", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "open_orders": F.sum("open").over(state_window),
            "overdue_orders": F.sum("overdue").over(state_window),
            "next_change": lead("day").over(state_window),
        }
    )
    return running_totals.filter("open_orders > 0").selectExpr(
        "explode(sequence(day, next_change - 1)) AS backlog_date",
        "customer_state",
        "open_orders",
        "overdue_orders",
    )
