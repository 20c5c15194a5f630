"""Executive KPI and revenue trend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from marketmart.functions.aggregates import sum_counts, sum_money
from marketmart.functions.numbers import money_or_zero, safe_divide
from marketmart.gold.star import Star
from marketmart.measures.evaluation import evaluate
from marketmart.operators.joins import append_null_row

HEADLINE_MEASURES = (
    "total_revenue",
    "total_orders",
    "total_customers",
    "average_order_value",
    "average_delivery_days",
    "late_delivery_rate",
    "on_time_delivery_rate",
    "freight_ratio",
    "average_review_score",
)


def executive_kpis(star: Star) -> DataFrame:
    """Return the headline sales, delivery and satisfaction KPIs as one row."""
    return evaluate(star, HEADLINE_MEASURES)


def revenue_trend(star: Star) -> DataFrame:
    """Roll up revenue and orders by day, month and year, with a grand total. Periods without sales are omitted.

    Each order has a single purchase date, so daily distinct order counts can be summed to coarser grains.
    """
    period_columns = ["year", "month", "day_of_month"]
    totals = (
        append_null_row(
            evaluate(star, ["total_revenue", "total_orders"], period_columns)
        )
        .rollup(*period_columns)
        .agg(
            get(lit(["day", "month", "year", "all"]), bit_count(grouping_id())).alias(
                "grain"
            ),
            sum_money("total_revenue").alias("total_revenue"),
            sum_counts("total_orders").alias("total_orders"),
        )
        .filter("total_orders > 0 OR grain = 'all'")
    )
    return totals.select("grain", *period_columns, "total_revenue", "total_orders")


def revenue_seasonality(star: Star) -> DataFrame:
    """Return average daily revenue by month of year and weekday, and its ratio to the overall daily average."""
    seasonal_revenue = (
        _daily_revenue(star)
        .groupBy("month_name", "weekday_name")
        .agg(count("*").alias("days"), sum_money("revenue").alias("revenue"))
        .withColumn("daily_revenue", safe_divide(col("revenue"), col("days")))
    )
    global_window = Window.partitionBy()  # At most 84 rows (12 months x 7 weekdays).
    avg_daily_revenue = safe_divide(
        F.sum("revenue").over(global_window), F.sum("days").over(global_window)
    )
    return seasonal_revenue.withColumn(
        "seasonal_index", try_divide("daily_revenue", avg_daily_revenue)
    )


def revenue_spike_days(
    star: Star, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Return daily revenue and its trailing average, flagging days with at least ``factor`` times that baseline."""
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of sales volume.
    window = Window.orderBy("date").rowsBetween(-baseline_days, -1)
    full_window_sum = when(
        count("*").over(window) == baseline_days, F.sum("revenue").over(window)
    )
    revenue = col("revenue")
    trailing_revenue = col("earlier")
    is_spike = (trailing_revenue > 0) & (
        revenue * baseline_days >= trailing_revenue * factor
    )
    return (
        _daily_revenue(star)
        .withColumn("earlier", full_window_sum)
        .select(
            col("date").alias("purchase_date"),
            revenue,
            safe_divide(trailing_revenue, lit(baseline_days)).alias("baseline"),
            coalesce(is_spike, lit(False)).alias("is_spike"),
        )
    )


def _daily_revenue(star: Star) -> DataFrame:
    """Return the date dimension with daily ``revenue``, set to 0 on days without sales."""
    sales = evaluate(star, ["total_revenue"], ["date"])
    return (
        star.dates()
        .join(sales, "date", "left")
        .withColumn("revenue", money_or_zero("total_revenue"))
    )
