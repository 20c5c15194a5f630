"""Customer satisfaction and retention reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull, months_between, trunc

from marketmart.functions.aggregates import sum_money
from marketmart.gold.star import Star
from marketmart.measures.evaluation import evaluate


def review_distribution(star: Star) -> DataFrame:
    """Return the item count and share of all reviewed items for each review score."""
    scores = evaluate(
        star, ["reviewed_items", "review_score_percentage"], ["review_score"]
    )
    return scores.filter(isnotnull("review_score"))


def satisfaction_trend(star: Star) -> DataFrame:
    """Return the average review score by purchase year."""
    return evaluate(star, ["average_review_score", "reviewed_items"], ["year"])


def satisfaction_by_delivery_time(star: Star) -> DataFrame:
    """Return the average review score by delivery time in days."""
    measures = ["average_review_score", "reviewed_and_delivered_items"]
    return evaluate(star, measures, ["delivery_days"], {"delivery_days": isnotnull})


def satisfaction_by_state(star: Star) -> DataFrame:
    """Return the average review score and average delivery days by customer state."""
    return evaluate(
        star, ["average_review_score", "average_delivery_days"], ["customer_state"]
    )


def satisfaction_delivery_slope(star: Star) -> DataFrame:
    """Fit a least-squares regression of review score on delivery days per category, excluding invalid values."""
    moments = (
        star.items("product_category", "delivery_days", "review_score")
        .filter("review_score BETWEEN 1 AND 5 AND delivery_days >= 0")
        .selectExpr(
            "product_category",
            "bigint(delivery_days) AS x",
            "bigint(review_score) AS y",
        )
        .groupBy("product_category")
        .agg(
            count("*").alias("items"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            *(_scaled_covariance(a, b).alias(a + b) for a, b in ("xx", "xy", "yy")),
        )
    )
    return moments.selectExpr(
        "product_category",
        "items",
        "try_divide(xy, xx) AS points_per_day",
        "mean_y - mean_x * try_divide(xy, xx) AS score_at_zero_days",
        "try_divide(xy, sqrt(xx * yy)) AS correlation",
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Return monthly active customers, retention and revenue for cohorts defined by first-purchase month."""
    monthly_spend = (
        star.items("customer_key", "date", "price")
        .groupBy("customer_key", trunc("date", "month").alias("month"))
        .agg(F.sum("price").alias("spent"))
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), sum_money("spent").alias("revenue"))
        .withColumn(
            "cohort_customers",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_customers",
        "active_customers / cohort_customers AS retention",
        "revenue",
    )


def _scaled_covariance(col_a: str, col_b: str) -> Column:
    """Return n^2 times the covariance of two integer columns. Exact arithmetic ensures a constant column yields 0."""
    row_count = count("*").cast("decimal(38,0)")
    sum_a = F.sum(col_a).cast("decimal(38,0)")
    return (row_count * expr(f"sum({col_a} * {col_b})") - sum_a * F.sum(col_b)).cast(
        "double"
    )
