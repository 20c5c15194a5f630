"""Entry points that run reports against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.gold.star import LiveStar
from marketmart.reports import customers, executive, logistics, sales, sellers, sketches
from marketmart.silver.clean import Silver
from marketmart.sources.scratch import store_result


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales, delivery and satisfaction KPIs as a single row."""
    return executive.executive_kpis(LiveStar.from_raw(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts per day, month and year, with a grand total."""
    return executive.revenue_trend(LiveStar.from_raw(spark, data_dir))


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day by month of year and day of week."""
    return executive.revenue_seasonality(LiveStar.from_raw(spark, data_dir))


def revenue_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, flagging days with at least twice the average of the preceding four weeks."""
    return executive.revenue_spike_days(LiveStar.from_raw(spark, data_dir))


def category_revenue_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue and by units sold."""
    return sales.category_revenue_vs_volume(LiveStar.from_raw(spark, data_dir))


def category_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average unit selling price per category."""
    return sales.category_average_price(LiveStar.from_raw(spark, data_dir))


def top_products_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products in each category, including ties."""
    return sales.top_products_with_ties(LiveStar.from_raw(spark, data_dir))


def item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, revenue and freight per order line."""
    return sales.item_quantities(LiveStar.from_raw(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return sales.products_bought_together(LiveStar.from_raw(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, payment count and total paid per combination of payment types."""
    return sales.payment_type_mix(Silver.from_raw(spark, data_dir))


def seller_revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and average coordinates per seller state and city."""
    return sellers.seller_revenue_by_place(LiveStar.from_raw(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with their dispatch, delivery and review metrics."""
    return sellers.seller_scorecard(LiveStar.from_raw(spark, data_dir))


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delivery days per customer state."""
    return logistics.delivery_time_by_state(LiveStar.from_raw(spark, data_dir))


def punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late and on-time delivery rates per purchase year."""
    return logistics.punctuality_trend(LiveStar.from_raw(spark, data_dir))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery estimate accuracy, overall and per accuracy bucket."""
    return logistics.estimate_accuracy(LiveStar.from_raw(spark, data_dir))


def top_category_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late delivery rate for the top ten categories by revenue."""
    return logistics.top_category_lateness(LiveStar.from_raw(spark, data_dir))


def freight_by_distance_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average freight and delivery days by distance and product weight."""
    return logistics.freight_by_distance_and_weight(LiveStar.from_raw(spark, data_dir))


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order approval, handling and transit durations per purchase month."""
    return logistics.order_stage_durations(Silver.from_raw(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and customer state."""
    return logistics.open_order_backlog(Silver.from_raw(spark, data_dir))


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores across sold items."""
    return customers.review_distribution(LiveStar.from_raw(spark, data_dir))


def satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score per purchase year."""
    return customers.satisfaction_trend(LiveStar.from_raw(spark, data_dir))


def satisfaction_by_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score by delivery time in days."""
    return customers.satisfaction_by_delivery_time(LiveStar.from_raw(spark, data_dir))


def satisfaction_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score and average delivery days per customer state."""
    return customers.satisfaction_by_state(LiveStar.from_raw(spark, data_dir))


def satisfaction_delivery_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in review score per additional delivery day for each category."""
    return customers.satisfaction_delivery_slope(LiveStar.from_raw(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and spend for each first-purchase month cohort."""
    return customers.customer_cohort_retention(LiveStar.from_raw(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of delivery days per customer state."""
    return sketches.estimate_delivery_percentiles(LiveStar.from_raw(spark, data_dir))


def approx_dominant_sellers_and_products(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find heavy-hitter sellers and products: all with at least 0.2% of units sold, and none below 0.1%."""
    return sketches.find_heavy_hitters(Silver.from_raw(spark, data_dir))


def approx_orders_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per purchase day and use them to estimate distinct orders and customers per period."""
    summaries = store_result(
        "daily_summaries", sketches.daily_summaries(LiveStar.from_raw(spark, data_dir))
    )
    return sketches.estimate_period_counts(summaries)
