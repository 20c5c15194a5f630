"""Measure queries that run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.gold.star import LiveStar
from marketmart.measures.catalog import CUSTOMER_MEASURES, LOGISTICS_MEASURES, MEASURES
from marketmart.measures.cube import sales_cube
from marketmart.measures.evaluation import evaluate
from marketmart.measures.model import ratio
from marketmart.sources.scratch import store_result


def measures_any_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 19 measures for card orders by purchase year, category and the state of the customer's zip prefix."""
    return evaluate(
        LiveStar.from_raw(spark, data_dir),
        MEASURES,
        by=["year", "product_category", "customer_state_name"],
        filters={
            "payment_type": lambda payment_type: payment_type.isin(
                "credit_card", "debit_card"
            )
        },
    )


def sales_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales cube by year, category and customer state with all subtotals, and store it for dashboards."""
    return store_result("sales_cube", sales_cube(LiveStar.from_raw(spark, data_dir)))


def logistics_measures_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistics measures for each shipping lane (seller state to customer state)."""
    return evaluate(
        LiveStar.from_raw(spark, data_dir),
        LOGISTICS_MEASURES,
        by=["seller_state", "customer_state"],
    )


def customer_measures_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly customer measures for low-rated credit card orders, including their share of rated ones."""
    filters = {
        "review_score": lambda score: score <= 2,
        "payment_type": lambda method: method == "credit_card",
    }
    return evaluate(
        LiveStar.from_raw(spark, data_dir),
        CUSTOMER_MEASURES,
        by=["year", "quarter"],
        filters=filters,
    )


def top_seller_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue seller city and its revenue, per month and category and overall."""
    measures = ["top_seller_city", "top_seller_city_revenue"]
    by = ["year", "month", "product_category"]
    return evaluate(
        LiveStar.from_raw(spark, data_dir), measures, by, subtotals=[()]
    ).drop("totalled")


def delivery_measures_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery measures by year and delivery flags; some measures respect the flags, others override them."""
    measures = [
        "total_items_sold",
        "delivered_items",
        "total_delivered",
        "late_delivery_rate",
        "on_time_delivery_rate",
    ]
    return evaluate(
        LiveStar.from_raw(spark, data_dir),
        measures,
        by=["year", "is_delivered", "is_late_delivery"],
    )


def category_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of revenue and orders within each customer state."""
    revenue = MEASURES["total_revenue"]
    orders = MEASURES["total_orders"]
    state_revenue = revenue.remove_filter("product_category")
    state_orders = orders.remove_filter("product_category")
    measures = {
        "total_revenue": revenue,
        "total_orders": orders,
        "state_revenue": state_revenue,
        "state_orders": state_orders,
        "revenue_share": ratio(revenue, state_revenue),
        "order_share": ratio(orders, state_orders),
    }
    return evaluate(
        LiveStar.from_raw(spark, data_dir),
        measures,
        by=["customer_state", "product_category"],
    )
