"""Order-level columns of the fact table.

An order can have multiple payments and reviews, none of which is tied to a specific item. Both are
aggregated to one row per order before being joined to items, so the joins never fan out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, elt, expr, isnotnull, lit, struct, when

from marketmart.functions.aggregates import sum_money
from marketmart.functions.numbers import bucketize, flag
from marketmart.functions.times import days_between
from marketmart.sources.schemas import DELIVERED, PROMISED, PURCHASED

PAYMENT_COLUMNS = (
    "payment_type",
    "total_payment_value",
    "payment_count",
    "max_installments",
)
DELIVERY_COLUMNS = (
    "is_delivered",
    "status_date_mismatch",
    "delivery_days",
    "is_late_delivery",
    "estimate_accuracy_days",
    "estimate_accuracy_bucket",
    "bucket_sort_order",
)

# Accuracy bands in display order, each mapped to its minimum number of days ahead of the estimate.
ACCURACY_BANDS = {
    "Much earlier": 6,
    "Slightly earlier": 1,
    "Exactly on estimate": 0,
    "Slightly late": -5,
}
LAST_ACCURACY_BAND = "Much later"


def order_value() -> Column:
    """Return an aggregate that sums item price plus freight. Items where either amount is null are skipped."""
    return sum_money(expr("price + freight_value"))


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return each order's primary payment type, total paid, payment count and maximum installments.

    The primary type is that of the largest payment. Ties go to the earliest payment, and null values rank last.
    """
    return payments.groupBy("order_id").agg(
        expr(
            "max_by(payment_type, struct(payment_value, ~payment_sequential)) AS payment_type"
        ),
        expr("sum(payment_value) AS total_payment_value"),
        expr("count(*) AS payment_count"),
        expr("max(payment_installments) AS max_installments"),
    )


def review_recency() -> Column:
    """Return a struct sort key that orders reviews from oldest to newest. Null fields sort first."""
    return struct(
        "review_creation_date", "review_answer_timestamp", "review_id", "review_score"
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review and the review count for each order."""
    latest = reviews.groupBy("order_id").agg(
        F.max(review_recency()).alias("latest"), expr("count(*) AS review_count")
    )
    return latest.select(
        "order_id",
        "latest.review_id",
        "latest.review_score",
        "latest.review_creation_date",
        "review_count",
    )


def is_late() -> Column:
    """Return a flag that is 1 if the order was delivered after its estimate.

    Compares timestamps, not dates. Estimates are set to midnight, so a delivery during the estimated day is late.
    """
    return flag(expr(f"{DELIVERED} > {PROMISED}"))


def with_delivery_features(orders: DataFrame) -> DataFrame:
    """Add ``DELIVERY_COLUMNS``. An order counts as delivered if it has a delivery timestamp, regardless of status."""
    is_delivered = isnotnull(DELIVERED)
    days_ahead = days_between(DELIVERED, PROMISED)
    labels = [*ACCURACY_BANDS, LAST_ACCURACY_BAND]
    band_by_min_days = {
        min_days: position
        for position, min_days in enumerate(ACCURACY_BANDS.values(), start=1)
    }
    band = when(
        is_delivered,
        coalesce(bucketize(days_ahead, band_by_min_days), lit(len(labels))),
    )
    return orders.withColumns(
        {
            "is_delivered": flag(is_delivered),
            "status_date_mismatch": flag(
                expr(f"order_status = 'delivered' AND {DELIVERED} IS NULL")
            ),
            "delivery_days": days_between(PURCHASED, DELIVERED),
            "is_late_delivery": is_late(),
            "estimate_accuracy_days": days_ahead,
            "estimate_accuracy_bucket": elt(band, *map(lit, labels)),
            "bucket_sort_order": band,
        }
    )
