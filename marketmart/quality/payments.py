"""Reconcile order payments against item totals and explain the mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from marketmart.functions.numbers import MONEY_TOTAL, differs, safe_divide
from marketmart.gold.orders import order_value
from marketmart.gold.star import Star
from marketmart.rules import DEFAULT_RULES, BusinessRules
from marketmart.sources.tables import Tables


def classify_mismatches(
    star: Star, silver: Tables, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return orders whose payment and item totals differ, each labeled with the first likely cause that applies."""
    cause = (
        when(col("max_installments") > 1, "installments")
        .when(col("has_several_types"), "several_payment_types")
        .otherwise("unexplained")
    )
    mismatched = _get_order_balances(star, silver, rules).filter("is_mismatched")
    return mismatched.select(
        "order_id", "items_total", "paid_total", "difference", cause.alias("cause")
    )


def surcharge_by_installments(
    star: Star, silver: Tables, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the mismatched order count and the surcharge as a share of order value, by number of installments.

    If interest explains the mismatches, ``surcharge_rate`` increases with the number of installments.
    """
    return (
        _get_order_balances(star, silver, rules)
        .groupBy("max_installments")
        .agg(
            count("*").alias("orders"),
            count_if("is_mismatched").alias("mismatched_orders"),
            safe_divide(F.sum("difference"), F.sum("items_total")).alias(
                "surcharge_rate"
            ),
        )
    )


def _get_order_balances(star: Star, silver: Tables, rules: BusinessRules) -> DataFrame:
    """Compare item and payment totals for each order in the fact table where both are non-null."""
    items = star.items("order_id", "price", "freight_value")
    order_totals = items.groupBy("order_id").agg(order_value().alias("items_total"))
    payment_totals = (
        silver.read("payments")
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("paid_total"),
            F.max("payment_installments").alias("max_installments"),
            expr("min(payment_type) < max(payment_type) AS has_several_types"),
        )
    )
    items_total = col("items_total")
    paid_total = col("paid_total")
    diff_columns = {
        "difference": (paid_total - items_total).cast(MONEY_TOTAL),
        "is_mismatched": differs(paid_total, items_total, rules.payment_tolerance),
    }
    return (
        order_totals.join(payment_totals, "order_id")
        .withColumns(diff_columns)
        .filter(isnotnull("difference"))
    )
