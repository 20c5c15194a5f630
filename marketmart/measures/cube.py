"""The sales measures for every combination of year, category and customer state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, grouping

from marketmart.functions.aggregates import sum_money
from marketmart.functions.numbers import safe_divide
from marketmart.gold.star import Star

# The bit that is set in the ``totalled`` grouping ID when a column is rolled up.
GROUPING_ID_BITS = {"year": 4, "product_category": 2, "customer_state": 1}


def sales_cube(star: Star) -> DataFrame:
    """Compute revenue, orders, customers, items and averages for all eight grouping sets, with exact distinct counts.

    A plain cube with two distinct counts shuffles up to 24 copies of each item. Since an order has one
    customer and one year, and a customer has one state, columns can instead be rolled up one at a time on
    progressively smaller inputs: category per order, then year per customer, then state. After each step,
    a row represents one distinct order or customer, so a row count replaces the distinct count.
    """
    items = star.items(
        "customer_state",
        "customer_key",
        "year",
        "order_id",
        "product_category",
        "price",
    )
    df = items.selectExpr(
        "*",
        "0 AS totalled",
        "price AS revenue",
        "1 AS items",
        "int(price IS NOT NULL) AS priced",
    )
    per_order = _with_subtotal(df, "product_category", ["customer_key", "order_id"])
    per_customer = _with_subtotal(
        per_order, "year", ["customer_key"], expr("count(*) AS orders")
    )
    cube = _with_subtotal(
        per_customer,
        "customer_state",
        [],
        expr("sum(orders) AS orders"),
        expr("count(*) AS customers"),
    )
    return cube.select(
        "totalled",
        *GROUPING_ID_BITS,
        expr("revenue AS total_revenue"),
        expr("orders AS total_orders"),
        expr("customers AS total_customers"),
        expr("items AS total_items_sold"),
        safe_divide(col("revenue"), col("orders")).alias("average_order_value"),
        safe_divide(col("revenue"), col("priced")).alias("average_item_price"),
    )


def _with_subtotal(
    rows: DataFrame, column: str, extra_keys: list[str], *count_exprs: Column
) -> DataFrame:
    """Aggregate by the cube dimensions and ``extra_keys``, using grouping sets with and without ``column``."""
    group_keys = [
        "totalled",
        *(name for name in GROUPING_ID_BITS if name != column),
        *extra_keys,
    ]
    sum_exprs = [
        sum_money("revenue").alias("revenue"),
        expr("sum(items) AS items"),
        expr("sum(priced) AS priced"),
    ]
    aggregated = rows.groupingSets(
        [[*group_keys, column], group_keys], *group_keys, column
    ).agg(grouping(column).alias("is_subtotal"), *sum_exprs, *count_exprs)
    return aggregated.withColumn(
        "totalled", expr(f"totalled + is_subtotal * {GROUPING_ID_BITS[column]}")
    )
