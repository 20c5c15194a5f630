"""Product sales, market basket and payment type reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, desc, expr, lit, rank

from marketmart.functions.aggregates import concat_distinct_sorted, sum_money
from marketmart.gold.star import Star
from marketmart.measures.evaluation import evaluate
from marketmart.operators.cooccurrence import find_frequent_pairs
from marketmart.operators.joins import lookup_join
from marketmart.operators.ranking import top_with_ties
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables


def category_revenue_vs_volume(star: Star) -> DataFrame:
    """Rank categories by revenue and by units sold to distinguish high-value from high-volume categories."""
    categories = evaluate(
        star,
        ["total_revenue", "total_orders", "total_items_sold"],
        ["product_category"],
    )
    # Unpartitioned windows are safe here: there is only one row per category in the translation table.
    return categories.withColumns(
        {
            "revenue_rank": rank().over(Window.orderBy(desc("total_revenue"))),
            "volume_rank": rank().over(Window.orderBy(desc("total_items_sold"))),
        }
    )


def category_average_price(star: Star) -> DataFrame:
    """Return the average unit selling price per category to distinguish premium from budget categories."""
    return evaluate(
        star, ["average_item_price", "total_items_sold"], ["product_category"]
    )


def top_products_with_ties(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by units sold in each category, including ties."""
    products = evaluate(
        star, ["total_items_sold", "total_revenue"], ["product_category", "product_id"]
    )
    return top_with_ties(
        products, ["product_category"], "total_items_sold", n, rank="sales_rank"
    )


def item_quantities(star: Star) -> DataFrame:
    """Aggregate unit-level fact rows into order lines, one per order, product and seller."""
    group_cols = ["order_id", "product_id", "seller_id"]
    return (
        star.items(*group_cols, "price", "freight_value")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("quantity"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def products_bought_together(star: Star) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with ``lift`` (observed over expected frequency)."""
    order_products = materialize(star.items("order_id", "product_id").distinct())
    total_orders = order_products.agg(count_distinct("order_id")).scalar()
    orders_per_product = order_products.groupBy("product_id").count()
    pairs = find_frequent_pairs(order_products).toDF(
        "product_a", "product_b", "orders_together"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            orders_per_product.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift = expr("orders_together / orders_a / orders_b") * total_orders
    return pairs.withColumn("lift", lift)


def payment_type_mix(silver: Tables) -> DataFrame:
    """Return order count, payment count and total paid per combination of payment types.

    Payment types are derived from the data, since pivoting on a fixed list would silently drop rare types.
    """
    orders = (
        silver.read("payments", "order_id", "payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            concat_distinct_sorted(coalesce("payment_type", lit("unknown"))).alias(
                "payment_types"
            ),
            count("*").alias("payments"),
            F.sum("payment_value").alias("paid"),
        )
    )
    return orders.groupBy("payment_types").agg(
        count("*").alias("orders"),
        F.sum("payments").alias("payments"),
        sum_money("paid").alias("total_paid"),
    )
