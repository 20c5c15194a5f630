"""Audits for diagnosing failed checks: duplicates, orphaned rows, dropped rows and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from marketmart.functions.aggregates import sum_counts
from marketmart.gold.fact import REJECTION_REASONS, get_item_rejection_reasons
from marketmart.operators.joins import union_all
from marketmart.operators.keys import ForeignKey, audit_foreign_keys
from marketmart.rules import Calendar
from marketmart.silver.geolocation import PREFIX_COLUMN
from marketmart.sources.schemas import SOURCES
from marketmart.sources.tables import Tables

SILVER_FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("reviews", "order_id", "orders", "order_id"),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey("customers", "customer_zip_code_prefix", "geolocation", PREFIX_COLUMN),
    ForeignKey("sellers", "seller_zip_code_prefix", "geolocation", PREFIX_COLUMN),
)

# Maps each inner join in the fact build to the rejection reason for the items it drops.
REJECTION_REASON_BY_STEP = dict(
    zip(
        ("orders", "customers", "sellers", "products", "calendar"),
        REJECTION_REASONS,
        strict=True,
    )
)


def audit_source_keys(raw: Tables) -> DataFrame:
    """Report, per raw table, how many rows deduplication will remove and how many keys have conflicting versions."""

    def audit_table(name: str) -> DataFrame:
        df = raw.read(name)
        key_columns = SOURCES[name].key
        versions = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
        counts = versions.groupBy(*key_columns).agg(
            expr("sum(_copies) AS copies"), expr("count(*) AS versions")
        )
        return counts.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(versions), 0) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(copies > 1) AS repeated_keys",
            "count_if(versions > 1) AS conflicting_keys",
        )

    return union_all(map(audit_table, SOURCES))


def audit_source_orphans(silver: Tables) -> DataFrame:
    """Audit every Silver foreign key in both directions, before the fact table joins hide orphaned rows."""
    return audit_foreign_keys(silver, SILVER_FOREIGN_KEYS).drop("repeated_keys")


def join_fanout_audit(silver: Tables, calendar: Calendar = Calendar()) -> DataFrame:
    """Return the row count after each join to the order items, to find the join that drops or duplicates rows.

    The ``reviews`` and ``payments`` steps show the fan-out from joining those tables without pre-aggregation. They
    are computed from per-order counts, so the duplicated rows are never materialized.
    """
    items = get_item_rejection_reasons(silver, calendar)
    orders = items.groupBy("order_id").agg(
        expr("count(*) AS items"),
        expr("count_if(reason IS NULL) AS kept"),
        *(
            expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in REJECTION_REASONS
        ),
    )
    steps = {"items": col("items")}
    remaining = steps["items"]
    for step, reason in REJECTION_REASON_BY_STEP.items():
        remaining = steps[step] = remaining - col(reason)
    steps |= {
        "reviews": expr("kept * reviews"),
        "payments": expr("kept * reviews * payments"),
        "reduced": "kept",
    }

    order_counts = _with_row_count(
        _with_row_count(orders, silver, "reviews"), silver, "payments"
    )
    totals = order_counts.agg(array(*map(sum_counts, steps.values())).alias("counts"))
    return totals.select(posexplode(lit(list(steps))), "counts").selectExpr(
        "pos + 1 AS step",
        "col AS step_name",
        "counts[pos] AS row_count",
        "counts[pos] - get(counts, pos - 1) AS row_change",
    )


def fanout_breakdown(silver: Tables) -> DataFrame:
    """Break down the fan-out of an unaggregated review join into extra reviews and their duplication across items."""
    orders = (
        silver.read("order_items", "order_id")
        .groupBy("order_id")
        .agg(expr("count(*) AS items"))
    )
    return _with_row_count(orders, silver, "reviews").agg(
        sum_counts("items").alias("item_rows"),
        sum_counts(expr("items * reviews")).alias("joined_rows"),
        sum_counts(expr("items * (reviews - 1)")).alias("surplus_rows"),
        sum_counts(expr("reviews - 1")).alias("from_extra_reviews"),
        sum_counts(expr("(items - 1) * (reviews - 1)")).alias("from_multiplication"),
        expr("count_if(reviews > 1) AS affected_orders"),
    )


def _with_row_count(orders: DataFrame, silver: Tables, table: str) -> DataFrame:
    """Add a column named after ``table`` with each order's left-join fan-out: its match count, or 1 if unmatched."""
    counts = (
        silver.read(table, "order_id").groupBy("order_id").agg(count("*").alias(table))
    )
    return orders.join(counts, "order_id", "left").fillna({table: 1})
