"""Data quality checks for the Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull

from marketmart.functions.aggregates import sum_counts
from marketmart.functions.ids import pack_id
from marketmart.functions.numbers import differs, flag, percent
from marketmart.functions.text import map_lookup
from marketmart.gold.dimensions import GEOCODED_ENTITY_TYPES
from marketmart.gold.fact import FACT_TABLE
from marketmart.gold.orders import order_value
from marketmart.operators.joins import union_all
from marketmart.operators.keys import ForeignKey, audit_foreign_keys
from marketmart.rules import DEFAULT_RULES, BusinessRules, BoundingBox
from marketmart.sources.tables import Tables

RESULT_TYPE = "decimal(18,2)"

# Expected result of each check. A "zero" check fails the quality gate on any nonzero count. "known" checks
# measure accepted gaps in the source data, and the "monitor" check only tracks a trend.
EXPECTATIONS = {
    "orphan_customers": "zero",
    "orphan_sellers": "zero",
    "orphan_products": "zero",
    "orphan_dates": "zero",
    "duplicate_customer_keys": "zero",
    "duplicate_seller_keys": "zero",
    "duplicate_product_keys": "zero",
    "duplicate_date_keys": "zero",
    "duplicate_zip_prefixes": "zero",
    "negative_amounts": "zero",
    "invalid_review_scores": "zero",
    "negative_delivery_days": "zero",
    "row_count_mismatch": "zero",
    "multiple_review_scores": "zero",
    "customers_without_geo": "known",
    "sellers_without_geo": "known",
    "customers_out_of_bounds": "known",
    "sellers_out_of_bounds": "known",
    "payment_discrepancies": "known",
    "late_delivery_percent": "monitor",
}

# Predicates that identify invalid fact rows. The checks count these rows, and a load can optionally quarantine them.
ROW_DEFECTS = {
    "negative_amount": "price < 0 OR freight_value < 0 OR total_payment_value < 0",
    "invalid_review_score": "review_score NOT BETWEEN 1 AND 5",
    "negative_delivery_days": "delivery_days < 0",
}

FACT_FOREIGN_KEYS = (
    ForeignKey(FACT_TABLE, "customer_key", "dim_customer", "customer_key"),
    ForeignKey(FACT_TABLE, "seller_key", "dim_seller", "seller_key"),
    ForeignKey(FACT_TABLE, "product_key", "dim_product", "product_key"),
    ForeignKey(FACT_TABLE, "order_date_key", "dim_date", "date_key"),
)


def quality_report(
    gold: Tables, expected_rows: int, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Run all checks and return one row per check, sorted by name.

    ``expected_rows`` is the number of Silver items the fact table should contain. Checks that read the same table
    at the same grain share one aggregation.
    """
    results = [
        _check_fact(gold.read(FACT_TABLE), expected_rows, rules),
        _check_duplicate_prefixes(gold.read("dim_location")),
        *(
            _check_coordinates(gold.read(f"dim_{entity}"), entity, rules.territory)
            for entity in GEOCODED_ENTITY_TYPES
        ),
    ]
    return (
        union_all([_check_keys(gold), *map(_unpivot_checks, results)])
        .withColumn("expected", map_lookup("check_name", EXPECTATIONS))
        .withColumn("is_critical", flag(expr("expected = 'zero' AND result_count > 0")))
        .orderBy("check_name")
    )


def _check_fact(fact: DataFrame, expected_rows: int, rules: BusinessRules) -> DataFrame:
    orders = fact.groupBy(pack_id("order_id")).agg(
        *(
            expr(f"count_if({condition}) AS {defect}")
            for defect, condition in ROW_DEFECTS.items()
        ),
        order_value().alias("items_total"),
        expr("max(total_payment_value) AS paid_total"),
        expr("count(*) AS items"),
        expr("count_if(is_delivered = 1) AS delivered"),
        expr("count_if(is_late_delivery = 1) AS late"),
        expr("min(review_score) < max(review_score) AS has_several_scores"),
    )
    has_payment_mismatch = differs(
        col("items_total"), col("paid_total"), rules.payment_tolerance
    )
    return orders.agg(
        sum_counts("negative_amount").alias("negative_amounts"),
        sum_counts("invalid_review_score").alias("invalid_review_scores"),
        sum_counts("negative_delivery_days").alias("negative_delivery_days"),
        F.abs(sum_counts("items") - expected_rows).alias("row_count_mismatch"),
        count_if("has_several_scores").alias("multiple_review_scores"),
        count_if(has_payment_mismatch).alias("payment_discrepancies"),
        percent(F.sum("late"), F.sum("delivered")).alias("late_delivery_percent"),
    )


def _check_keys(gold: Tables) -> DataFrame:
    """Count orphaned fact rows and duplicate keys for each dimension, returning one row per check."""
    key_audit = audit_foreign_keys(gold, FACT_FOREIGN_KEYS, "bigint").withColumn(
        "kind", expr("replace(parent, 'dim_')")
    )
    results = key_audit.selectExpr(
        "stack(2, concat('orphan_', kind, 's'), orphan_rows + null_references,"
        " concat('duplicate_', kind, '_keys'), repeated_keys) AS (check_name, result_count)"
    )
    return results.selectExpr("check_name", f"CAST(result_count AS {RESULT_TYPE})")


def _check_duplicate_prefixes(locations: DataFrame) -> DataFrame:
    return (
        locations.groupBy("zip_code_prefix")
        .count()
        .selectExpr("count_if(count > 1) AS duplicate_zip_prefixes")
    )


def _check_coordinates(
    dimension: DataFrame, entity: str, bounds: BoundingBox
) -> DataFrame:
    latitude = col(f"{entity}_latitude")
    longitude = col(f"{entity}_longitude")
    return dimension.agg(
        count_if(isnull(latitude) | isnull(longitude)).alias(f"{entity}s_without_geo"),
        count_if(bounds.excludes(latitude, longitude)).alias(
            f"{entity}s_out_of_bounds"
        ),
    )


def _unpivot_checks(results: DataFrame) -> DataFrame:
    """Unpivot a single row with one column per check into one row per check."""
    counts = results.selectExpr(
        *(f"CAST({name} AS {RESULT_TYPE})" for name in results.columns)
    )
    return counts.unpivot([], None, "check_name", "result_count")
