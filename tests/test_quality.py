"""Tests for the data quality checks, using deliberately corrupted Gold tables because a fresh build can't fail most checks."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from marketmart.gold.build import build_gold
from marketmart.gold.fact import FACT_TABLE
from marketmart.quality import gate
from marketmart.quality.checks import EXPECTATIONS, quality_report
from marketmart.sources.tables import DataFrameTables, TableFolder
from tests.marketplace import item, payment, make_silver
from tests.support import collect_sorted

ITEM_COUNT = 12


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    items = [item("o1", item_id) for item_id in range(1, ITEM_COUNT + 1)]
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("gold")))
    build_gold(
        make_silver(spark, order_items=items, payments=[payment("o1", value="120.01")]),
        folder,
    )
    return folder


def get_nonzero_checks(report_df):
    return {
        row.check_name: (row.result_count, row.is_critical)
        for row in report_df.collect()
        if row.result_count
    }


def corrupt_fact(gold, **overrides):
    """Return the fact table with each ``column=(n, value)`` override applied to the first ``n`` order items."""
    columns = {
        name: expr(f"if(int(order_item_id) <= {n}, {value}, {name})")
        for name, (n, value) in overrides.items()
    }
    return gold.read(FACT_TABLE).withColumns(columns)


def test_valid_star_schema_passes_all_checks(gold):
    report_df = quality_report(gold, ITEM_COUNT)
    assert [(row.check_name, row.result_count) for row in report_df.collect()] == [
        (name, 0) for name in sorted(EXPECTATIONS)
    ]
    assert collect_sorted(gate.verdict(report_df)) == [(True, 0, None)]
    gate.enforce(report_df)


def test_each_fact_violation_is_counted_by_matching_check(gold):
    fact_df = corrupt_fact(
        gold,
        customer_key=(2, "NULL"),
        seller_key=(3, -1),
        product_key=(4, -1),
        order_date_key=(5, 20200101),
        freight_value=(6, -1),
        review_score=(7, 0),
        delivery_days=(8, -1),
    )
    assert get_nonzero_checks(
        quality_report(DataFrameTables({FACT_TABLE: fact_df}, gold), ITEM_COUNT + 9)
    ) == {
        "multiple_review_scores": (1, 1),
        "orphan_customers": (2, 1),
        "orphan_sellers": (3, 1),
        "orphan_products": (4, 1),
        "orphan_dates": (5, 1),
        "negative_amounts": (6, 1),
        "invalid_review_scores": (7, 1),
        "negative_delivery_days": (8, 1),
        "row_count_mismatch": (9, 1),
        "payment_discrepancies": (1, 0),
    }


@pytest.mark.parametrize(
    ("table", "check", "keys"),
    [
        ("dim_customer", "duplicate_customer_keys", 1),
        ("dim_seller", "duplicate_seller_keys", 1),
        ("dim_product", "duplicate_product_keys", 1),
        ("dim_date", "duplicate_date_keys", 1096),
        ("dim_location", "duplicate_zip_prefixes", 1),
    ],
)
def test_duplicate_key_is_counted_once(gold, table, check, keys):
    dim_df = gold.read(table)
    assert get_nonzero_checks(
        quality_report(
            DataFrameTables({table: dim_df.union(dim_df).union(dim_df)}, gold),
            ITEM_COUNT,
        )
    ) == {check: (keys, 1)}


def test_non_critical_issues_do_not_fail_quality_gate(gold):
    table_overrides = {
        FACT_TABLE: corrupt_fact(
            gold, is_late_delivery=(1, 1), total_payment_value=(ITEM_COUNT, 120.02)
        ),
        "dim_customer": gold.read("dim_customer").withColumn(
            "customer_latitude", lit(None).cast("double")
        ),
        "dim_seller": gold.read("dim_seller").withColumn("seller_latitude", lit(6.01)),
    }
    report_df = quality_report(DataFrameTables(table_overrides, gold), ITEM_COUNT)
    assert get_nonzero_checks(report_df) == {
        "customers_without_geo": (1, 0),
        "sellers_out_of_bounds": (1, 0),
        "payment_discrepancies": (1, 0),
        "late_delivery_percent": (Decimal("8.33"), 0),
    }
    gate.enforce(report_df)


def test_quality_gate_error_lists_all_failed_checks(gold):
    report_df = quality_report(
        DataFrameTables({FACT_TABLE: corrupt_fact(gold, price=(ITEM_COUNT, -1))}, gold),
        ITEM_COUNT - 3,
    )
    with pytest.raises(gate.QualityGateError) as exc_info:
        gate.enforce(report_df)
    assert str(exc_info.value) == (
        "Data Quality Check FAILED. 2 critical check(s) failed: negative_amounts (12), row_count_mismatch (3)"
    )
