"""Tests that compare sketch estimates with exact counts."""

from collections import Counter

import pytest

from marketmart.reports import queries, sketches
from marketmart.sources.tables import DataFrameTables
from tests.support import open_raw_tables, collect_sorted, run_reference_sql


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    items = run_reference_sql(
        open_raw_tables(data_dir), "silver_order_items"
    ).to_pylist()
    exact_counts = Counter(
        (entity_type, row[f"{entity_type}_id"])
        for row in items
        for entity_type in ("seller", "product")
        if row[f"{entity_type}_id"]
    )
    estimates = queries.approx_dominant_sellers_and_products(spark, data_dir).collect()
    assert {key for key in exact_counts if exact_counts[key] >= 0.002 * len(items)} <= {
        row[:2] for row in estimates
    }
    for entity_type, entity_id, estimate, total in estimates:
        assert total == len(items)
        assert exact_counts[entity_type, entity_id] >= 0.001 * total
        assert abs(estimate - exact_counts[entity_type, entity_id]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'notable' WHEN id % 1100 = 1 THEN 'minor' ELSE string(id) END AS seller_id",
        "if(id % 3 = 0, NULL, string(id)) AS product_id",
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        DataFrameTables({"order_items": items_df})
    )
    assert collect_sorted(heavy_hitters_df) == [
        ("seller", "notable", pytest.approx(1000, abs=250), 500_000)
    ]
