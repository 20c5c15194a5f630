"""Tests that loads limit shuffle and storage size without changing results. All IDs and rows are synthetic."""

import hashlib
import re
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, length, lit

from marketmart.bronze.ingest import export_csv
from marketmart.functions.ids import pack_id, unpack_id
from marketmart.gold.dimensions import ENTITY_TYPES
from marketmart.gold.fact import FACT_TABLE, FACT_TYPES
from marketmart.gold.star import StoredStar
from marketmart.operators import dedupe
from marketmart.plans.rebuild import Rebuild, rebuild
from marketmart.plans.releases import compare_releases
from marketmart.plans.sql_names import ORDER_LINES_SQL
from marketmart.plans.updates import SilverWithFeeds
from marketmart.plans.warehouse import Warehouse
from marketmart.quality.checks import quality_report
from marketmart.reports.sales import item_quantities
from marketmart.sources.tables import DataFrameTables, RawTables
from tests.marketplace import (
    item,
    make_marketplace,
    order,
    make_raw_tables,
    write_raw_tables,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    get_executed_plan,
    make_df,
    collect_sorted,
    settings,
)

NUM_ITEMS = 6000

# The test dimensions exceed this broadcast threshold, just as production dimensions exceed the default.
LOW_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def measure_shuffle_bytes(spark, build_df):
    """Collect the DataFrame returned by ``build_df`` and return its rows and the shuffle bytes written."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    with settings(spark, LOW_BROADCAST_SETTINGS):
        result = build_df()
        rows = result.collect()
    for path in list_shuffle_files() - existing_files:
        # Spark may clean up shuffle files that ``result`` no longer needs at any time.
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return rows, shuffle_bytes


def hex_id(*parts):
    return hashlib.md5(repr(parts).encode()).hexdigest()


def star(spark, shift=0, **column_exprs):
    """Build a star schema with three items per order and 1,000 rows per dimension, with keys starting at ``shift``."""
    key_exprs = {
        f"{entity}_key": f"id DIV 3 % 1000 + {shift}" for entity in ENTITY_TYPES
    }
    column_exprs = {
        "order_id": "md5(string(id DIV 3))",
        "order_item_id": "id % 3",
        **key_exprs,
        **column_exprs,
    }
    columns = (
        f"CAST({column_exprs.get(name, 1)} AS {type_name}) AS {name}"
        for name, type_name in FACT_TYPES.items()
    )
    member_ids = spark.range(0, 1000, numPartitions=2)
    dimensions = {
        f"dim_{entity}": member_ids.selectExpr(
            f"id + {shift} AS {entity}_key", f"md5('{entity}' || id) AS {entity}_id"
        )
        for entity in ENTITY_TYPES
    }
    return DataFrameTables(
        {
            FACT_TABLE: spark.range(0, NUM_ITEMS, numPartitions=2).selectExpr(*columns),
            **dimensions,
        }
    )


def test_id_packing_round_trips_without_collisions(spark):
    ids = [
        None,
        "",
        "a",
        "0a",
        "0A",
        "\n",
        "61",
        "6100",
        "a\x00",
        "a\x01",
        "são",
        " 0a",
        hex_id(1),
        hex_id(1).upper(),
    ]
    packed = make_df(spark, "id string", [(raw_id,) for raw_id in ids]).withColumn(
        "packed", pack_id("id")
    )
    rows = packed.withColumn("unpacked", unpack_id("packed")).collect()
    assert [row.unpacked for row in rows] == ids
    assert len({bytes(row.packed) for row in rows[1:]}) == len(ids) - 1
    assert rows[0].packed is None and len(rows[-2].packed) == 17


@pytest.mark.parametrize("hazard", ["none", "colliding hashes", "too many repeats"])
def test_reduce_repeated_keys_matches_full_deduplication(spark, monkeypatch, hazard):
    if hazard == "colliding hashes":
        monkeypatch.setattr(
            dedupe.F, "xxhash64", lambda key: length(coalesce(key, lit("")))
        )
    if hazard == "too many repeats":
        monkeypatch.setattr(dedupe, "MAX_BROADCAST_HASHES", 1)
    df = make_df(
        spark,
        "id string, n int",
        [("a", 2), ("a", 1), ("a", 1), ("b", 3), ("cc", 4), (None, 6), (None, 5)],
    )
    deduplicated = dedupe.reduce_repeated_keys(
        df, ["id"], partial(dedupe.keep_least_version, key=["id"])
    )
    assert collect_sorted(deduplicated) == [(None, 5), ("a", 1), ("b", 3), ("cc", 4)]


def test_load_does_not_shuffle_items_without_duplicates(spark):
    items = [
        item(hex_id("o", n), product=hex_id("p", n), seller=hex_id("s", n))
        for n in range(NUM_ITEMS)
    ]
    silver = SilverWithFeeds(
        spark, make_raw_tables(spark, order_items=items + items[:30]), {}
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: silver.read("order_items")
    )
    assert sorted(row.order_id for row in rows) == sorted(
        row["order_id"] for row in items
    )
    assert 0 < shuffle_bytes < 30 * NUM_ITEMS


def test_compare_releases_does_not_shuffle_dimension_ids_with_fact_rows(spark):
    old = star(spark)
    new = star(spark, price="if(id = 7, 5, 1)")
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compare_releases(old, new)
    )
    assert [row[1:] for row in rows] == [("1", "changed", "price", 1, 1, 4)]
    assert 0 < shuffle_bytes < 150 * NUM_ITEMS


def test_compare_releases_ignores_renumbered_surrogate_keys_but_detects_stale_keys(
    spark,
):
    seller_key_expr = "CASE id WHEN 30 THEN 10 WHEN 31 THEN -1 WHEN 32 THEN NULL ELSE id DIV 3 % 1000 + 5 END"
    changes = compare_releases(
        star(spark), star(spark, shift=5, seller_key=seller_key_expr)
    )
    assert collect_sorted(changes, "order_item_id", "change", "changed_columns") == [
        ("0", "changed", "seller_id"),
        ("1", "removed", None),
        ("2", "removed", None),
    ]


def test_order_lines_are_grouped_by_surrogate_keys(spark):
    gold = star(spark, seller_key="id % 2", price="nullif(id % 5, 0)")
    tables = {"fact": FACT_TABLE, "products": "dim_product", "sellers": "dim_seller"}
    statement = ORDER_LINES_SQL.format(
        **{alias: f"SELECT * FROM {{{alias}}}" for alias in tables}
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        order_lines = spark.sql(
            statement, **{alias: gold.read(name) for alias, name in tables.items()}
        )
        assert not re.search(
            r"Exchange hashpartitioning\(.*(product|seller)_id",
            get_executed_plan(order_lines),
        )
    assert_same_table(order_lines, item_quantities(StoredStar(gold)))


def test_csv_export_round_trips_through_multiple_compressed_files(spark, tmp_path):
    translations = spark.range(0, 100_001, numPartitions=1).selectExpr(
        "string(id) AS product_category_name",
        "'lamps,' || char(10) || 'shades' AS product_category_name_english",
    )
    exports = export_csv(
        spark,
        DataFrameTables({"category_translation": translations}, make_raw_tables(spark)),
        str(tmp_path),
    )
    file_sizes = [
        path.stat().st_size
        for path in Path(exports.path("category_translation")).glob("part-*")
    ]
    assert len(file_sizes) == 2 and sum(file_sizes) < 500_000
    assert_same_table(exports.read("category_translation"), translations)


def test_resumed_load_shuffles_and_stores_ids_compactly(spark, tmp_path):
    ids = [hex_id(n) for n in range(NUM_ITEMS)]
    tables = make_marketplace(
        orders=list(map(order, ids)), order_items=list(map(item, ids))
    )
    source = write_raw_tables(tmp_path / "source", tables)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    interrupted_rebuild = Rebuild(RawTables(spark, source), warehouse)
    interrupted_rebuild.store_silver()
    interrupted_rebuild.store_dimensions()

    gold = rebuild(
        spark, source, warehouse.root, source_format="parquet", resume=True
    ).gold()
    assert collect_sorted(gold.read(FACT_TABLE), "order_id") == [
        (order_id,) for order_id in sorted(ids)
    ]
    assert (
        sum(path.stat().st_size for path in Path(gold.path(FACT_TABLE)).rglob("part-*"))
        < 25 * NUM_ITEMS
    )
    checks, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: quality_report(gold, NUM_ITEMS)
    )
    assert len(checks) == 20 and 0 < shuffle_bytes < 30 * NUM_ITEMS
