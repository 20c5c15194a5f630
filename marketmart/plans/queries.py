"""End-to-end jobs that load a folder of raw tables into a scratch warehouse and report on the results."""

import uuid
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from marketmart.bronze.ingest import export_csv
from marketmart.functions.numbers import MONEY_TOTAL, money_or_zero
from marketmart.gold.build import build_gold
from marketmart.gold.dimensions import DIMENSIONS, build_key_lookups
from marketmart.gold.fact import FACT_TABLE, fact_order_items
from marketmart.operators.joins import union_all
from marketmart.plans.rebuild import (
    QUARANTINE_TABLE,
    QUARANTINE_REASONS,
    REPORT_TABLE,
    rebuild,
)
from marketmart.plans.releases import compare_releases
from marketmart.plans.sql_names import ORDER_LINES_VIEW, get_qualified_name
from marketmart.plans.updates import (
    SilverWithFeeds,
    open_fact_table,
    merge_order_updates,
    open_orders_table,
    refresh_fact,
)
from marketmart.plans.warehouse import Warehouse
from marketmart.quality.gate import QualityGateError
from marketmart.rules import Calendar
from marketmart.session import map_concurrently
from marketmart.silver.clean import Silver
from marketmart.sources.schemas import FEEDS, SOURCES
from marketmart.sources.scratch import materialize, create_scratch_folder
from marketmart.sources.tables import RawTables, TableFolder, create_small_df


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the nine CSV exports. Return one row per table written, with the quality gate result."""
    exports = export_csv(
        spark, RawTables(spark, data_dir), create_scratch_folder(spark, "exports")
    )
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    with suppress(QualityGateError):
        rebuild(spark, exports.folder, warehouse.root)
    gate_passed = warehouse.published_run() == warehouse.latest_run()
    return (
        warehouse.load_audit()
        .drop("attempt")
        .withColumn("gate_passed", lit(gate_passed))
    )


def warehouse_publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine items that would fail the gate and publish the rest. Return item count and revenue per outcome."""
    warehouse = rebuild(
        spark,
        data_dir,
        create_scratch_folder(spark, "warehouse"),
        source_format="parquet",
        quarantine=True,
    )
    published = (
        warehouse.gold().read(FACT_TABLE).selectExpr("'published' AS outcome", "price")
    )
    quarantined = warehouse.quality.read(QUARANTINE_TABLE).selectExpr(
        "reason AS outcome", "price"
    )
    totals = (
        published.unionByName(quarantined)
        .groupBy("outcome")
        .agg(count("*").alias("items"), F.sum("price").alias("revenue"))
    )
    outcomes = create_small_df(
        spark,
        [{"outcome": name} for name in (*QUARANTINE_REASONS, "published")],
        "outcome string",
    )
    return outcomes.join(totals, "outcome", "left").select(
        "outcome",
        zeroifnull("items").alias("items"),
        money_or_zero("revenue").alias("revenue"),
    )


def warehouse_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the SQL catalog after each of three loads: quarantine, quarantine plus order updates, and neither."""
    target = create_scratch_folder(spark, "warehouse")
    database = f"marketmart_{uuid.uuid4().hex}"
    feeds = {"order_updates": RawTables(spark, data_dir).path("order_updates")}
    load_options = [{"quarantine": True}, {"quarantine": True, "feeds": feeds}, {}]
    run_load = partial(
        rebuild,
        spark,
        data_dir,
        target,
        source_format="parquet",
        table_format="orc",
        database=database,
    )
    warehouse = Warehouse(spark, target)
    summaries = []
    try:
        for load_number, options in enumerate(load_options, start=1):
            with suppress(QualityGateError):
                run_load(**options)
            gate_passed = warehouse.published_run() == warehouse.latest_run()
            summaries.append(
                materialize(
                    _summarize_catalog_tables(spark, database, load_number, gate_passed)
                )
            )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return union_all(summaries)


def fact_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items added, removed or changed by a release that includes the order update and review feeds."""
    raw = RawTables(spark, data_dir)
    silver = {
        "old": Silver(raw),
        "new": SilverWithFeeds(spark, raw, {name: raw.path(name) for name in FEEDS}),
    }
    releases = {
        name: TableFolder(spark, create_scratch_folder(spark, "gold"))
        for name in silver
    }
    map_concurrently(
        spark, lambda name: build_gold(silver[name], releases[name]), releases
    )
    return compare_releases(**releases)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver orders, upsert the order updates and return the resulting table."""
    raw = RawTables(spark, data_dir)
    orders = open_orders_table(spark, create_scratch_folder(spark, "orders"))
    orders.overwrite(Silver(raw).read("orders"))
    merge_order_updates(orders, raw.read("order_updates"))
    return orders.read()


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, incrementally refresh the rows of updated orders and return the resulting table."""
    raw = RawTables(spark, data_dir)
    silver = Silver(raw)
    dimensions = build_key_lookups(spark, silver)
    fact = open_fact_table(spark, create_scratch_folder(spark, "fact"))
    fact.overwrite(fact_order_items(silver, dimensions, Calendar()))
    updated_orders = open_orders_table(spark, create_scratch_folder(spark, "orders"))
    refresh_fact(fact, updated_orders, raw.read("order_updates"), silver, dimensions)
    return fact.read()


def _summarize_catalog_tables(
    spark: SparkSession, database: str, load_number: int, gate_passed: bool
) -> DataFrame:
    layers = {
        "silver": SOURCES,
        "gold": [*DIMENSIONS, FACT_TABLE, ORDER_LINES_VIEW],
        "quality": [REPORT_TABLE],
    }
    revenue_cols = {
        "order_items": "price",
        FACT_TABLE: "price",
        ORDER_LINES_VIEW: "revenue",
    }

    def build_query(layer: str, table: str) -> str:
        revenue_expr = (
            f"zeroifnull(sum({revenue_cols[table]}))"
            if table in revenue_cols
            else "NULL"
        )
        return f"""
            SELECT {load_number} AS load_number, '{layer}' AS layer, '{table}' AS table_name, {gate_passed} AS gate_passed,
                count(*) AS row_count, CAST({revenue_expr} AS {MONEY_TOTAL}) AS revenue
            FROM {get_qualified_name(database, layer, table)}"""

    return spark.sql(
        " UNION ALL ".join(
            build_query(layer, table)
            for layer, tables in layers.items()
            for table in tables
        )
    )
