"""Entry points for running quality checks and audits on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.gold.build import build_gold
from marketmart.gold.star import LiveStar
from marketmart.quality import audits, checks, gate, payments
from marketmart.silver.clean import Silver
from marketmart.sources.scratch import create_scratch_folder, store_result
from marketmart.sources.tables import RawTables, TableFolder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, run all quality checks on the stored tables and save the report."""
    gold = TableFolder(spark, create_scratch_folder(spark, "gold"))
    silver_item_count = build_gold(Silver.from_raw(spark, data_dir), gold)
    report = checks.quality_report(gold, expected_rows=silver_item_count)
    return store_result("quality_report", report).orderBy("check_name")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result for a fresh build as one row. Use ``gate.enforce`` to fail the run instead."""
    return gate.verdict(quality_report(spark, data_dir))


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and keys with conflicting versions for each raw table."""
    return audits.audit_source_keys(RawTables(spark, data_dir))


def source_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key between the Silver tables in both directions."""
    return audits.audit_source_orphans(Silver.from_raw(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each join in the fact build, to find the join that drops or duplicates rows."""
    return audits.join_fanout_audit(Silver.from_raw(spark, data_dir))


def fanout_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra rows that joining unaggregated reviews would produce, by cause."""
    return audits.fanout_breakdown(Silver.from_raw(spark, data_dir))


def payment_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment and item totals differ, each with its likely cause."""
    silver = Silver.from_raw(spark, data_dir)
    return payments.classify_mismatches(LiveStar(spark, silver), silver)


def payment_surcharge_by_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment mismatch counts and surcharge rates by number of installments."""
    silver = Silver.from_raw(spark, data_dir)
    return payments.surcharge_by_installments(LiveStar(spark, silver), silver)
