"""Bronze jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.bronze import ingest
from marketmart.bronze.inference import infer_types
from marketmart.bronze.review_files import REVIEW_COLUMNS
from marketmart.session import map_concurrently
from marketmart.sources.csv_files import CsvExports
from marketmart.sources.schemas import SOURCES
from marketmart.sources.scratch import create_scratch_folder
from marketmart.sources.tables import RawTables, TableFolder


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine tables as CSV, load them into Bronze and return control totals for every stored column."""
    bronze = TableFolder(spark, create_scratch_folder(spark, "bronze"))
    ingest.ingest_exports(_export_raw_tables(spark, data_dir), bronze)
    return ingest.profile_columns({name: bronze.read(name) for name in SOURCES}).drop(
        "stored_type", "latest_time"
    )


def bronze_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from schemaless CSV and count the timestamps that a strict load would reject."""
    return infer_types(
        map_concurrently(spark, _export_raw_tables(spark, data_dir).read_text, SOURCES)
    )


def bronze_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load schemaless CSV into Bronze with inferred types and return each column's type and control totals."""
    bronze = TableFolder(spark, create_scratch_folder(spark, "bronze"))
    ingest.ingest_untyped(_export_raw_tables(spark, data_dir), SOURCES, bronze)
    return ingest.profile_columns({name: bronze.read(name) for name in SOURCES})


def bronze_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed review files into Bronze and quarantine malformed records. Return one row per record."""
    bronze = TableFolder(spark, create_scratch_folder(spark, "bronze"))
    ingest.ingest_review_files(RawTables(spark, data_dir).read("review_files"), bronze)
    loaded = bronze.read(ingest.LANDED_REVIEWS).selectExpr(
        "file_name", "true AS is_valid", *REVIEW_COLUMNS
    )
    quarantined = bronze.read(ingest.QUARANTINED_REVIEWS).selectExpr(
        "file_name", "false AS is_valid"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def bronze_review_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and load reviews with unquoted commas or line breaks into Bronze. Return one row per malformed review."""
    bronze = TableFolder(spark, create_scratch_folder(spark, "bronze"))
    ingest.ingest_review_files(
        RawTables(spark, data_dir).read("review_files"), bronze, repair=True
    )
    return bronze.read(ingest.REVIEW_REPAIRS)


def _export_raw_tables(spark: SparkSession, data_dir: str) -> CsvExports:
    return ingest.export_csv(
        spark, RawTables(spark, data_dir), create_scratch_folder(spark, "exports")
    )
