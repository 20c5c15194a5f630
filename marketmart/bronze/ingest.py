"""Ingestion of the nine source exports and landed review files into Bronze."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from marketmart.bronze.inference import with_inferred_types
from marketmart.bronze.review_files import (
    select_invalid_records,
    parse_review_files,
    repair_records,
    select_valid_records,
)
from marketmart.operators.joins import union_all
from marketmart.session import map_concurrently
from marketmart.sources.csv_files import MALFORMED_COLUMN, CsvExports, write_csv
from marketmart.sources.schemas import SOURCES, quoted
from marketmart.sources.scratch import materialize, short_lived_tables
from marketmart.sources.tables import LoadRecord, TableFolder, Tables

LANDED_REVIEWS = "landed_reviews"
QUARANTINED_REVIEWS = "quarantined_reviews"
REVIEW_REPAIRS = "review_repairs"


def export_csv(spark: SparkSession, tables: Tables, output_dir: str) -> CsvExports:
    """Write the nine source tables to ``output_dir`` as gzipped CSV, using the file names that ingestion expects."""
    exports = CsvExports(spark, output_dir)
    map_concurrently(
        spark,
        lambda name: write_csv(tables.read(name), exports.path(name), compress=True),
        SOURCES,
    )
    return exports


def ingest_exports(exports: Tables, bronze: TableFolder) -> dict[str, LoadRecord]:
    """Overwrite each Bronze table's data and schema with its export, and return the load records by table name."""
    return map_concurrently(
        bronze.spark, lambda name: bronze.overwrite(name, exports.read(name)), SOURCES
    )


def ingest_untyped(
    exports: CsvExports, table_names: Iterable[str], bronze: TableFolder
) -> dict[str, LoadRecord]:
    """Overwrite the given Bronze tables with their exports, inferring column types from a full scan."""

    @short_lived_tables()
    def load_table(name: str) -> LoadRecord:
        return bronze.overwrite(
            name, with_inferred_types(materialize(exports.read_text(name)))
        )

    return map_concurrently(bronze.spark, load_table, table_names)


def drop_malformed_records(rows: DataFrame) -> DataFrame:
    """Drop any malformed CSV records retained in a Bronze table."""
    return (
        rows.filter(isnull(MALFORMED_COLUMN)).drop(MALFORMED_COLUMN)
        if MALFORMED_COLUMN in rows.columns
        else rows
    )


def malformed_records(bronze: Tables) -> DataFrame:
    """Return the ``table_name`` and raw text of every malformed CSV record in the nine Bronze tables."""
    records = union_all(
        bronze.read(name).select(lit(name).alias("table_name"), MALFORMED_COLUMN)
        for name in SOURCES
    )
    return records.filter(isnotnull(MALFORMED_COLUMN))


def ingest_review_files(
    files: DataFrame, bronze: TableFolder, *, repair: bool = False
) -> None:
    """Overwrite ``LANDED_REVIEWS`` with the files' valid records and ``QUARANTINED_REVIEWS`` with the invalid ones.

    With ``repair``, recoverable reviews are repaired and loaded as valid records instead of being quarantined.
    ``REVIEW_REPAIRS`` then records the outcome for each malformed review.
    """
    records = materialize(parse_review_files(files))
    reviews = select_valid_records(records)
    quarantine = select_invalid_records(records)
    if repair:
        bronze.overwrite(REVIEW_REPAIRS, repair_records(quarantine))
        repaired = bronze.read(REVIEW_REPAIRS).filter("is_repaired")
        record_numbers = expr(
            "explode(sequence(record_number, record_number + fragments - 1)) AS record_number"
        )
        reviews = reviews.unionByName(repaired.select(*reviews.columns))
        quarantine = quarantine.join(
            repaired.select("file_name", record_numbers),
            ["file_name", "record_number"],
            "anti",
        )
    tables = {LANDED_REVIEWS: reviews, QUARANTINED_REVIEWS: quarantine}
    map_concurrently(
        bronze.spark, lambda name: bronze.overwrite(name, tables[name]), tables
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for source reconciliation: rows, nulls, text length, sum, latest timestamp."""
    return union_all(
        _profile_table(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def _profile_table(rows: DataFrame) -> DataFrame:
    column_stats = []
    for name, type_name in rows.dtypes:
        column = quoted(name)
        is_string = type_name == "string"
        is_timestamp = type_name == "timestamp_ntz"
        text_length = f"coalesce(sum(length({column})), 0)" if is_string else "NULL"
        latest_time = f"max({column})" if is_timestamp else "NULL"
        # Sum monetary values exactly. Cast decimal(38,0) to double because its exact sum could overflow.
        numeric_expr = (
            f"double({column})" if type_name == "decimal(38,0)" else f"{column} * 1.0"
        )
        number_sum = "NULL" if is_string or is_timestamp else f"sum({numeric_expr})"
        column_stats.append(
            expr(
                f"struct('{type_name}' AS stored_type, count(*) AS row_count, count(*) - count({column}) AS null_count,"
                f" CAST({text_length} AS bigint) AS text_length, CAST({number_sum} AS double) AS number_sum,"
                f" CAST({latest_time} AS timestamp_ntz) AS latest_time)"
            )
        )
    stats_by_name = rows.agg(
        map_from_arrays(lit(rows.columns), array(*column_stats)).alias("by_name")
    )
    return stats_by_name.select(
        explode("by_name").alias("column_name", "totals")
    ).select("column_name", "totals.*")
