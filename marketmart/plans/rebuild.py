"""Full load: process the exports through Bronze, Silver and Gold, run the quality gate and publish."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from marketmart.bronze.ingest import malformed_records, drop_malformed_records
from marketmart.gold.dimensions import DIMENSIONS, build_dimension
from marketmart.gold.fact import (
    FACT_TABLE,
    FACT_PARTITIONS,
    REJECTION_REASONS,
    fact_order_items,
    validate_items,
)
from marketmart.plans.updates import SilverWithFeeds
from marketmart.plans.warehouse import Run, Warehouse
from marketmart.quality import gate
from marketmart.quality.checks import ROW_DEFECTS, quality_report
from marketmart.rules import DEFAULT_RULES, BusinessRules
from marketmart.session import map_concurrently
from marketmart.sources import files
from marketmart.sources.csv_files import CsvExports
from marketmart.sources.schemas import SOURCES
from marketmart.sources.scratch import store_result
from marketmart.sources.tables import DataFrameTables, RawTables

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"
QUARANTINE_TABLE = "quarantined_items"
MALFORMED_RECORDS = "malformed_records"
QUARANTINE_REASONS = (*REJECTION_REASONS, *ROW_DEFECTS)


def rebuild(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    source_format: str = "csv",
    file_names: Mapping[str, str] | None = None,
    feeds: Mapping[str, str] | None = None,
    table_format: str = "parquet",
    database: str | None = None,
    quarantine: bool = False,
    resume: bool = False,
    rules: BusinessRules = DEFAULT_RULES,
) -> Warehouse:
    """Rebuild the warehouse in ``target`` from the nine exports in ``source``, and publish it if the gate passes.

    CSV exports are named ``<table>.csv`` unless overridden in ``file_names``. Parquet exports are named
    ``raw_<table>.parquet``; they are already typed and columnar, so they serve as Bronze. ``feeds`` gives the Parquet
    paths of any ``order_updates`` or ``review_files`` to merge into Silver.

    Tables are written in ``table_format`` (Parquet or ORC). If ``database`` is given, it is created if needed and
    its catalog entries are kept up to date (see ``sql_names``).

    With ``quarantine``, malformed CSV records and items that would fail the gate are quarantined, and the rest is
    published. With ``resume``, tables completed by the latest run are reused and only the remaining ones are built.

    Raises ``QualityGateError`` if a critical check fails. The quality report is written either way, and previously
    published Gold tables remain readable.
    """
    readers = {
        "csv": CsvExports(spark, source, file_names or {}, keep_malformed=quarantine),
        "parquet": RawTables(spark, source),
    }
    warehouse = Warehouse(spark, target, table_format, database)
    Rebuild(
        readers[source_format],
        warehouse,
        rules,
        feeds=feeds,
        quarantine=quarantine,
        resume=resume,
    ).run()
    return warehouse


class Rebuild:
    """A single run attempt. Each step reads the tables written by earlier steps and skips completed tables."""

    def __init__(
        self,
        exports: CsvExports | RawTables,
        warehouse: Warehouse,
        rules: BusinessRules = DEFAULT_RULES,
        *,
        feeds: Mapping[str, str] | None = None,
        quarantine: bool = False,
        resume: bool = False,
    ) -> None:
        self._spark = warehouse.spark
        self._exports = exports
        self._feeds = dict(feeds or {})
        self._warehouse = warehouse
        self._rules = rules
        self._quarantine = quarantine
        self._run = self._open_run(resume)
        self._finished = warehouse.finished_tables(self._run)
        self._attempt = 1 + max(
            (record.notes["attempt"] for record in self._finished.values()), default=0
        )
        self.layers = warehouse.layers(self._run)

    def run(self) -> None:
        """Run all steps in order."""
        self._warehouse.update_sql_names("gold")
        self.store_silver()
        self.store_dimensions()
        self.store_fact()
        self.check_and_publish()

    def store_silver(self) -> None:
        """Clean the nine source tables and write them to Silver, ingesting CSV exports into Bronze first."""
        exports = self._exports
        bronze = self.layers["bronze"]
        is_csv = isinstance(exports, CsvExports)

        def store_table(name: str) -> None:
            if is_csv:
                self._store("bronze", name, lambda: exports.read(name))
            raw = (
                DataFrameTables({name: drop_malformed_records(bronze.read(name))})
                if is_csv
                else exports
            )
            self._store(
                "silver",
                name,
                lambda: SilverWithFeeds(self._spark, raw, self._feeds).read(name),
            )

        map_concurrently(self._spark, store_table, SOURCES)
        self._warehouse.update_sql_names("bronze", "silver")
        if is_csv and exports.keep_malformed:
            self._store("quality", MALFORMED_RECORDS, lambda: malformed_records(bronze))

    def store_dimensions(self) -> None:
        """Build and stage the five dimension tables. They are not visible to readers until published."""

        def store_dimension(name: str) -> None:
            self._store(
                "gold",
                name,
                lambda: build_dimension(
                    self._spark, self.layers["silver"], name, self._rules.calendar
                ),
            )

        map_concurrently(self._spark, store_dimension, DIMENSIONS)

    def store_fact(self) -> None:
        """Build the fact table, partitioned by purchase month, and the quarantine table if enabled."""
        inputs = (self.layers["silver"], self.layers["gold"], self._rules.calendar)

        @cache
        def get_validated_items() -> DataFrame:
            defects = (
                when(F.expr(condition), defect)
                for defect, condition in ROW_DEFECTS.items()
            )
            items = validate_items(*inputs).withColumn(
                "reason", coalesce("reason", *defects)
            )
            return store_result("screened_items", items)

        def build_fact() -> DataFrame:
            rows = (
                get_validated_items().filter("reason IS NULL").drop("reason")
                if self._quarantine
                else fact_order_items(*inputs)
            )
            fact = rows.withColumns(
                {name: F.expr(expr) for name, expr in FACT_PARTITIONS.items()}
            )
            # Rebalance to avoid one small file per task and month. Spark still splits large months across tasks.
            return fact.hint("rebalance", *FACT_PARTITIONS).sortWithinPartitions(
                *FACT_PARTITIONS, "order_date_key"
            )

        self._store("gold", FACT_TABLE, build_fact, partition_by=list(FACT_PARTITIONS))
        if self._quarantine:
            self._store(
                "quality",
                QUARANTINE_TABLE,
                lambda: get_validated_items().filter("reason IS NOT NULL"),
            )

    def check_and_publish(self) -> None:
        """Write the quality report, then publish Gold unless the quality gate raises."""
        quality = self.layers["quality"]
        quarantined_count = (
            quality.record(QUARANTINE_TABLE).row_count if self._quarantine else 0
        )
        expected_rows = (
            self.layers["silver"].record("order_items").row_count - quarantined_count
        )
        self._store(
            "quality",
            REPORT_TABLE,
            lambda: quality_report(self.layers["gold"], expected_rows, self._rules),
        )
        self._warehouse.update_sql_names("quality")
        gate.enforce(quality.read(REPORT_TABLE))
        self._warehouse.publish(self._run)
        log.info("Run %d is published", self._run.number)

    def _open_run(self, resume: bool) -> Run:
        paths = [*map(self._exports.path, SOURCES), *self._feeds.values()]
        settings = {
            "exports": {
                path: files.compute_fingerprint(self._spark, path) for path in paths
            },
            "rules": repr(self._rules),
            "quarantine": self._quarantine,
            "table_format": self._warehouse.table_format,
        }
        latest_run = self._warehouse.latest_run() if resume else None
        if latest_run and latest_run.settings != settings:
            raise ValueError(
                f"Run {latest_run.number} can't be resumed, because its exports or settings have changed"
            )
        return latest_run or self._warehouse.start_run(settings)

    def _store(
        self,
        layer: str,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        if (layer, name) in self._finished:
            log.info("Kept %s.%s from an earlier attempt", layer, name)
            return
        record = self.layers[layer].overwrite(
            name, build(), partition_by, run=self._run.number, attempt=self._attempt
        )
        log.info("Stored %d rows in %s.%s", record.row_count, layer, name)
