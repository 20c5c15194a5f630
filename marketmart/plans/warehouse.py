"""Warehouse storage layout::

    bronze/  silver/  quality/   tables from the latest run
    gold/<run>/                  star schema built by each run; folders are never reused
    reports/                     dashboard tables
    streams/                     streaming tables and checkpoints
    runs/  published/            one metadata record per started run and per published run

Publishing writes a single record, so all six Gold tables switch atomically. Their SQL views are then updated one at a
time, and each always points to a release that passed the quality gate. Concurrent writers are not supported.
"""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketmart.gold.star import StoredStar
from marketmart.plans.sql_names import create_database, register_views
from marketmart.sources import files
from marketmart.sources.tables import (
    LoadRecord,
    TableFolder,
    TableNotReady,
    create_small_df,
)

AUDIT_SCHEMA = "layer string, table_name string, row_count bigint, attempt int"


@dataclass(frozen=True)
class Run:
    """A warehouse rebuild, including any retries. ``settings`` describes its input and rules."""

    number: int
    settings: dict[str, Any]


class Warehouse:
    """Warehouse layers under one root folder, optionally exposed as SQL views in ``database``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_format: str = "parquet",
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.table_format = table_format
        self.database = database
        self.bronze = self._folder("bronze")
        self.silver = self._folder("silver")
        self.quality = self._folder("quality")
        self.reports = self._folder("reports")

    def gold(self, run_number: int | None = None) -> TableFolder:
        """Return the immutable Gold tables of a published run, defaulting to the latest."""
        run = (
            self.published_run()
            if run_number is None
            else self._read("published", _record_file_name(run_number))
        )
        if run is None:
            raise TableNotReady(f"{self.root} has no such published release")
        return self.layers(run)["gold"]

    def star(self) -> StoredStar:
        """Return the published star schema for use by measures, reports and models."""
        return StoredStar(self.gold())

    def update_sql_names(self, *layers: str) -> None:
        """Point the given layers' views in ``database`` at their latest tables. Gold uses the latest published run."""
        if self.database is None:
            return
        create_database(self.spark, self.database, f"{self.root}/catalog")
        folders = {
            "bronze": self.bronze,
            "silver": self.silver,
            "quality": self.quality,
        }
        if self.published_run():
            folders["gold"] = self.gold()
        for layer in folders.keys() & layers:
            register_views(self.database, layer, folders[layer])

    def unused_gold_paths(self) -> list[str]:
        """List Gold paths older than the published run. A retention job may delete them once no query reads them."""
        published = self.published_run()
        names = files.list_names(self.spark, f"{self.root}/gold") if published else []
        return [
            f"{self.root}/gold/{name}" for name in names if int(name) < published.number
        ]

    def load_audit(self) -> DataFrame:
        """Return the latest run's completed tables, with their row counts and the attempt that wrote each one."""
        run = self.latest_run()
        rows = [
            {
                "layer": layer,
                "table_name": name,
                "row_count": record.row_count,
                "attempt": record.notes["attempt"],
            }
            for (layer, name), record in (
                self.finished_tables(run) if run else {}
            ).items()
        ]
        return create_small_df(self.spark, rows, AUDIT_SCHEMA)

    def layers(self, run: Run) -> dict[str, TableFolder]:
        """Return a run's output folders, keyed by layer."""
        gold = self._folder(f"gold/{run.number:010d}")
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": gold,
            "quality": self.quality,
        }

    def finished_tables(self, run: Run) -> dict[tuple[str, str], LoadRecord]:
        """Return the load records of a run's completed tables, keyed by layer and table name."""
        return {
            (layer, name): record
            for layer, folder in self.layers(run).items()
            for name, record in folder.records().items()
            if record.notes.get("run") == run.number
        }

    def start_run(self, settings: dict[str, Any]) -> Run:
        """Record a new run."""
        latest = self.latest_run()
        run = Run(latest.number + 1 if latest else 1, settings)
        self._append("runs", run)
        return run

    def publish(self, run: Run) -> None:
        """Publish the Gold tables of ``run`` to Python and SQL readers."""
        if self.published_run() != run:
            self._append("published", run)
        self.update_sql_names("gold")

    def latest_run(self) -> Run | None:
        """Return the most recently started run, if any."""
        return self._newest("runs")

    def published_run(self) -> Run | None:
        """Return the currently published run, if any."""
        return self._newest("published")

    def _folder(self, path: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.root}/{path}", self.table_format)

    def _append(self, log_dir: str, run: Run) -> None:
        files.write_record(
            self.spark,
            f"{self.root}/{log_dir}/{_record_file_name(run.number)}",
            asdict(run),
        )

    def _newest(self, log_dir: str) -> Run | None:
        file_names = files.list_names(self.spark, f"{self.root}/{log_dir}")
        return self._read(log_dir, file_names[-1]) if file_names else None

    def _read(self, log_dir: str, file_name: str) -> Run | None:
        record = files.read_json_record(
            self.spark, f"{self.root}/{log_dir}/{file_name}"
        )
        return Run(**record) if record else None


def _record_file_name(run_number: int) -> str:
    return f"{run_number:010d}.json"
