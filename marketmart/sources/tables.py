"""The interface through which every layer reads named tables, and the folder-based storage for those layers."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.sources import files
from marketmart.sources.schemas import EXPORTS, quoted


class Tables(Protocol):
    """A set of tables, stored or computed on demand."""

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all columns if none are given."""


@dataclass(frozen=True)
class DataFrameTables:
    """Tables backed by existing DataFrames, with an optional fallback to another set of tables."""

    frames: Mapping[str, DataFrame]
    others: Tables | None = None

    def read(self, name: str, *columns: str) -> DataFrame:
        if name not in self.frames and self.others is not None:
            return self.others.read(name, *columns)
        return project(self.frames[name], columns)


@dataclass(frozen=True)
class RawTables:
    """Raw Parquet exports in a landing folder, each stored as ``raw_<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an export, which may be a single file or a folder."""
        return f"{self.folder}/raw_{name}.parquet"

    def read(self, name: str, *columns: str) -> DataFrame:
        return project(
            self.spark.read.schema(EXPORTS[name].schema).parquet(self.path(name)),
            columns,
        )


@dataclass(frozen=True)
class LoadRecord:
    """The commit marker of a completed table write. ``notes`` holds arbitrary writer metadata."""

    row_count: int
    table_format: str
    schema: dict[str, Any]
    notes: dict[str, Any]


class TableNotReady(LookupError):
    """Raised when a table was never written or its write didn't complete."""


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as plain Parquet or ORC folders, each committed by writing a ``_load.json`` record last."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.folder}/{name}"

    def overwrite(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> LoadRecord:
        """Overwrite a table's data and schema. Rows are counted during the write to avoid a second pass."""
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.format(
            self.table_format
        )
        # IDs make up most of every table. Zstandard halves the size of hex strings, which Snappy doesn't compress.
        writer = writer.mode("overwrite").options(
            partitionOverwriteMode="static", compression="zstd"
        )
        writer.save(self.path(name), partitionBy=list(partition_by) or None)
        record = LoadRecord(
            observation.get["rows"], self.table_format, rows.schema.jsonValue(), notes
        )
        files.write_record(self.spark, self._record_path(name), asdict(record))
        return record

    def record(self, name: str) -> LoadRecord | None:
        """Return a table's load record, or None if the table is missing or partially written."""
        fields = files.read_json_record(self.spark, self._record_path(name))
        return None if fields is None else LoadRecord(**fields)

    def records(self) -> dict[str, LoadRecord]:
        """Return the load records of all committed tables, keyed by table name."""
        records_by_name = {
            name: self.record(name)
            for name in files.list_names(self.spark, self.folder)
        }
        return {name: record for name, record in records_by_name.items() if record}

    def read(self, name: str, *columns: str) -> DataFrame:
        record = self.record(name)
        if record is None:
            raise TableNotReady(f"{self.path(name)} holds no finished table")
        reader = self.spark.read.format(record.table_format).schema(
            StructType.fromJson(record.schema)
        )
        return project(reader.load(self.path(name)), columns)

    def _record_path(self, name: str) -> str:
        return f"{self.path(name)}/_load.json"


def create_small_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def project(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, or all columns if none are given."""
    return rows.selectExpr(*map(quoted, columns)) if columns else rows
