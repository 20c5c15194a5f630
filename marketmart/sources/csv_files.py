"""Read and write the marketplace's CSV format: UTF-8, a header row, minimal quoting and quotes escaped by doubling.

Spark's CSV reader assigns each file to a single task in multiline mode. To keep files splittable, this module reads
them as plain text, reassembles the lines into records (see ``csv_records``) and then parses the fields.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmart.sources.csv_records import read_records, split_fields
from marketmart.sources.schemas import SOURCES, quoted
from marketmart.sources.tables import project

# By default, Spark treats backslash and NUL as escape characters and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}

MALFORMED_COLUMN = "malformed_record"

# Gzip files are not splittable, so keep each one small.
COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 100_000}


def write_csv(rows: DataFrame, path: str, *, compress: bool = False) -> None:
    """Write CSV files to a new directory, optionally gzipped. Nulls and empty strings both become empty fields."""
    rows.write.options(**CSV_OPTIONS, **(COMPRESSION_OPTIONS if compress else {})).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of files with the same header. Accepts LF or CRLF; empty fields become null.

    Columns are matched to ``types`` by header name; unlisted columns are read as strings.

    A record with the wrong field count or a value that can't be cast fails the load. With ``keep_malformed``,
    its raw text is stored in an extra column, ``MALFORMED_COLUMN``, instead. That column is null for valid records.
    """
    lines = spark.read.text(path, lineSep="\n")
    header = lines.first()
    if header is None:
        raise ValueError(f"{path} has no header")
    columns, types = next(csv.reader([header.value])), types or {}
    if missing := [name for name in types if name not in columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    column_exprs = {}
    conditions = [f"size(fields) = {len(columns)}"]
    for index, name in enumerate(columns):
        raw_expr = column_exprs[name] = f"nullif(get(fields, {index}), '')"
        if types.get(name, "string") != "string":
            column_exprs[name] = f"try_cast({raw_expr} AS {types[name]})"
            conditions.append(
                f"({column_exprs[name]} IS NOT NULL OR {raw_expr} IS NULL)"
            )
    is_valid = " AND ".join(conditions)

    records = read_records(lines, columns).withColumn(
        "fields", split_fields(col("record"))
    )
    if keep_malformed:
        column_exprs[MALFORMED_COLUMN] = f"if({is_valid}, NULL, record)"
    else:
        records = records.selectExpr(
            f"if({is_valid}, fields, raise_error('MALFORMED_RECORD: ' || record)) AS fields"
        )
    return records.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


@dataclass(frozen=True)
class CsvExports:
    """Reader for a directory of tables exported as CSV.

    Each table is a file or directory named ``<name>.csv``, unless overridden in ``file_names``. See ``read_csv``
    for ``keep_malformed``.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    keep_malformed: bool = False

    def path(self, name: str) -> str:
        """Return the path to an export's file or directory."""
        return f"{self.folder}/{self.file_names.get(name, name + '.csv')}"

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read one of the nine source tables with its declared column types."""
        rows = read_csv(
            self.spark,
            self.path(name),
            SOURCES[name].types,
            keep_malformed=self.keep_malformed,
        )
        return project(rows, columns)

    def read_text(self, name: str) -> DataFrame:
        """Read any export with all columns as strings."""
        return read_csv(self.spark, self.path(name), keep_malformed=self.keep_malformed)
