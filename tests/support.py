"""Helpers for comparing results."""

import csv
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketmart import plain_sql
from marketmart.sources.schemas import EXPORTS
from marketmart.sources.tables import create_small_df

SQL_STATEMENTS = plain_sql.load_statements()


def make_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    columns = create_small_df(spark, [], schema).columns
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in values], schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def open_raw_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    for name in EXPORTS:
        database.read_parquet(f"{data_dir}/raw_{name}.parquet").create_view(
            f"raw_{name}"
        )
    return database


def run_reference_sql(database: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB and return an Arrow table."""
    return database.sql(SQL_STATEMENTS[name]).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    types = {field.name: field.type for field in expected.schema}
    assert [(field.name, field.type) for field in actual.schema] == list(types.items())
    assert actual.num_rows == expected.num_rows

    exact_cols = [name for name in types if types[name] != pa.float64()]
    double_cols = [name for name in types if name not in exact_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + double_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in double_cols:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def read_review_file(text: str) -> list[tuple]:
    """Parse the text with Python's CSV reader, returning ``is_valid`` and the seven review fields per record."""
    records = []
    for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]:
        values = [field or None for field in fields]
        is_valid = (
            len(values) == 7
            and re.fullmatch(r"[+-]?[0-9]+", values[2] or "0") is not None
        )
        if is_valid and values[2] is not None:
            values[2] = int(values[2])
            is_valid = -(2**31) <= values[2] < 2**31
        records.append((True, *values) if is_valid else (False, *[None] * 7))
    return records


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs where the positive scores higher; ties count half."""
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable automatic broadcast joins and AQE partition coalescing so small tables behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
