"""Finding the column types of exports that come without a schema.

Every value is looked at, not a sample: one odd value anywhere decides a column's type, as it would decide
whether a typed load succeeds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    instr,
    isnotnull,
    lit,
    nullif,
    posexplode,
    when,
)

from marketmart.functions.aggregates import sum_counts
from marketmart.functions.times import parse_timestamp
from marketmart.operators.joins import union_all
from marketmart.sources.schemas import SOURCES, quoted

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

INTEGER_TYPES = ("int", "bigint", "decimal(38,0)")

TIME_COLUMNS = [
    f"{table}.{column}" for table, export in SOURCES.items() for column in export.times
]


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of tables that hold only text.

    ``inferred_type`` is the first of integer, double and timestamp that fits all non-empty values, else
    string. For the columns that Silver reads as times, ``unreadable_times`` counts the values it would lose.
    """
    holds_times = concat_ws(".", "table_name", "column_name").isin(TIME_COLUMNS)
    unreadable_times = when(holds_times, expr("filled - times")).alias(
        "unreadable_times"
    )
    return _infer_column_types(tables).select(
        "table_name", "column_name", "inferred_type", "empty_values", unreadable_times
    )


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Cast each column of a table that holds only text to the type inferred for it, which loses no value.

    Integers get the first of ``INTEGER_TYPES`` that holds them all, and stay text if none does.
    """
    values = {}
    for column in _infer_column_types({"rows": rows}).collect():
        types = {
            "integer": [*INTEGER_TYPES, "string"][column.width],
            "timestamp": "timestamp_ntz",
        }
        text = nullif(quoted(column.column_name), lit(""))
        values[column.column_name] = text.cast(
            types.get(column.inferred_type, column.inferred_type)
        )
    return rows.withColumns(values)


def _infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    kinds = union_all(
        _count_value_types(rows).withColumn("table_name", lit(name))
        for name, rows in tables.items()
    )
    counts = kinds.groupBy("table_name", "column_name").agg(
        sum_counts("fields", expr("kind = 'empty'")).alias("empty_values"),
        sum_counts("fields", expr("kind != 'empty'")).alias("filled"),
        sum_counts("fields", expr("kind = 'integer'")).alias("integers"),
        sum_counts("fields", expr("kind = 'double'")).alias("doubles"),
        sum_counts("fields", expr("kind = 'timestamp'")).alias("times"),
        F.max("width").alias("width"),
    )
    inferred_type = expr(
        "CASE filled WHEN 0 THEN 'string' WHEN integers THEN 'integer' WHEN integers + doubles THEN 'double'"
        " WHEN times THEN 'timestamp' ELSE 'string' END"
    )
    return counts.withColumn("inferred_type", inferred_type)


def _count_value_types(rows: DataFrame) -> DataFrame:
    """The number of ``fields`` of each ``kind`` per column. A table without rows still lists its columns.

    ``width`` is the number of ``INTEGER_TYPES`` that are too small for some integer among them.
    """
    value = col("value")
    # Spares most values the first of two regular expressions.
    could_be_time = instr(value, "-") == len("yyyy-")
    kind = (
        when(coalesce(value, lit("")) == "", "empty")
        .when(could_be_time & isnotnull(parse_timestamp(value)), "timestamp")
        .when(~value.rlike(DECIMAL_PATTERN), "string")
        .when(value.contains(".") | value.contains("e") | value.contains("E"), "double")
        .otherwise("integer")
    )
    fields = rows.select(posexplode(array("*")).alias("position", "value"))
    fitting = (
        f"WHEN try_cast(value AS {name}) IS NOT NULL THEN {rank}"
        for rank, name in enumerate(INTEGER_TYPES)
    )
    width = expr(
        f"max(CASE WHEN kind != 'integer' THEN 0 {' '.join(fitting)} ELSE {len(INTEGER_TYPES)} END) width"
    )
    found = (
        fields.withColumn("kind", kind)
        .groupBy("position", "kind")
        .agg(count("*").alias("fields"), width)
    )
    every_column = rows.sparkSession.range(
        0, len(rows.columns), numPartitions=1
    ).selectExpr(
        "CAST(id AS int) AS position", "'empty' AS kind", "0L AS fields", "0 AS width"
    )
    return found.unionByName(every_column).withColumn(
        "column_name", get(lit(rows.columns), "position")
    )
