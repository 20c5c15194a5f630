"""Helpers for normalizing text and avoiding name collisions between input and intermediate columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, translate

ROW_COLUMN = "row"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(column: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def nest_columns(rows: DataFrame, **intermediate_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``intermediate_columns``, avoiding name collisions."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in intermediate_columns.items())
    )


def unnest_columns(rows: DataFrame, output_columns: Sequence[str] = ()) -> DataFrame:
    """Restore the nested input columns and add ``output_columns``, replacing any input columns of the same name."""
    columns = {
        name.lower(): col(ROW_COLUMN)[name].alias(name)
        for name in rows.schema[ROW_COLUMN].dataType.names
    }
    return rows.select(
        *(columns | {name: col(name) for name in output_columns}).values()
    )
