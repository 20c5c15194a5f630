"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)

from marketmart.functions.numbers import MONEY_TOTAL


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``where``. Return 0 if there are none."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts or subtotals as ``MONEY_TOTAL``, so decimal precision doesn't grow with each aggregation."""
    return F.sum(amount).cast(MONEY_TOTAL)


def single_value(column: Column | str) -> Column:
    """Return the value shared by all rows in the group, or null if they differ."""
    return when(
        (F.count(column) == F.count("*")) & (F.min(column) == F.max(column)),
        F.min(column),
    )


def concat_distinct_sorted(label: Column | str, separator: str = ", ") -> Column:
    """Concatenate the group's distinct labels in code point order. Intended for low-cardinality columns."""
    return array_join(sort_array(collect_set(label)), separator)
