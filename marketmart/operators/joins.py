"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketmart.session import warn_if_blind_to_skew


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that grouping sets produce a grand total even for empty input."""
    return rows.unionByName(
        rows.sparkSession.range(0, 1, numPartitions=1).select(),
        allowMissingColumns=True,
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, tolerating skewed join keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; null keys never match. No join hints are used: Spark
    broadcasts ``lookup`` if it is small enough, and otherwise splits skewed partitions across several tasks.

    Adaptive query execution (AQE) only splits skewed partitions if no other operator shares the join's two shuffles.
    A join on the plain key would share one with an upstream deduplication or a downstream aggregation, sending a hot
    key to a single task. Joining on ``greatest(key, key)`` gives the same value but a separate partitioning.
    """
    warn_if_blind_to_skew(rows.sparkSession)
    aliases = {
        name: f"_lookup_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    condition = " AND ".join(
        f"greatest({name}, {name}) = greatest({alias}, {alias})"
        for name, alias in aliases.items()
    )
    if how in ("inner", "semi"):
        # Spark only infers this not-null filter when the join keys are plain columns.
        rows = rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in aliases))
    return rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
