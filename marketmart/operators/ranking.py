"""Select the top-ranked rows by a measure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, max_by, row_number, struct

from marketmart.functions.aggregates import single_value


def top_with_ties(
    rows: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group by ``measure_col``, including ties, with their rank.

    Each map task discards the rows outside its local top ``n`` before the shuffle.
    """
    ranked = rows.withColumn(
        rank, F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure_col)))
    )
    return ranked.filter(col(rank) <= n)


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order``, with a 1-based ``position`` as the first column."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def find_top_members(
    rows: DataFrame, group_cols: Sequence[str], member_col: str, measure_col: str
) -> DataFrame:
    """Aggregate the members with the highest ``measure_col`` in each group, given one row per group and member.

    Returns ``group_cols`` and the struct ``leader``. Its ``member`` is null if several members tie, and its ``total``
    is the sum of their measures. Members with a null measure are excluded.
    """
    ties = (
        rows.filter(isnotnull(measure_col))
        .groupBy(*group_cols, measure_col)
        .agg(
            struct(
                single_value(member_col).alias("member"),
                F.sum(measure_col).alias("total"),
            ).alias("leader")
        )
    )
    return ties.groupBy(*group_cols).agg(max_by("leader", measure_col).alias("leader"))
