"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, shiftright, when

BLOCK_BITS = 12


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group: the smallest value with at least p% of rows at or below it.

    ``histogram`` has one row per group and integer ``value_col``, with its frequency in ``count_col``.
    It is read twice, and its group columns must not be null. ``percentiles`` maps output columns to
    percentages.

    Values are first counted in blocks of 4,096 consecutive integers to locate the block containing each target
    rank. Only those blocks are then sorted, so no task sorts or holds an entire group.
    """
    with_blocks = histogram.withColumn("_block", shiftright(value_col, BLOCK_BITS))
    window = Window.partitionBy(*group_cols)
    block_counts = (
        with_blocks.groupBy(*group_cols, "_block")
        .agg(F.sum(count_col).alias("_size"))
        .withColumns(
            {
                "_through": F.sum("_size").over(window.orderBy("_block")),
                "_rows": F.sum("_size").over(window),
            }
        )
    )
    target_blocks = (
        block_counts.withColumn(
            "_percentage", explode(lit(sorted(set(percentiles.values()))))
        )
        .withColumn(
            "_rank_in_block",
            expr(
                "greatest((_rows * _percentage + 99) DIV 100, 1) - (_through - _size)"
            ),
        )
        .filter("_rank_in_block BETWEEN 1 AND _size")
        .select(*group_cols, "_block", "_percentage", "_rank_in_block")
    )
    candidates = (
        with_blocks.join(target_blocks, [*group_cols, "_block"])
        .withColumn(
            "_through",
            F.sum(count_col).over(
                Window.partitionBy(*group_cols, "_percentage").orderBy(value_col)
            ),
        )
        .filter("_through >= _rank_in_block")
    )
    return candidates.groupBy(*group_cols).agg(
        *(
            F.min(when(col("_percentage") == percentage, col(value_col))).alias(name)
            for name, percentage in percentiles.items()
        )
    )
