"""Operations that need a global sort order, without moving the table to a single partition.

The table is range-partitioned and sorted. Each partition is processed by its own task, which gets any
cross-partition information from a summary with one row per partition. The summary has no more rows than there
are shuffle partitions, so it is small enough to collect, broadcast or use in an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from marketmart.sources.scratch import materialize

RANGE_COLUMN = "_range"
SEQUENCE_COLUMN = "_sequence"


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, sorted by ``order``. ``order`` must have no ties."""
    partitioned = range_partition_and_sort(rows, order)
    offsets, next_row_number = {}, start
    for range_id, size, min_seq in sorted(
        partitioned.groupBy(RANGE_COLUMN)
        .agg(count("*"), F.min(SEQUENCE_COLUMN))
        .collect()
    ):
        offsets[range_id] = next_row_number - min_seq
        next_row_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(range_id, 0)}L"
        for range_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        expr(f"{SEQUENCE_COLUMN} + array({offsets_sql})[{RANGE_COLUMN}]").alias(
            output_col
        ),
        *rows.columns,
    )


def add_running_total(
    rows: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's ``position`` in ``order``, and the ``running_total`` and ``grand_total`` of ``value_col``."""
    partitioned = range_partition_and_sort(rows, order)
    totals = partitioned.groupBy(RANGE_COLUMN).agg(
        count("*").alias("size"), F.sum(value_col).alias("total")
    )
    offsets = totals.select(
        RANGE_COLUMN,
        _sum_preceding_ranges("size").alias("_rows_before"),
        _sum_preceding_ranges("total").alias("_total_before"),
        F.sum("total").over(Window.partitionBy()).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(SEQUENCE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), RANGE_COLUMN).select(
        *rows.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        (
            col("_total_before")
            + coalesce(F.sum(value_col).over(running_window), lit(0))
        ).alias("running_total"),
        "grand_total",
    )


def find_nearest_rows(probes: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """For each distinct non-null ``key`` in ``probes``, find the row in ``targets`` with the closest key.

    Returns ``key`` and the struct ``nearest``, which is null if there are no targets. The key must be an
    integer and unique in ``targets``. Ties go to the lower key, and there is no maximum distance.
    """
    points = targets.select(key, struct("*").alias("_target")).unionByName(
        probes.select(key).distinct(), allowMissingColumns=True
    )
    partitioned = range_partition_and_sort(
        points.filter(isnotnull(key)), [key, isnull("_target")]
    )

    boundary_targets = (
        partitioned.withColumn(
            SEQUENCE_COLUMN, when(isnotnull("_target"), col(SEQUENCE_COLUMN))
        )
        .groupBy(RANGE_COLUMN)
        .agg(
            min_by("_target", SEQUENCE_COLUMN).alias("lowest"),
            max_by("_target", SEQUENCE_COLUMN).alias("highest"),
        )
    )
    neighbours = boundary_targets.select(
        RANGE_COLUMN,
        _previous_non_null("highest", Window.orderBy(RANGE_COLUMN)).alias("_below"),
        _previous_non_null("lowest", Window.orderBy(desc(RANGE_COLUMN))).alias(
            "_above"
        ),
    )
    range_window = Window.partitionBy(RANGE_COLUMN)
    with_neighbours = partitioned.join(broadcast(neighbours), RANGE_COLUMN).withColumns(
        {
            "_below": coalesce(
                _previous_non_null("_target", range_window.orderBy(SEQUENCE_COLUMN)),
                "_below",
            ),
            "_above": coalesce(
                _previous_non_null(
                    "_target", range_window.orderBy(desc(SEQUENCE_COLUMN))
                ),
                "_above",
            ),
        }
    )
    below = col("_below")
    above = col("_above")
    probe_key = col(key).cast("decimal(20,0)")
    nearest = when(
        below.isNull() | (above[key] - probe_key < probe_key - below[key]), above
    ).otherwise(below)
    return with_neighbours.filter(isnull("_target")).select(
        key, nearest.alias("nearest")
    )


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows, adding a partition id and a consecutive sequence number within each partition.

    Spark samples the data to choose range boundaries, so they differ between evaluations. Materializing the
    result fixes them, keeping the summary consistent with the rows even after executor loss.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {
                RANGE_COLUMN: spark_partition_id(),
                SEQUENCE_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def _sum_preceding_ranges(column: str) -> Column:
    preceding_window = Window.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
