"""Salted aggregation and joins for skewed data, where one group may contain a third of all rows.

A window function would send such a group to a single task. Instead, every row is salted, groups are partially
aggregated before the shuffle, and each group's aggregates are replicated once per salt present in its rows. Joining on
key and salt then spreads a large group across all tasks, while a single-row group is still shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod


def add_salt(rows: DataFrame, *hash_columns: Column | str) -> DataFrame:
    """Add a deterministic ``salt`` derived from ``hash_columns``, whose values should vary within a group."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("salt", pmod(F.hash(*hash_columns), lit(4 * num_partitions)))


def aggregate_salted(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group salted rows by ``key``, computing ``aggregates`` and collecting each group's salts."""
    return rows.groupBy(*key).agg(collect_set("salt").alias("salts"), *aggregates)


def join_salted_aggregates(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to the output of ``aggregate_salted``, or a subset of it. The join key must not be null."""
    replicated = aggregated.withColumn("salt", explode("salts")).drop("salts")
    return rows.join(replicated, [*key, "salt"], how).drop("salt")
