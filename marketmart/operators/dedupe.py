"""Deduplicate a table, keeping one complete row per key."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from marketmart.sources.schemas import quoted
from marketmart.sources.scratch import materialize, release

# Maximum number of key hashes (eight bytes each) to broadcast to the executors.
MAX_BROADCAST_HASHES = 1_000_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order``.

    Spark applies the one-row limit in each map task before the shuffle, so a key with millions
    of rows shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def keep_least_version(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, sorting the non-key columns in schema order, ascending with nulls last.

    The result is independent of row order and partitioning, so a rerun or a retried task picks the same row.
    """
    order = [asc_nulls_last(quoted(name)) for name in rows.columns if name not in key]
    return first_per_key(rows, key, order) if order else rows.distinct()


def reduce_repeated_keys(
    rows: DataFrame, key: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reducer(rows)``, bypassing the reducer for rows with a unique key.

    ``reducer`` must process each key independently and leave single-row keys unchanged.

    An eager first pass shuffles only the key hashes. Rows with a unique hash then skip the shuffle, and the rest go
    through ``reducer``, which compares the actual keys. If there are too many duplicate hashes to broadcast, all rows
    go through ``reducer``. ``rows`` is read three times, so it should be materialized.
    """
    key_hash = xxhash64(*key)
    duplicate_hashes = materialize(
        rows.groupBy(key_hash.alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_HASHES:
        release(duplicate_hashes)
        return reducer(rows)
    unique, duplicates = (
        rows.join(broadcast(duplicate_hashes), key_hash == col("_hash"), how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(reducer(duplicates))


def drop_streamed_copies(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row no matter how late its duplicates arrive.

    Spark's streaming deduplication has no map-side step, so a billion duplicates of a row would all be shuffled to
    one task. Exact duplicates are therefore dropped within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
