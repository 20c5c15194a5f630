"""Streaming file sources for feeds: landing folders that continuously receive an export's Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from marketmart.sources import files
from marketmart.sources.schemas import EXPORTS
from marketmart.sources.scratch import create_scratch_folder
from marketmart.sources.tables import RawTables

MAX_BATCH_BYTES = 2**36


def read_feed(
    spark: SparkSession, folder: str, export: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the files that land anywhere under ``folder``, using the schema of the named export.

    Each micro-batch reads as many files as fit into ``batch_bytes``, and always at least one.
    """
    # By default Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(EXPORTS[export].schema).option(
        "maxFileAge", "36500d"
    )
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


def replay_export(
    raw: RawTables, export: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a completed export (a file or a folder) in place, to backfill a streaming job's tables."""
    # A streaming source path must be a folder or a glob, so use a glob, which can also match a single file.
    *prefix_chars, last_char = raw.path(export)
    return read_feed(
        raw.spark, f"{''.join(prefix_chars)}[{last_char}]", export, batch_bytes
    )


def replay_in_batches(
    raw: RawTables, export: str, num_partitions: int = 3
) -> DataFrame:
    """Copy an export round-robin into ``num_partitions`` partitions and stream them in at least as many micro-batches.

    Adjacent rows, including duplicates, then arrive separately and out of order, regardless of the source file layout.
    """
    folder = create_scratch_folder(raw.spark, "feed")
    export_df = raw.read(export).withColumn(
        "delivery", monotonically_increasing_id() % num_partitions
    )
    export_df.write.mode("append").partitionBy("delivery").parquet(folder)
    bytes_per_partition = files.size(raw.spark, folder) // num_partitions + 1
    return read_feed(
        raw.spark, folder, export, min(bytes_per_partition, MAX_BATCH_BYTES)
    )
