"""Scratch space for intermediate tables, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketmart.session import is_local_mode
from marketmart.sources.files import make_temporary_folder, remove_own_folder
from marketmart.sources.tables import TableFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders created by ``materialize``, keyed by DataFrame. This module never deletes anything else.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder that lasts as long as the application, inside the one named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave that setting out.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return make_temporary_folder(
        spark, shared_dir or tempfile.gettempdir(), f"marketmart-{label}"
    )


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Like a checkpoint, this truncates the lineage. It also enables column pruning downstream and gives the
    optimizer accurate size statistics. Joins on the ``bucket_by`` column avoid shuffling the table.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    if bucket_by:
        table = _write_bucketed_table(rows, bucket_by, path)
    else:
        rows.write.mode("append").parquet(path)
        table = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_FOLDERS[table] = path
    _SCOPED_TABLES.get([]).append(table)
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize`` without waiting for application exit."""
    if folder := _SCRATCH_FOLDERS.pop(table, None):
        remove_own_folder(table.sparkSession, folder)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Release, on exit, every table that the current thread materializes inside the block."""
    tables: list[DataFrame] = []
    token = _SCOPED_TABLES.set(tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for table in tables:
            release(table)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for jobs that materialize every step."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables and shuffle files."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: Any) -> DataFrame:
        with prompt_shuffle_cleanup(rows.sparkSession), short_lived_tables():
            result = materialize(job(rows, *args))
            _SCOPED_TABLES.get().remove(result)
        _SCOPED_TABLES.get([]).append(result)
        return result

    return wrapper


def store_result(name: str, rows: DataFrame) -> DataFrame:
    """Write a table and its load record to scratch space and read it back, for jobs run without a warehouse."""
    spark = rows.sparkSession
    folder = TableFolder(spark, create_scratch_folder(spark, "result"))
    folder.overwrite(name, rows)
    return folder.read(name)


def _write_bucketed_table(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``rows`` bucketed by ``key``. Bucketing needs a catalog entry, but only until the table is resolved."""
    spark = rows.sparkSession
    name = f"marketmart_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(
        name, "parquet", path=f"{path}/buckets"
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
