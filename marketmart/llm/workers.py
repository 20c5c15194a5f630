"""Helpers for running this package's code in the executors' Python workers."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import marketmart
from marketmart.llm.arrays import text_batch_slices
from marketmart.llm.columns import sanitize_text
from marketmart.sources import files
from marketmart.sources.scratch import create_scratch_folder

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against the ``TOKENIZER_DIR`` environment variable.

    The content is shipped with the tasks, so only the driver needs the file.
    """
    folder = (
        "" if os.path.dirname(path) else os.environ.get(TOKENIZER_FOLDER_VARIABLE, "")
    )
    return Path(folder, path).read_bytes()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it doesn't need to be installed there."""
    _distribute_once(spark.sparkContext)


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = 2**22,
) -> Column:
    """Apply ``function`` to the ``text`` column as an Arrow UDF, passing about ``max_bytes`` of whole texts per call."""
    distribute_library(spark)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts, max_bytes):
                yield function(texts[batch_slice])

    return arrow_udf(map_batches, result_type)(sanitize_text())


@lru_cache(maxsize=1)
def _distribute_once(context: SparkContext) -> None:
    package_dir = Path(marketmart.__file__).parent
    if not package_dir.is_dir():
        return  # The package was already submitted as an archive.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = create_scratch_folder(spark, "code")
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.resolve_uri(spark, path))
