"""File system utilities for folder listings and small JSON records, built on the Hadoop FileSystem API."""

import hashlib
import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or [] if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file under ``path``, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    pending_paths, entries = [hadoop_path], []
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isFile():
                entries.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
            else:
                pending_paths.append(status.getPath())
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON record at ``path``, or return None if the file doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a JSON record atomically. Raise FileExistsError if ``path`` already exists."""
    write_bytes(spark, path, json.dumps(record).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise FileExistsError if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has already been written")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
