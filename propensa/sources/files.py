"""Small-file I/O and directory operations through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from propensa.session import new_workspace_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count a directory's immediate children, or return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def fingerprint_listing(spark: SparkSession, path: str) -> int:
    """Return a hash that changes when data files at or under ``path`` are added, removed or edited.

    Only file metadata is read: path, length and modification time.
    """
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return (
        listing_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent directories and overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write an indented JSON object. Non-finite numbers become null, so any parser can read it."""
    write_text(spark, path, json.dumps(_to_json_safe(content), indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a JSON file, or return ``None`` if it is missing, truncated or otherwise malformed."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{source} could not be renamed to {target}")


def promote_staged_folder(
    spark: SparkSession, staging_path: str, live_path: str, archive_path: str
) -> None:
    """Move a staged directory to ``live_path``, archiving existing data at ``archive_path``."""
    if exists(spark, live_path):
        rename(spark, live_path, archive_path)
    rename(spark, staging_path, live_path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique temporary directory in shared storage and delete it on exit."""
    folder = new_workspace_path(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_json_safe(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value
