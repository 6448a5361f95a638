"""File listing and small text file I/O on any Hadoop file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def _list_matching_statuses(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.listStatus(hadoop_path, name_filter)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob, or an empty list if it is missing."""
    return sorted(
        status.getPath().getName()
        for status in _list_matching_statuses(spark, folder, pattern)
    )


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_list_matching_statuses(spark, folder, pattern)) > 0


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an empty folder, ignoring the hidden files that Spark skips."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path) and not holds(spark, path, "[!_.]*")


def get_path_stats(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the recursive file count, total bytes, and the modification time of `path` itself."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modified_at


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    stream = fs.create(locate(spark, temp_path)[1], False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
