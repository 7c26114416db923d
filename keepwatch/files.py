"""File utilities for any file system accessible to the cluster (HDFS, object stores, local disk)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components, preserving any URI scheme."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Build a change-detection fingerprint from the path, modification time, file count and size."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    summary = file_system.getContentSummary(hadoop_path)
    return f"{path}@{modified_at}:{summary.getFileCount()}:{summary.getLength()}"


def list_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Recursively list the size and modification time of each data file, without opening any files."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return {
        path: stats
        for path, *stats in df.selectExpr(
            "path", "length", "unix_micros(modificationTime)"
        ).collect()
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or malformed, e.g. after an interrupted write."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except (json.JSONDecodeError, UnicodeDecodeError):
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    write_bytes(spark, path, text.encode("utf-8", "backslashreplace"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [child.getPath().getName() for child in children]
