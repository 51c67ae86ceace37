"""Marker file and directory listing helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """List the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    file_system, pattern = resolve_hadoop_path(spark, f"{escaped_parent}/*/{file_name}")
    statuses = file_system.globStatus(pattern) or []
    return [status.getPath().getParent().getName() for status in statuses]


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file that marks an operation as complete."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker file, returning None if it is missing or was truncated by a crash."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()
