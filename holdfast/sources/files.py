"""Utilities for directories and small files on any Hadoop-compatible file system.

Publishing requires an atomic rename, which HDFS and POSIX file systems provide.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_PATH_LIST_SEPARATOR = " // "


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, because fetching them individually takes several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
        _PATH_LIST_SEPARATOR
    )
    names = (
        path.rpartition("/")[2] for path in joined.split(_PATH_LIST_SEPARATOR) if path
    )
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of any non-empty, non-hidden file at or under ``path``, without a full listing."""
    fs, hadoop_path = _resolve_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        segments = status.getPath().toString().removeprefix(root).split("/")
        if status.getLen() > 0 and not any(
            segment.startswith(_HIDDEN_PREFIXES) for segment in segments
        ):
            return status.getPath().getName()
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write or overwrite a JSON document via a rename, so that a crash never leaves a partial file."""
    hadoop, (fs, target) = spark._jvm.org.apache.hadoop.fs, _resolve_path(spark, path)
    temp_path = _make_temp_path(target)
    write_bytes(spark, temp_path, _to_json_line(document))
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, hadoop.Path(temp_path), target, rename_options)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path to write to, and rename it to ``path`` if the block succeeds.

    The file or directory becomes visible to readers atomically. An existing ``path`` is never overwritten.
    """
    fs, target = _resolve_path(spark, path)
    temp_path = _make_temp_path(target)
    yield temp_path
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(_resolve_path(spark, temp_path)[1], target):
        raise OSError(f"could not publish {temp_path} as {path}")


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    with publishing(spark, path) as temp_path:
        write_bytes(spark, temp_path, _to_json_line(document))


def _make_temp_path(target) -> str:
    return f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"


def _to_json_line(document: Any) -> bytes:
    """Serialize a document to a single line, so that a directory of documents can be read as JSON Lines."""
    return (json.dumps(document) + "\n").encode()
