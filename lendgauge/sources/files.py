"""Helpers for small metadata files, using the same Hadoop FileSystem API that Spark uses for tables."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name for entry in entries if (name := entry.getPath().getName())[0] not in "._"
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata under the paths to detect added, removed or rewritten files. File contents are not read."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or directory unless the target already exists. Return whether it was moved."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    return not file_system.exists(target_path) and file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    )


def write_json_if_absent(spark: SparkSession, path: str, document: Any) -> bool:
    """Atomically create a JSON document unless the path already exists. Return whether it was created."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.json"
    write_json(spark, temp_path, document)
    return move_if_absent(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
