"""Helpers for paths and small JSON metadata files on any file system Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def join_path(base_path: str, *segments: str) -> str:
    """Append `segments` to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input is missing: {path}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON file at `path`, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write `data` as JSON to a temporary file and rename it to `path`, so readers never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(data, indent=2, default=str).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, hadoop_path, options)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the file metadata under `paths` to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
