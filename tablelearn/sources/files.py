"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(
        f"org.apache.hadoop.fs.{name}", spark.sparkContext._gateway._gateway_client
    )


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return locate(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a file or directory's path, size, file count and modification times."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtimes = [status.getModificationTime() for status in fs.listStatus(hadoop_path)]
    metadata = (
        hadoop_path.toString(),
        summary.getLength(),
        summary.getFileCount(),
        sorted(mtimes),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:32]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial write."""
    fs, hadoop_path = locate(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
            hadoop_path.toUri(), fs.getConf()
        )
        file_context.rename(temp_path, hadoop_path, options)


def write_json(
    spark: SparkSession, path: str, value: Any, indent: int | None = 2
) -> None:
    """Write a single JSON document, overwriting any existing file."""
    text = json.dumps(value, indent=indent, ensure_ascii=False)
    write_bytes(spark, path, f"{text}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
