"""Helpers for small sidecar files on any Hadoop-compatible file system that Spark can access."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path)


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list data files in directories matching a glob, including hidden subdirectories."""
    fs, fs_path = _get_fs_and_path(spark, pattern)
    files = []
    for status in fs.globStatus(fs_path) or ():
        if status.isDirectory():
            entries = fs.listFiles(status.getPath(), True)
            while entries.hasNext():
                files.append(entries.next().getPath().toString())
    return [
        file for file in files if not file.rpartition("/")[2].startswith((".", "_"))
    ]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, fs_path = _get_fs_and_path(spark, path)
    fs.mkdirs(fs_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it doesn't exist."""
    fs, fs_path = _get_fs_and_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a small JSON file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read the JSON completion marker written at the end of a step.

    Return ``None`` if the step is incomplete: the marker is missing or its write was interrupted.
    """
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def remove_working_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory that the caller itself has just written."""
    fs, fs_path = _get_fs_and_path(spark, path)
    fs.delete(fs_path, True)
