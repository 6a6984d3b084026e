"""File system helpers that work on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (
        entry.rpartition("/")[2] for entry in _get_paths(spark, fs.listStatus(path))
    )
    return [name for name in names if not name.startswith(".")]


def matching(spark: SparkSession, folder: str, *levels: str) -> list[list[str]]:
    """Glob a folder with one pattern per level and return each match's relative path components."""
    escaped_folder = re.sub(r"([][{}*?\\])", r"\\\1", folder)
    fs, pattern = _get_fs_and_path(spark, "/".join([escaped_folder, *levels]))
    statuses = fs.globStatus(pattern)
    paths = [] if statuses is None else _get_paths(spark, statuses)
    return [path.split("/")[-len(levels) :] for path in paths]


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, file)
    fs.create(path, False).close()


def get_mtime_millis(spark: SparkSession, file: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    fs, path = _get_fs_and_path(spark, file)
    return fs.getFileStatus(path).getModificationTime()


def rename(spark: SparkSession, file: str, new_name: str) -> None:
    """Rename a file within the same file system."""
    fs, path = _get_fs_and_path(spark, file)
    if not fs.rename(path, _get_fs_and_path(spark, new_name)[1]):
        raise OSError(f"could not rename {file} to {new_name}")


def _get_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
