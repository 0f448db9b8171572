"""Folder removal for tables this process created itself.

Roots are registered when this library creates them; removal refuses any
path outside a registered root, so housekeeping can never delete data it was
merely pointed at.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

_OWNED_ROOTS: set[str] = set()


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that two spellings of a path are equal."""
    fs, hpath = _filesystem(spark, path)
    return fs.makeQualified(hpath).toString()


def register_owned(spark: SparkSession, root: str) -> None:
    _OWNED_ROOTS.add(_qualified(spark, root))


def is_owned(spark: SparkSession, path: str) -> bool:
    path = _qualified(spark, path)
    return any(path == r or path.startswith(r + "/") for r in _OWNED_ROOTS)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def remove_owned(spark: SparkSession, path: str) -> bool:
    """Recursively remove ``path`` if it lies under a root created by this process."""
    if not is_owned(spark, path):
        raise PermissionError(f"{path} was not created by this job; refusing to remove it")
    fs, hpath = _filesystem(spark, path)
    return bool(fs.delete(hpath, True))


def content_length(spark: SparkSession, path: str) -> int:
    """Total bytes under a file or folder (one filesystem call)."""
    fs, hpath = _filesystem(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def version(spark: SparkSession, path: str) -> str:
    """Text that changes whenever a file under ``path`` is added, removed or rewritten."""
    fs, hpath = _filesystem(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, hpath = _filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def partition_folder(spark: SparkSession, column: str, value: str | None) -> str:
    """Name of the folder in which Spark keeps the rows with this value of a partition column."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return names.getPartitionPathString(column, value)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing; this process may then remove what lies in it."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
        register_owned(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, hpath = _filesystem(spark, path)
    fs.create(hpath, True).close()
