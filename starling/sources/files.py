"""Folders through the Hadoop file system of the session, so they work on any storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from starling.session import new_run_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``, which changes when they do."""
    fs, hpath = _fs_and_path(spark, path)
    listed, found = fs.listFiles(hpath, True), []
    while listed.hasNext():
        status = listed.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


class RunFolder:
    """A folder that a run makes for itself and can remove again. No other folder is ever removed."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._spark, self._path = spark, new_run_dir(spark, job_name)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hpath = _fs_and_path(self._spark, self._path)
        fs.delete(hpath, True)
