"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI scheme the cluster's Hadoop configuration supports
(local, HDFS, object stores), because they go through the session's JVM.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of a plain file, or of all under a folder."""
    fs, p = _fs_and_path(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        files.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return sorted(files)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
