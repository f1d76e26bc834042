"""Small storage helpers built on the session's Hadoop file system, so the
same code works on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; None on other storage."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A dataset exists when its folder holds data or a success marker; what
    a write has begun but not committed does not count."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return any(n == "_SUCCESS" or n[0] not in "._" for n in names)


def write_finished(spark: SparkSession, path: str) -> bool:
    """The last write of the whole dataset went through to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")
