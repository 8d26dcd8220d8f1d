"""Small file-system helpers for sinks that commit per batch.

They go through the Hadoop FileSystem of the session, so they work on any
store Spark itself can write to.  Only names and markers are read here; data
always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its _SUCCESS marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_version(spark: SparkSession, path: str) -> str:
    """Modification time and length of a single file; empty for a folder, whose files come and stay."""
    if not is_file(spark, path):
        return ""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return f"{status.getModificationTime()}-{status.getLen()}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as a one-file glob."""
    if not is_file(spark, path):
        return path
    head, last = path.rstrip("/").rsplit("/", 1)
    return f"{head}/[{last[0]}]{last[1:]}"


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
