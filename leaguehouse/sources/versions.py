"""Tables published as version folders: readers open the newest complete one, never a mix."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; what lies below it is not listed."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest version folder under ``root`` whose write completed (has ``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
                   and s.getPath().getName().startswith("v="))
    for name in reversed(names):
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            return f"{root}/{name}"
    return None


def latest_versions(spark: SparkSession, root: str) -> list[str]:
    """The newest complete version of every folder below ``root``."""
    fs, p = _fs(spark, root)
    folders = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [found for name in sorted(folders) if (found := latest_version(spark, f"{root}/{name}"))]


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` laid out for writing: equal values of ``columns`` go to few files, in order within each.

    The number of files follows from the size alone, and a filter on ``columns`` skips most
    pages of a file by their least and greatest value.
    """
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns)


def publish(df: DataFrame, root: str, parts: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version folder, split by ``parts``; it becomes visible once the write commits."""
    path = f"{root}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    return path
