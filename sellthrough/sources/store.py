"""Versioned tables in a shared folder, replaced atomically.

A table is a folder of numbered versions (``v000001``, ``v000002``, ...).  A version becomes
visible only once Spark's job commit has written its ``_SUCCESS`` marker, so readers never see
a half-written table and a failed or retried write leaves the previous version current.  Old
versions are kept; nothing here deletes files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version, or None."""
    done = [v for v, ok in _versions(spark, table_dir) if ok]
    return f"{table_dir.rstrip('/')}/v{done[-1]:06d}" if done else None


def publish(df: DataFrame, table_dir: str, partition_by=()) -> str:
    """Write ``df`` as the next version of the table and return its path.

    Rows of a partitioned table are gathered by its partition columns first, so the number of
    files follows the data's size; adaptive execution splits large partitions.
    """
    spark = df.sparkSession
    existing = _versions(spark, table_dir)
    nxt = (existing[-1][0] + 1) if existing else 1
    path = f"{table_dir.rstrip('/')}/v{nxt:06d}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


def run_folder(root: str, job: str) -> str:
    """A fresh folder for one run of a job below a shared root."""
    return f"{root.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"
