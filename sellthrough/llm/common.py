"""Helpers shared by the corpus operators: stored intermediate tables and global row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sellthrough.session import work_dir
from sellthrough.sources.store import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.  The reread table
    has a known size, so Spark broadcasts it in joins only when it is small.
    """
    spark = df.sparkSession
    path = run_folder(f"{work_dir(spark)}/llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def others(df: DataFrame, *results: str) -> list[Column]:
    """The fields of a ``doc`` struct holding ``df``'s columns, without those named as results."""
    taken = {name.lower() for name in results}
    return [F.col("doc").getField(c).alias(c) for c in df.columns if c.lower() not in taken]


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` stored in ascending order of the named columns, with ``part`` and ``row``.

    ``part`` numbers the range partitions in order and ``row`` the rows inside one, from 0, so
    (part, row) is a global position found without putting all rows into one task.
    """
    at = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at)
    return saved(ordered.select(*df.columns, F.shiftright("at", 33).alias("part"),
                                F.col("at").bitwiseAND((1 << 33) - 1).alias("row")), "ordered")


def running_before(totals: DataFrame, order: str, value: str, *within: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of a small table of totals."""
    earlier = (Window.partitionBy(*within).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return totals.withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
