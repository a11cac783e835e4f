"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellthrough.session import work_dir
from sellthrough.sources import store


def _stored(links: DataFrame) -> DataFrame:
    """The links written to the shared work folder and read back, so a lost task repeats one round."""
    spark = links.sparkSession
    return spark.read.parquet(store.publish(links, store.run_folder(work_dir(spark), "links")))


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all that are larger, or all smaller) to the least of them."""
    if larger_only:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = least.withColumn("low", F.least("low", "a"))
    near = both.join(least.hint("merge"), "a")
    if larger_only:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return linked.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links between columns a and b.

    Returns node and root, the least node of its component; nodes without a link to another
    node are absent.  Rounds of linking neighbours to the least one nearby turn every component
    into a star; their number grows with the logarithm of the longest path.  A node with very
    many links is aggregated before the shuffle and split by adaptive joins after it.  The joins are
    merge joins, since a broadcast would gather the nodes of every round in the driver.
    """
    links = _stored(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        links = _stored(_star(_star(links, larger_only=True), larger_only=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
