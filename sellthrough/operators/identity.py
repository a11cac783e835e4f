"""Which product ids and names denote the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellthrough.operators.components import connected
from sellthrough.operators.merge import keys_of

# Marks put before a key: an id and a name with the same text differ, and ids sort first.
ID_MARK, NAME_MARK = "0", "1"


def product_identity(facts: DataFrame) -> DataFrame:
    """Per distinct (sku_id, sku_name): the key of its product and the product's number of pairs.

    A row links the match key of its id with that of its name; keys linked through any chain are
    one product.  Its key is the smallest id key, or the smallest name key where it has no id.
    Pairs without any key have no row.  The links have one row per distinct pair of keys, so
    their number follows the assortment, not the sales.
    """
    pairs = (keys_of(facts, "sku_id", "sku_name")
             .select("sku_id", "sku_name", F.concat(F.lit(ID_MARK), "sku_id_key").alias("a"),
                     F.concat(F.lit(NAME_MARK), "sku_name_key").alias("b"))
             .withColumn("node", F.coalesce("a", "b")))
    found = connected(pairs.filter("a is not null and b is not null"))
    named = (pairs.join(found, "node", "left")
             .select("sku_id", "sku_name", F.coalesce("root", "node").alias("root")))
    sizes = named.groupBy("root").agg(F.count("*").alias("pairs"))
    return named.join(sizes, "root").select("sku_id", "sku_name", F.substr("root", F.lit(2)).alias("product_key"), "pairs")
