"""Current stock: the latest snapshot of every channel and SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sellthrough.functions.dates import day_of
from sellthrough.functions.numeric import dsum
from sellthrough.functions.text import match_key
from sellthrough.schema import INVENTORY, PURCHASE, SALES_INVENTORY, SUM_TYPE, TOTAL


def operational(facts: DataFrame) -> DataFrame:
    """Rows that describe sales or stock, i.e. everything but purchase orders."""
    return facts.filter(F.col("data_type") != PURCHASE)


def latest_inventory(facts: DataFrame, keys=("channel", "sku_id")) -> DataFrame:
    """All operational rows at the latest timestamp of their (channel, sku_id).

    Every store and city on that timestamp stays, repeats included, so the snapshot sums across
    places.  Written as a per-key max (partially aggregated before the shuffle) and a semi join
    on (keys, date): a SKU holding a large share of the rows is spread over its dates, and AQE
    splits what remains skewed.  A ranking window would funnel each key through one task.
    """
    keys = list(keys)
    ops = operational(facts)
    latest = ops.groupBy(*keys).agg(F.max("date").alias("date"))
    return ops.join(latest, keys + ["date"], "left_semi").select(*ops.columns)


def stock_by(facts: DataFrame, keys) -> DataFrame:
    """Latest-snapshot stock summed per ``keys`` (some of channel and sku_id, or none).

    Stock adds up within a timestamp, so it is summed there first; the sum at each SKU's latest
    timestamp is then picked from these few rows, without going back to the table.
    """
    at_times = (operational(facts).groupBy("channel", "sku_id", "date")
                .agg(F.sum("stock_qty").alias("stock")))
    latest = at_times.groupBy("channel", "sku_id").agg(F.max_by("stock", "date").alias("stock"))
    return latest.groupBy(*keys).agg(F.sum("stock").alias("latest_stock"))


def stock_reconciliation(facts: DataFrame) -> DataFrame:
    """Each snapshot of a product against the stock rolled forward from the snapshot before it.

    A product is a channel and the match key of its SKU id.  Rows are summed per product and day
    first, so the running totals pass over at most one row per day, however much a product sells.
    ``difference`` is the reported stock less the expected one: losses, or files not yet loaded.
    """
    product = ["channel", "sku_key"]
    snapshot = F.col("data_type").isin(INVENTORY, SALES_INVENTORY)
    daily = (facts.withColumn("sku_key", match_key("sku_id")).filter(~F.col("sku_key").isin("", TOTAL.lower()))
             .groupBy(*product, day_of("date").alias("day")).agg(
                 F.bool_or(snapshot).alias("counted"), dsum(F.when(snapshot, F.col("stock_qty"))).alias("stock"),
                 dsum("purchase_qty").alias("purchase_qty"), dsum("sales_qty").alias("sales_qty")))
    by_day = Window.partitionBy(*product).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = daily.select(*product, "day", "counted", "stock", F.sum("purchase_qty").over(so_far).alias("bought"),
                           F.sum("sales_qty").over(so_far).alias("sold_so_far")).filter("counted")

    def since_last(total):
        return (F.col(total) - F.lag(total).over(by_day)).cast(SUM_TYPE)

    rolled = counted.select(
        *product, F.lag("day").over(by_day).alias("previous_day"), "day", F.lag("stock").over(by_day).alias("opening_stock"),
        since_last("bought").alias("purchased"), since_last("sold_so_far").alias("sold"), F.col("stock").alias("closing_stock"))
    expected = F.col("opening_stock") + F.col("purchased") - F.col("sold")
    return (rolled.filter(F.col("previous_day").isNotNull())
            .withColumn("difference", (F.col("closing_stock") - expected).cast(SUM_TYPE)))
