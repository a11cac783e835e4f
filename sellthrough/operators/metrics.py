"""Headline figures, summaries and drill-downs over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sellthrough.functions.dates import day_of, day_range
from sellthrough.functions.numeric import dsum, zero_if_null
from sellthrough.functions.text import match_key
from sellthrough.operators.inventory import latest_inventory, stock_by
from sellthrough.schema import ALL_REGIONS, FACT_COLUMNS, FLOWS, MEASURE_TYPE, MEASURES

SKETCH_BITS = 14     # 2 ** 14 registers
METRICS = ["sales_qty", "sales_amount", "purchase_qty", "stock_qty"]


def flow_sums(measures=FLOWS) -> list:
    return [dsum(m).alias(m) for m in measures]


def gathering_partitions(rows: int) -> int:
    """Partitions for gathering so many rows by key, so that a task's groups take no more memory as tables grow.

    Partitions are small up to 200 of them, the most for which Spark by default writes a shuffle without
    sorting it first; beyond that each takes up to two million rows.
    """
    return max(min(200, rows // 250_000 + 2), -(-rows // 2_000_000))


def report_rows(facts: DataFrame) -> DataFrame:
    """The fact table without stores and files: what reports read instead of the raw rows.

    One row per timestamp, channel, data type, product, city and sign of the amount, with measures
    summed.  Every sum, count and snapshot of a report is the same on it; the sign keeps returns from
    cancelling the amounts by which a channel is seen to report any.

    Rows are gathered by key before they are summed.  Nearly every row has a key of its own, so sums
    made while scanning would save little and hold as many groups as a scan task has rows.  The number
    of partitions follows the number of rows, which Parquet files tell without being read.
    """
    keys = ["date", "channel", "data_type", "sku_id", "sku_name", "city"]
    gathered = facts.select(*keys, *MEASURES).repartition(gathering_partitions(facts.count()), *keys)
    return (gathered.groupBy(*keys, F.signum("sales_amount").alias("sign"))
            .agg(*[F.sum(m).cast(MEASURE_TYPE).alias(m) for m in MEASURES]).drop("sign"))


def kpis(facts: DataFrame) -> DataFrame:
    """One row: flows, distinct SKU / channel / city counts and current stock (zeros if empty).

    The sentinel city 'ALL_REGIONS' is not a city here.  Both halves are global aggregates
    (partial per task, one final row) joined as one-row frames.
    """
    totals = facts.agg(
        *flow_sums(),
        F.count_distinct("sku_id").alias("sku_count"),
        F.count_distinct("channel").alias("channel_count"),
        F.count_distinct(F.when(F.col("city") != ALL_REGIONS, F.col("city"))).alias("city_count"),
    )
    stock = stock_by(facts, []).select(zero_if_null("latest_stock"))
    return totals.withColumn("latest_stock", stock.scalar())


def _channel_figures(facts: DataFrame, count_sentinel_city: bool) -> DataFrame:
    city = F.col("city") if count_sentinel_city else F.when(F.col("city") != ALL_REGIONS, F.col("city"))
    per_channel = facts.groupBy("channel").agg(
        *flow_sums(),
        F.count_distinct("sku_id").alias("sku_count"),
        F.count_distinct(city).alias("city_count"),
    )
    stock = stock_by(facts, ["channel"])
    return (per_channel.join(stock, "channel", "left")
            .withColumn("latest_stock", zero_if_null("latest_stock")))


def channel_kpis(facts: DataFrame) -> DataFrame:
    """The headline figures per channel; city counts leave out 'ALL_REGIONS'."""
    return _channel_figures(facts, count_sentinel_city=False)


def channel_summary(facts: DataFrame) -> DataFrame:
    """Per channel: flows, SKU and city counts ('ALL_REGIONS' counted), current stock, share.

    qty_share divides by max(total quantity, 1); the total comes from a one-row aggregate of
    the per-channel rows (a scalar subquery), so no window gathers the table.  Quantity
    descending.
    """
    per = _channel_figures(facts, count_sentinel_city=True)
    total = per.agg(F.sum("sales_qty").cast("double")).scalar()
    return (per.withColumn("qty_share", F.col("sales_qty").cast("double")
                           / F.greatest(F.coalesce(total, F.lit(0.0)), F.lit(1.0)))
            .orderBy(F.desc("sales_qty"), "channel"))


def sku_summary(facts: DataFrame) -> DataFrame:
    """Per (channel, sku_id, sku_name): flows, active days, cities and the id's current stock.

    Stock is summed per (channel, sku_id) and repeated on every name of the id.
    """
    per = facts.groupBy("channel", "sku_id", "sku_name").agg(
        *flow_sums(),
        F.count_distinct(day_of("date")).alias("active_days"),
        F.count_distinct("city").alias("city_count"),
    )
    stock = stock_by(facts, ["channel", "sku_id"])
    return (per.join(stock, ["channel", "sku_id"], "left")
            .withColumn("latest_stock", zero_if_null("latest_stock"))
            .select("channel", "sku_id", "sku_name", *FLOWS, "active_days", "city_count",
                    "latest_stock"))


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Flows per (calendar day, channel); days without rows are absent."""
    return facts.groupBy(day_of("date").alias("day"), "channel").agg(*flow_sums())


def daily_channel_trend(facts: DataFrame, start, end) -> DataFrame:
    """Flows and that day's summed stock per (day, channel) within [start, end]."""
    return (facts.filter(day_range(start, end))
            .groupBy(day_of("date").alias("day"), "channel").agg(*flow_sums(MEASURES)))


def amount_coverage(facts: DataFrame) -> DataFrame:
    """Which channels report amounts: counts, sorted missing channels and a status."""
    per = facts.groupBy("channel").agg(
        (F.coalesce(F.sum(F.abs("sales_amount")), F.lit(0)) > 0).alias("covered"))
    one = per.agg(
        F.count("*").alias("channel_count"),
        F.count_if("covered").alias("covered_count"),
        F.sort_array(F.collect_list(F.when(~F.col("covered"), F.col("channel")))).alias("missing_channels"),
    )
    return one.withColumn(
        "status",
        F.when((F.col("covered_count") == F.col("channel_count")) & (F.col("covered_count") > 0), "complete")
        .when(F.col("covered_count") == 0, "none").otherwise("partial"))


def range_totals(facts: DataFrame, start, end) -> DataFrame:
    """Flows and distinct active days per channel over an inclusive day range."""
    return (facts.filter(day_range(start, end)).groupBy("channel")
            .agg(*flow_sums(), F.count_distinct(day_of("date")).alias("active_days")))


def day_sku_totals(facts: DataFrame, day) -> DataFrame:
    """Flows and stock per (channel, sku_id, sku_name) on one day, best sellers first."""
    return (facts.filter(day_range(day, day))
            .groupBy("channel", "sku_id", "sku_name").agg(*flow_sums(MEASURES))
            .orderBy(F.desc("sales_qty"), "channel", "sku_id", "sku_name"))


def city_sales(facts: DataFrame) -> DataFrame:
    """Quantity and amount per city within each channel, largest first."""
    return (facts.groupBy("channel", "city").agg(*flow_sums(["sales_qty", "sales_amount"]))
            .orderBy("channel", F.desc("sales_qty"), "city"))


def source_stats(facts: DataFrame) -> DataFrame:
    """Per (source_file, channel, data_type): rows, first/last timestamp and distinct SKUs."""
    return facts.groupBy("source_file", "channel", "data_type").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("sku_id").alias("sku_count"))


def source_sku_coverage(facts: DataFrame) -> DataFrame:
    """Per (source_file, channel, sku_name): rows, quantity and amount."""
    return (facts.groupBy("source_file", "channel", "sku_name")
            .agg(F.count("*").alias("row_count"), *flow_sums(["sales_qty", "sales_amount"]))
            .orderBy("source_file", F.desc("sales_qty"), "channel", "sku_name"))


TREND_DIMENSIONS = ["channel", "source_file", "sku_name", "city"]


def trend_series(facts: DataFrame, dimensions=TREND_DIMENSIONS, metric: str = "sales_qty") -> DataFrame:
    """Metric per (dimension, value, day) for several dimensions in one scan.

    Each row is fanned out to one (dimension, value) pair per dimension inside the scan stage
    and partially aggregated before the shuffle, so the fan-out never crosses the network.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in dimensions])
    return (facts.select(day_of("date").alias("day"), F.col(metric).alias("_m"),
                         F.inline(pairs))
            .groupBy("dimension", "value", "day").agg(dsum("_m").alias(metric)))


def metric_fallback(facts: DataFrame, preferred=METRICS) -> DataFrame:
    """Per (channel, preferred metric): the first metric with data, and whether it fell back.

    Order tried: preferred, sales_qty, sales_amount, purchase_qty, stock_qty; a metric has data
    when the sum of its absolute values is above 0.
    """
    sums = facts.groupBy("channel").agg(
        *[F.coalesce(F.sum(F.abs(m)), F.lit(0)).alias(f"_abs_{m}") for m in METRICS])
    pref = F.col("preferred")
    has = {m: F.col(f"_abs_{m}") > 0 for m in METRICS}
    pref_has = F.lit(False)
    for m in METRICS:
        pref_has = F.when(pref == m, has[m]).otherwise(pref_has)
    chosen = F.when(pref_has, pref)
    for m in METRICS:
        chosen = chosen.when(has[m], F.lit(m))
    chosen = chosen.otherwise(pref)
    any_data = F.lit(False)
    for m in METRICS:
        any_data = any_data | has[m]
    return (sums.withColumn("preferred", F.explode(F.array(*[F.lit(p) for p in preferred])))
            .select("channel", "preferred", chosen.alias("metric"),
                    (chosen != pref).alias("fell_back"), (~any_data).alias("no_data")))


def sku_catalog(facts: DataFrame) -> DataFrame:
    """Distinct (sku_id, sku_name) pairs labelled 'name · id', sorted by label."""
    return (facts.select("sku_id", "sku_name").distinct()
            .withColumn("label", F.concat(F.col("sku_name"), F.lit(" · "), F.col("sku_id")))
            .orderBy("label", "sku_id"))


def sku_match_keys(facts: DataFrame) -> DataFrame:
    """Match key of every distinct SKU id and name."""
    pairs = F.array(F.struct(F.lit("sku_id").alias("field"), F.col("sku_id").alias("value")),
                    F.struct(F.lit("sku_name").alias("field"), F.col("sku_name").alias("value")))
    return (facts.select(F.inline(pairs)).distinct()
            .withColumn("match_key", match_key("value")))


def fact_slice(facts: DataFrame, start=None, end=None, channels=(), skus=()) -> DataFrame:
    """Rows in an inclusive day range, channel set and SKU set; empty sets select everything.

    A range missing either end covers the whole span.
    """
    out = facts
    if start is not None and end is not None:
        out = out.filter(day_range(start, end))
    if channels:
        out = out.filter(F.col("channel").isin(list(channels)))
    if skus:
        out = out.filter(F.col("sku_id").isin(list(skus)))
    return out


def sku_region_drilldown(facts: DataFrame, sku_id: str) -> DataFrame:
    """For one SKU: quantity, amount and current stock per (channel, city).

    Stock comes from the SKU's latest snapshot per channel; a city missing from it has 0.
    """
    one = facts.filter(F.col("sku_id") == sku_id)
    flows = one.groupBy("channel", "city").agg(*flow_sums(["sales_qty", "sales_amount"]))
    snap = latest_inventory(one, keys=("channel",))
    stock = snap.groupBy("channel", "city").agg(F.sum("stock_qty").alias("latest_stock"))
    return (flows.join(stock, ["channel", "city"], "left")
            .withColumn("latest_stock", zero_if_null("latest_stock"))
            .orderBy(F.desc("sales_qty"), "channel", "city"))


def sku_sketches(facts: DataFrame) -> DataFrame:
    """Per day and channel, a sketch of the SKUs with non-zero sales: at most 16 KB, however many they are.

    Sketches add up: those of any days tell how many different SKUs were sold on them together.
    """
    return (facts.filter(F.col("sales_qty") != 0).groupBy(day_of("date").alias("day"), "channel")
            .agg(F.hll_sketch_agg("sku_id", SKETCH_BITS).alias("sketch")))


def sku_reach(sketches: DataFrame, *keys: str | F.Column) -> DataFrame:
    """About how many different SKUs the sketched rows hold per group of ``keys``, or in all.

    Filter the sketches by day and channel first for the figure of any period.  The standard error is
    under 1%.
    """
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("sku_reach"))


def approx_sku_reach(sketches: DataFrame) -> DataFrame:
    """Approximate distinct SKUs with non-zero sales per (channel, month), from daily sketches."""
    return sku_reach(sketches, "channel", F.trunc("day", "month").alias("month"))


def facts_preview(facts: DataFrame, ledger: DataFrame, n: int = 500) -> DataFrame:
    """First ``n`` rows in upload order, then by date, channel, SKU and the other columns
    (data type and file name last, so rows are numbered deterministically).

    A distributed top-n (each task keeps its best n) followed by numbering of those n rows.
    """
    order = [F.col("uploaded_at").asc_nulls_last()] + [F.col(c).asc() for c in (
        "file_id", "date", "channel", "sku_id", "sku_name", "city", "store",
        "sales_qty", "sales_amount", "purchase_qty", "stock_qty", "data_type", "source_file")]
    top = (facts.join(ledger.select("file_id", "uploaded_at"), "file_id", "left")
           .orderBy(*order).limit(n))
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("row_no"), *FACT_COLUMNS)
