"""Cleaning mapped export lines into staged fact rows.

Input lines carry the fact fields as raw text (``feed_lines``).  Cleaning parses dates and
numbers, fills sentinels, applies the per-file SKU fallbacks and the purchase and depot rules,
and collapses repeated lines.  Per-file facts (does the file have an id column at all?) are a
per-file aggregate joined back on ``file_id``, not a window, so a very large file is not pulled
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellthrough import config
from sellthrough.functions.numeric import to_measure
from sellthrough.functions.text import clean_text
from sellthrough.schema import (ALL_REGIONS, ALL_STORES, FACT_COLUMNS, PURCHASE, SALES,
                                SALES_INVENTORY, TOTAL)

_COMPACT = r"^\d{8}$"
_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:[0-5]\d)?$"
_SLASH = r"^\d{4}/\d{1,2}/\d{1,2}( \d{2}:\d{2}:[0-5]\d)?$"


def with_parsed_date(df: DataFrame, text: str, out: str = "date") -> DataFrame:
    """Add ``out``: the business timestamp read from export text, or null when invalid.

    Outer white space and a trailing '.0' are removed; exactly 8 digits read as yyyyMMdd, else
    yyyy-MM-dd or yyyy/M/d, optionally followed by ' HH:mm:ss'.  Components are validated by
    building the timestamp (month 13 or 31 February give null); no time zone is involved.
    The cleaned text and its parts are separate projections so each is computed once per row.
    """
    dt_text = F.regexp_replace(clean_text(text), r"\.0$", "")
    staged = df.withColumn("_dt", dt_text)
    dt = F.col("_dt")
    ok = dt.rlike(_COMPACT) | dt.rlike(_ISO) | dt.rlike(_SLASH)
    canonical = F.regexp_replace(dt, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
    staged = staged.withColumn("_dp", F.when(ok, F.split(canonical, "[-/ :]")))
    part = [F.get(F.col("_dp"), i).try_cast("int") for i in range(6)]
    second = F.coalesce(part[5], F.lit(0)).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], F.coalesce(part[3], F.lit(0)),
                                  F.coalesce(part[4], F.lit(0)), second)
    return staged.withColumn(out, ts).drop("_dt", "_dp")


def clean_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every line with its parsed fields and the flags later steps filter on.

    Adds ``date`` (null when unparseable), the cleaned text and measures, ``_depot`` for Hema
    depot lines in sales exports, and keeps ``line_no`` for quarantine records.  A line's own
    ``source_file``, where the lines have that column, beats the file name in the ledger.
    """
    per_file = lines.groupBy("file_id").agg(
        (F.count("sku_id") > 0).alias("_has_id"), (F.count("sku_name") > 0).alias("_has_name"),
        (F.count("purchase_qty_text") > 0).alias("_has_pq"))
    names = ledger.select("file_id", "file_name")
    own_source = [F.col("source_file")] if "source_file" in lines.columns else []
    x = lines.join(per_file, "file_id").join(names, "file_id", "left")

    sku_id, sku_name = clean_text("sku_id"), clean_text("sku_name")
    has_id, has_name = F.col("_has_id"), F.col("_has_name")
    final_id = F.when(has_id, sku_id).when(has_name, sku_name).otherwise(F.lit(TOTAL))
    final_name = F.when(has_name, sku_name).when(has_id, sku_id).otherwise(F.lit(TOTAL))
    city, store = clean_text("city"), clean_text("store")

    purchase = F.col("data_type") == PURCHASE
    zero = F.lit(0).cast("decimal(18,4)")
    sales_qty = to_measure(clean_text("sales_qty_text"))
    purchase_qty = F.when(purchase & ~F.col("_has_pq"), sales_qty) \
        .otherwise(to_measure(clean_text("purchase_qty_text")))
    depot = (F.col("data_type").isin(SALES, SALES_INVENTORY)
             & F.col("channel").contains(config.HEMA) & (store != "")
             & ~store.contains(config.SHOP_MARK))
    x = with_parsed_date(x, "date_text")
    return x.select(
        "file_id", "line_no", "date_text", "date",
        "channel", F.coalesce(*own_source, "file_name", "channel").alias("source_file"),
        "data_type", final_id.alias("sku_id"), final_name.alias("sku_name"),
        F.when(city == "", ALL_REGIONS).otherwise(city).alias("city"),
        F.when(store == "", ALL_STORES).otherwise(store).alias("store"),
        F.when(purchase, zero).otherwise(sales_qty).alias("sales_qty"),
        F.when(purchase, zero).otherwise(to_measure(clean_text("sales_amount_text"))).alias("sales_amount"),
        purchase_qty.alias("purchase_qty"),
        F.when(purchase, zero).otherwise(to_measure(clean_text("stock_qty_text"))).alias("stock_qty"),
        depot.alias("_depot"))


def staged_rows(cleaned: DataFrame) -> DataFrame:
    """Lines with a valid date that are not depot lines, repeats collapsed per file."""
    return (cleaned.filter(F.col("date").isNotNull() & ~F.col("_depot"))
            .select(*FACT_COLUMNS).distinct())


def clean_feed_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    return staged_rows(clean_lines(lines, ledger))


def quarantine(cleaned: DataFrame) -> DataFrame:
    """Lines dropped because their date could not be read, with file and line."""
    return (cleaned.filter(F.col("date").isNull())
            .select("file_id", "line_no", "date_text", F.lit("bad_date").alias("reason")))


def cleaning_counts(cleaned: DataFrame, staged: DataFrame) -> DataFrame:
    """Per file: lines read, bad dates, depot lines removed and repeated lines collapsed."""
    lines = cleaned.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("date").isNotNull() & F.col("_depot")).alias("depot_removed"))
    kept = staged.groupBy("file_id").agg(F.count("*").alias("staged_rows"))
    return (lines.join(kept, "file_id", "left").fillna(0, ["staged_rows"])
            .withColumn("repeats_removed",
                        F.col("lines") - F.col("bad_dates") - F.col("depot_removed") - F.col("staged_rows")))
