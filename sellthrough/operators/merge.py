"""Merging staged rows of many files into the fact table.

Two rules: rows equal on every column but their lineage collapse to one row owned by the most
recently uploaded file; purchase rows stay only for SKUs that something sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sellthrough.functions.numeric import dsum
from sellthrough.functions.text import match_key
from sellthrough.schema import CONTENT_COLUMNS, FACT_COLUMNS, MEASURES, PURCHASE, SOLD_TYPES, SUM_TYPE, TOTAL
from sellthrough.session import work_dir
from sellthrough.sources import store

NEVER_MATCH = ["", TOTAL.lower()]
# Columns that name one reported figure.
FIGURE = [c for c in CONTENT_COLUMNS if c not in MEASURES]


def lineage_keys(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per (file_id, source_file) with ``_k``, its number in upload order.

    ``_k`` orders lineages by upload time, then file id, then name, so "the latest upload wins"
    becomes ``max(_k)``: a hash aggregate with an 8-byte buffer (a struct-valued ``max_by`` would
    force a sort-based aggregate over the table).  The numbers are given once, on this small
    table, and stored, because they are joined twice.
    """
    order = ["uploaded_at", "file_id", "source_file"]
    names = (staged.select("file_id", "source_file").distinct()
             .join(ledger.select("file_id", "uploaded_at"), "file_id", "left"))
    numbered = (names.repartitionByRange(*order).sortWithinPartitions(*order)
                .select("file_id", "source_file", F.monotonically_increasing_id().alias("_k")))
    spark = staged.sparkSession
    return spark.read.parquet(store.publish(numbered, store.run_folder(work_dir(spark), "lineage")))


def collapse_repeats(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct content; lineage of the latest upload (ties: larger file_id,
    then the greater source name).

    All rows are gathered by content once and stored with a mark on those that have a copy.  Rows
    without one keep their lineage as it is, so only copies are compared by upload: the joins with
    the ledger and the grouping move the overlap of the files, not the table, however many files
    there are.  A large group of copies streams through one task, which holds a single row of it.
    """
    spark = staged.sparkSession
    copies = F.count("*").over(Window.partitionBy(*CONTENT_COLUMNS))
    marked = staged.dropna(subset=["file_id", "source_file"]).select(*FACT_COLUMNS, (copies > 1).alias("_copied"))
    rows = spark.read.parquet(store.publish(marked, store.run_folder(work_dir(spark), "copies")))
    copied = rows.filter("_copied").select(*FACT_COLUMNS)
    return rows.filter("not _copied").select(*FACT_COLUMNS).unionByName(
        _owned_by_latest(copied, lineage_keys(copied, ledger)))


def _owned_by_latest(copied: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per content with the lineage that was uploaded last.

    Rows are gathered before they are grouped: few copies meet in one scan task, so merging there
    would save little and keep all the task's rows in memory.
    """
    best = (copied.join(keys, ["file_id", "source_file"]).select(*CONTENT_COLUMNS, "_k")
            .repartition(*CONTENT_COLUMNS).groupBy(*CONTENT_COLUMNS).agg(F.max("_k").alias("_k")))
    return best.join(keys, "_k").select(*FACT_COLUMNS)


def _sold_rows(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("data_type").isin(SOLD_TYPES)
                        & ((F.col("sales_qty") != 0) | (F.col("sales_amount") != 0)))


def sold_keys(facts: DataFrame, column: str) -> DataFrame:
    """Distinct match keys of ``column`` (sku_id or sku_name) on rows that sold something."""
    return keys_of(_sold_rows(facts), column).select("key").distinct()


def keys_of(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct texts of ``columns`` with the match key of each, made once for a text and not for every row.

    A single column's key is called ``key``, those of several ``<column>_key``; texts that never match have
    a null key, and rows without any key are left out.  Counting the rows of a text keeps the optimizer from
    merging this grouping with a later one, or moving a filter on keys below it, either of which would make
    a key for every row of the table.
    """
    names = ["key"] if len(columns) == 1 else [f"{c}_key" for c in columns]
    texts = rows.groupBy(*columns).agg(F.count("*").alias("_rows"))
    keyed = texts.select(*columns, *[
        F.when((F.col("_rows") > 0) & ~match_key(c).isin(NEVER_MATCH), match_key(c)).alias(n) for c, n in zip(columns, names)])
    return keyed.filter(F.coalesce(*names).isNotNull())


def _unsold_products(facts: DataFrame) -> DataFrame:
    """Distinct id and name of purchased products of which neither was sold; none if nothing was sold.

    Ids match sold ids only and names sold names only.  The OR of the two matches is split into
    two equi left joins against the distinct keys (an OR condition would plan a nested loop);
    the "nothing sold" flag is a scalar subquery.
    """
    any_sold = _sold_rows(facts).agg(F.count("*") > 0).scalar()
    by_id = sold_keys(facts, "sku_id").select(F.col("key").alias("_kid"), F.lit(True).alias("_mid"))
    by_name = sold_keys(facts, "sku_name").select(F.col("key").alias("_kname"), F.lit(True).alias("_mname"))
    bought = facts.filter(F.col("data_type") == PURCHASE).select("sku_id", "sku_name").distinct()
    return (bought.withColumn("_kid", match_key("sku_id")).withColumn("_kname", match_key("sku_name"))
            .join(by_id, "_kid", "left").join(by_name, "_kname", "left")
            .filter(F.col("_mid").isNull() & F.col("_mname").isNull() & any_sold)
            .select(F.col("sku_id").alias("_id"), F.col("sku_name").alias("_name")))


def _purchases(facts: DataFrame, how: str) -> DataFrame:
    """Purchase rows with (left_semi) or without (left_anti) an unsold product."""
    same = F.col("sku_id").eqNullSafe(F.col("_id")) & F.col("sku_name").eqNullSafe(F.col("_name"))
    return facts.filter(F.col("data_type") == PURCHASE).join(_unsold_products(facts), same, how)


def excluded_purchases(facts: DataFrame) -> DataFrame:
    """Purchase rows that the sold-SKU rule leaves out of the fact table."""
    return _purchases(facts, "left_semi")


def keep_sold_purchases(facts: DataFrame) -> DataFrame:
    """Every non-purchase row, plus purchase rows whose SKU id or name was sold anywhere."""
    kept = _purchases(facts, "left_anti").select(*FACT_COLUMNS)
    return facts.filter(F.col("data_type") != PURCHASE).select(*FACT_COLUMNS).unionByName(kept)


def purchase_unmatched(facts: DataFrame) -> DataFrame:
    """Distinct SKU ids and total quantity of the purchases the sold-SKU rule excludes.

    Repeats count once, so the rows may be staged or collapsed ones.
    """
    dropped = excluded_purchases(facts).select(*CONTENT_COLUMNS).distinct()
    return dropped.agg(F.count_distinct("sku_id").alias("n_skus"),
                       dsum("purchase_qty").alias("purchase_qty"))


def merge_facts(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """The fact table: repeats collapsed, latest file owns shared rows, unsold purchases out.

    Repeats do not change what was sold, so purchases are judged on the staged rows and the table
    is shuffled once, by the collapse.
    """
    return collapse_repeats(keep_sold_purchases(staged), ledger)


def repeats_removed(staged: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Per file and name, how many of its rows the collapse removed (rows it no longer owns)."""
    before = staged.groupBy("file_id", "source_file").agg(F.count("*").alias("_before"))
    after = collapsed.groupBy("file_id", "source_file").agg(F.count("*").alias("_after"))
    return (before.join(after, ["file_id", "source_file"], "left")
            .select("file_id", "source_file",
                    (F.col("_before") - F.coalesce(F.col("_after"), F.lit(0))).alias("repeats_removed")))


def retract_sources(staged: DataFrame, ledger: DataFrame, removed_files: DataFrame) -> DataFrame:
    """The fact table rebuilt without the given files (a frame with a ``file_id`` column).

    Rows the removed files shadowed come back under the surviving file and the purchase rule is
    evaluated again, because the merge is recomputed from the staged rows.
    """
    kept = staged.join(removed_files.select("file_id").distinct(), "file_id", "left_anti")
    return merge_facts(kept, ledger)


def restated_figures(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Figures that an export reports differently from the file before it, with the change.

    Repeated lines of a file count once.  One shuffle by figure serves their removal, the sums per
    file and the comparison along the files, which sees one row per file.  Files without an upload
    time come first.
    """
    uploads = ledger.select("file_id", "uploaded_at")
    file = ["file_id", "uploaded_at"]
    sums = (staged.join(uploads, "file_id", "left").select(*file, *FIGURE, *MEASURES).repartition(*FIGURE).distinct()
            .groupBy(*FIGURE, *file).agg(*[dsum(m).alias(m) for m in MEASURES]))
    order = Window.partitionBy(*FIGURE).orderBy(F.asc_nulls_first("uploaded_at"), "file_id")
    compared = sums.select(
        *FIGURE, "file_id", F.lag("file_id").over(order).alias("previous_file_id"),
        *[(F.col(m) - F.lag(m).over(order)).cast(SUM_TYPE).alias(f"{m}_change") for m in MEASURES])
    changed = F.greatest(*[F.abs(f"{m}_change") for m in MEASURES]) > 0
    return compared.filter(F.col("previous_file_id").isNotNull() & changed)
