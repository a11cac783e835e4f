"""End-to-end intake of landing files: grid -> profiles -> cleaned, staged fact rows.

A file that fails admission, the intake-kind check or mapping validation becomes an error
record and the other files still load.  Everything stays a DataFrame; profiles are one small
row per file and are joined back to the grid on ``file_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from sellthrough import config
from sellthrough.functions.numeric import dsum
from sellthrough.operators import clean, inference, merge
from sellthrough.operators.date_forms import with_plain_dates
from sellthrough.operators.ledger import admit_uploads
from sellthrough.schema import FACT_COLUMNS, PURCHASE

NOTICE_COLUMNS = ["file_id", "code", "n_rows", "n_skus", "qty"]


@dataclass
class Intake:
    staged: DataFrame
    profiles: DataFrame
    notices: DataFrame
    errors: DataFrame
    quarantine: DataFrame


def _notice(df: DataFrame, code: str, n_rows=None, n_skus=None, qty=None) -> DataFrame:
    return df.select(
        "file_id", F.lit(code).alias("code"),
        (n_rows if n_rows is not None else F.lit(None)).cast("bigint").alias("n_rows"),
        (n_skus if n_skus is not None else F.lit(None)).cast("bigint").alias("n_skus"),
        (qty if qty is not None else F.lit(None)).cast("decimal(28,4)").alias("qty"))


def profile_notices(profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Notices decided by a file's mapping: missing SKU, amount or quantity columns, and
    composite stock."""
    m = F.col("mapping")
    purchase = F.col("data_type") == PURCHASE

    def has(field):
        return F.map_contains_key(m, field)

    parts = [
        _notice(profiles.filter(~has("sku_id") & ~has("sku_name")), "no_sku_column"),
        _notice(profiles.filter(~purchase & ~has("sales_amount")), "no_amount_column"),
        _notice(profiles.filter(~purchase & ~has("sales_qty")), "no_quantity_column"),
        _notice(profiles.filter(purchase & ~has("purchase_qty")), "no_purchase_quantity"),
        _notice(lines.filter("composite_stock").select("file_id").distinct(), "composite_stock"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_notices(counts: DataFrame) -> DataFrame:
    return (_notice(counts.filter(F.col("depot_removed") > 0), "depot_rows_removed",
                    n_rows=F.col("depot_removed"))
            .unionByName(_notice(counts.filter(F.col("repeats_removed") > 0), "repeats_in_file_removed",
                                 n_rows=F.col("repeats_removed")))
            .unionByName(_notice(counts.filter(F.col("bad_dates") > 0), "bad_dates_dropped",
                                 n_rows=F.col("bad_dates"))))


def merge_notices(staged: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Rows each file lost to the cross-file collapse, and purchases the sold-SKU rule excluded."""
    repeats = merge.repeats_removed(staged, collapsed).filter(F.col("repeats_removed") > 0)
    excluded = (merge.excluded_purchases(collapsed)
                .groupBy("file_id").agg(F.count("*").alias("_n"), F.count_distinct("sku_id").alias("_s"),
                                        dsum("purchase_qty").alias("_q")))
    return (_notice(repeats, "repeats_across_files_removed", n_rows=F.col("repeats_removed"))
            .unionByName(_notice(excluded, "purchases_excluded", n_rows=F.col("_n"),
                                 n_skus=F.col("_s"), qty=F.col("_q"))))


def checked_profiles(grid: DataFrame, ledger: DataFrame, overrides: DataFrame | None = None,
                     headers: DataFrame | None = None) -> DataFrame:
    """Per file profile with ``error``: failed admission, intake kind or mapping, else null."""
    profiles = inference.mapping_validate(inference.intake_kind_check(
        inference.file_profile(grid, ledger, headers), ledger), overrides)
    admitted = admit_uploads(ledger)
    checked = profiles.join(admitted, "file_id", "left")
    error = F.coalesce(F.when(F.col("admitted") == F.lit(False), F.col("reject_reason")),
                       F.col("kind_error"), F.col("mapping_error"))
    return checked.withColumn("error", error).drop("admitted", "reject_reason")


def stage_files(grid: DataFrame, ledger: DataFrame, checked: DataFrame,
                cleaned: DataFrame | None = None) -> Intake:
    """Project and clean the files whose profile has no error.

    ``checked`` is the output of ``checked_profiles``; jobs write it once and pass the stored
    copy, so the profiling work is not repeated for every output below.
    """
    errors = checked.filter(F.col("error").isNotNull()).select("file_id", "error")
    good = checked.filter(F.col("error").isNull())
    lines = inference.project_lines(grid, good)
    if cleaned is None:
        cleaned = clean_projected(lines, ledger)
    staged = clean.staged_rows(cleaned)
    counts = clean.cleaning_counts(cleaned, staged)
    notices = profile_notices(good, lines).unionByName(cleaning_notices(counts))
    return Intake(staged=staged.select(*FACT_COLUMNS), profiles=checked, notices=notices,
                  errors=errors, quarantine=clean.quarantine(cleaned))


def clean_projected(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cleaned lines of projected grid rows (``composite_stock`` dropped)."""
    return clean.clean_lines(lines.drop("composite_stock"), ledger)


def ingest_grid(grid: DataFrame, ledger: DataFrame, overrides: DataFrame | None = None) -> Intake:
    """Profile, validate, project and clean every file of a grid (all lazy)."""
    return stage_files(grid, ledger, checked_profiles(grid, ledger, overrides))


def corrected_profiles(grid: DataFrame, corrections: DataFrame) -> DataFrame:
    """The latest correction of each file as a profile, with ``mapping_error`` where it cannot hold.

    A correction has the whole mapping: sheet, header row, channel, data type and the column of
    each fact field; fields without a column are left unmapped.
    """
    whole = F.struct("sheet_no", "header_row", "channel", "data_type", "fields")
    mapped = F.filter("fields", lambda f: f["column_no"].isNotNull())
    latest = (corrections.groupBy("file_id").agg(F.max_by(whole, "entered_at").alias("c")).select("file_id", "c.*")
              .withColumn("mapping", F.map_from_entries(mapped)).drop("fields"))
    headers = grid.select("file_id", "sheet_no", F.col("row_no").alias("header_row"), F.col("cells").alias("header"))
    return inference.mapping_validate(latest.join(headers, ["file_id", "sheet_no", "header_row"], "left"))


# Column labels of landed exports, by the field of a feed line they fill.
LANDED_LABELS = {
    "date_text": "日期", "sku_id": "商品编码", "sku_name": "商品名称", "city": "城市", "store": "门店",
    "sales_qty_text": "销售数量", "sales_amount_text": "销售额", "purchase_qty_text": "采购数量",
    "stock_qty_text": "库存数量",
}


def landed_lines(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Feed lines of scanned landing files: the rows below each file's header row.

    The header is the first row, in sheet order, with a date label.  A column that is absent is
    null on every line.
    """
    labelled = F.array_contains("cells", LANDED_LABELS["date_text"])
    headers = grid.filter(labelled).groupBy("source_file").agg(
        F.min(F.struct("sheet_no", "row_no", "cells")).alias("header"))
    rows = (grid.join(headers, "source_file")
            .filter((F.col("sheet_no") == F.col("header.sheet_no")) & (F.col("row_no") > F.col("header.row_no"))))

    def cell(label):
        at = F.array_position("header.cells", label)
        return F.when(at > 0, F.get("cells", (at - 1).cast("int")))

    lines = rows.select(F.col("source_file").cast("bigint").alias("file_id"), F.col("row_no").alias("line_no"),
                        *[cell(label).alias(field) for field, label in LANDED_LABELS.items()])
    return lines.join(files.select("file_id", "channel", "data_type"), "file_id")


def landing_errors(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Files that gave no lines, with the reason: unreadable, or without a header row."""
    found = grid.groupBy("source_file").agg(
        F.max("error").alias("error"),
        F.coalesce(F.bool_or(F.array_contains("cells", LANDED_LABELS["date_text"])), F.lit(False)).alias("has_header"))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        ~F.coalesce("has_header", F.lit(False)), F.lit("no header row"))
    return (files.select("file_id", "file_name")
            .join(found.withColumn("file_id", F.col("source_file").cast("bigint")), "file_id", "left")
            .select("file_id", "file_name", reason.alias("reason")).filter("reason is not null"))


def inferred_lines(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Feed lines of scanned files whose labels are not known in advance.

    Header row, column meanings, channel and data type are inferred from each file; a channel or
    data type in ``files`` beats the inferred one.  Files without a date or any quantity give no lines.
    """
    known = [c for c in ("channel", "data_type") if c in files.columns]
    uploads = files.select("file_id", "file_name", F.lit("auto").alias("upload_kind"), F.lit(1).alias("size_bytes"))
    cells = grid.select(F.col("source_file").cast("bigint").alias("file_id"), "sheet_no", "row_no", "cells")
    profiles = inference.mapping_validate(inference.file_profile(cells, uploads)).filter("mapping_error is null")
    if known:
        stated = files.select("file_id", *[F.col(c).alias(f"stated_{c}") for c in known])
        profiles = profiles.join(stated, "file_id").withColumns(
            {c: F.coalesce(f"stated_{c}", c) for c in known})
    lines = inference.project_lines(cells, profiles, keep_named=False).drop("composite_stock", "source_file")
    return with_plain_dates(lines)


def arrived_lines(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Feed lines of scanned files: by the standard labels where a file has them, else inferred."""
    has_date = F.array_contains("cells", LANDED_LABELS["date_text"])
    labelled = grid.filter(has_date).select("source_file").distinct()
    if {"channel", "data_type"} <= set(files.columns):
        standard = landed_lines(grid, files)
        return standard.unionByName(inferred_lines(grid.join(labelled, "source_file", "left_anti"), files))
    return inferred_lines(grid, files)


def known_layouts(grid: DataFrame, corrections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Profiles of files that nobody corrected but whose header a correction of another file describes.

    Headers are equal when their cells have the same match keys.  The latest correction of a layout holds.
    The channel is the first one named in the file's own name, else the correction's.  ``taken_from`` is the
    file whose correction was used.
    """
    def layout(cells):
        return F.to_json(inference.clean_labels(F.col(cells)))

    entered = corrections.groupBy("file_id").agg(F.max("entered_at").alias("entered_at"))
    usable = corrected_profiles(grid, corrections).filter("mapping_error is null and header is not null").join(entered, "file_id")
    best = F.max_by(F.struct("channel", "data_type", "mapping", F.col("file_id").alias("taken_from")), F.struct("entered_at", "file_id"))
    layouts = (usable.filter(F.exists(inference.clean_labels(F.col("header")), lambda c: c != ""))
               .groupBy(layout("header").alias("layout")).agg(best.alias("known")))
    open_files = grid.join(corrections.select("file_id").distinct(), "file_id", "left_anti")
    at = F.struct("sheet_no", "row_no")
    found = (open_files.withColumn("layout", layout("cells")).join(layouts, "layout").groupBy("file_id")
             .agg(F.min_by(F.struct("sheet_no", F.col("row_no").alias("header_row"), F.col("cells").alias("header"), "known"), at).alias("h")))
    # One row with one entry per sales channel.
    others = corrections.filter(F.trim("channel") != "").agg(F.array_sort(F.collect_set("channel")).alias("others"))
    channels = others.select(F.concat(F.array(*map(F.lit, config.KNOWN_CHANNELS)), "others").alias("channels"))
    named = F.get(F.filter("channels", lambda c: F.col("file_name").contains(c)), F.lit(0))
    return (found.join(ledger.select("file_id", "file_name"), "file_id", "left").crossJoin(F.broadcast(channels))
            .select("file_id", "h.sheet_no", "h.header_row", "h.header", F.coalesce(named, "h.known.channel").alias("channel"),
                    "h.known.data_type", "h.known.mapping", "h.known.taken_from"))
