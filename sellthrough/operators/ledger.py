"""Upload ledger: admission, re-upload detection, per-owner usage and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellthrough import config
from sellthrough.functions.dates import day_of
from sellthrough.functions.numeric import dsum
from sellthrough.schema import FLOWS

_BASE = r"([^/]*)$"
# The suffix runs from the last '.' of the base name; a leading '.' alone is not a suffix.
_SUFFIX = r"(?s)^.+(\.[^.]*)$"


def base_name(file_name: F.Column) -> F.Column:
    """Last path component (after the last '/')."""
    return F.regexp_extract(file_name, _BASE, 1)


def suffix(file_name: F.Column) -> F.Column:
    """Lower-cased suffix of the base name including its dot, or '' when there is none."""
    return F.lower(F.regexp_extract(base_name(file_name), _SUFFIX, 1))


def intake_kind(upload_kind: F.Column) -> F.Column:
    """Declared kind when it is exactly one of the intake kinds, else 'auto'."""
    return F.when(upload_kind.isin(config.INTAKE_KINDS), upload_kind).otherwise(F.lit("auto"))


def admit_uploads(ledger: DataFrame, max_bytes: int = config.MAX_UPLOAD_BYTES) -> DataFrame:
    """Per file: admitted, or the first failing reason (suffix, empty, too large)."""
    reason = (F.when(~suffix(F.col("file_name")).isin(config.ACCEPTED_SUFFIXES), "bad_suffix")
              .when(F.col("size_bytes") <= 0, "empty")
              .when(F.col("size_bytes") > max_bytes, "too_large"))
    return ledger.select("file_id", reason.isNull().alias("admitted"), reason.alias("reject_reason"))


def dedup_uploads(ledger: DataFrame) -> DataFrame:
    """Per file: its content identity's original upload within the owner, and whether it is a copy.

    Identity is (kind, digest), or (kind, name, size) for rows without a digest.  The original
    is the earliest upload (ties: smaller file_id), found by a grouped ``min_by`` and joined
    back null-safely, so a group of many copies is aggregated rather than windowed.
    """
    digest = F.col("content_digest")
    x = ledger.select(
        "file_id", "owner_id", intake_kind(F.col("upload_kind")).alias("kind"),
        digest.alias("_d"),
        F.when(digest.isNull(), F.col("file_name")).alias("_n"),
        F.when(digest.isNull(), F.col("size_bytes")).alias("_s"), "uploaded_at")
    key = ["owner_id", "kind", "_d", "_n", "_s"]
    originals = x.groupBy(*key).agg(
        F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("original_file_id"))
    originals = originals.select(*[F.col(k).alias(f"_o{k}") for k in key], "original_file_id")
    cond = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in key]
    return (x.join(originals, cond, "left")
            .select("file_id", "owner_id", "kind", "original_file_id",
                    (F.col("file_id") != F.col("original_file_id")).alias("is_duplicate")))


def owner_ingest_usage(owners: DataFrame, ledger: DataFrame) -> DataFrame:
    """File count and bytes per owner, owners without uploads included, newest owner first."""
    usage = ledger.groupBy("owner_id").agg(F.count("*").alias("upload_count"),
                                           F.sum("size_bytes").alias("upload_bytes"))
    return (owners.join(usage, "owner_id", "left")
            .select("owner_id", "email", "display_name", "role", "created_at",
                    F.coalesce(F.col("upload_count"), F.lit(0)).alias("upload_count"),
                    F.coalesce(F.col("upload_bytes"), F.lit(0)).cast("bigint").alias("upload_bytes"))
            .orderBy(F.desc("created_at"), "owner_id"))


def ingest_ledger_listing(ledger: DataFrame, owners: DataFrame, owner_id=None) -> DataFrame:
    """Ledger rows with their owner's email, newest first; optionally one owner's only.

    This order (uploaded_at, then file_id, both descending) is what makes a file 'latest'
    when overlapping exports are merged.
    """
    rows = ledger if owner_id is None else ledger.filter(F.col("owner_id") == owner_id)
    emails = owners.select("owner_id", F.col("email").alias("owner_email"))
    return (rows.join(emails, "owner_id")
            .select("file_id", "owner_id", "file_name", "upload_kind", "size_bytes",
                    "content_digest", "uploaded_at", "owner_email")
            .orderBy(F.desc("uploaded_at"), F.desc("file_id")))


def ingest_kind_summary(ledger: DataFrame) -> DataFrame:
    """Per owner: files by declared intake kind, total files and bytes."""
    kind = F.col("upload_kind")
    return ledger.groupBy("owner_id").agg(
        F.count_if(kind == "sales").alias("sales_files"),
        F.count_if(kind == "purchase").alias("purchase_files"),
        F.count_if(~kind.isin("sales", "purchase")).alias("auto_files"),
        F.count("*").alias("total_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def _size_label(size: F.Column) -> F.Column:
    mb, kb = 1024 * 1024, 1024
    return (F.when(size >= mb, F.format_string("%.1fMB", F.bround(size / mb, 1)))
            .when(size >= kb, F.format_string("%.1fKB", F.bround(size / kb, 1)))
            .otherwise(F.concat(size.cast("string"), F.lit("B"))))


def ledger_labels(ledger: DataFrame) -> DataFrame:
    """A safe base name, a file-type tag and a human-readable size per ledger file."""
    safe = F.regexp_replace(base_name(F.col("file_name")), r"[^A-Za-z0-9._\-\x{4E00}-\x{9FFF}]+", "_")
    safe = F.regexp_replace(safe, r"^[._]+|[._]+$", "")
    sfx = suffix(F.col("file_name"))
    tag = (F.when(sfx == ".csv", "CSV").when(sfx.isin(".xls", ".xlsx"), "XLS")
           .when(sfx.isin(".doc", ".docx"), "DOC").otherwise("FILE"))
    return ledger.select(
        "file_id", F.when(safe == "", "uploaded_file").otherwise(safe).alias("safe_name"),
        tag.alias("type_tag"), _size_label(F.col("size_bytes")).alias("size_label"))


def owner_channel_mix(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per owner, channel and data type: what their files contribute to the merged fact table.

    Facts are summed per file before they meet the ledger, so only a few rows per file are
    joined.  Files missing from the ledger count under a null owner.
    """
    day = day_of("date")
    per_file = facts.groupBy("file_id", "channel", "data_type").agg(
        F.count("*").alias("rows"), F.min(day).alias("first"), F.max(day).alias("last"),
        *[F.sum(c).alias(c) for c in FLOWS])
    return (per_file.join(ledger.select("file_id", "owner_id"), "file_id", "left")
            .groupBy("owner_id", "channel", "data_type").agg(
                F.count("*").alias("files"), F.sum("rows").alias("fact_rows"),
                F.min("first").alias("first_day"), F.max("last").alias("last_day"),
                *[dsum(c).alias(c) for c in FLOWS]))
