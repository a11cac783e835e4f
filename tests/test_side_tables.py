"""Upload ledger, deals, weather payloads, exports and report jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellthrough.operators import ledger, merge, metrics, periods
from sellthrough.plans import archive, jobs, reports
from tests.builders import fact_rows, ledger_rows
from tests.conftest import tables_dir

OPP_SCHEMA = ("owner_id long, account string, contact string, lead_source string, stage string, "
              "deal_size decimal(18,4), probability double, expected_close date, pain_point string, "
              "decision_maker string, next_step string, risk string, status_update string")


def _opps(spark, rows):
    full = []
    for r in rows:
        d = {"account": None, "contact": None, "lead_source": None, "stage": None, "deal_size": None,
             "probability": None, "expected_close": None, "pain_point": None, "decision_maker": None,
             "next_step": None, "risk": None, "status_update": None, **r}
        full.append((d["owner_id"], d["account"], d["contact"], d["lead_source"], d["stage"],
                     None if d["deal_size"] is None else Decimal(str(d["deal_size"])), d["probability"],
                     d["expected_close"], d["pain_point"], d["decision_maker"], d["next_step"], d["risk"],
                     d["status_update"]))
    return spark.createDataFrame(full, OPP_SCHEMA)


def test_admission_reasons(spark):
    led = ledger_rows(spark, [
        (1, 1, "a/b/report.CSV", "sales", 10, "d", "2026-06-01 00:00:00"),
        (2, 1, "report.csv ", "sales", 10, "d", "2026-06-01 00:00:00"),
        (3, 1, ".xlsx", "sales", 10, "d", "2026-06-01 00:00:00"),
        (4, 1, "x.xls", "sales", 0, "d", "2026-06-01 00:00:00"),
        (5, 1, "x.xlsx", "sales", 209715201, "d", "2026-06-01 00:00:00"),
        (6, 1, "x.xlsx", "sales", 209715200, "d", "2026-06-01 00:00:00"),
        (7, 1, "dir.csv/notes", "sales", 10, "d", "2026-06-01 00:00:00"),
    ])
    got = {r["file_id"]: r["reject_reason"] for r in ledger.admit_uploads(led).collect()}
    assert got == {1: None, 2: "bad_suffix", 3: "bad_suffix", 4: "empty", 5: "too_large", 6: None, 7: "bad_suffix"}


def test_reuploads_are_flagged_per_owner(spark):
    led = ledger_rows(spark, [
        (1, 1, "a.csv", "sales", 10, "d1", "2026-06-01 00:00:00"),
        (2, 1, "b.csv", "sales", 10, "d1", "2026-06-02 00:00:00"),
        (3, 2, "a.csv", "sales", 10, "d1", "2026-06-03 00:00:00"),
        (4, 1, "old.csv", "Sales", 5, None, "2026-06-04 00:00:00"),
        (5, 1, "old.csv", "bad-kind", 5, None, "2026-06-05 00:00:00"),
        (6, 1, "a.csv", "purchase", 10, "d1", "2026-06-06 00:00:00"),
    ])
    got = {r["file_id"]: (r["kind"], r["original_file_id"], r["is_duplicate"]) for r in ledger.dedup_uploads(led).collect()}
    assert got == {1: ("sales", 1, False), 2: ("sales", 1, True), 3: ("sales", 3, False),
                   4: ("auto", 4, False), 5: ("auto", 4, True), 6: ("purchase", 6, False)}


def test_owner_usage_and_labels(spark):
    owners = spark.createDataFrame(
        [(1, "a@x", None, "member", dt.datetime(2026, 1, 1)), (2, "b@x", "B", "admin", dt.datetime(2026, 2, 1))],
        "owner_id long, email string, display_name string, role string, created_at timestamp")
    led = ledger_rows(spark, [(10, 1, "../报表 (1).xlsx", "sales", 1234, "d", "2026-06-01 00:00:00"),
                              (11, 9, "x.csv", "sales", 1310720, "d", "2026-06-01 00:00:00"),
                              (12, 9, "...", "sales", 812, "d", "2026-06-01 00:00:00")])
    usage = [(r["owner_id"], r["upload_count"], r["upload_bytes"]) for r in ledger.owner_ingest_usage(owners, led).collect()]
    assert usage == [(2, 0, 0), (1, 1, 1234)]
    labels = {r["file_id"]: (r["safe_name"], r["type_tag"], r["size_label"]) for r in ledger.ledger_labels(led).collect()}
    assert labels == {10: ("报表_1_.xlsx", "XLS", "1.2KB"), 11: ("x.csv", "CSV", "1.2MB"), 12: ("uploaded_file", "FILE", "812B")}


def test_approximate_reach_is_within_five_percent(spark):
    path = tables_dir("sf0.01")
    approx = {(r["channel"], r["month"]): r["sku_reach"] for r in jobs.approx_sku_reach(spark, path).collect()}
    facts = jobs.tables.facts(spark, path).filter(F.col("sales_qty") != 0)
    exact = {(r["channel"], r["month"]): r["n"] for r in facts.groupBy(
        "channel", F.trunc(F.to_date("date"), "month").alias("month")).agg(F.count_distinct("sku_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_management_summary_cases(spark):
    purchases = fact_rows(spark, [{"date": "2026-06-10", "data_type": "purchase", "purchase_qty": 120}])
    s = reports.management_summary(purchases).collect()[0]
    assert s["case"] == "purchases_only" and "Nothing sold" in s["summary"]
    empty = reports.management_summary(purchases.limit(0)).collect()[0]
    assert empty["case"] == "no_data"
    both = fact_rows(spark, [{"date": "2026-06-10", "channel": "H", "sales_qty": 10, "stock_qty": 30},
                             {"date": "2026-06-10", "channel": "X", "sales_qty": 20, "sales_amount": 300, "stock_qty": 40}])
    s = reports.management_summary(both).collect()[0]
    assert (s["case"], s["amount_status"], s["leading_channel"]) == ("summary", "partial", "X")


def test_reports_on_stored_tables(spark):
    path = tables_dir("sf0.001")
    daily = jobs.daily_report(spark, path).collect()
    assert {r["section"] for r in daily} >= {"conclusion", "calendar"}
    period = jobs.period_report(spark, path).collect()
    assert {r["grain"] for r in period} == {"day", "week", "month"}
    assert all(r["text"] for r in period)
    [head] = jobs.period_headline(spark, path).collect()
    assert (head["grain"], head["expected_days"]) == ("week", 7)
    assert jobs.display_format(spark, path).count() > 0
    bundle = jobs.report_bundle(spark, path).collect()
    assert {r["table"] for r in bundle} >= {"metadata", "channels", "skus", "anomalies", "actions", "text"}
    assert {r["grain"] for r in bundle} == {"day", "week", "month"}


def test_no_data_day_gets_a_no_data_conclusion(spark):
    facts = fact_rows(spark, [{"date": "2026-06-01", "sales_qty": 3}])
    lines = {r["section"]: r["text"] for r in reports.daily_report(facts, "2026-06-10").collect()}
    assert lines["conclusion"].startswith("No data")


def test_empty_period_report_has_only_title_and_notice(spark):
    facts = fact_rows(spark, [{"date": "2026-01-05", "sales_qty": 3}])
    lines = reports.period_report(facts, "2026-06-10", "week").collect()
    assert [r["section"] for r in lines] == ["headline", "notice"]
    full = {r["section"] for r in reports.period_report(facts, "2026-01-05", "week").collect()}
    assert {"headline", "coverage", "channels", "checklist"} <= full and "notice" not in full


def test_daily_conclusion_counts_channels_that_fell_silent(spark):
    facts = fact_rows(spark, [{"date": "2026-06-09", "channel": "a", "sales_qty": 100},
                              {"date": "2026-06-09", "channel": "b", "sales_qty": 10},
                              {"date": "2026-06-10", "channel": "b", "sales_qty": 22}])
    text = {r["section"]: r["text"] for r in reports.daily_report(facts, "2026-06-10").collect()}["conclusion"]
    assert "down 80.0%" in text and "0.00" not in text


def test_landed_files_load_around_a_broken_one(spark):
    path = tables_dir("sf0.001")
    from sellthrough.sources import grid
    from pyspark.sql import functions as F
    files = spark.createDataFrame(
        [(1, "a.CSV", "日期,销售数量\n2026-01-01,5\n".encode("utf-8-sig")), (2, "b.xlsx", b"<html>"), (3, "c.csv", b""),
         (4, "d.csv", ("x" * 300_000 + ",1").encode())], "file_id long, file_name string, content binary")
    rows = grid.scan_files(files, "file_id", "file_name").collect()
    assert {r["source_file"] for r in rows if r["error"]} == {"2", "3"}
    assert max(len(r["cells"][0] or "") for r in rows if r["cells"]) == 300_000
    facts = jobs.load_landing_files(spark, path)
    books = spark.read.parquet(f"{path}/landing_files.parquet").filter(F.lower("file_name").endswith("xlsx"))
    assert facts.join(books, "file_id", "left_semi").count() > 0


def test_day_notes_take_the_latest_that_is_not_blank(spark):
    # Made-up notes.
    notes = spark.createDataFrame([
        (1, "2026-05-01", "2026-05-09", "weather", " hot ", "2026-04-01"), (2, "2026-05-01", "2026-05-01", "weather", "mild", "2026-04-01"),
        (3, "2026-05-01", "2026-05-09", "weather", "\u3000", "2026-04-09"), (4, "2026-05-02", "2026-05-02", "holiday", "bridge day", "2026-04-02"),
        (5, "2026-05-09", "2026-05-01", "activity", "reversed", "2026-04-02"), (6, "2026-05-01", "2026-05-02", "activity", None, "2026-04-02"),
    ], "note_id long, first_day string, last_day string, kind string, note string, entered_at string")
    notes = notes.withColumn("first_day", F.to_date("first_day")).withColumn("last_day", F.to_date("last_day"))
    days = spark.sql("SELECT explode(array(date'2026-05-01', date'2026-05-02')) AS day")
    got = {(r["day"].day, r["kind"]): r["note"] for r in archive.day_notes(days, notes).collect()}
    assert got == {(1, "holiday"): "labour_day", (1, "weather"): "mild", (1, "activity"): None,
                   (2, "holiday"): "bridge day", (2, "weather"): "hot", (2, "activity"): None}


def test_display_format_values(spark):
    facts = fact_rows(spark, [
        {"date": "2026-06-09", "channel": "a" * 20, "sales_qty": 1000, "stock_qty": 5},
        {"date": "2026-06-10", "channel": "a" * 20, "sales_qty": 1500, "sales_amount": 12.5, "stock_qty": 1234},
        {"date": "2026-06-10", "channel": "b", "purchase_qty": 7}])
    first, second = reports.display_format(metrics.report_rows(facts)).collect()
    assert tuple(first) == ("a" * 20, "a" * 11 + "…", "2,500", "¥12.50", "0", "1,234", "100.0%", "+50.0%", "up 50.0%")
    assert (second["sales_amount"], second["purchase_qty"], second["trend"]) == ("not provided", "7", "no baseline")


def test_quality_notices_of_intake_and_merge(spark):
    path = tables_dir("sf0.001")
    got = jobs.quality_notices(spark, path).collect()
    facts, led = jobs.tables.facts(spark, path), jobs.tables.ledger(spark, path)
    rows = Counter(r["file_id"] for r in facts.select("file_id").collect())
    kept = Counter(r["file_id"] for r in merge.collapse_repeats(facts, led).select("file_id").collect())
    lost = {r["file_id"]: r["n_rows"] for r in got if r["code"] == "repeats_across_files_removed" and r["file_id"] in rows}
    assert lost == {f: n - kept[f] for f, n in rows.items() if n > kept[f]}
    profiles = {r["file_id"]: r for r in jobs.file_profile(spark, path).collect()}
    no_sku = {r["file_id"] for r in got if r["code"] == "no_sku_column"}
    assert no_sku <= {f for f, p in profiles.items() if not {"sku_id", "sku_name"} & set(p["mapping"])}
    assert all(r["source_file"] for r in got)


def test_reach_of_any_period_from_sketches(spark):
    facts = jobs.tables.facts(spark, tables_dir("sf0.01"))
    chosen = F.col("day").between("2025-11-20", "2026-03-03")
    got = {r["channel"]: r["sku_reach"] for r in metrics.sku_reach(metrics.sku_sketches(facts).filter(chosen), "channel").collect()}
    exact = {r["channel"]: r["n"] for r in facts.withColumn("day", F.to_date("date")).filter(chosen & (F.col("sales_qty") != 0))
             .groupBy("channel").agg(F.count_distinct("sku_id").alias("n")).collect()}
    assert set(got) == set(exact) and all(abs(got[c] - n) <= 0.03 * n for c, n in exact.items())
