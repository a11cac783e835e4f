"""The fact table kept by file and month, and the stream of exports that feeds it."""

from __future__ import annotations

import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from sellthrough.operators import clean, merge
from sellthrough.operators.date_forms import with_plain_dates
from sellthrough.plans import ingest, jobs
from sellthrough.schema import FACT_COLUMNS
from sellthrough.sources import tables
from sellthrough.streaming import exports
from tests.builders import fact_rows, grid_rows, ledger_rows, ts
from tests.conftest import tables_dir


def bag(df):
    return Counter(map(tuple, df.select(*FACT_COLUMNS).collect()))


def uploaded(spark, rows):
    """Staged rows whose file was uploaded at the hour of its number."""
    hour = F.make_timestamp(F.lit(2026), F.lit(6), F.lit(1), F.col("file_id").cast("int"), F.lit(0), F.lit(0))
    return fact_rows(spark, rows).withColumn("uploaded_at", hour)


ROWS = [{"file_id": 1, "date": "2026-05-01", "sales_qty": 5, "sku_id": "A"},
        {"file_id": 2, "date": "2026-05-01", "sales_qty": 5, "sku_id": "A"},
        {"file_id": 2, "date": "2026-04-09", "sales_qty": 1, "sku_id": "B", "sku_name": "Pear"},
        {"file_id": 3, "date": "2026-06-01", "purchase_qty": 9, "sku_id": "B", "sku_name": "Pear", "data_type": "purchase"},
        {"file_id": 3, "date": "2026-03-01", "sales_qty": 2, "sku_id": "C"}]


def test_retracting_stored_files_equals_a_full_merge(spark):
    path = tables_dir("sf0.001")
    ledger = tables.ledger(spark, path)
    want = merge.retract_sources(tables.facts(spark, path), ledger, jobs.busiest_owner_files(ledger))
    assert bag(jobs.retract_sources(spark, path)) == bag(want)


def test_streamed_files_equal_the_batch_load(spark):
    path = tables_dir("sf0.001")
    assert bag(jobs.stream_exports(spark, path)) == bag(jobs.load_landing_files(spark, path))


SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>%s</sheetData></worksheet>"""
WORKBOOK = """<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
 <sheets><sheet name="one" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELATIONS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
 <Relationship Id="rId1" Type="sheet" Target="worksheets/sheet1.xml"/></Relationships>"""


def workbook(path, rows):
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in row) + "</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", WORKBOOK)
        book.writestr("xl/_rels/workbook.xml.rels", RELATIONS)
        book.writestr("xl/worksheets/sheet1.xml", SHEET % cells)


def test_files_of_any_layout_arrive_in_a_folder(spark, scratch_dir):
    """Made-up exports: titles above the header, labels in other words, one broken workbook."""
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    with open(os.path.join(landing, "叮咚_june.csv"), "w", encoding="utf-8") as file:
        file.write("June report\n统计日期,商品ID,商品名,城市名称,销量,销售金额\n"
                   "2026-06-01,P1,Plum,Town,3,9.5\nsoon,P1,Plum,Town,1,3\n")
    with open(os.path.join(landing, "broken.xlsx"), "wb") as file:
        file.write(b"PK not a workbook")
    exports.load_arrived(exports.read_folder(spark, landing, max_files_per_trigger=1), out)
    rows = exports.facts(spark, out).collect()
    assert [(r["channel"], r["sku_id"], r["city"], r["sales_qty"], r["sales_amount"]) for r in rows] == [
        ("叮咚", "P1", "Town", 3, 9.5)]
    assert [r["file_name"] for r in exports.errors(spark, out).collect()] == ["broken.xlsx"]
    assert [r["date_text"] for r in exports.quarantine(spark, out).collect()] == ["soon"]

    workbook(os.path.join(landing, "朴朴_june.xlsx"), [["日期", "商品编码", "销售数量"], ["20260602", "P2", "4"]])
    exports.load_arrived(exports.read_folder(spark, landing), out)
    exports.load_arrived(exports.read_folder(spark, landing), out)
    assert Counter((r["channel"], r["sku_id"], r["sales_qty"]) for r in exports.facts(spark, out).collect()) == {
        ("叮咚", "P1", 3): 1, ("朴朴", "P2", 4): 1}
    assert exports.errors(spark, out).count() == 1


def test_dates_in_other_forms(spark):
    texts = {1: ["2026年6月10日", "2026-06-10T08:05:00Z", "20260610", "2026.6.1", None, "soon"],
             2: ["10.06.2026", "25.06.2026 7:30"], 3: ["06/10/2026", "06/25/2026"], 4: ["03/04/2026"]}
    lines = spark.createDataFrame([(f, k, t) for f, some in texts.items() for k, t in enumerate(some)],
                                  "file_id long, line_no int, date_text string")
    got = {(r["file_id"], r["line_no"]): r["date"] and r["date"].isoformat(" ", "minutes")
           for r in clean.with_parsed_date(with_plain_dates(lines), "date_text").collect()}
    assert [got[k] for k in sorted(got)] == [
        "2026-06-10 00:00", "2026-06-10 08:05", "2026-06-10 00:00", "2026-06-01 00:00", None, None,
        "2026-06-10 00:00", "2026-06-25 07:30", "2026-06-10 00:00", "2026-06-25 00:00", "2026-04-03 00:00"]


def test_layouts_corrected_once_load_other_files(spark):
    """Made-up grids: file 1 was corrected; 2 has its header below a title, 3 another one, 4 was corrected itself."""
    rows = [["When", "Item", "Sold"], ["2026-06-01", "P1", "3"]]
    grid = grid_rows(spark, {1: rows, 2: [["A title"], ["when ", "ITEM", "sold"], ["2026-06-02", "P2", "4"]],
                             3: [["When", "Item"], ["2026-06-01", "P3"]], 4: rows})
    fields = [("date", 0), ("sku_id", 1), ("sales_qty", 2)]
    corrections = spark.createDataFrame(
        [(1, ts("2026-06-01"), 0, 0, "H", "sales", fields), (1, ts("2026-06-02"), 0, 0, "J", "sales", fields),
         (4, ts("2026-06-03"), 0, 0, "K", "sales", fields[1:])],
        "file_id long, entered_at timestamp, sheet_no int, header_row int, channel string, data_type string, "
        "fields array<struct<field:string,column_no:int>>")
    ledger = ledger_rows(spark, [(n, 1, name, "sales", 1, "", "2026-06-01") for n, name in ((1, "a.csv"), (2, "b.csv"), (3, "c.csv"))])
    [found] = ingest.known_layouts(grid, corrections, ledger).collect()
    assert (found["file_id"], found["header_row"], found["channel"], found["taken_from"]) == (2, 1, "J", 1)
    renamed = ledger.withColumn("file_name", F.lit("K 叮咚.csv"))
    assert ingest.known_layouts(grid, corrections, renamed).first()["channel"] == "叮咚"


def test_known_layouts_of_stored_files(spark):
    path = tables_dir("sf0.01")
    loaded = {r["file_id"] for r in jobs.load_known_layouts(spark, path).select("file_id").distinct().collect()}
    corrected = {r["file_id"] for r in tables.read_table(spark, path, "mapping_overrides").select("file_id").collect()}
    assert loaded and not loaded & corrected
