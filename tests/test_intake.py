"""Landing files: header search, column mapping, channel and type inference, cleaning rules."""

from __future__ import annotations

import datetime as dt

import os
import zipfile

from sellthrough.operators import clean, inference
from sellthrough.plans import ingest, jobs
from sellthrough.sources import grid, store
from tests.builders import fact_rows, grid_rows, ledger_rows
from tests.conftest import tables_dir


def _ledger(spark, names: dict[int, str], kinds=None):
    return ledger_rows(spark, [(fid, 1, name, (kinds or {}).get(fid, "auto"), 100, None, "2026-06-11 00:00:00")
                               for fid, name in names.items()])


def _profile(spark, files, names, kinds=None, sheet_of=None):
    g = grid_rows(spark, files, sheet_of)
    return g, inference.file_profile(g, _ledger(spark, names, kinds))


def test_unseen_headers_map_by_keywords(spark):
    # Made-up labels that only contain the known words.
    labels = ["结束时间(当地)", "gmv合计", "内部货号", "品名备注", "日均销量"]
    _, p = _profile(spark, {1: [labels, ["2025-11-02", "88.8", "Q-17", "Kiwi", "6"]]}, {1: "till.csv"})
    assert p.collect()[0]["mapping"] == {"date": 0, "sales_amount": 1, "sku_id": 2, "sku_name": 3, "sales_qty": 4}


def test_measure_labels_never_become_places(spark):
    labels = ["day", "货号", "仓库坏损率", "区域满足率", "qty"]
    _, p = _profile(spark, {1: [labels, ["2025-11-02", "Q-17", "0.1", "0.9", "6"]]}, {1: "till.csv"})
    assert p.collect()[0]["mapping"] == {"date": 0, "sku_id": 1, "sales_qty": 4}


def test_short_csv_uses_first_line_as_header(spark):
    _, p = _profile(spark, {1: [["日期", "商品ID", "商品名称", "销量"], ["2026-06-10", "A1", "奶", "3"]]}, {1: "s.csv"})
    r = p.collect()[0]
    assert (r["header_row"], r["rows"], r["missing"]) == (0, 1, [])


def test_group_titles_above_the_header_are_skipped(spark):
    # Made-up order sheet.
    files = {1: [["单据", None, "货", None], ["采购单号", "约定到货日期", "skuid", "采购数量"],
                 ["K9", "2026-01-15", "Z8", "6"], ["K9", "2026-01-15", "Z9", "7"]]}
    r = _profile(spark, files, {1: "orders.xlsx"})[1].collect()[0]
    assert (r["header_row"], r["data_type"], r["channel"], r["rows"]) == (1, "purchase", "小象", 2)


def test_cover_sheet_is_skipped(spark):
    files = {1: [["封面"], ["说明"], ["日期", "商品编码", "销量"], ["2026-06-10", "A1", "3"]]}
    sheet_of = {(1, 0): (0, 0), (1, 1): (0, 1), (1, 2): (1, 0), (1, 3): (1, 1)}
    _, p = _profile(spark, files, {1: "book.xlsx"}, sheet_of=sheet_of)
    r = p.collect()[0]
    assert (r["sheet_no"], r["header_row"], r["rows"]) == (1, 0, 1)


def test_channel_signatures_and_types(spark):
    # Made-up files: told by a pair of labels, by one label, by a column's values and by name.
    files = {11: [["物理仓", "货品id", "采购单号", "日期", "箱数"], ["W5", "Q-17", "N1", "2025-11-02", "40"]],
             12: [["统计日期", "门店/大仓名称", "销售数量", "可售库存"], ["2025-11-02", "North", "6", "12"]],
             13: [["date", "sku", "gmv", "业态", "qty"], ["2025-11-02", "Q-17", "88.8", "天猫超市", "6"]],
             14: [["date", "sku", "结算金额", "qty"], ["2025-11-02", "Q-17", "88.8", "6"]]}
    names = {11: "k.csv", 12: "l.csv", 13: "m.csv", 14: "November 抖音.csv"}
    _, p = _profile(spark, files, names)
    assert {r["file_id"]: (r["channel"], r["data_type"]) for r in p.collect()} == {
        11: ("盒马", "purchase"), 12: ("小象", "sales_inventory"), 13: ("天猫", "sales"), 14: ("抖音", "settlement")}


def test_unknown_channel_falls_back_to_the_file_stem(spark):
    _, p = _profile(spark, {1: [["日期", "商品编码", "销量"], ["2026-06-10", "A", "1"]]}, {1: "dir/Shop One.v2.csv"})
    assert p.collect()[0]["channel"] == "Shop One.v2"


def test_an_id_column_of_placeholders_is_passed_over(spark):
    labels = ["采购单号", "要求到货日期", "SKU ID", "货品ID", "采购数量"]
    rows = [["N-7", "2026-02-03", "--", f"5500{k}", "4"] for k in range(3)]
    r = _profile(spark, {1: [labels, *rows]}, {1: "orders.csv"})[1].collect()[0]
    assert r["mapping"]["sku_id"] == 3 and r["data_type"] == "purchase"


def test_channel_is_found_in_any_value_of_any_channel_column(spark):
    rows = [["2026-02-03", "A", "1", "自营", "x"]] * 60 + [["2026-02-03", "A", "1", "自营", "京东"]]
    _, p = _profile(spark, {1: [["日期", "商品编码", "销量", "业态", "渠道"], *rows]}, {1: "export.csv"})
    assert p.collect()[0]["channel"] == "京东"


def test_intake_kind_and_mapping_errors(spark):
    files = {1: [["采购单号", "约定到货日期", "skuid", "采购数量"], ["PO", "2026-06-10", "A", "1"]],
             2: [["日期", "商品编码", "销量"], ["2026-06-10", "A", "1"]],
             3: [["商品编码", "销量"], ["A", "1"]]}
    names = {1: "p.csv", 2: "s.csv", 3: "n.csv"}
    g = grid_rows(spark, files)
    led = _ledger(spark, names, {1: "sales", 2: "purchase"})
    checked = {r["file_id"]: r["error"] for r in ingest.checked_profiles(g, led).collect()}
    assert checked == {1: "declared_sales_is_purchase", 2: "declared_purchase_not_purchase", 3: "no_date"}
    over = spark.createDataFrame([(2, {"date": 0, "sku_id": 0, "sales_qty": 2})], "file_id long, mapping map<string,int>")
    v = {r["file_id"]: r["mapping_error"] for r in
         inference.mapping_validate(inference.file_profile(g, led), over).collect()}
    assert v[2] == "column_mapped_twice"


def test_intake_drops_depots_and_adds_up_stock_components(spark):
    # Made-up exports of two channels.
    files = {
        1: [["业务日期", "商品编码", "商品名称", "经营店名称", "销售数量"],
            ["20260203", "71", "海盐", "东门店", "3"], ["20260204.0", "71", "海盐", "西门店", "4"],
            ["20260204", "71", "海盐", "城北DC", "900"], ["小计", None, None, None, "907"]],
        2: [["日期", "商品ID", "商品销售量", "大仓库存数量", "前置站点库存数量"], ["2026-02-04", "72", "1", "13", "29"]],
    }
    intake = ingest.ingest_grid(grid_rows(spark, files), _ledger(spark, {1: "盒马.csv", 2: "小象.csv"}))
    rows = {(r["file_id"], r["store"]): r for r in intake.staged.collect()}
    assert {k[1]: r["sales_qty"] for k, r in rows.items() if k[0] == 1} == {"东门店": 3, "西门店": 4}
    assert rows[1, "西门店"]["date"] == dt.datetime(2026, 2, 4)
    assert [r["stock_qty"] for k, r in rows.items() if k[0] == 2] == [42]
    codes = {(r["file_id"], r["code"]): r["n_rows"] for r in intake.notices.collect()}
    assert codes[1, "depot_rows_removed"] == 1 and (2, "composite_stock") in codes
    assert [(r["file_id"], r["reason"]) for r in intake.quarantine.collect()] == [(1, "bad_date")]


def test_columns_already_named_as_fact_columns_are_kept(spark):
    # Made-up export that holds two channels.
    files = {1: [["日期", "商品编码", "销量", "channel", "data_type"],
                 ["2026-02-04", "71", "1", "京东", "settlement"], ["2026-02-04", "72", "2", " ", "other"]]}
    rows = ingest.ingest_grid(grid_rows(spark, files), _ledger(spark, {1: "盒马.csv"})).staged.collect()
    assert {(r["sku_id"], r["channel"], r["data_type"]) for r in rows} == {("71", "京东", "settlement"), ("72", "盒马", "sales")}


def test_corrected_files_replace_their_earlier_rows_only(spark, scratch_dir):
    path, staged = tables_dir("sf0.001"), f"{scratch_dir}/staged"
    corrected = jobs.reload_corrected_files(spark, path).select("file_id").distinct().collect()
    one = corrected[0]["file_id"]
    store.publish(fact_rows(spark, [{"date": "2020-01-01", "file_id": f} for f in (one, -1)]), staged)
    new = jobs.reload_corrected_files(spark, path, staged).count()
    now = store.read_current(spark, staged)
    assert [r["file_id"] for r in now.filter("date = timestamp_ntz'2020-01-01'").collect()] == [-1]
    assert now.count() == new + 1


def test_feed_line_cleaning(spark):
    # Made-up export lines exercising each cleaning rule.
    schema = ("file_id long, line_no int, channel string, data_type string, date_text string, sku_id string, "
              "sku_name string, city string, store string, sales_qty_text string, sales_amount_text string, "
              "purchase_qty_text string, stock_qty_text string")
    lines = spark.createDataFrame([
        (1, 1, "H", "sales", " 2026-06-10　", " a1 ", None, None, "\t", "8", "80", None, None),
        (1, 2, "H", "sales", "20260610.0", " a1 ", None, "", "", "8", "80", None, None),
        (1, 3, "H", "sales", "2026/6/9 10:30:00", "a2", None, "上海", "", "1,234", "--", None, "-3"),
        (1, 4, "H", "sales", "20261340", "a3", None, None, None, "9", "90", None, None),
        (1, 5, "H", "sales", "bad-date", "a3", None, None, None, "9", "90", None, None),
        (2, 1, "P", "purchase", "2026-06-10", None, None, None, None, "12", "5", None, "7"),
    ], schema)
    led = _ledger(spark, {1: "one.csv", 2: "two.csv"})
    cleaned = clean.clean_lines(lines, led)
    staged = {(r["file_id"], r["sku_id"], r["date"]): r for r in clean.staged_rows(cleaned).collect()}
    assert len(staged) == 3
    a1 = staged[(1, "a1", dt.datetime(2026, 6, 10))]
    assert (a1["sku_name"], a1["city"], a1["store"], a1["sales_qty"]) == ("a1", "ALL_REGIONS", "ALL_STORES", 8)
    a2 = staged[(1, "a2", dt.datetime(2026, 6, 9, 10, 30))]
    assert (a2["sales_qty"], a2["sales_amount"], a2["stock_qty"], a2["city"]) == (0, 0, -3, "上海")
    p = staged[(2, "TOTAL", dt.datetime(2026, 6, 10))]
    assert (p["purchase_qty"], p["sales_qty"], p["stock_qty"], p["sku_name"]) == (12, 0, 0, "TOTAL")
    counts = {r["file_id"]: r for r in clean.cleaning_counts(cleaned, clean.staged_rows(cleaned)).collect()}
    assert (counts[1]["bad_dates"], counts[1]["repeats_removed"]) == (2, 1)


def test_csv_grid_scan_keeps_short_files_and_row_lengths(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "11.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write('标题,,\n日期,"商品,名称",销量\n2026-06-10,"奶""A""\n二",--\n')
    with open(os.path.join(scratch_dir, "12.CSV"), "w", encoding="utf-8") as fh:
        fh.write("日期\n")
    rows = {(r["source_file"].rsplit("/", 1)[1], r["row_no"]): r["cells"]
            for r in grid.csv_grid_scan(spark, scratch_dir).collect()}
    assert rows[("11.csv", 0)] == ["标题", None, None]
    assert rows[("11.csv", 1)] == ["日期", "商品,名称", "销量"]
    assert rows[("11.csv", 2)] == ["2026-06-10", '奶"A"\n二', "--"]
    assert rows[("12.CSV", 0)] == ["日期"]


def _tiny_xlsx(path):
    """A two-sheet workbook with shared strings, a sparse row and a declared row span."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="cover" sheetId="1" r:id="rId1"/><sheet name="data" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/s1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/s2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>日期</t></si><si><r><t>销</t></r><r><t>量</t></r></si></sst>')
        z.writestr("xl/worksheets/s1.xml", f'<worksheet {ns}><sheetData><row r="1" spans="1:3">'
                   '<c r="A1" t="inlineStr"><is><t>封面</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/s2.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>46183</v></c><c r="C2"><v>12.5</v></c></row></sheetData></worksheet>')


def test_xlsx_grid_scan_reads_every_sheet(spark, scratch_dir):
    _tiny_xlsx(os.path.join(scratch_dir, "21.xlsx"))
    rows = {(r["sheet_no"], r["row_no"]): r["cells"] for r in grid.xlsx_grid_scan(spark, scratch_dir).collect()}
    assert rows == {(0, 0): ["封面", None, None], (1, 0): ["日期", None, "销量"], (1, 1): ["46183", None, "12.5"]}


def test_file_id_from_name(spark):
    df = spark.createDataFrame([("/x/7000300000001.csv",), ("/x/notes.txt",)], "p string")
    assert [r[0] for r in df.select(grid.file_id_from_name(df["p"])).collect()] == [7000300000001, None]


def test_match_keys_are_idempotent(spark):
    from pyspark.sql import functions as F
    from sellthrough.functions.text import match_key
    df = spark.createDataFrame([(" SKU-001 ",), ("sku_001",), ("Sku 001\n",), ("　a\tb　",)], "v string")
    keys = [r[0] for r in df.select(match_key(F.col("v"))).collect()]
    assert keys[:3] == ["sku001"] * 3 and keys[3] == "a\tb"
    again = [r[0] for r in df.select(match_key(match_key(F.col("v")))).collect()]
    assert again == keys


