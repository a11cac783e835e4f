"""End-to-end examples: small exports through intake, then the dashboards and reports."""

from __future__ import annotations

import datetime as dt

from sellthrough.operators import metrics
from sellthrough.plans import ingest, reports
from tests.builders import fact_rows, grid_rows, ledger_rows


def _intake(spark, files, names):
    g = grid_rows(spark, files)
    led = ledger_rows(spark, [(fid, 1, name, "auto", 100, None, "2026-06-11 00:00:00") for fid, name in names.items()])
    return ingest.ingest_grid(g, led).staged


def test_stock_only_workbook_falls_back_to_stock(spark):
    staged = _intake(spark, {1: [["业务日期", "商品编码", "商品名称", "经营店名称", "库存总数"],
                                 ["20260610", "H1", "奶", "上海店", "120"],
                                 ["20260610", "H2", "茶", "上海店", "80"]]}, {1: "盒马库存.xlsx"})
    k = metrics.kpis(staged).collect()[0]
    assert (k["sales_qty"], k["latest_stock"]) == (0, 200)
    fb = {r["preferred"]: r["metric"] for r in metrics.metric_fallback(staged).collect()}
    assert fb["sales_qty"] == "stock_qty"


def test_purchases_meet_sales_by_the_filled_id_column(spark):
    # Made-up order: one of its two id columns holds placeholders only.
    order = [["采购单号", "要求到货日期", "货品ID", "商品名称", "SKU ID", "采购数量"],
             ["N-7", "2026-02-03", "55001", "海盐", "--", "16"], ["N-7", "2026-02-03", "55002", "陈醋", "--", "9"]]
    sales = [["业务日期", "商品编码", "商品名称", "经营店名称", "销售数量"], ["20260203", "55001", "海盐", "东门店", "21"]]
    staged = _intake(spark, {1: order, 2: sales}, {1: "orders.csv", 2: "sold.csv"})
    bought = {r["sku_id"]: r["purchase_qty"] for r in staged.filter("data_type = 'purchase'").collect()}
    assert bought.get("55001") == 16
    day = metrics.day_sku_totals(staged, "2026-02-03").filter("sku_id = '55001'").collect()
    assert sum(r["sales_qty"] for r in day) == 21


def test_bad_trend_date_is_dropped(spark):
    rows = [["日期", "商品编码", "销量"]] + [[d, "A", "1"] for d in
                                         ("2026-06-06", "2026-06-07", "bad-date", "2026-06-08", "2026-06-09")]
    staged = _intake(spark, {1: rows}, {1: "美团.csv"})
    points = metrics.trend_series(staged).filter("dimension = 'channel'").collect()
    assert len(points) == 4


def test_missing_baselines_are_stated(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sales_qty": 5}])
    head = [r["text"] for r in reports.period_report(facts, "2026-06-10", "day").collect() if r["section"] == "headline"]
    assert head[0].count("no baseline") == 2
