"""Snapshot, anomaly, period and merge rules on small hand-built fact tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sellthrough.operators import identity, inventory, merge, metrics, periods
from tests.builders import fact_rows, ledger_rows

D = dt.date(2026, 6, 10)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_amount_coverage_counts_channels_whose_returns_cancel_sales(spark):
    facts = fact_rows(spark, [
        {"date": "2026-02-01", "channel": "web", "sales_qty": 3, "sales_amount": 45},
        {"date": "2026-02-02", "channel": "web", "sales_qty": -3, "sales_amount": -45},
        {"date": "2026-02-02", "channel": "depot", "sales_qty": 6},
        {"date": "2026-02-02", "channel": "mail", "sales_qty": 2, "sales_amount": 8},
    ])
    shares = {r["channel"]: r["qty_share"] for r in metrics.channel_summary(facts).collect()}
    assert shares == {"depot": 0.75, "mail": 0.25, "web": 0.0}
    cov = metrics.amount_coverage(facts).collect()[0]
    assert (cov["status"], cov["missing_channels"], cov["covered_count"]) == ("partial", ["depot"], 2)


def test_current_stock_is_taken_at_each_skus_own_last_time(spark):
    facts = fact_rows(spark, [
        {"date": "2026-01-05", "sku_id": "old", "stock_qty": 6},
        {"date": "2026-01-19", "sku_id": "new", "stock_qty": 500},
        {"date": "2026-01-20", "sku_id": "new", "store": "a", "stock_qty": 7},
        {"date": "2026-01-20", "sku_id": "new", "store": "b", "stock_qty": 9},
        {"date": "2026-01-30", "sku_id": "new", "data_type": "purchase", "purchase_qty": 1},
    ])
    assert metrics.kpis(facts).collect()[0]["latest_stock"] == 22
    assert {r["sku_id"]: r["latest_stock"] for r in metrics.sku_summary(facts).collect()} == {"old": 6, "new": 16}
    assert sorted(r["stock_qty"] for r in inventory.latest_inventory(facts).collect()) == [6, 7, 9]


def test_snapshot_keeps_every_store_and_repeat_on_the_latest_date(spark):
    facts = fact_rows(spark, [
        {"date": "2026-06-10", "store": "S1", "stock_qty": 3},
        {"date": "2026-06-10", "store": "S1", "stock_qty": 3},
        {"date": "2026-06-10", "store": "S2", "stock_qty": 4},
        {"date": "2026-06-09", "store": "S3", "stock_qty": 50},
    ])
    assert inventory.latest_inventory(facts).count() == 3


def test_month_forecast_uses_covered_days_only(spark):
    # Five of the first ten days of a 30-day month have rows; the run rate is 6 a day.
    facts = fact_rows(spark, [{"date": f"2026-04-{d:02d}", "sales_qty": 6, "stock_qty": d} for d in (1, 3, 4, 8, 10)])
    day = dt.date(2026, 4, 10)
    month = by(periods.period_forecast(facts, day), "grain")["month"]
    assert (month["forecast_qty"], month["remaining_days"]) == (pytest.approx(180), 25)
    assert {r["grain"]: r["stock_qty"] for r in periods.period_inventory(facts, day).collect()} == {
        "day": 10, "week": 10, "month": 10}


def test_year_over_year_change(spark):
    facts = fact_rows(spark, [{"date": "2025-06-10", "sales_qty": 100}, {"date": "2026-06-10", "sales_qty": 120}])
    c = by(periods.period_channel_compare(facts, D), "grain", "channel")
    assert c[("day", "H")]["yoy_qty_change"] == pytest.approx(0.2)
    assert c[("day", "H")]["qty_change"] == 0.0


def test_channel_seen_only_in_an_earlier_period_still_appears(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "channel": "H", "sales_qty": 5},
                              {"date": "2026-05-20", "channel": "X", "sales_qty": 7}])
    c = by(periods.period_channel_compare(facts, D), "grain", "channel")
    assert c[("month", "X")]["sales_qty"] == 0 and c[("month", "X")]["previous_sales_qty"] == 7


def test_period_bounds_around_a_wednesday_and_leap_day(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10"}, {"date": "2024-02-29"}, {"date": "2026-01-01"}])
    b = by(periods.period_bounds(facts), "day", "grain")
    w = b[(D, "week")]
    assert (w["period_start"], w["period_end"]) == (dt.date(2026, 6, 8), dt.date(2026, 6, 14))
    assert (w["previous_start"], w["previous_end"]) == (dt.date(2026, 6, 1), dt.date(2026, 6, 7))
    m = b[(D, "month")]
    assert (m["previous_start"], m["previous_end"]) == (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    leap = b[(dt.date(2024, 2, 29), "day")]
    assert leap["yoy_start"] == dt.date(2023, 2, 28)
    new_year = b[(dt.date(2026, 1, 1), "week")]
    assert new_year["period_start"] == dt.date(2025, 12, 29)


def test_purchase_gap_tags(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sku_id": sku, "data_type": kind, f"{kind}_qty": qty}
                              for sku, kind, qty in (("much", "purchase", 31), ("much", "sales", 4), ("little", "sales", 9),
                                                     ("little", "purchase", 2))])
    gaps = by(periods.period_sku_contribution(facts, D).filter("grain = 'day'"), "sku_id")
    assert (gaps["much"]["purchase_sales_gap"], gaps["little"]["purchase_sales_gap"]) == (27, -7)


def test_one_id_with_two_names_does_not_multiply_stock(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sku_name": "Apple", "stock_qty": 5, "sales_qty": 1},
                              {"date": "2026-06-10", "sku_name": "Apple red", "stock_qty": 7, "sales_qty": 1}])
    c = periods.period_sku_contribution(facts, D).filter("grain = 'day'").collect()
    assert sorted(r["stock_qty"] for r in c) == [12, 12]


def test_purchases_stay_if_their_id_or_name_was_sold(spark):
    bought = [("tea 7", "other", 11), ("unknown", "GREEN-TEA", 22), ("unknown", "never sold", 44), ("returned", "r", 88)]
    facts = fact_rows(spark, [
        {"date": "2026-05-01", "sku_id": "TEA-7", "sku_name": "green tea", "sales_qty": 1},
        {"date": "2026-05-01", "sku_id": "returned", "sku_name": "r", "sales_qty": 0, "stock_qty": 3},
        *({"date": "2026-05-02", "data_type": "purchase", "sku_id": i, "sku_name": n, "purchase_qty": q}
          for i, n, q in bought)])
    kept = merge.keep_sold_purchases(facts).filter("data_type = 'purchase'")
    assert sorted(r["purchase_qty"] for r in kept.collect()) == [11, 22]
    left_out = merge.purchase_unmatched(facts).collect()[0]
    assert (left_out["n_skus"], left_out["purchase_qty"]) == (2, 132)


def test_a_purchased_id_does_not_match_a_sold_name(spark):
    facts = fact_rows(spark, [{"date": "2026-05-01", "sku_id": "a", "sku_name": "b", "sales_qty": 1},
                              {"date": "2026-05-02", "data_type": "purchase", "sku_id": "b", "sku_name": "a"}])
    assert merge.keep_sold_purchases(facts).count() == 1


def test_chains_of_ids_and_names_are_one_product(spark):
    chain = [(f"I-{n}", f"n {n}") for n in range(9)] + [(f"i{n + 1}", f"N{n}") for n in range(8)]
    odd = [("", "only a name"), ("total", "ONLY-A-NAME"), ("", "Total"), ("x", ""), ("", "x"), ("z", "TOTAL")]
    facts = fact_rows(spark, [{"date": "2026-05-01", "sku_id": i, "sku_name": n} for i, n in chain + odd + chain])
    got = {(r["sku_id"], r["sku_name"]): (r["product_key"], r["pairs"]) for r in identity.product_identity(facts).collect()}
    assert got == {**{pair: ("i0", 17) for pair in chain}, ("", "only a name"): ("onlyaname", 2),
                   ("total", "ONLY-A-NAME"): ("onlyaname", 2), ("x", ""): ("x", 1), ("", "x"): ("x", 1), ("z", "TOTAL"): ("z", 1)}


def test_no_sales_keeps_every_purchase(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "data_type": "purchase", "sku_id": "B1", "purchase_qty": 9}])
    assert merge.keep_sold_purchases(facts).count() == 1


def test_latest_upload_owns_shared_rows_and_retraction_restores_them(spark):
    row = {"date": "2026-06-10", "sales_qty": 9, "sales_amount": 90, "stock_qty": 10}
    facts = fact_rows(spark, [{**row, "file_id": 1, "source_file": "week.csv"},
                              {**row, "file_id": 2, "source_file": "month.csv"},
                              {**row, "file_id": 2, "source_file": "month.csv"}])
    ledger = ledger_rows(spark, [(1, 7, "week.csv", "sales", 10, "a", "2026-06-11 00:00:00"),
                                 (2, 7, "month.csv", "sales", 10, "b", "2026-06-12 00:00:00")])
    merged = merge.merge_facts(facts, ledger).collect()
    assert [(r["file_id"], r["source_file"]) for r in merged] == [(2, "month.csv")]
    collapsed = merge.collapse_repeats(facts, ledger)
    removed = by(merge.repeats_removed(facts, collapsed), "file_id")
    assert (removed[1]["repeats_removed"], removed[2]["repeats_removed"]) == (1, 1)
    gone = spark.createDataFrame([(2,)], "file_id long")
    back = merge.retract_sources(facts, ledger, gone).collect()
    assert [(r["file_id"], r["source_file"]) for r in back] == [(1, "week.csv")]


def test_restated_quantity_is_kept_beside_the_old_one(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sales_qty": 8}, {"date": "2026-06-10", "sales_qty": 9}])
    ledger = ledger_rows(spark, [(1, 7, "f.csv", "sales", 10, "a", "2026-06-11 00:00:00")])
    assert merge.merge_facts(facts, ledger).count() == 2


def test_channel_reason_boundaries(spark):
    rows = [{"date": "2026-06-09", "channel": c, "sales_qty": 10} for c in "GDSN"]
    rows += [{"date": "2026-06-10", "channel": "G", "sales_qty": 12},
             {"date": "2026-06-10", "channel": "D", "sales_qty": 8},
             {"date": "2026-06-10", "channel": "S", "sales_qty": 11},
             {"date": "2026-06-10", "channel": "Q", "sales_qty": 11}]
    r = by(periods.channel_reason(periods.channel_day_over_day(fact_rows(spark, rows), D)), "channel")
    assert {k: v["reason"] for k, v in r.items()} == {"G": "growth", "D": "decline", "S": "stable", "Q": "no_baseline"}


def test_ingesting_a_file_twice_changes_nothing(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sales_qty": 3, "file_id": 1}])
    twice = facts.unionByName(facts.withColumn("file_id", facts["file_id"] + 1))
    ledger = ledger_rows(spark, [(1, 7, "f.csv", "sales", 10, "a", "2026-06-11 00:00:00"),
                                 (2, 7, "f.csv", "sales", 10, "a", "2026-06-12 00:00:00")])
    assert merge.merge_facts(twice, ledger).count() == 1
    assert Decimal(merge.merge_facts(twice, ledger).collect()[0]["sales_qty"]) == 3


def test_leap_day_is_no_part_of_the_next_february(spark):
    facts = fact_rows(spark, [{"date": "2024-02-28", "sales_qty": 5}, {"date": "2024-02-29", "sales_qty": 90},
                              {"date": "2025-02-28", "sales_qty": 6}])
    months = by(periods.monthly_channel_history(facts), "period_start")
    assert months[dt.date(2025, 2, 1)]["yoy_sales_qty"] == 5


def test_a_file_may_carry_any_number_of_names(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "file_id": 1, "source_file": f"part {k:04d}", "sales_qty": k % 3}
                              for k in range(2000)])
    ledger = ledger_rows(spark, [(1, 7, "f.csv", "sales", 10, "a", "2026-06-11 00:00:00")])
    collapsed = merge.collapse_repeats(facts, ledger)
    assert sorted(r["source_file"] for r in collapsed.collect()) == ["part 1997", "part 1998", "part 1999"]
    removed = merge.repeats_removed(facts, collapsed).collect()
    assert sum(r["repeats_removed"] for r in removed) == 1997 and min(r["repeats_removed"] for r in removed) == 0


def test_the_merge_shuffles_the_table_once(spark):
    facts = fact_rows(spark, [{"date": "2026-06-10", "sales_qty": 8}])
    ledger = ledger_rows(spark, [(1, 7, "f.csv", "sales", 10, "a", "2026-06-11 00:00:00")])
    plan = merge.merge_facts(facts, ledger)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(date") == 1


@pytest.mark.parametrize("keys", [lambda facts: merge.sold_keys(facts, "sku_id"),
                                  lambda facts: merge.keys_of(facts, "sku_id", "sku_name").select("sku_id_key").distinct()])
def test_match_keys_are_made_after_repeated_texts_are_merged(spark, keys):
    found = keys(fact_rows(spark, [{"date": "2026-06-01", "sku_id": sku, "sales_qty": 1} for sku in ("A-1", "a1", "A-1", "Total")]))
    made, merged, scanned = found._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning(sku_id#")
    assert merged and "translate" in made and "translate" not in scanned
    assert {r[0] for r in found.collect()} - {None} == {"a1"}
