"""Groupings with about one row per group gather their rows first, so scan tasks hold no groups in memory."""

from __future__ import annotations

import pytest

from sellthrough.operators import merge, metrics
from tests.builders import fact_rows, ledger_rows

ROWS = [{"file_id": 1, "date": "2026-06-01", "sales_qty": 5, "sku_id": "A", "store": "S1"},
        {"file_id": 2, "date": "2026-06-01", "sales_qty": 5, "sku_id": "A", "store": "S1"},
        {"file_id": 1, "date": "2026-06-01", "sales_qty": 6, "sku_id": "A", "store": "S2"},
        {"file_id": 2, "date": "2026-06-01", "sales_qty": 7, "sku_id": "A", "store": "S2"}]


def test_a_task_gathers_no_more_rows_as_the_table_grows():
    sizes = [0, 1, 600_000, 60_000_000, 400_000_000, 4_000_000_000]
    assert [metrics.gathering_partitions(n) for n in sizes] == [2, 2, 4, 200, 200, 2000]


def test_rows_without_a_copy_do_not_meet_the_ledger(spark, monkeypatch):
    compared = []
    numbered = merge.lineage_keys
    monkeypatch.setattr(merge, "lineage_keys", lambda rows, ledger: compared.append(rows.count()) or numbered(rows, ledger))
    ledger = ledger_rows(spark, [(i, 1, f"f{i}.csv", "sales", 10, str(i), f"2026-06-{10 + i} 00:00:00") for i in (1, 2)])
    for merged in (merge.collapse_repeats, merge.merge_facts):
        found = merged(fact_rows(spark, ROWS), ledger).collect()
        assert sorted((r.file_id, int(r.sales_qty)) for r in found) == [(1, 6), (2, 5), (2, 7)]
    assert compared == [2, 2]
