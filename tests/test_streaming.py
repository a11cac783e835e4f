"""Streaming jobs over small landing folders: each file once, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from sellthrough.operators import merge
from sellthrough.streaming import ingest
from tests.builders import fact_rows, ledger_rows


def _land(spark, folder, name, rows):
    """One arriving upload: a single Parquet file placed in the landing folder."""
    pq.write_table(fact_rows(spark, rows).toArrow(), os.path.join(folder, f"{name}.parquet"))


def _ledger(spark, n):
    return ledger_rows(spark, [(i, 1, f"f{i}.csv", "sales", 10, str(i), f"2026-06-{10 + i:02d} 00:00:00")
                               for i in range(1, n + 1)])


def test_ingest_takes_each_file_once_across_restarts(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    assert ingest.staged(spark, out).count() == 0
    _land(spark, landing, "f1", [{"file_id": 1, "date": "2026-06-01", "sales_qty": 5, "sku_id": "A"}])
    _land(spark, landing, "f2", [{"file_id": 2, "date": "2026-06-01", "data_type": "purchase",
                                  "sku_id": "B", "sku_name": "Pear", "purchase_qty": 9}])
    ingest.ingest_files(spark, landing, out, max_files_per_trigger=1)
    assert ingest.merged_facts(spark, out, _ledger(spark, 3)).filter("data_type = 'purchase'").count() == 0
    ingest.ingest_files(spark, landing, out)  # restart with nothing new: no repeats
    assert ingest.staged(spark, out).count() == 2
    # A later file sells B (reviving the purchase) and repeats file 1's row (shadowing it).
    _land(spark, landing, "f3", [{"file_id": 3, "date": "2026-06-01", "sales_qty": 5, "sku_id": "A"},
                                 {"file_id": 3, "date": "2026-06-02", "sales_qty": 1, "sku_id": "B",
                                  "sku_name": "Pear"}])
    ingest.ingest_files(spark, landing, out)
    merged = ingest.merged_facts(spark, out, _ledger(spark, 3))
    assert ingest.staged(spark, out).count() == 4
    assert merged.count() == 3
    assert {r["file_id"] for r in merged.filter("sku_id = 'A'").collect()} == {3}
    batch = merge.merge_facts(ingest.staged(spark, out), _ledger(spark, 3))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))
