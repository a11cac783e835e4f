"""Small hand-built inputs for behavioural tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sellthrough.schema import FACT_SCHEMA

DEFAULTS = {"file_id": 1, "channel": "H", "source_file": "f.csv", "data_type": "sales_inventory",
            "sku_id": "A1", "sku_name": "Apple", "city": "ALL_REGIONS", "store": "ALL_STORES",
            "sales_qty": 0, "sales_amount": 0, "purchase_qty": 0, "stock_qty": 0}


def ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value if len(value) > 10 else value + " 00:00:00")


def fact_rows(spark, rows: list[dict]):
    """A fact table from partial rows; unspecified columns take DEFAULTS."""
    out = []
    for r in rows:
        full = {**DEFAULTS, **r}
        out.append((full["file_id"], ts(full["date"]), full["channel"], full["source_file"],
                    full["data_type"], full["sku_id"], full["sku_name"], full["city"], full["store"],
                    *[Decimal(str(full[m])) for m in ("sales_qty", "sales_amount", "purchase_qty", "stock_qty")]))
    return spark.createDataFrame(out, FACT_SCHEMA)


def ledger_rows(spark, rows: list[tuple]):
    """(file_id, owner_id, file_name, upload_kind, size_bytes, content_digest, uploaded_at)."""
    schema = ("file_id long, owner_id long, file_name string, upload_kind string, size_bytes long, "
              "content_digest string, uploaded_at timestamp")
    return spark.createDataFrame([(*r[:6], ts(r[6])) for r in rows], schema)


def grid_rows(spark, files: dict[int, list[list]], sheet_of=None):
    """A grid from {file_id: [row cells, ...]} (sheet 0 unless ``sheet_of`` maps rows)."""
    out = []
    for fid, rows in files.items():
        for i, cells in enumerate(rows):
            sheet, row_no = (sheet_of or {}).get((fid, i), (0, i))
            out.append((fid, sheet, row_no, [None if c is None else str(c) for c in cells]))
    return spark.createDataFrame(out, "file_id long, sheet_no int, row_no int, cells array<string>")
