"""Landing-file inference against a plain-Python statement of the same rules.

Every candidate header row of the stored landing grids is mapped both ways, and each file's
chosen header, data type, fill ratios and channel are recomputed by brute force.
"""

from __future__ import annotations

from sellthrough import config
from sellthrough.operators import inference
from sellthrough.sources import tables
from tests.conftest import tables_dir

WS = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000\\u2001\\u2002\\u2003\\u2004\\u2005\\u2006\\u2007\\u2008\\u2009\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WS = WS.encode().decode("unicode_escape")


def key(text):
    if text is None:
        return ""
    return "".join(ch for ch in text.strip(WS).lower() if ch not in "\n _-")


def greedy_mapping(cells):
    labels = [key(c) for c in cells]
    used, mapping = set(), {}
    for field in config.MAPPED_FIELDS:
        pick = None
        for alias in config.FIELD_ALIASES[field]:
            hits = [i for i, lab in enumerate(labels) if lab == key(alias)]
            if hits and hits[-1] not in used:
                pick = hits[-1]
                break
        if pick is None:
            best, best_i = 0, None
            for i, lab in enumerate(labels):
                if i in used:
                    continue
                if field in ("city", "store") and any(h in lab for h in config.MEASURE_LIKE_WORDS):
                    score = 0
                else:
                    score = sum(k in lab for k in config.FIELD_KEYWORDS[field])
                if score > best:
                    best, best_i = score, i
            pick = best_i
        if pick is not None:
            mapping[field] = pick
            used.add(pick)
    return mapping


def score(mapping):
    return (len(mapping) + (2 if "date" in mapping else 0)
            + (2 if "sales_qty" in mapping or "purchase_qty" in mapping else 0))


def data_type(labels):
    def any_has(words):
        return any(w in lab for lab in labels for w in words)
    if any_has(config.PURCHASE_WORDS):
        return "purchase"
    if any_has(config.SETTLEMENT_WORDS):
        return "settlement"
    if any_has([config.STOCK_WORD]) and any_has([config.SALES_WORD]):
        return "sales_inventory"
    if any_has([config.STOCK_WORD]):
        return "inventory"
    return "sales"


def _grids(spark, folder):
    path = tables_dir(folder)
    grid, led = tables.export_cells(spark, path), tables.ledger(spark, path)
    names = {r["file_id"]: r["file_name"] for r in led.collect()}
    rows = {}
    for r in grid.collect():
        rows.setdefault(r["file_id"], {}).setdefault(r["sheet_no"], {})[r["row_no"]] = list(r["cells"])
    return grid, led, names, rows


def test_mapping_and_header_choice_match_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        grid, led, names, files = _grids(spark, folder)
        kinds = inference.file_kinds(led)
        cands = {(r["file_id"], r["sheet_no"], r["row_no"]): r["mapping"]
                 for r in inference.header_candidates(grid, kinds).collect()}
        for (fid, sheet, row), mapping in cands.items():
            assert mapping == greedy_mapping(files[fid][sheet][row]), (folder, fid, sheet, row)
        chosen = {r["file_id"]: r for r in inference.header_detect(grid, kinds).collect()}
        for fid, sheets in files.items():
            workbook = not names[fid].lower().endswith(".csv")
            depth = 12 if workbook else 8
            best = None
            for sheet in sorted(sheets):
                if not workbook and sheet != 0:
                    continue
                for row in sorted(r for r in sheets[sheet] if r < depth):
                    s = score(greedy_mapping(sheets[sheet][row]))
                    if best is None or s > best[0]:
                        best = (s, sheet, row)
            got = chosen[fid]
            assert (got["score"], got["sheet_no"], got["header_row"]) == best, (folder, fid)


def test_profiles_match_brute_force(spark):
    grid, led, names, files = _grids(spark, "sf0.01")
    profiles = {r["file_id"]: r for r in inference.file_profile(grid, led).collect()}
    placeholders = set(config.PLACEHOLDERS)
    for fid, p in profiles.items():
        header = files[fid][p["sheet_no"]][p["header_row"]]
        labels = [key(c) for c in header]
        assert p["data_type"] == data_type(labels)
        below = [cells for r, cells in files[fid][p["sheet_no"]].items() if r > p["header_row"]]
        assert p["rows"] == len(below)
        mapping = greedy_mapping(header)
        col = mapping.get("sku_id")

        def ratio(c):
            vals = [row[c] for row in below if c < len(row) and row[c] is not None]
            return sum(key(v) not in placeholders for v in vals) / len(vals) if vals else 0.0

        if col is None or ratio(col) < config.SKU_FILL_THRESHOLD:
            others = {v for f, v in mapping.items() if f != "sku_id"}
            cands = []
            for c, lab in enumerate(labels):
                looks = any(k in lab for k in config.FIELD_KEYWORDS["sku_id"]) or lab in {
                    key(a) for a in config.FIELD_ALIASES["sku_id"]}
                if c in others or not looks or ratio(c) <= 0:
                    continue
                prio = next((s for w, s in config.SKU_LABEL_PRIORITY if w in lab), 0)
                cands.append((ratio(c), prio, -c))
            if cands:
                mapping["sku_id"] = -max(cands)[2]
        if p["data_type"] == "purchase":
            for f in ("sales_qty", "sales_amount", "stock_qty"):
                mapping.pop(f, None)
        assert p["mapping"] == mapping, fid
        stem = names[fid].rsplit("/", 1)[-1]
        stem = stem.rsplit(".", 1)[0] if "." in stem[1:] else stem
        by_name = next((ch for ch in config.KNOWN_CHANNELS if key(ch) in key(stem)), None)
        if by_name:
            assert p["channel"] == by_name, fid


def test_fill_ratios_match_brute_force(spark):
    grid, led, names, files = _grids(spark, "sf0.01")
    heads = inference.header_detect(grid, inference.file_kinds(led))
    got = {(r["file_id"], r["col"]): r["ratio"] for r in inference.column_fill_ratio(grid, heads).collect()}
    placeholders = set(config.PLACEHOLDERS)
    for r in heads.collect():
        below = [cells for rn, cells in files[r["file_id"]][r["sheet_no"]].items() if rn > r["header_row"]]
        for c in range(len(r["header"])):
            vals = [row[c] for row in below if c < len(row) and row[c] is not None]
            want = sum(key(v) not in placeholders for v in vals) / len(vals) if vals else 0.0
            assert abs(got[(r["file_id"], c)] - want) < 1e-12
