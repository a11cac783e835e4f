"""Raw grids of landing files: every sheet row of CSV exports and workbooks as text cells.

Exports put their header anywhere in the first rows, so files are read without any layout:
one output row per sheet row, ``(source_file, sheet_no, row_no, cells)``, with cells as
strings and empty cells as null.  Files are listed by Spark's ``binaryFile`` source and parsed
one file per task slot with ``mapInArrow``: a file is the unit that carries row order, and
admission caps a file at 200 MiB.  Spark's own CSV source cannot serve here because it pads
short records to a fixed schema width (so trailing empty cells are lost) and cannot number
the rows of a file split across tasks.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

# The parsers run in Python workers; ship them by value so workers need not import this
# package (it may be on the driver's path only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_SCHEMA = "source_file string, sheet_no int, row_no int, cells array<string>"
_ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("sheet_no", pa.int32()),
                          ("row_no", pa.int32()), ("cells", pa.list_(pa.string())), ("error", pa.string())])
ROWS_AT_A_TIME = 10_000


def _files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def _csv_rows(content: bytes):
    csv.field_size_limit(sys.maxsize)
    text = content.decode("utf-8-sig")
    for i, fields in enumerate(csv.reader(io.StringIO(text, newline=""))):
        yield 0, i, [f if f != "" else None for f in fields] or [None]


def _parse(batches):
    """Rows of each file in batches of bounded length; an unreadable file gives one error row."""
    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, type=t.type) for c, t in zip(zip(*rows), _ARROW_SCHEMA)],
                                          schema=_ARROW_SCHEMA)

    for batch in batches:
        for i in range(batch.num_rows):
            name, suffix, content = (batch.column(k)[i].as_py() for k in range(3))
            rows = []
            try:
                if not content:
                    raise ValueError("the file is empty")
                if suffix not in ("csv", "xlsx"):
                    raise ValueError(f"files of type {suffix!r} are not read")
                for row in (_csv_rows if suffix == "csv" else _xlsx_rows)(content):
                    rows.append((name, *row, None))
                    if len(rows) == ROWS_AT_A_TIME:
                        yield batch_of(rows)
                        rows = []
            except Exception as error:      # whatever is wrong with one file, the others are read
                rows.append((name, None, None, None, f"{type(error).__name__}: {error}"))
            if rows:
                yield batch_of(rows)


def scan_files(files: DataFrame, key: str, name: str, content: str = "content") -> DataFrame:
    """Every row of every CSV file and workbook held in a binary column.

    ``key`` names each file in the result's ``source_file`` and the suffix of ``name`` tells its
    kind.  A file that cannot be read has one row with the reason in ``error`` and, if it broke
    off half-way, the rows before; drop those by the error.
    """
    suffix = F.lower(F.regexp_extract(F.col(name), r"\.([A-Za-z]+)$", 1))
    return files.select(F.col(key).cast("string").alias("key"), suffix.alias("suffix"), content).mapInArrow(_parse, f"{GRID_SCHEMA}, error string")


def _scan_folder(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return scan_files(_files(spark, folder, glob), "path", "path").filter("error is null").drop("error")


def csv_grid_scan(spark: SparkSession, folder: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """Every line of every readable CSV file in ``folder`` (UTF-8, optional byte-order mark)."""
    return _scan_folder(spark, folder, glob)


# --- workbooks -------------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Numbers of the built-in formats that show a date, and the letters that do in others.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DATE_LETTERS = re.compile(r"[ymdhs]", re.IGNORECASE)
_NOT_FORMAT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|General', re.IGNORECASE)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _sheet_paths(zf: zipfile.ZipFile) -> list[str]:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        out.append(target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target)))
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in styles.iterfind("m:numFmts/m:numFmt", _NS):
        if _DATE_LETTERS.search(_NOT_FORMAT.sub("", f.get("formatCode") or "")):
            dates.add(int(f.get("numFmtId")))
    return {str(i) for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId") or 0) in dates}


def _date_text(number: str, from_1904: bool) -> str:
    """A day count as yyyy-MM-dd, with the time of day if there is one, rounded to the second."""
    seconds = round(float(number) * 86400)
    if from_1904:
        start = datetime(1904, 1, 1)
    else:       # the 1900 system counts a 29 February 1900 that never was
        start = datetime(1899, 12, 30 if seconds >= 60 * 86400 else 31)
    at = start + timedelta(seconds=seconds)
    return at.strftime("%Y-%m-%d %H:%M:%S" if seconds % 86400 else "%Y-%m-%d")


def _cell_value(c, shared: list[str], dates: set[str], from_1904: bool):
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find("m:is", _NS)
        return _text(is_) if is_ is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in (None, "n") and c.get("s") in dates:
        return _date_text(v.text, from_1904)
    return v.text


def _xlsx_rows(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(zf)
        setting = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        from_1904 = setting is not None and setting.get("date1904") in ("1", "true")
        for sheet_no, sheet_path in enumerate(_sheet_paths(zf)):
            with zf.open(sheet_path) as sheet:
                i = -1
                for _, row in ElementTree.iterparse(sheet):
                    if row.tag != f"{{{_NS['m']}}}row":
                        continue
                    i += 1
                    row_no = int(row.get("r")) - 1 if row.get("r") else i
                    values = {}
                    for j, c in enumerate(row.findall("m:c", _NS)):
                        m = _REF.match(c.get("r") or "")
                        values[_col_index(m.group(1)) if m else j] = _cell_value(c, shared, dates, from_1904)
                    width = max(values) + 1 if values else 0
                    spans = row.get("spans")
                    if spans and ":" in spans:
                        width = max(width, int(spans.split(":")[1]))
                    yield sheet_no, row_no, [values.get(k) for k in range(width)] or [None]
                    row.clear()


def xlsx_grid_scan(spark: SparkSession, folder: str, glob: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """Every row of every sheet of every readable ``.xlsx`` workbook in ``folder``.

    Shared and inline strings, sparse cells (by cell reference) and declared row spans are
    honoured; numbers keep their stored text, but those styled as dates become dates.
    """
    return _scan_folder(spark, folder, glob)


def file_id_from_name(source_file: F.Column) -> F.Column:
    """Numeric file id taken from a file named ``<file_id>.<suffix>``."""
    return F.regexp_extract(source_file, r"([0-9]+)\.[A-Za-z]+$", 1).try_cast("bigint")
