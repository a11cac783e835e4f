"""Dates of exports written in other forms, brought into the form that cleaning reads.

``03/04/2026`` alone does not tell its day from its month.  All dates of a file are written alike, so
a number above 12 in any of them settles the order for the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sellthrough.functions.text import clean_text

TIME = r"(?:[T ]+(\d{1,2}):(\d{2})(?::([0-5]\d))?(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
YEAR_FIRST = r"^(\d{4}) ?[年./-] ?(\d{1,2}) ?[月./-] ?(\d{1,2}) ?日?" + TIME
YEAR_LAST = r"^(\d{1,2})[./-](\d{1,2})[./-](\d{4})" + TIME


def with_plain_dates(lines: DataFrame) -> DataFrame:
    """Feed lines with ``date_text`` as yyyy-MM-dd, followed by the time of day if there is one.

    Reads year-month-day with any of the separators 年月日 . / - and, for files that write the year
    last, day-month-year or month-day-year.  Where no date of a file settles which, the day comes
    first.  A time zone after the time is ignored: dates are the shop's own.  Other texts stay as they
    are.
    """
    text = clean_text("date_text")

    def number(pattern: str, group: int):
        return F.regexp_extract("_text", pattern, group)

    lines = lines.withColumn("_text", text)
    order = lines.groupBy("file_id").agg(
        F.coalesce(F.bool_or(number(YEAR_LAST, 2).try_cast("int") > 12), F.lit(False)).alias("_month_first"))
    year_first = F.col("_text").rlike(YEAR_FIRST)
    last = [number(YEAR_LAST, k) for k in (1, 2)]
    day, month = (F.when(F.col("_month_first"), b).otherwise(a) for a, b in (last, last[::-1]))
    parts = [F.when(year_first, number(YEAR_FIRST, k)).otherwise(other)
             for k, other in ((1, number(YEAR_LAST, 3)), (2, month), (3, day))]
    clock = [F.when(year_first, number(YEAR_FIRST, k)).otherwise(number(YEAR_LAST, k)) for k in (4, 5, 6)]
    time = F.when(clock[0] != "", F.concat(F.lit(" "), F.concat_ws(":", *[F.lpad(c, 2, "0") for c in clock])))
    plain = F.concat(F.concat_ws("-", parts[0], *[F.lpad(p, 2, "0") for p in parts[1:]]), F.coalesce(time, F.lit("")))
    found = year_first | F.col("_text").rlike(YEAR_LAST)
    return (lines.join(order, "file_id").withColumn("date_text", F.when(found, plain).otherwise(F.col("date_text")))
            .drop("_text", "_month_first"))
