"""Calendar expressions: business days, period bounds and date-range predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sellthrough import config

GRAINS = ["day", "week", "month"]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_of(col: str | Column = "date") -> Column:
    """Calendar day of a business timestamp (time of day dropped)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def ts_bound(day: dt.date) -> Column:
    """Midnight of a day as a TIMESTAMP_NTZ literal, for predicates parquet can push down.

    Built from text, so neither the Python nor the session time zone can shift it.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_range(start, end, col: str = "date") -> Column:
    """Rows whose calendar day lies in [start, end]; either end may be None (open).

    Written on the raw timestamp (half-open at end + 1 day), so the scan can apply it as it is.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_bound(as_date(start)))
    if end is not None:
        cond = cond & (F.col(col) < ts_bound(as_date(end) + dt.timedelta(days=1)))
    return cond


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return grain


def period_start(day: Column, grain: str) -> Column:
    """First day of the day, Monday-Sunday week or calendar month containing ``day``."""
    check_grain(grain)
    if grain == "day":
        return day
    return F.trunc(day, "week" if grain == "week" else "month")


def period_end(day: Column, grain: str) -> Column:
    """Last day (inclusive) of the period containing ``day``."""
    check_grain(grain)
    if grain == "day":
        return day
    if grain == "week":
        return F.date_add(F.trunc(day, "week"), 6)
    return F.last_day(day)


def previous_start(day: Column, grain: str) -> Column:
    check_grain(grain)
    if grain == "day":
        return F.date_sub(day, 1)
    if grain == "week":
        return F.date_sub(F.trunc(day, "week"), 7)
    return F.add_months(F.trunc(day, "month"), -1)


def previous_end(day: Column, grain: str) -> Column:
    return F.date_sub(period_start(day, grain), 1)


def year_back(day: Column) -> Column:
    """Same calendar day a year earlier; 29 February becomes 28 February."""
    return F.add_months(day, -12)


def period_length(start: Column, end: Column) -> Column:
    return (F.datediff(end, start) + 1).cast("int")


def bounds_columns(day: Column, grain: str) -> list[Column]:
    """period/previous/year-ago bounds of the period containing ``day`` as named columns."""
    ps, pe = period_start(day, grain), period_end(day, grain)
    return [
        F.lit(grain).alias("grain"),
        ps.alias("period_start"), pe.alias("period_end"),
        previous_start(day, grain).alias("previous_start"),
        previous_end(day, grain).alias("previous_end"),
        year_back(ps).alias("yoy_start"), year_back(pe).alias("yoy_end"),
    ]


def period_table(spark: SparkSession, day, grains=GRAINS) -> DataFrame:
    """One row per grain with the current, previous and year-ago bounds around ``day``."""
    d = F.lit(as_date(day))
    rows = F.array(*[F.struct(*bounds_columns(d, check_grain(g))) for g in grains])
    return spark.range(1).select(F.inline(rows))        # rows, not constants: joins on grain keep their key


def period_days(periods: DataFrame, roles=("current", "previous", "yoy")) -> DataFrame:
    """Explode period bounds into (grain, role, day): a small table facts equi-join on day."""
    pairs = {"current": ("period_start", "period_end"),
             "previous": ("previous_start", "previous_end"),
             "yoy": ("yoy_start", "yoy_end")}
    parts = [
        periods.select("grain", F.lit(r).alias("role"),
                       F.explode(F.sequence(F.col(pairs[r][0]), F.col(pairs[r][1]))).alias("day"))
        for r in roles
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covering_range(day, grains=GRAINS, roles=("current", "previous", "yoy")) -> Column:
    """Pushdown predicate on the raw timestamp covering every period ``period_days`` can name."""
    d = as_date(day)
    month_start = d.replace(day=1)
    week_start = d - dt.timedelta(days=d.weekday())
    starts, ends = [], []
    for g in grains:
        if g == "day":
            cur = (d, d)
            prev = (d - dt.timedelta(days=1),) * 2
        elif g == "week":
            cur = (week_start, week_start + dt.timedelta(days=6))
            prev = (week_start - dt.timedelta(days=7), week_start - dt.timedelta(days=1))
        else:
            nxt = (month_start + dt.timedelta(days=32)).replace(day=1)
            cur = (month_start, nxt - dt.timedelta(days=1))
            pm_end = month_start - dt.timedelta(days=1)
            prev = (pm_end.replace(day=1), pm_end)
        yoy = (_year_back(cur[0]), _year_back(cur[1]))
        chosen = {"current": cur, "previous": prev, "yoy": yoy}
        for r in roles:
            starts.append(chosen[r][0])
            ends.append(chosen[r][1])
    cond = F.lit(False)
    for s, e in zip(starts, ends):
        cond = cond | day_range(s, e)
    return cond


def _year_back(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def weekday_number(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def holiday_of(day: Column) -> Column:
    """Built-in holiday code of a day, null on other days."""
    pairs = []
    for k, v in config.HOLIDAYS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.date_format(day, "MM-dd"))


def period_of(day, grain: str) -> tuple[dt.date, dt.date]:
    """(start, end) of the period of ``grain`` containing ``day``, computed from the parameter."""
    d = as_date(day)
    check_grain(grain)
    if grain == "day":
        return d, d
    if grain == "week":
        start = d - dt.timedelta(days=d.weekday())
        return start, start + dt.timedelta(days=6)
    start = d.replace(day=1)
    return start, (start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
