"""Calendar periods: bounds, spines, comparisons, coverage and run-rate forecasts.

Period jobs take a report day D.  The day, Monday-Sunday week and calendar month containing D
(plus the period before and the same period a year earlier) are expanded into a small
(grain, role, day) table; facts are first aggregated per (day, ...) and then equi-joined to it
by broadcast, so one scan serves all three grains and no range join is planned.  A pushdown
predicate on the raw timestamp limits the scan to the covered days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from sellthrough import config
from sellthrough.functions import dates as D
from sellthrough.functions.numeric import change, dsum, ratio, zero_if_null
from sellthrough.operators.inventory import operational
from sellthrough.schema import FLOWS, MEASURES


def _sums(cols, when=None):
    out = []
    for c in cols:
        v = F.col(c) if when is None else F.when(when, F.col(c))
        out.append(dsum(v).alias(c))
    return out


def period_bounds(facts: DataFrame, grains=D.GRAINS) -> DataFrame:
    """For every data day and grain: the period, the one before and the year-ago one."""
    days = facts.select(D.day_of("date").alias("day")).distinct()
    parts = [days.select("day", *D.bounds_columns(F.col("day"), D.check_grain(g))) for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_spine(facts: DataFrame, grains=D.GRAINS) -> DataFrame:
    """Every period from the first to the last data day, empty ones included, newest first."""
    data_days = facts.select(D.day_of("date").alias("day")).distinct()
    span = data_days.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    parts = []
    for g in grains:
        step = {"day": "1 day", "week": "7 days", "month": "1 month"}[D.check_grain(g)]
        starts = span.filter(F.col("_lo").isNotNull()).select(F.explode(F.sequence(
            D.period_start(F.col("_lo"), g), D.period_start(F.col("_hi"), g),
            F.expr(f"interval {step}"))).alias("period_start"))
        with_data = data_days.select(D.period_start(F.col("day"), g).alias("period_start")) \
            .distinct().withColumn("has_data", F.lit(True))
        label = {"day": F.date_format("period_start", "yyyy-MM-dd"),
                 "week": F.concat(F.lit("week of "), F.date_format("period_start", "yyyy-MM-dd")),
                 "month": F.date_format("period_start", "yyyy-MM")}[g]
        parts.append(starts.join(with_data, "period_start", "left").select(
            F.lit(g).alias("grain"), "period_start",
            D.period_end(F.col("period_start"), g).alias("period_end"),
            F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"), label.alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("grain", F.desc("period_start"))


def calendar_context(facts: DataFrame) -> DataFrame:
    """Weekday, weekend, month start or end, and built-in holiday of every data day."""
    days = facts.select(D.day_of("date").alias("day")).distinct()
    wd = D.weekday_number(F.col("day"))
    dom = F.dayofmonth("day")
    return days.select(
        "day", wd.alias("weekday"), (wd >= 6).alias("is_weekend"),
        (dom <= config.MONTH_START_MAX_DAY).alias("is_month_start"),
        (dom >= config.MONTH_END_MIN_DAY).alias("is_month_end"),
        D.holiday_of(F.col("day")).alias("holiday"))


def _daily(facts: DataFrame, keys, cols=FLOWS) -> DataFrame:
    """Per (day, keys) sums: the compact input every period job joins to its days table."""
    return facts.groupBy(D.day_of("date").alias("day"), *keys).agg(*_sums(cols))


def _role_days(spark, day, grains, roles):
    periods = D.period_table(spark, day, grains)
    return F.broadcast(D.period_days(periods, roles))


def _day_before(facts: DataFrame, day, previous: F.Column) -> DataFrame:
    """Rows of the last day with data before ``day``, bounded on the raw timestamp for the scan."""
    return facts.filter((F.col("date") < D.ts_bound(day)) & (F.col("date") >= previous.cast("timestamp_ntz")))


def previous_day_quantity(facts: DataFrame, day) -> DataFrame:
    """One row: what all channels together sold on the last day with data before ``day``."""
    d = D.as_date(day)
    previous = facts.filter(F.col("date") < D.ts_bound(d)).agg(F.max(D.day_of("date"))).scalar()
    return _day_before(facts, d, previous).agg(dsum("sales_qty").alias("sales_qty"))


def channel_day_over_day(facts: DataFrame, day) -> DataFrame:
    """Per channel active on D: flows and stock against the previous day with any data."""
    d = D.as_date(day)
    prev = facts.filter(F.col("date") < D.ts_bound(d)).agg(F.max(D.day_of("date"))).scalar()
    today = facts.filter(D.day_range(d, d)).groupBy("channel").agg(*_sums(MEASURES))
    prev_rows = _day_before(facts, d, prev).groupBy("channel").agg(F.sum("sales_qty").alias("previous_sales_qty"))
    return (today.withColumn("previous_day", prev).join(prev_rows, "channel", "left")
            .withColumn("previous_sales_qty", zero_if_null("previous_sales_qty"))
            .withColumn("qty_change", change(F.col("sales_qty"), F.col("previous_sales_qty")))
            .select("channel", *MEASURES, "previous_day", "previous_sales_qty", "qty_change"))


def movement(previous: F.Column, qty_change: F.Column) -> F.Column:
    """Growth, decline, stable or no baseline."""
    return (F.when(previous == 0, "no_baseline").when(qty_change >= config.GROWTH_CHANGE, "growth")
            .when(qty_change <= config.DECLINE_CHANGE, "decline").otherwise("stable"))


def channel_reason(compare: DataFrame) -> DataFrame:
    """Growth, decline, stable or no baseline for each channel's day-over-day movement."""
    reason = movement(F.col("previous_sales_qty"), F.col("qty_change"))
    return compare.select("channel", "previous_sales_qty", "qty_change", reason.alias("reason"))


def week_to_date(facts: DataFrame, day) -> DataFrame:
    """Per channel: Monday..D flows and days against the whole previous week, with a forecast."""
    d = D.as_date(day)
    w = d - dt.timedelta(days=d.weekday())
    pw = w - dt.timedelta(days=7)
    daily = _daily(facts.filter(D.day_range(pw, d)), ["channel"])
    cur = F.col("day") >= F.lit(w)
    prv = F.col("day") < F.lit(w)
    elapsed = (d - w).days + 1
    agg = daily.groupBy("channel").agg(
        dsum(F.when(cur, F.col("sales_qty"))).alias("current_week_qty"),
        dsum(F.when(cur, F.col("sales_amount"))).alias("current_week_amount"),
        dsum(F.when(cur, F.col("purchase_qty"))).alias("current_week_purchase_qty"),
        F.count(F.when(cur, 1)).alias("current_week_days"),
        dsum(F.when(prv, F.col("sales_qty"))).alias("previous_week_qty"),
        dsum(F.when(prv, F.col("sales_amount"))).alias("previous_week_amount"),
        dsum(F.when(prv, F.col("purchase_qty"))).alias("previous_week_purchase_qty"),
        F.count(F.when(prv, 1)).alias("previous_week_days"))
    return agg.select(
        "*", (F.col("current_week_qty").cast("double") / elapsed * 7).alias("forecast_week_qty"),
        change(F.col("current_week_qty"), F.col("previous_week_qty")).alias("week_qty_change"))


def period_channel_compare(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Per (grain, channel): current flows against the previous and year-ago periods."""
    spark = facts.sparkSession
    daily = _daily(facts.filter(D.covering_range(day, grains)), ["channel"])
    joined = daily.join(_role_days(spark, day, grains, ("current", "previous", "yoy")), "day")
    cur, prv, yoy = (F.col("role") == r for r in ("current", "previous", "yoy"))
    agg = joined.groupBy("grain", "channel").agg(
        dsum(F.when(cur, F.col("sales_qty"))).alias("sales_qty"),
        dsum(F.when(cur, F.col("sales_amount"))).alias("sales_amount"),
        dsum(F.when(cur, F.col("purchase_qty"))).alias("purchase_qty"),
        F.count(F.when(cur, 1)).alias("active_days"),
        dsum(F.when(prv, F.col("sales_qty"))).alias("previous_sales_qty"),
        dsum(F.when(prv, F.col("sales_amount"))).alias("previous_sales_amount"),
        dsum(F.when(yoy, F.col("sales_qty"))).alias("yoy_sales_qty"),
        dsum(F.when(yoy, F.col("sales_amount"))).alias("yoy_sales_amount"))
    return agg.select(
        "*", change(F.col("sales_qty"), F.col("previous_sales_qty")).alias("qty_change"),
        change(F.col("sales_qty"), F.col("yoy_sales_qty")).alias("yoy_qty_change"),
        ratio(F.col("purchase_qty"), F.col("sales_qty")).alias("purchase_sales_ratio"))


def current_rows(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Fact rows of the current period of each grain, tagged with ``grain``."""
    spark = facts.sparkSession
    rows = facts.filter(D.covering_range(day, grains, roles=("current",)))
    days = _role_days(spark, day, grains, ("current",)).drop("role")
    return rows.withColumn("day", D.day_of("date")).join(days, "day")


def _period_snapshot(cur: DataFrame) -> DataFrame:
    """Operational rows at the latest timestamp of their (grain, channel, sku_id)."""
    ops = operational(cur)
    latest = ops.groupBy("grain", "channel", "sku_id").agg(F.max("date").alias("date"))
    return ops.join(latest, ["grain", "channel", "sku_id", "date"], "left_semi")


def period_sku_contribution(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Per (grain, channel, sku_id, sku_name): flows, period-end stock and purchase gap.

    Stock is summed per (channel, sku_id) first and then attached to every name of the id, so
    a row's stock is never multiplied by the number of names.
    """
    cur = current_rows(facts, day, grains)
    flows = cur.groupBy("grain", "channel", "sku_id", "sku_name").agg(*_sums(FLOWS))
    stock = (_period_snapshot(cur).groupBy("grain", "channel", "sku_id")
             .agg(F.sum("stock_qty").alias("stock_qty")))
    return (flows.join(stock, ["grain", "channel", "sku_id"], "left")
            .withColumn("stock_qty", zero_if_null("stock_qty"))
            .withColumn("purchase_sales_gap", F.col("purchase_qty") - F.col("sales_qty"))
            .select("grain", "channel", "sku_id", "sku_name", *FLOWS, "stock_qty",
                    "purchase_sales_gap"))


def period_inventory(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Per (grain, channel, sku_id, sku_name): stock and sales at the period's latest snapshot."""
    snap = _period_snapshot(current_rows(facts, day, grains))
    return (snap.groupBy("grain", "channel", "sku_id", "sku_name")
            .agg(dsum("stock_qty").alias("stock_qty"), dsum("sales_qty").alias("latest_sales_qty"))
            .orderBy("stock_qty", "channel", "sku_id", "sku_name"))


def period_coverage(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Per grain: expected, covered and missing days of the current period."""
    spark = facts.sparkSession
    periods = D.period_table(spark, day, grains)
    days = (facts.filter(D.covering_range(day, grains, roles=("current",)))
            .select(D.day_of("date").alias("day")).distinct())
    covered = (days.join(_role_days(spark, day, grains, ("current",)), "day")
               .groupBy("grain").agg(F.count("*").alias("covered_days")))
    return (periods.join(covered, "grain", "left")
            .select("grain", "period_start", "period_end",
                    D.period_length(F.col("period_start"), F.col("period_end")).alias("expected_days"),
                    F.coalesce(F.col("covered_days"), F.lit(0)).alias("covered_days"))
            .withColumn("missing_days", F.col("expected_days") - F.col("covered_days"))
            .withColumn("is_complete", F.col("missing_days") == 0))


def period_forecast(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """Per (grain, channel): run-rate forecast of the current period's quantity.

    Covered days count every channel and data type (at least 1); the forecast scales the
    quantity so far to the period length.
    """
    compare = period_channel_compare(facts, day, grains)
    cov = period_coverage(facts, day, grains).select(
        "grain", F.greatest(F.col("covered_days"), F.lit(1)).alias("_covered"),
        F.col("expected_days").alias("_length"))
    return (compare.join(F.broadcast(cov), "grain")
            .select("grain", "channel", "sales_qty", "previous_sales_qty", "qty_change",
                    (F.col("sales_qty").cast("double") / F.col("_covered") * F.col("_length"))
                    .alias("forecast_qty"),
                    F.greatest(F.col("_length") - F.col("_covered"), F.lit(0)).cast("int")
                    .alias("remaining_days"))
            .orderBy(F.desc("forecast_qty"), "channel"))


def recent_days(facts: DataFrame, day, n: int = 3) -> DataFrame:
    """Total quantity on each of the last ``n`` days with data up to D."""
    upto = facts.filter(D.day_range(None, day))
    # The days come from the date column alone; their first one then bounds the scan.
    first = upto.select(D.day_of("date").alias("day")).distinct().orderBy(F.desc("day")).limit(n).agg(F.min("day"))
    return (upto.filter(F.col("date") >= first.scalar().cast("timestamp_ntz"))
            .groupBy(D.day_of("date").alias("day")).agg(dsum("sales_qty").alias("sales_qty"))
            .orderBy(F.desc("day")))


def recent_weeks(facts: DataFrame, day, n: int = 4) -> DataFrame:
    """Flows and active days per (Monday week, channel) for the last ``n`` weeks with data."""
    upto = facts.filter(D.day_range(None, day))
    first = (upto.select(F.trunc(D.day_of("date"), "week").alias("week")).distinct()
             .orderBy(F.desc("week")).limit(n).agg(F.min("week")))
    daily = _daily(upto.filter(F.col("date") >= first.scalar().cast("timestamp_ntz")), ["channel"])
    return (daily.withColumn("week_start", F.trunc("day", "week"))
            .groupBy("week_start", "channel")
            .agg(*_sums(FLOWS), F.count("*").alias("active_days")))


def top_skus(facts: DataFrame, day, k: int = 10, grains=D.GRAINS) -> DataFrame:
    """Best-selling (channel, sku_id, sku_name) of each grain's current period."""
    cur = current_rows(facts, day, grains)
    sums = cur.groupBy("grain", "channel", "sku_id", "sku_name").agg(
        *_sums(["sales_qty", "sales_amount"]))
    order = [F.desc("sales_qty"), "channel", "sku_id", "sku_name"]
    parts = [sums.filter(F.col("grain") == g).orderBy(*order).limit(k) for g in grains]
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    w = Window.partitionBy("grain").orderBy(*order)
    return top.select("grain", F.row_number().over(w).cast("int").alias("rank"), "channel",
                      "sku_id", "sku_name", "sales_qty", "sales_amount")


def purchase_gap_rank(contribution: DataFrame, k: int = 6, grains=D.GRAINS) -> DataFrame:
    """Channel SKUs whose purchases and sales diverge most, for grains with purchases."""
    has_purchases = (contribution.groupBy("grain").agg(F.sum("purchase_qty").alias("_p"))
                     .filter(F.col("_p") > 0).select("grain"))
    rows = contribution.join(F.broadcast(has_purchases), "grain", "left_semi")
    order = [F.desc(F.abs(F.col("purchase_sales_gap"))), "channel", "sku_id", "sku_name"]
    parts = [rows.filter(F.col("grain") == g).orderBy(*order).limit(k) for g in grains]
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    w = Window.partitionBy("grain").orderBy(*order)
    gap = F.col("purchase_sales_gap")
    return top.select(
        "grain", F.row_number().over(w).cast("int").alias("rank"), "channel", "sku_id", "sku_name",
        "purchase_qty", "sales_qty", "purchase_sales_gap",
        F.when(gap > 0, "over").when(gap < 0, "under").otherwise("balanced").alias("tag"))


def monthly_channel_history(facts: DataFrame) -> DataFrame:
    """The channel comparison of every month of the history at once."""
    return channel_history(facts, "month")


def period_history_days(facts: DataFrame, grain: str) -> DataFrame:
    """Every period of ``grain`` in the data's span as (period_start, role, day) rows.

    Roles are the period itself, the period before and the same period a year earlier (bounds
    moved back one calendar year).  The table has about three rows per calendar day of the
    span, so its size follows the calendar, not the data, and it is broadcast.
    """
    D.check_grain(grain)
    spine = period_spine(facts, [grain]).select(F.col("period_start").alias("_p"))
    p = F.col("_p")
    bounds = {
        "current": (p, D.period_end(p, grain)),
        "previous": (D.previous_start(p, grain), D.previous_end(p, grain)),
        "yoy": (D.year_back(p), D.year_back(D.period_end(p, grain))),
    }
    parts = [spine.select(p.alias("period_start"), F.lit(role).alias("role"),
                          F.explode(F.sequence(lo, hi)).alias("day"))
             for role, (lo, hi) in bounds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def channel_history(facts: DataFrame, grain: str) -> DataFrame:
    """The channel comparison of ``grain`` for every period of the history at once.

    Daily totals per channel are joined on day to the broadcast (period, role, day) table and
    summed per (period, channel); rows exist for channels with data in the period, the period
    before or the year-ago period.
    """
    daily = _daily(facts, ["channel"])
    days = F.broadcast(period_history_days(facts, grain))
    joined = daily.join(days, "day")
    cur, prv, yoy = (F.col("role") == r for r in ("current", "previous", "yoy"))
    agg = joined.groupBy("period_start", "channel").agg(
        dsum(F.when(cur, F.col("sales_qty"))).alias("sales_qty"),
        dsum(F.when(cur, F.col("sales_amount"))).alias("sales_amount"),
        dsum(F.when(cur, F.col("purchase_qty"))).alias("purchase_qty"),
        F.count(F.when(cur, 1)).alias("active_days"),
        dsum(F.when(prv, F.col("sales_qty"))).alias("previous_sales_qty"),
        dsum(F.when(yoy, F.col("sales_qty"))).alias("yoy_sales_qty"))
    return agg.select(
        "*", change(F.col("sales_qty"), F.col("previous_sales_qty")).alias("qty_change"),
        change(F.col("sales_qty"), F.col("yoy_sales_qty")).alias("yoy_qty_change"),
        ratio(F.col("purchase_qty"), F.col("sales_qty")).alias("purchase_sales_ratio"))


def forecast_backtest(facts: DataFrame) -> DataFrame:
    """Errors the monthly run-rate forecast had in past months, per channel and day of the month.

    The forecast is repeated as it stood on every day of every finished month and compared with
    what the channel sold in the whole month.  Months in which it sold nothing, or took back more
    than it sold, are left out.  Facts are summed per channel and day first; everything after that
    has one row per channel and calendar day.
    """
    daily = _daily(facts, ["channel"], ["sales_qty"])
    data_days = facts.select(D.day_of("date").alias("day")).distinct()
    last_day = data_days.agg(F.max("day")).scalar()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_month = so_far.partitionBy("month")
    covered = (period_spine(facts, ["month"]).filter(F.col("period_end") <= last_day)
               .select(F.col("period_start").alias("month"), F.dayofmonth("period_end").alias("length"),
                       F.explode(F.sequence("period_start", "period_end")).alias("day"))
               .join(data_days.withColumn("has_data", F.lit(1)), "day", "left")
               .withColumn("covered", F.greatest(F.sum("has_data").over(by_month), F.lit(1))))
    actual = (daily.groupBy("channel", F.trunc("day", "month").alias("month"))
              .agg(F.sum("sales_qty").alias("actual")).filter(F.col("actual") > 0))
    sold = F.sum("sales_qty").over(so_far.partitionBy("channel", "month"))
    forecast = F.coalesce(sold, F.lit(0)).cast("double") / F.col("covered") * F.col("length")
    tried = (actual.join(F.broadcast(covered), "month").join(daily, ["channel", "day"], "left")
             .select("channel", F.dayofmonth("day").alias("day_of_month"), change(forecast, F.col("actual")).alias("error")))
    return tried.groupBy("channel", "day_of_month").agg(
        F.count("*").alias("months"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"))
