"""Daily sales forecasts that know the weekday, the season, holidays and activities.

Each channel's sales of the last two years are fitted as a mean per weekday times the effects of the
season, of each holiday and of activities, then scaled to how the last four weeks went.  Effects are drawn
towards none, so what was seen once or twice moves a forecast little, and sales that depend on nothing but
the weekday are met exactly.

Spark sums the facts per channel and day and fits the channels in parallel.  A fit sees one row per day of
two years, however many facts there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from sellthrough import config
from sellthrough.functions.dates import day_of, holiday_of
from sellthrough.functions.numeric import dsum, ratio
from sellthrough.functions.text import strip_ws
from sellthrough.schema import PURCHASE, SUM_TYPE

# Python workers receive this code with the task and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON = 28                    # days forecast, and the recent days that set the level
HISTORY = 728                   # days learned from: whole weeks, just under two years
SEASON_DAYS = 365               # of history before a season is fitted
YEAR = 365.25
PENALTY = 2.0                   # on each effect, in days of average sales
STEPS, MAX_STEP = 30, 1.0       # of the fit; a step changes the logarithm of an effect
HOLIDAYS = sorted(set(config.HOLIDAYS.values()))
FORECAST = "channel string, day date, actual_qty decimal(28,4), run_rate_qty double, forecast_qty double"


def daily_sales(facts: DataFrame) -> DataFrame:
    """Sales per channel and day: all of them, and those outside purchase rows.

    A purchase row stays in the merged table only if its product is sold on any day, later ones included.
    Forecasts therefore learn from the other rows (``learned_qty``, null on days without any).
    """
    return (facts.filter(F.col("date").isNotNull()).groupBy("channel", day_of("date").alias("day"))
            .agg(dsum("sales_qty").alias("sales_qty"),
                 F.sum(F.when(~F.col("data_type").eqNullSafe(PURCHASE), F.coalesce("sales_qty", F.lit(0))))
                 .cast(SUM_TYPE).alias("learned_qty")))


def _activity_days(notes: DataFrame, starts: F.Column) -> DataFrame:
    """(start, day) of every day with an activity that was noted before the start."""
    noted = notes.filter((F.col("kind") == "activity") & (strip_ws("note") != "") & (F.col("first_day") <= F.col("last_day")))
    first = F.greatest("first_day", F.date_sub("start", HISTORY))
    last = F.least("last_day", F.date_add("start", HORIZON - 1))
    return (noted.select("first_day", "last_day", "entered_at", F.explode(starts).alias("start"))
            .filter((F.col("entered_at") < F.col("start").cast("timestamp")) & (first <= last))
            .select("start", F.explode(F.sequence(first, last)).alias("day")).distinct()
            .withColumn("activity", F.lit(True)))


def demand_forecast(daily: DataFrame, notes: DataFrame) -> DataFrame:
    """Each channel's sales on the last four weeks and the next four, as forecast before they began.

    ``daily`` is what ``daily_sales`` returns.  The last four weeks have their actual sales beside them,
    so that the forecast can be judged against the run rate of the 28 days before (see ``backtest``).
    """
    last_day = daily.agg(F.max("day")).scalar()
    starts = F.array(F.date_sub(last_day, HORIZON - 1), F.date_add(last_day, 1))
    first, last = F.date_sub("start", HISTORY), F.date_add("start", HORIZON - 1)
    # Days without rows count as no sales: one empty figure is added for every day.
    figures = daily.select("*", F.explode(starts).alias("start")).filter(F.col("day").between(first, last))
    empty = (daily.select("channel").distinct().select("channel", F.explode(starts).alias("start"))
             .select("channel", "start", F.explode(F.sequence(first, last)).alias("day")))
    calendar = daily.groupBy("day").agg(F.lit(True).alias("has_rows"), F.bool_or(F.col("learned_qty").isNotNull()).alias("covered"))
    days = (figures.unionByName(empty, allowMissingColumns=True).groupBy("channel", "start", "day")
            .agg(dsum("sales_qty").alias("sales_qty"), dsum("learned_qty").cast("double").alias("learned_qty"))
            .join(calendar, "day", "left").join(_activity_days(notes, starts), ["start", "day"], "left"))
    recent = F.col("day").between(F.date_sub("start", HORIZON), F.date_sub("start", 1))
    series = Window.partitionBy("channel", "start")
    sold = F.sum(F.when(recent, F.col("sales_qty"))).over(series).cast("double")
    run_rate = sold / F.greatest(F.count(F.when(recent, F.col("has_rows"))).over(series), F.lit(1))
    known = days.select(
        "channel", "start", "day", F.datediff("day", "start").alias("offset"), F.weekday("day").alias("weekday"),
        F.when(F.col("day") <= last_day, F.col("sales_qty")).alias("actual_qty"), "learned_qty",
        F.coalesce("covered", F.lit(False)).alias("covered"), F.coalesce("activity", F.lit(False)).alias("activity"),
        holiday_of(F.col("day")).alias("holiday"), run_rate.alias("run_rate_qty"))
    return known.groupBy("channel", "start").applyInPandas(_forecast_series, FORECAST)


def _forecast_series(days: pd.DataFrame) -> pd.DataFrame:
    """Fit one channel's days before the start and forecast those from it on."""
    days = days.sort_values("offset", ignore_index=True)
    sold = days["learned_qty"].to_numpy().clip(min=0.0)
    offset = days["offset"].to_numpy()
    past = (offset < 0) & days["covered"].to_numpy()
    selling = past & (sold > 0)
    days["forecast_qty"] = 0.0
    if selling.any():
        days["forecast_qty"] = _expected_sales(days, sold, past & (offset >= offset[selling][0]))
    return days.loc[offset >= 0, ["channel", "day", "actual_qty", "run_rate_qty", "forecast_qty"]]


def _expected_sales(days: pd.DataFrame, sold: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Sales expected on every day: the weekday's mean times the effects fitted to the past days."""
    weekday, offset = days["weekday"].to_numpy(), days["offset"].to_numpy()
    mean = sold[past].mean()
    sold = sold / mean
    count = np.bincount(weekday[past], minlength=7)
    by_weekday = np.bincount(weekday[past], sold[past], minlength=7) / np.maximum(count, 1)
    # The more days scatter around their weekday's mean, the more of them it takes to show an effect.
    scatter = PENALTY * ((sold - by_weekday[weekday])[past] ** 2).mean()
    usual = np.where(count > 0, (by_weekday * count + scatter) / np.maximum(count + scatter, 1), 1.0)[weekday]
    penalty = max(PENALTY, scatter)

    effects = [weekday == d for d in range(7)] + [days["holiday"] == name for name in HOLIDAYS] + [days["activity"]]
    if -offset[past][0] >= SEASON_DAYS:
        angle = 2 * np.pi * offset / YEAR
        effects += [wave(turns * angle) for turns in (1, 2) for wave in (np.sin, np.cos)]
    effects = np.column_stack(effects).astype(float)

    # Poisson regression by Newton's method, with the weekday means as its starting point.
    seen, strength = effects[past], np.zeros(effects.shape[1])
    for _ in range(STEPS):
        fitted = usual[past] * np.exp(seen @ strength)
        slope = seen.T @ (sold[past] - fitted) - penalty * strength
        curve = seen.T @ (seen * fitted[:, None]) + penalty * np.eye(len(strength))
        step = np.linalg.solve(curve, slope).clip(-MAX_STEP, MAX_STEP)
        strength += step
        if np.abs(step).max() < 1e-9:
            break
    expected = usual * np.exp(effects @ strength)
    recent = past & (offset >= -HORIZON)
    level = (sold[recent].sum() + penalty) / (expected[recent].sum() + penalty)
    return mean * level * expected


def backtest(forecast: DataFrame) -> DataFrame:
    """Per channel, how far both forecasts were off on the last four weeks, as a share of what was sold."""
    known = forecast.filter(F.col("actual_qty").isNotNull())
    sold = F.sum(F.abs("actual_qty"))

    def error(column):
        return ratio(F.sum(F.abs(F.col(column) - F.col("actual_qty").cast("double"))), sold)

    return known.groupBy("channel").agg(
        dsum("actual_qty").alias("actual_qty"), error("run_rate_qty").alias("run_rate_error"),
        error("forecast_qty").alias("forecast_error"))
