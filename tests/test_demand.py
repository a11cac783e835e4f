"""Daily sales forecasts per channel."""

from __future__ import annotations

import datetime as dt

import pytest

from sellthrough.operators import demand
from tests.builders import fact_rows, ts

LAST = dt.date(2026, 6, 14)
START = LAST - dt.timedelta(days=27)
BY_WEEKDAY = [10, 1, 40, 25, 25, 300, 80]
NOTES = "note_id long, first_day date, last_day date, kind string, note string, entered_at timestamp"


def days(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def notes(spark, *rows):
    """Activities of one day each: (day, when it was noted)."""
    return spark.createDataFrame([(i, day, day, "activity", "tasting", ts(noted)) for i, (day, noted) in enumerate(rows)], NOTES)


def forecasts(spark, sold, noted=None):
    """{(channel, day): row} of the forecast from [(channel, day, quantity)]."""
    facts = fact_rows(spark, [{"channel": c, "date": d.isoformat(), "sales_qty": q} for c, d, q in sold])
    found = demand.demand_forecast(demand.daily_sales(facts), noted if noted is not None else notes(spark))
    return {(r["channel"], r["day"]): r for r in found.collect()}


def test_sales_that_follow_the_weekday_are_met_and_later_sales_change_nothing(spark):
    before = days(START - dt.timedelta(days=731), START - dt.timedelta(days=1))
    steady = [("A", d, BY_WEEKDAY[d.weekday()]) for d in before]
    other = [("B", d, 3) for d in days(START, LAST)]
    calm = forecasts(spark, steady + other)
    wild = forecasts(spark, steady + other + [("A", d, 9000) for d in days(START, LAST)])
    for day in days(START, LAST):
        assert calm["A", day]["forecast_qty"] == pytest.approx(BY_WEEKDAY[day.weekday()], rel=0.01)
        assert wild["A", day]["forecast_qty"] == calm["A", day]["forecast_qty"]
        assert (calm["A", day]["actual_qty"], wild["A", day]["actual_qty"]) == (0, 9000)
        assert calm["B", day]["forecast_qty"] == 0                  # nothing known of it yet
    assert len(calm) == 2 * 56 and calm["A", LAST + dt.timedelta(days=1)]["actual_qty"] is None


def test_activities_holidays_and_seasons_move_the_forecast(spark):
    tastings = [d for d in days(dt.date(2024, 7, 1), LAST) if d.day == 20]
    ahead, unnoted, late = (dt.date(2026, 6, n) for n in (17, 24, 10))

    def sold(day):
        summer = 2 if day.month in (5, 6, 7, 8) else 1
        return 100 * summer * (3 if day in tastings or (day.month, day.day) == (6, 1) else 1)

    noted = notes(spark, *[(d, "2024-01-01") for d in tastings], (ahead, "2026-06-01"), (late, "2026-06-09"))
    got = forecasts(spark, [("A", d, sold(d)) for d in days(dt.date(2024, 5, 1), LAST)], noted)
    assert got["A", ahead]["forecast_qty"] > 1.8 * got["A", unnoted]["forecast_qty"]
    # Noted after that forecast began, so it did not know.
    assert got["A", late]["forecast_qty"] == pytest.approx(got["A", dt.date(2026, 6, 3)]["forecast_qty"], rel=0.1)
    assert got["A", dt.date(2026, 6, 1)]["forecast_qty"] > 1.2 * got["A", dt.date(2026, 6, 8)]["forecast_qty"]
    assert got["A", dt.date(2026, 6, 8)]["forecast_qty"] > got["A", START]["run_rate_qty"]      # summer has just begun


def test_backtest_compares_both_forecasts_with_what_was_sold(spark):
    rows = spark.createDataFrame([("A", START, 10, 5.0, 9.0), ("A", LAST, 30, 45.0, 31.0), ("A", None, None, 9.0, 9.0), ("B", LAST, 0, 1.0, 1.0)],
                                 "channel string, day date, actual_qty int, run_rate_qty double, forecast_qty double")
    got = {r["channel"]: r for r in demand.backtest(rows).collect()}
    assert (got["A"]["run_rate_error"], got["A"]["forecast_error"]) == (0.5, 0.05)
    assert got["B"]["forecast_error"] == 0


def test_odd_and_missing_rows(spark):
    assert forecasts(spark, []) == {}
    got = forecasts(spark, [(None, LAST, 5), (None, START - dt.timedelta(days=1), -4)])     # no channel name, a return
    assert len(got) == 56 and got[None, LAST]["actual_qty"] == 5 and got[None, LAST]["forecast_qty"] == 0
    assert got[None, LAST]["run_rate_qty"] == -4
