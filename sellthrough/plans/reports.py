"""Report tables: management summary, period headlines and the day / period report lines.

Reports are rows, not documents: ``(section, line_no, text)`` per report, so one job can
produce the lines of many periods and write them as a dataset.  Every section is built from
bounded inputs (one-row headlines, top-k tables, first-n anomalies) and the sections are
unioned, so no step gathers the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sellthrough import config
from sellthrough.functions import dates as D
from sellthrough.functions import formatting as fmt
from sellthrough.functions.numeric import change, dsum, ratio, zero_if_null
from sellthrough.operators import alerts, metrics, periods, weather
from sellthrough.plans import archive, sections
from sellthrough.plans.sections import LISTED

LINE_COLUMNS = ["section", "line_no", "text"]


def _lines(df: DataFrame, section: str, text: F.Column, order) -> DataFrame:
    """Number the lines of one section by ``order`` (sections are small, bounded tables)."""
    w = Window.orderBy(*order)
    return df.select(F.lit(section).alias("section"), F.row_number().over(w).cast("int").alias("line_no"),
                     text.alias("text"))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def management_summary(facts: DataFrame) -> DataFrame:
    """One row of headline figures and a summary sentence for the whole fact table.

    Three cases: no data; purchases without sales (asks for sales data); otherwise counts,
    amount (flagged 'partial' when some channels report none), quantity, purchase ratio,
    leading channel and its share, current stock and the number of anomalies.
    """
    summary = metrics.channel_summary(facts)
    first = F.struct(-F.col("sales_qty"), "channel")     # ties go to the smaller name, as in the summary
    x = metrics.kpis(facts).select(
        "*",
        summary.agg(F.min_by("channel", first)).scalar().alias("leading_channel"),
        summary.agg(F.min_by("qty_share", first)).scalar().alias("leading_share"),
        metrics.amount_coverage(facts).select("status").scalar().alias("amount_status"),
        alerts.anomalies(facts).agg(F.count("*")).scalar().alias("anomaly_count"),
        facts.agg(F.count("*")).scalar().alias("row_count"))
    case = (F.when(F.col("row_count") == 0, "no_data")
            .when((F.col("sales_qty") <= 0) & (F.col("purchase_qty") > 0), "purchases_only")
            .otherwise("summary"))
    bought = F.concat(fmt.grouped_int(F.col("purchase_qty")), F.lit(" units bought"))
    text = (F.when(case == "no_data", F.lit("The fact table is empty."))
            .when(case == "purchases_only", F.concat(
                F.lit("Nothing sold so far; "), bought, F.lit(" (SKUs: "), F.col("sku_count").cast("string"),
                F.lit(", channels: "), F.col("channel_count").cast("string"), F.lit(").")))
            .otherwise(F.concat_ws(
                " ",
                F.concat(fmt.grouped_int(F.col("sales_qty")), F.lit(" units sold; "), F.col("leading_channel"),
                         F.lit(" leads with "), fmt.percent(F.col("leading_share")), F.lit(".")),
                F.when(F.col("sales_amount") > 0, F.concat(
                    F.lit("Revenue: "), fmt.currency(F.col("sales_amount")),
                    F.when(F.col("amount_status") == "complete", F.lit(".")).otherwise(F.lit(", some channels missing.")))),
                F.when(F.col("purchase_qty") > 0, F.concat(
                    bought, F.when(F.col("sales_qty") > 0, F.concat(
                        F.lit(", "), fmt.percent(ratio(F.col("purchase_qty"), F.col("sales_qty"))), F.lit(" of sales")))
                    .otherwise(F.lit("")), F.lit("."))),
                F.concat(F.lit("In stock: "), fmt.grouped_int(F.col("latest_stock")), F.lit(". Anomalies: "),
                         F.col("anomaly_count").cast("string"), F.lit(".")))))
    return x.select(case.alias("case"), "channel_count", "sku_count", "city_count", "sales_qty",
                    "sales_amount", "amount_status", "purchase_qty",
                    ratio(F.col("purchase_qty"), F.col("sales_qty")).alias("purchase_ratio"),
                    "leading_channel", "leading_share", "latest_stock", "anomaly_count",
                    text.alias("summary"))


def period_headline(facts: DataFrame, day, grains=D.GRAINS) -> DataFrame:
    """One headline row per grain for the period containing ``day``.

    Current, previous and year-ago quantity with changes; purchases, ratio and gap; amount and
    whether every active channel reports it; channel and SKU counts; period-end stock; the top
    channel; the summed run-rate forecast; coverage; and the number of anomalies to act on.
    """
    compare = periods.period_channel_compare(facts, day, grains)
    totals = compare.groupBy("grain").agg(
        dsum("sales_qty").alias("sales_qty"), dsum("previous_sales_qty").alias("previous_sales_qty"),
        dsum("yoy_sales_qty").alias("yoy_sales_qty"), dsum("purchase_qty").alias("purchase_qty"),
        dsum("sales_amount").alias("sales_amount"),
        F.count_if(F.col("active_days") > 0).alias("channel_count"),
        F.max_by("channel", F.struct("sales_qty", F.col("channel"))).alias("top_channel"))
    # Returns may cancel a channel's sales, so reporting amounts is judged by their size.
    amounts = (periods.current_rows(facts, day, grains).groupBy("grain", "channel")
               .agg(F.sum(F.abs("sales_amount")).alias("size"))
               .groupBy("grain").agg(F.count_if(F.col("size") > 0).alias("_amount_channels")))
    contrib = periods.period_sku_contribution(facts, day, grains)
    skus = contrib.groupBy("grain").agg(F.count_distinct("channel", "sku_id").alias("sku_count"))
    stock = (periods.period_inventory(facts, day, grains).groupBy("grain")
             .agg(dsum("stock_qty").alias("latest_stock")))
    forecast = (periods.period_forecast(facts, day, grains).groupBy("grain")
                .agg(F.sum("forecast_qty").alias("forecast_qty")))
    cover = periods.period_coverage(facts, day, grains)
    actions = _action_counts(facts, day, grains)
    out = (cover.join(totals, "grain", "left").join(amounts, "grain", "left").join(skus, "grain", "left").join(stock, "grain", "left")
           .join(forecast, "grain", "left").join(actions, "grain", "left"))
    amount_status = (F.when(F.coalesce(F.col("_amount_channels"), F.lit(0)) == 0, "none")
                     .when(F.col("_amount_channels") == F.col("channel_count"), "complete")
                     .otherwise("partial"))
    return out.select(
        "grain", "period_start", "period_end",
        zero_if_null("sales_qty").alias("sales_qty"), zero_if_null("previous_sales_qty").alias("previous_sales_qty"),
        change(F.col("sales_qty"), F.col("previous_sales_qty")).alias("qty_change"),
        zero_if_null("yoy_sales_qty").alias("yoy_sales_qty"),
        change(F.col("sales_qty"), F.col("yoy_sales_qty")).alias("yoy_qty_change"),
        zero_if_null("purchase_qty").alias("purchase_qty"),
        ratio(F.col("purchase_qty"), F.col("sales_qty")).alias("purchase_sales_ratio"),
        (zero_if_null("purchase_qty") - zero_if_null("sales_qty")).alias("purchase_sales_gap"),
        zero_if_null("sales_amount").alias("sales_amount"), amount_status.alias("amount_status"),
        F.coalesce(F.col("channel_count"), F.lit(0)).alias("channel_count"),
        F.coalesce(F.col("sku_count"), F.lit(0)).alias("sku_count"),
        zero_if_null("latest_stock").alias("latest_stock"), "top_channel",
        F.coalesce(F.col("forecast_qty"), F.lit(0.0)).alias("forecast_qty"),
        "expected_days", "covered_days", "is_complete",
        F.coalesce(F.col("action_count"), F.lit(0)).alias("action_count"))


def _action_counts(facts: DataFrame, day, grains) -> DataFrame:
    """Actions per grain: anomalies as of the period end (all history up to it).

    The period end is known from the report day, so each cut-off is a literal date range the
    scan can push down.
    """
    parts = []
    for grain in grains:
        found = alerts.anomalies(facts, D.period_of(day, grain)[1])
        parts.append(found.agg(F.count("*").alias("action_count"))
                     .select(F.lit(grain).alias("grain"), "action_count"))
    return _union(parts)


def period_report(facts: DataFrame, day, grain="week", opps: DataFrame | None = None,
                  weather_scan: DataFrame | None = None, include_pipeline: bool = False,
                  listed: int = LISTED, notes: DataFrame | None = None,
                  tables: sections.PeriodTables | None = None) -> DataFrame:
    """Report lines for the periods that contain ``day``, for one grain or a list of them.

    Sections: headline, coverage, pipeline (opt-in), channels, top SKUs, purchase gaps, anomalies,
    forecast, actions, weather, notes and checklist.  Missing baselines are stated.  At most ``listed``
    anomalies and actions are written out; the checklist gives their number.  ``tables``, what
    ``sections.around`` returns, can be passed in stored.
    """
    grains = [D.check_grain(g) for g in ([grain] if isinstance(grain, str) else grain)]
    tables = tables or sections.around(facts, day, grains)
    spans = tables.periods.select("grain", "period_start", "period_end", "covered_days").filter("covered_days > 0")
    parts = [sections.fact_lines(tables, listed)]
    if include_pipeline and opps is not None:
        parts.append(sections.deal_lines(spans, opps))
    if weather_scan is not None:
        latest = weather.weather_note(weather_scan).agg(F.max_by("note", "fetched_at").alias("note"))
        parts.append(spans.crossJoin(F.broadcast(latest)).filter("note is not null").select(
            "grain", "period_start", F.lit("weather").alias("section"), F.lit(1).alias("line_no"), F.col("note").alias("text")))
    if notes is not None:
        parts.append(sections.note_lines(spans, notes))
    return _union(parts).select("grain", *LINE_COLUMNS)


def daily_report(facts: DataFrame, day, listed: int = LISTED, notes: DataFrame | None = None) -> DataFrame:
    """Report lines for one day.

    Sections: conclusion, calendar, channel reasons (day over day), week to date, recent days,
    recent weeks, top 10 SKUs, the first ``listed`` anomalies, what users noted for the day, and a
    checklist: the first anomaly's action, the number per issue, and what the data lacks.
    A day without data gets a no-data conclusion.  The day before counts with all its channels.
    """
    d = D.as_date(day)
    dod = periods.channel_day_over_day(facts, d)
    totals = dod.agg(dsum("sales_qty").alias("q"), dsum("sales_amount").alias("a"),
                     F.count("*").alias("n"))
    totals = totals.select(
        "*", periods.previous_day_quantity(facts, d).scalar().alias("p"),
        facts.filter(D.day_range(d, d)).agg(F.coalesce(F.sum(F.abs("sales_amount")), F.lit(0)) > 0).scalar().alias("paid"))
    conclusion = F.when(F.col("n") == 0, F.lit(f"No data for {d.isoformat()}.")).otherwise(F.concat(
        F.lit(f"{d.isoformat()}: "), F.col("n").cast("string"), F.lit(" channels sold "),
        fmt.grouped_int(F.col("q")), F.lit(" units ("), fmt.trend_word(F.col("q"), F.col("p")),
        F.lit(" on the previous data day), amount "), fmt.currency(F.col("a"), F.col("paid")), F.lit(".")))
    cal = facts.sparkSession.range(1).select(F.lit(d).alias("day"))
    cal_text = F.concat_ws(
        ", ", F.date_format("day", "EEEE"),
        F.when(D.weekday_number(F.col("day")) >= 6, F.lit("weekend")),
        F.when(F.dayofmonth("day") <= config.MONTH_START_MAX_DAY, F.lit("month start")),
        F.when(F.dayofmonth("day") >= config.MONTH_END_MIN_DAY, F.lit("month end")),
        D.holiday_of(F.col("day")))
    reasons = periods.channel_reason(dod)
    wtd = periods.week_to_date(facts, d)
    rdays = periods.recent_days(facts, d)
    rweeks = periods.recent_weeks(facts, d).groupBy("week_start").agg(
        dsum("sales_qty").alias("q"), F.max("active_days").alias("days"))
    top = periods.top_skus(facts, d, 10, ["day"])
    found = alerts.anomalies(facts, d)
    first = found.orderBy("channel", "sku_id", "sku_name").limit(listed)
    todo = archive.checklists(found.withColumn("day", F.lit(d))).select(F.lit(0).alias("part"), "line_no", "text")
    lacking = totals.select(F.lit(1).alias("part"), F.posexplode(F.array_compact(F.array(
        F.when(F.col("n") == 0, "Load the day's exports: there are none yet."),
        F.when((F.col("n") > 0) & ~F.col("paid"), "Ask for amounts: no channel reports any.")))).alias("line_no", "text"))
    parts = [
        _lines(totals, "conclusion", conclusion, ["n"]),
        _lines(cal, "calendar", cal_text, ["day"]),
        _lines(reasons, "channels", F.concat(
            F.col("channel"), F.lit(": "), F.regexp_replace("reason", "_", " "), F.lit(" ("),
            F.when(F.col("reason") == "no_baseline", F.lit("no baseline"))
            .otherwise(fmt.percent(F.col("qty_change"), signed=True)), F.lit(")")), ["channel"]),
        _lines(wtd, "week_to_date", F.concat(
            F.col("channel"), F.lit(": week to date "), fmt.grouped_int(F.col("current_week_qty")),
            F.lit(" over "), F.col("current_week_days").cast("string"), F.lit(" days, previous week "),
            fmt.grouped_int(F.col("previous_week_qty")), F.lit(", forecast "),
            fmt.grouped_int(F.col("forecast_week_qty"))), ["channel"]),
        _lines(rdays, "recent_days", F.concat(F.col("day").cast("string"), F.lit(": "),
                                              fmt.grouped_int(F.col("sales_qty")), F.lit(" units")),
               [F.desc("day")]),
        _lines(rweeks, "recent_weeks", F.concat(F.lit("Week of "), F.col("week_start").cast("string"),
                                                F.lit(": "), fmt.grouped_int(F.col("q")), F.lit(" units")),
               [F.desc("week_start")]),
        _lines(top, "top_skus", F.concat(
            F.col("rank").cast("string"), F.lit(". "), F.col("channel"), F.lit(" "),
            fmt.truncate(F.col("sku_name")), F.lit(": "), fmt.grouped_int(F.col("sales_qty"))), ["rank"]),
        _lines(first, "anomalies", F.concat(
            F.col("channel"), F.lit(" "), fmt.truncate(F.col("sku_name")), F.lit(": "), F.col("issue"),
            F.lit(" -> "), F.col("action")), ["channel", "sku_id", "sku_name"]),
        _lines(todo.unionByName(lacking), "checklist", F.col("text"), ["part", "line_no"]),
    ]
    if notes is not None:
        noted = archive.day_notes(cal, notes).filter("note is not null")
        parts.append(_lines(noted, "notes", F.concat("kind", F.lit(": "), "note"), ["rank"]))
    return _union(parts)


def display_format(facts: DataFrame) -> DataFrame:
    """The channel table with presentation columns: grouped quantities, currency or
    'not provided', share and signed change percentages, trend words and truncated names."""
    summary = metrics.channel_summary(facts)
    covered = facts.groupBy("channel").agg(
        (F.coalesce(F.sum(F.abs("sales_amount")), F.lit(0)) > 0).alias("_has_amount"))
    latest_day = facts.agg(F.max(D.day_of("date"))).scalar()
    before = facts.filter(F.col("date") < latest_day.cast("timestamp_ntz")).agg(F.max(D.day_of("date"))).scalar()
    recent = facts.filter(F.col("date") >= F.coalesce(before, latest_day).cast("timestamp_ntz"))
    is_latest = D.day_of("date") == latest_day
    last_two = recent.groupBy("channel").agg(
        dsum(F.when(is_latest, F.col("sales_qty"))).alias("_today"),
        dsum(F.when(~is_latest, F.col("sales_qty"))).alias("_yesterday"))
    x = summary.join(covered, "channel", "left").join(last_two, "channel", "left")
    return x.select(
        "channel", fmt.truncate(F.col("channel"), 12).alias("channel_label"),
        fmt.grouped_int(F.col("sales_qty")).alias("sales_qty"),
        fmt.currency(F.col("sales_amount"), F.col("_has_amount")).alias("sales_amount"),
        fmt.grouped_int(F.col("purchase_qty")).alias("purchase_qty"),
        fmt.grouped_int(F.col("latest_stock")).alias("latest_stock"),
        fmt.percent(F.col("qty_share")).alias("qty_share"),
        fmt.percent(change(F.col("_today"), F.col("_yesterday")), signed=True).alias("qty_change"),
        fmt.trend_word(F.col("_today"), F.col("_yesterday")).alias("trend"),
    ).orderBy("channel")
