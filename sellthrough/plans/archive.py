"""Daily report lines for every data day of the history, to fill report archives.

All days are computed together.  The sections about channels, weeks and totals start from one
table with a row per day and channel, joined to tables that hold a few rows per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sellthrough.functions import dates as D
from sellthrough.functions import formatting as fmt
from sellthrough.functions.numeric import change, dsum, zero_if_null
from sellthrough.functions.text import strip_ws
from sellthrough.operators import alerts, periods
from sellthrough.operators.rankings import top_k_per

NOTE_KINDS = ("holiday", "weather", "activity")
RECENT_DAYS, RECENT_WEEKS, TOP_SKUS = 3, 4, 10


def channel_days(facts: DataFrame) -> DataFrame:
    """Quantity sold per day and channel: what most sections are made from."""
    return facts.groupBy(D.day_of("date").alias("day"), "channel").agg(dsum("sales_qty").alias("sales_qty"))


def day_notes(days: DataFrame, notes: DataFrame) -> DataFrame:
    """Per data day and kind, the note that holds: the latest entered one that is not blank.

    A day without a holiday note takes the built-in holiday; other missing notes are null.
    """
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    first, last = F.greatest("first_day", lo), F.least("last_day", hi)
    held = (notes.select("kind", strip_ws("note").alias("note"), "entered_at", "note_id", first.alias("first"), last.alias("last"))
            .filter((F.col("note") != "") & (F.col("first") <= F.col("last")))
            .select("*", F.explode(F.sequence("first", "last")).alias("day"))
            .groupBy("day", "kind").agg(F.max_by("note", F.struct("entered_at", "note_id")).alias("note")))
    kinds = days.select("day", F.posexplode(F.array(*map(F.lit, NOTE_KINDS))).alias("rank", "kind"))
    built_in = F.when(F.col("kind") == "holiday", D.holiday_of(F.col("day")))
    return (kinds.join(held, ["day", "kind"], "left")
            .select("day", "rank", "kind", F.coalesce("note", built_in).alias("note")))


def _section(rows: DataFrame, name: str, text: Column, value: Column | None = None, subject="channel",
             note: Column | None = None) -> DataFrame:
    """Lines of one section; ``rank``, ``sku_id`` and ``sku_name`` are taken from the rows if present."""
    def optional(column, kind):
        return (F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column)

    empty = F.lit(None)
    subject = F.col(subject) if subject else empty
    return rows.select("day", F.lit(name).alias("section"), optional("rank", "int"), subject.cast("string").alias("subject"),
                       optional("sku_id", "string"), optional("sku_name", "string"),
                       (empty if value is None else value).cast("double").alias("value"),
                       (empty if note is None else note).cast("string").alias("note"), text.alias("text"))


def _channel_changes(sold: DataFrame, days: DataFrame) -> DataFrame:
    """Every channel active on a day against the data day before."""
    before = sold.select(F.col("day").alias("previous_day"), "channel", F.col("sales_qty").alias("previous_sales_qty"))
    compared = (sold.join(F.broadcast(days), "day").join(before, ["previous_day", "channel"], "left")
                .withColumn("previous_sales_qty", zero_if_null("previous_sales_qty")))
    return (compared.withColumn("qty_change", change(F.col("sales_qty"), F.col("previous_sales_qty")))
            .withColumn("reason", periods.movement(F.col("previous_sales_qty"), F.col("qty_change"))))


def _week_forecasts(sold: DataFrame, days: DataFrame) -> DataFrame:
    """Run-rate forecast of each day's week, for channels with rows since the Monday before it."""
    monday = F.trunc("report_day", "week")
    covered = (days.select(F.col("day").alias("report_day"))
               .select("report_day", F.explode(F.sequence(F.date_sub(monday, 7), F.col("report_day"))).alias("day")))
    this_week = F.col("day") >= monday
    sums = (sold.join(F.broadcast(covered), "day").groupBy("report_day", "channel")
            .agg(dsum(F.when(this_week, F.col("sales_qty"))).alias("so_far")))
    elapsed = F.datediff("report_day", monday) + 1
    return sums.select(F.col("report_day").alias("day"), "channel",
                       (F.col("so_far").cast("double") / elapsed * 7).alias("forecast"))


def _recent(totals: DataFrame, unit: str, number: str, n: int) -> DataFrame:
    """Per report day, what was sold up to it in each of the last ``n`` days or weeks with data."""
    last = F.col(number)
    shown = totals.select(F.col("day").alias("report_day"), F.explode(F.sequence(F.greatest(last - n + 1, F.lit(1)), last)).alias(number))
    return (totals.join(F.broadcast(shown), number).filter(F.col("day") <= F.col("report_day"))
            .groupBy(F.col("report_day").alias("day"), F.col(unit).alias("at")).agg(dsum("sales_qty").alias("sales_qty")))


def report_lines(facts: DataFrame, sold: DataFrame, found: DataFrame, notes: DataFrame) -> DataFrame:
    """The report of every data day as lines (day, section, line_no, ...).

    ``sold`` is ``channel_days(facts)`` and ``found`` the anomalies as of every day, both passed in
    so that they can be stored once.  A day's anomalies are numbered in one sorted group; its size
    follows the assortment.
    """
    in_order = Window.orderBy("day")
    totals = (sold.groupBy("day").agg(dsum("sales_qty").alias("sales_qty")).select(
        "*", F.trunc("day", "week").alias("week"), F.row_number().over(in_order).alias("day_no"),
        F.dense_rank().over(Window.orderBy(F.trunc("day", "week"))).alias("week_no"), F.lag("day").over(in_order).alias("previous_day")))
    days = totals.select("day", "previous_day")
    context = day_notes(days.select("day"), notes)
    remarks = context.groupBy("day").agg(F.concat_ws("; ", F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "note"))), lambda r: r["note"])).alias("remarks"))
    skus = facts.groupBy(D.day_of("date").alias("day"), "channel", "sku_id", "sku_name").agg(dsum("sales_qty").alias("sales_qty"))
    best = top_k_per(skus, "day", [F.desc("sales_qty"), "channel", "sku_id", "sku_name"], TOP_SKUS)
    quantity = fmt.grouped_int(F.col("sales_qty"))
    units = F.concat(quantity, F.lit(" units"))
    product = F.concat(F.col("channel"), F.lit(" "), fmt.truncate(F.col("sku_name")))
    reason = F.concat(F.col("channel"), F.lit(": "), F.regexp_replace("reason", "_", " "), F.lit(" ("),
                      fmt.percent(F.col("qty_change"), signed=True), F.lit(")"),
                      F.when(F.col("remarks") != "", F.concat(F.lit("; noted: "), F.col("remarks"))).otherwise(""))
    sections = [
        _section(totals, "total", F.concat(units, F.lit(" sold")), F.col("sales_qty"), subject=None),
        _section(context, "context", F.concat("kind", F.lit(": "), F.coalesce("note", F.lit("nothing noted"))),
                 subject="kind", note=F.col("note")),
        _section(_channel_changes(sold, days).join(F.broadcast(remarks), "day"), "channel", reason, F.col("qty_change")),
        _section(_week_forecasts(sold, days), "week", F.concat(
            F.col("channel"), F.lit(": heading for "), fmt.grouped_int(F.col("forecast")), F.lit(" units this week")), F.col("forecast")),
        _section(_recent(totals, "day", "day_no", RECENT_DAYS), "recent_day", units, F.col("sales_qty"), subject="at"),
        _section(_recent(totals, "week", "week_no", RECENT_WEEKS), "recent_week", units, F.col("sales_qty"), subject="at"),
        _section(best, "sku", F.concat(product, F.lit(": "), units), F.col("sales_qty")),
        _section(found, "anomaly", F.concat(product, F.lit(": "), F.regexp_replace("issue", "_", " ")), F.col("sales_change")),
    ]
    lines = sections[0]
    for section in sections[1:]:
        lines = lines.unionByName(section)
    numbered = Window.partitionBy("day", "section").orderBy("rank", "subject", "sku_id", "sku_name")
    return lines.select("day", "section", F.row_number().over(numbered).alias("line_no"), "subject", "sku_id", "sku_name",
                        "value", "note", "text")


def checklists(found: DataFrame) -> DataFrame:
    """What to do per day: the first anomaly's action, then how many others wait per issue."""
    first = F.min_by(F.struct("channel", "sku_id", "issue"), F.struct("channel", "sku_id", "sku_name"))
    lead = found.groupBy("day").agg(first.alias("f")).select("day", "f.*")
    rest = found.groupBy("day", "issue").agg(F.count("*").alias("n"))
    led = lead.select("day", F.lit(0).alias("rank"), "issue", F.concat(
        F.regexp_replace(alerts.action_of(F.col("issue")), "_", " "), F.lit(": "), "channel", F.lit(" "), "sku_id").alias("text"))
    counted = rest.select("day", F.lit(1).alias("rank"), "issue", F.concat(
        F.regexp_replace("issue", "_", " "), F.lit(": "), F.col("n").cast("string"), F.lit(" in all")).alias("text"))
    numbered = Window.partitionBy("day").orderBy("rank", "issue")
    return led.unionByName(counted).select("day", F.row_number().over(numbered).alias("line_no"), "text")
