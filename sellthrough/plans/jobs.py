"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that folder and
returns a lazy DataFrame; nothing is collected.  Parameters have the defaults of a standing
report (report day, trend window, drill-down SKU) and can be passed as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellthrough.operators import (alerts, clean, demand, identity, inference, inventory, ledger, merge, metrics,
                                   opportunities, periods, planning, rankings, weather)
from sellthrough.operators.date_forms import with_plain_dates
from sellthrough.plans import archive, bundle, ingest, reports, sections
from sellthrough.schema import FACT_COLUMNS
from sellthrough.session import work_dir
from sellthrough.sources import grid as grid_source
from sellthrough.sources import fact_store, sinks, store, tables
from sellthrough.sources import weather as weather_source
from sellthrough.streaming import exports

# Default parameters of the packaged jobs.
REPORT_DAY = "2026-06-10"
TREND_START = "2026-05-01"
SLICE_START = "2026-06-01"
SLICE_CHANNELS = ("盒马", "小象")
DRILLDOWN_SKU = "699999999999"


def latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock snapshot rows of every channel and SKU."""
    return inventory.latest_inventory(tables.facts(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the whole fact table."""
    return metrics.kpis(tables.facts(spark, tables_dir))


def channel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per channel."""
    return metrics.channel_kpis(tables.facts(spark, tables_dir))


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each channel sold, its share and the stock it holds now."""
    return metrics.channel_summary(tables.facts(spark, tables_dir))


def sku_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel SKU: flows, active days, city count and current stock."""
    return metrics.sku_summary(tables.facts(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flows per channel over the whole history."""
    return metrics.daily_metrics(tables.facts(spark, tables_dir))


def daily_channel_trend(spark: SparkSession, tables_dir: str, start=TREND_START,
                        end=REPORT_DAY) -> DataFrame:
    """Daily flows and stock per channel within a date range."""
    return metrics.daily_channel_trend(tables.facts(spark, tables_dir), start, end)


def amount_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channels report sales amounts."""
    return metrics.amount_coverage(tables.facts(spark, tables_dir))


def range_totals(spark: SparkSession, tables_dir: str, start=SLICE_START,
                 end=REPORT_DAY) -> DataFrame:
    """Flows and active days per channel over a date range."""
    return metrics.range_totals(tables.facts(spark, tables_dir), start, end)


def day_sku_totals(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Flows and stock per channel SKU on the report day."""
    return metrics.day_sku_totals(tables.facts(spark, tables_dir), day)


def city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and amount per city within each channel."""
    return metrics.city_sales(tables.facts(spark, tables_dir))


def source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each source export contributed."""
    return metrics.source_stats(tables.facts(spark, tables_dir))


def source_sku_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products each source export covers."""
    return metrics.source_sku_coverage(tables.facts(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales quantity per channel, source file, product name and city."""
    return metrics.trend_series(tables.facts(spark, tables_dir))


def metric_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and preferred metric, the metric that actually has data."""
    return metrics.metric_fallback(tables.facts(spark, tables_dir))


def sku_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product id and name pairs with display labels."""
    return metrics.sku_catalog(tables.facts(spark, tables_dir))


def sku_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized match keys of SKU ids and names."""
    return metrics.sku_match_keys(tables.facts(spark, tables_dir))


def fact_slice(spark: SparkSession, tables_dir: str, start=SLICE_START, end=REPORT_DAY,
               channels=SLICE_CHANNELS, skus=()) -> DataFrame:
    """Fact rows of a day range, channel set and SKU set."""
    return metrics.fact_slice(tables.facts(spark, tables_dir), start, end, channels, skus)


def sku_region_drilldown(spark: SparkSession, tables_dir: str, sku_id=DRILLDOWN_SKU) -> DataFrame:
    """One SKU's quantity, amount and stock per channel and city."""
    return metrics.sku_region_drilldown(tables.facts(spark, tables_dir), sku_id)


def approx_sku_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs sold per channel and month.

    Written beside it: ``sketches`` per day and channel, from which the figure of any period can be read.
    """
    sketches = metrics.sku_sketches(tables.facts(spark, tables_dir))
    stored = store.publish(sketches, f"{_run_dir(spark, 'approx_sku_reach')}/sketches")
    return metrics.approx_sku_reach(spark.read.parquet(stored))


def facts_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 500 fact rows in upload order."""
    return metrics.facts_preview(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twelve channels, cities and products, each by its preferred metric."""
    return rankings.top_categories(_report_rows(spark, tables_dir, "top_categories"))


def top_sku_trend(spark: SparkSession, tables_dir: str, start=TREND_START,
                  end=REPORT_DAY) -> DataFrame:
    """Daily quantity of the eight best-selling SKUs in a date range."""
    return rankings.top_sku_trend(tables.facts(spark, tables_dir), start, end)


# --- anomalies -------------------------------------------------------------------------------

def sales_baseline(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Each channel SKU at the latest data time against the mean of its earlier records."""
    return alerts.sales_baseline(tables.facts(spark, tables_dir), as_of)


def anomalies(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Stockout, low-cover, sales-drop and sales-spike flags with recommended actions."""
    return alerts.anomalies(tables.facts(spark, tables_dir), as_of)


def anomalies_on_day(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY, sums_dir: str | None = None) -> DataFrame:
    """The anomalies of any day, read from one month of facts and stored sums of the months before.

    ``sums_dir`` is where ``store_running_sums`` wrote them; without it they are stored first.
    """
    path = sums_dir or store_running_sums(spark, tables_dir, f"{_run_dir(spark, 'anomalies_on_day')}/sums")
    sums = spark.read.schema(alerts.SUMS).parquet(path)
    return alerts.anomalies_on_day(tables.facts(spark, tables_dir), sums, as_of)


def store_running_sums(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Store every SKU's running sums by month and return the path of this version."""
    return store.publish(alerts.running_sums(tables.facts(spark, tables_dir)), out_dir, partition_by=["month"])


def anomaly_counts(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Number of anomalies per issue."""
    return alerts.anomaly_counts(alerts.anomalies(tables.facts(spark, tables_dir), as_of))


def action_register(spark: SparkSession, tables_dir: str, period_end=REPORT_DAY) -> DataFrame:
    """Action list from the first twenty anomalies."""
    found = alerts.anomalies(tables.facts(spark, tables_dir), period_end)
    return alerts.action_register(found, period_end)


def operating_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date span, data days and the next step the data calls for."""
    return alerts.operating_status(tables.facts(spark, tables_dir))


def monthly_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies as they stood at every month end."""
    return alerts.monthly_anomaly_history(tables.facts(spark, tables_dir))


# --- periods ---------------------------------------------------------------------------------

def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, week and month bounds of every data day."""
    return periods.period_bounds(tables.facts(spark, tables_dir))


def period_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day, week and month of the history, for choosing report periods."""
    return periods.period_spine(tables.facts(spark, tables_dir))


def calendar_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar tags of every data day."""
    return periods.calendar_context(tables.facts(spark, tables_dir))


def channel_day_over_day(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per channel: the report day against the previous day with data."""
    return periods.channel_day_over_day(tables.facts(spark, tables_dir), day)


def channel_reason(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Growth, decline, stable or no baseline per channel."""
    return periods.channel_reason(periods.channel_day_over_day(tables.facts(spark, tables_dir), day))


def week_to_date(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Week-to-date flows against the previous week, with a full-week forecast."""
    return periods.week_to_date(tables.facts(spark, tables_dir), day)


def period_channel_compare(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per grain and channel: current flows against the previous and year-ago periods."""
    return periods.period_channel_compare(tables.facts(spark, tables_dir), day)


def period_sku_contribution(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per grain and channel SKU: flows, period-end stock and purchase gap."""
    return periods.period_sku_contribution(tables.facts(spark, tables_dir), day)


def period_inventory(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per grain and channel SKU: stock at the latest snapshot inside the period."""
    return periods.period_inventory(tables.facts(spark, tables_dir), day)


def period_coverage(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per grain: expected, covered and missing days."""
    return periods.period_coverage(tables.facts(spark, tables_dir), day)


def period_forecast(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per grain and channel: run-rate forecast of the period's quantity."""
    return periods.period_forecast(tables.facts(spark, tables_dir), day)


def recent_days(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Quantity on the last three days with data."""
    return periods.recent_days(tables.facts(spark, tables_dir), day)


def recent_weeks(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Flows per channel for the last four weeks with data."""
    return periods.recent_weeks(tables.facts(spark, tables_dir), day)


def top_skus(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The ten best-selling channel SKUs of the current day, week and month."""
    return periods.top_skus(tables.facts(spark, tables_dir), day)


def purchase_gap_rank(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The six channel SKUs whose purchases and sales diverge most per grain."""
    facts = tables.facts(spark, tables_dir)
    return periods.purchase_gap_rank(periods.period_sku_contribution(facts, day))


def monthly_channel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel comparison for every month of the history."""
    return periods.monthly_channel_history(tables.facts(spark, tables_dir))


# --- cleaning and merging --------------------------------------------------------------------

def _run_dir(spark: SparkSession, job: str) -> str:
    return store.run_folder(work_dir(spark), job)


def merge_facts_into(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merge the staged rows into ``<out_dir>/facts`` and write the merge notices beside it.

    Notices: ``repeats_removed`` (rows each file lost to the collapse) and
    ``purchases_excluded`` (distinct SKU ids and quantity the sold-SKU rule removed).
    Returns the published fact table as read back from storage.
    """
    staged, ledger = tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir)
    # The collapse is the expensive shuffle; write it once and derive every output from it.
    collapsed = spark.read.parquet(store.publish(merge.collapse_repeats(staged, ledger), f"{out_dir}/collapsed"))
    store.publish(merge.keep_sold_purchases(collapsed), f"{out_dir}/facts")
    store.publish(merge.repeats_removed(staged, collapsed), f"{out_dir}/repeats_removed")
    store.publish(merge.purchase_unmatched(collapsed), f"{out_dir}/purchases_excluded")
    return store.read_current(spark, f"{out_dir}/facts")


def merge_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged fact table, written to a fresh run folder under the shared work folder."""
    return merge_facts_into(spark, tables_dir, _run_dir(spark, "merge_facts"))


def purchase_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchased SKUs and quantity the sold-SKU rule excludes."""
    return merge.purchase_unmatched(tables.facts(spark, tables_dir))


def busiest_owner_files(ledger: DataFrame) -> DataFrame:
    """File ids of the owner with the most ledger rows (ties: smaller owner_id)."""
    top = (ledger.groupBy("owner_id").count().orderBy(F.desc("count"), "owner_id").limit(1)
           .select("owner_id"))
    return ledger.join(F.broadcast(top), "owner_id", "left_semi").select("file_id")


def retract_sources(spark: SparkSession, tables_dir: str, removed_files: DataFrame | None = None) -> DataFrame:
    """The fact table without a set of files: rows they shadowed come back, purchases are judged anew.

    The table is kept by file and month, so only the months in which the files have rows are merged
    again.  By default the files of the owner with the most uploads are retracted.
    """
    facts_dir = f"{_run_dir(spark, 'retract_sources')}/facts"
    led = tables.ledger(spark, tables_dir)
    staged = tables.facts(spark, tables_dir).join(led.select("file_id", "uploaded_at"), "file_id", "left")
    fact_store.change_files(spark, facts_dir, added=staged)
    fact_store.change_files(spark, facts_dir, removed=busiest_owner_files(led) if removed_files is None else removed_files)
    return fact_store.merged_facts(spark, facts_dir)


def export_facts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the merged fact table as CSV and return the exported folder read back."""
    out_dir = _run_dir(spark, "export_facts_csv")
    facts = merge.merge_facts(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))
    sinks.write_facts_csv(facts, f"{out_dir}/csv")
    return sinks.read_facts_csv(spark, f"{out_dir}/csv")


def _staged_columns(df: DataFrame) -> DataFrame:
    """Fact columns of a staged table read back; the partition column's type is restored."""
    return df.withColumn("file_id", F.col("file_id").cast("bigint")).select(*FACT_COLUMNS)


def clean_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean mapped export lines into staged rows, written per file with quarantine and counts."""
    out_dir = _run_dir(spark, "clean_feed_lines")
    # Parsing is the per-line cost: write the cleaned lines once; staged rows, quarantine and
    # counts are then filters and aggregates over stored columns.
    lines = clean.clean_lines(tables.feed_lines(spark, tables_dir), tables.ledger(spark, tables_dir))
    cleaned = spark.read.parquet(store.publish(lines, f"{out_dir}/cleaned"))
    staged = clean.staged_rows(cleaned)
    store.publish(staged, f"{out_dir}/staged", partition_by=("file_id",))
    store.publish(clean.quarantine(cleaned), f"{out_dir}/quarantine")
    written = _staged_columns(store.read_current(spark, f"{out_dir}/staged"))
    store.publish(clean.cleaning_counts(cleaned, written), f"{out_dir}/counts")
    return written


def load_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed CSV files and workbooks into a merged fact table.

    Written beside the facts: ``errors`` (files that gave no rows, with the reason) and
    ``quarantine`` (lines dropped for bad dates, with file and line).
    """
    out_dir = _run_dir(spark, "load_landing_files")
    files = tables.read_table(spark, tables_dir, "landing_files")
    about = files.drop("content")
    grid = spark.read.parquet(store.publish(grid_source.scan_files(files, "file_id", "file_name"), f"{out_dir}/grid"))
    store.publish(ingest.landing_errors(grid, about), f"{out_dir}/errors")
    readable = grid.join(grid.filter("error is not null").select("source_file"), "source_file", "left_anti")
    lines = clean.clean_lines(ingest.landed_lines(readable, about), about)
    cleaned = spark.read.parquet(store.publish(lines, f"{out_dir}/cleaned"))
    store.publish(clean.quarantine(cleaned), f"{out_dir}/quarantine")
    staged = spark.read.parquet(store.publish(clean.staged_rows(cleaned), f"{out_dir}/staged"))
    store.publish(merge.merge_facts(staged, about), f"{out_dir}/facts")
    return store.read_current(spark, f"{out_dir}/facts").select("file_id", *[c for c in FACT_COLUMNS if c != "file_id"])


def stream_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed files of any layout as a stream into a fact table that is kept current."""
    out_dir = _run_dir(spark, "stream_exports")
    path = f"{tables_dir.rstrip('/')}/landing_files.parquet"
    schema = spark.read.parquet(path).schema
    # As a pattern, since a stream takes the path of a single file only in that form.
    files = spark.readStream.schema(schema).parquet(path.replace("landing_files", "landing_file[s]"))
    exports.load_arrived(files, out_dir)
    return exports.facts(spark, out_dir)


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_facts(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))


def _stored_merged(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The merged fact table, written once for a job that reads it several times."""
    return spark.read.parquet(store.publish(_merged(spark, tables_dir), f"{_run_dir(spark, job)}/facts"))


def owner_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who supplies which channel: per owner, what their files add to the merged fact table."""
    return ledger.owner_channel_mix(_merged(spark, tables_dir), tables.ledger(spark, tables_dir))


def restated_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that a later export changed after an earlier one had reported them."""
    return merge.restated_figures(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported stock of every product against the stock rolled forward from its last snapshot."""
    return inventory.stock_reconciliation(_merged(spark, tables_dir))


def product_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One key for all ids and names of a product."""
    return identity.product_identity(tables.facts(spark, tables_dir))


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to reorder: products whose stock does not last three days."""
    return planning.replenishment_plan(_stored_merged(spark, tables_dir, "replenishment_plan"))


def missing_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a channel's sales or stock export, and whom to ask for it."""
    return planning.missing_exports(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))


def activity_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales during every noted activity against the days just before."""
    facts = _stored_merged(spark, tables_dir, "activity_effect")
    return planning.activity_effect(facts, tables.read_table(spark, tables_dir, "report_notes"))


def late_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each past report arrived late.  Written beside it: what is known after each wait."""
    out_dir = _run_dir(spark, "late_file_impact")
    impact = planning.late_file_impact(tables.facts(spark, tables_dir), tables.ledger(spark, tables_dir))
    stored = spark.read.parquet(store.publish(impact, f"{out_dir}/impact"))
    store.publish(planning.known_by_delay(stored), f"{out_dir}/known_by_delay")
    return stored


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the monthly run-rate forecast was off, by channel and day of the month."""
    return periods.forecast_backtest(tables.facts(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per channel for the last four weeks and the next four, as forecast before they began.

    Written beside it: ``backtest``, how far this forecast and the run rate were off in each channel.
    """
    out_dir = _run_dir(spark, "demand_forecast")
    daily = spark.read.parquet(store.publish(demand.daily_sales(_merged(spark, tables_dir)), f"{out_dir}/daily"))
    found = demand.demand_forecast(daily, tables.read_table(spark, tables_dir, "report_notes"))
    stored = spark.read.parquet(store.publish(found, f"{out_dir}/forecast"))
    store.publish(demand.backtest(stored), f"{out_dir}/backtest")
    return stored


# --- upload ledger ---------------------------------------------------------------------------

def admit_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether intake admits each uploaded file, with the first failing reason."""
    return ledger.admit_uploads(tables.ledger(spark, tables_dir))


def dedup_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-uploaded content per owner: originals and duplicates."""
    return ledger.dedup_uploads(tables.ledger(spark, tables_dir))


def owner_ingest_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes uploaded per owner."""
    return ledger.owner_ingest_usage(tables.owners(spark, tables_dir), tables.ledger(spark, tables_dir))


def ingest_ledger_listing(spark: SparkSession, tables_dir: str, owner_id=None) -> DataFrame:
    """Ledger rows with their owner's email, newest first."""
    return ledger.ingest_ledger_listing(tables.ledger(spark, tables_dir),
                                        tables.owners(spark, tables_dir), owner_id)


def ingest_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: files by declared intake kind, total files and bytes."""
    return ledger.ingest_kind_summary(tables.ledger(spark, tables_dir))


def ledger_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for ledger files."""
    return ledger.ledger_labels(tables.ledger(spark, tables_dir))


# --- sales opportunities ---------------------------------------------------------------------

def _opps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opportunities.opportunity_normalize(tables.opps(spark, tables_dir))


def opportunity_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized sales opportunities."""
    return _opps(spark, tables_dir)


def open_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals neither won nor lost."""
    return opportunities.open_opportunities(_opps(spark, tables_dir))


def deal_summary(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Per owner pipeline summary."""
    return opportunities.deal_summary(_opps(spark, tables_dir), as_of)


def deal_stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner deal amount and count per stage."""
    return opportunities.deal_stage_funnel(_opps(spark, tables_dir))


def top_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner, the five largest open deals by weighted amount."""
    return opportunities.top_opportunities(_opps(spark, tables_dir))


def opportunity_json_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's normalized deals stored as one JSON list."""
    return opportunities.opportunities_to_json(_opps(spark, tables_dir))


# --- weather ---------------------------------------------------------------------------------

def weather_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecast payloads flattened into readings and daily arrays."""
    return weather_source.weather_payload_scan(tables.weather_feeds(spark, tables_dir))


def weather_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest forecast temperature and gust per fetch with risk flags."""
    return weather.weather_risk(weather_payload_scan(spark, tables_dir))


def weather_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable weather note per fetch time."""
    return weather.weather_note(weather_payload_scan(spark, tables_dir))


# --- landing files ---------------------------------------------------------------------------

def _stored_headers(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Detect every landing file's header and keep the result as a written table.

    The header search runs the mapping fold over candidate rows; profiling uses its result in
    several branches, so it is computed once and read back instead of re-planned per branch.
    """
    grid, led = tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir)
    heads = inference.header_detect(grid, inference.file_kinds(led))
    return spark.read.parquet(store.publish(heads, f"{out_dir}/headers"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    heads = _stored_headers(spark, tables_dir, _run_dir(spark, "file_profile"))
    return inference.file_profile(tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir), heads)


def header_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's header sheet and row with its score and mapping."""
    kinds = inference.file_kinds(tables.ledger(spark, tables_dir))
    return inference.header_detect(tables.export_cells(spark, tables_dir), kinds)


def column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header labels mapped to the nine fact fields, one row per file and field."""
    heads = header_detect(spark, tables_dir)
    return heads.select("file_id", F.explode("mapping").alias("field", "col")) \
        .join(heads.select("file_id", "header"), "file_id") \
        .select("file_id", "field", "col", F.get(F.col("header"), F.col("col")).alias("label"))


def column_fill_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of real values per landing file and header column."""
    grid = tables.export_cells(spark, tables_dir)
    kinds = inference.file_kinds(tables.ledger(spark, tables_dir))
    return inference.column_fill_ratio(grid, inference.header_detect(grid, kinds))


def mapping_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mappings after the sparse-SKU replacement and the purchase-file rule."""
    grid = tables.export_cells(spark, tables_dir)
    kinds = inference.file_kinds(tables.ledger(spark, tables_dir))
    heads = inference.header_detect(grid, kinds)
    return inference.mapping_refine(heads, inference.column_fill_ratio(grid, heads)) \
        .select("file_id", "data_type", "mapping")


def channel_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's channel."""
    return _profiles(spark, tables_dir).select("file_id", "channel")


def data_type_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's data type."""
    return _profiles(spark, tables_dir).select("file_id", "data_type")


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: channel, type, rows, mapping and unmet requirements."""
    return _profiles(spark, tables_dir).select(
        "file_id", "channel", "data_type", "rows", "mapping", "mapped_count", "missing")


def intake_kind_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose declared intake kind contradicts their inferred type."""
    led = tables.ledger(spark, tables_dir)
    return inference.intake_kind_check(_profiles(spark, tables_dir), led).select(
        "file_id", "data_type", "declared_kind", "kind_error")


def mapping_validate(spark: SparkSession, tables_dir: str, overrides: DataFrame | None = None) -> DataFrame:
    """Mappings after overrides, with the first validation error per file."""
    return inference.mapping_validate(_profiles(spark, tables_dir), overrides).select(
        "file_id", "mapping", "mapping_error")


def canonical_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file's data rows as fact rows with defaults, before any row is dropped.

    A date that cannot be read is null; ``line_no`` names the row in its sheet.
    """
    lines = inference.project_lines(tables.export_cells(spark, tables_dir), _profiles(spark, tables_dir))
    return ingest.clean_projected(lines, tables.ledger(spark, tables_dir)).select("line_no", *FACT_COLUMNS)


def reload_corrected_files(spark: SparkSession, tables_dir: str, staged_dir: str | None = None) -> DataFrame:
    """Import files again by the column mapping a user corrected; return their cleaned rows.

    The rows replace the files' earlier ones in the staged table ``staged_dir`` (by default a new
    table) as its next version, so readers see either all old or all new rows.  Files whose
    correction cannot hold keep their earlier rows; ``rejected`` lists them with the reason.
    """
    out_dir = _run_dir(spark, "reload_corrected_files")
    staged_dir = staged_dir or f"{out_dir}/staged"
    grid, led = tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir)
    checked = ingest.corrected_profiles(grid, tables.read_table(spark, tables_dir, "mapping_overrides"))
    checked = spark.read.parquet(store.publish(checked, f"{out_dir}/corrections"))
    store.publish(checked.filter("mapping_error is not null").select("file_id", F.col("mapping_error").alias("reason")),
                  f"{out_dir}/rejected")
    good = checked.filter("mapping_error is null")
    lines = ingest.clean_projected(inference.project_lines(grid, good, keep_named=False), led)
    cleaned = spark.read.parquet(store.publish(lines, f"{out_dir}/cleaned"))
    store.publish(clean.quarantine(cleaned), f"{out_dir}/quarantine")
    rows = spark.read.parquet(store.publish(clean.staged_rows(cleaned), f"{out_dir}/corrected"))
    everything = rows
    if store.current_path(spark, staged_dir):
        earlier = store.read_current(spark, staged_dir).select(*FACT_COLUMNS)
        everything = rows.unionByName(earlier.join(good.select("file_id"), "file_id", "left_anti"))
    store.publish(everything, staged_dir)
    return rows


def load_known_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load exports that nobody corrected by the correction of another file with the same header.

    The rows replace the files' earlier ones in the staged table.  Written beside them: ``layouts``, per
    file whose correction it took, and ``unknown``, the files without a known layout.
    """
    out_dir = _run_dir(spark, "load_known_layouts")
    grid, led = tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir)
    corrections = tables.read_table(spark, tables_dir, "mapping_overrides")
    known = spark.read.parquet(store.publish(ingest.known_layouts(grid, corrections, led), f"{out_dir}/layouts"))
    corrected = known.select("file_id").unionByName(corrections.select("file_id"))
    store.publish(grid.select("file_id").distinct().join(corrected, "file_id", "left_anti"), f"{out_dir}/unknown")
    rows = clean.staged_rows(ingest.clean_projected(inference.project_lines(grid, known, keep_named=False), led))
    staged = rows.join(led.select("file_id", "uploaded_at"), "file_id", "left")
    fact_store.change_files(spark, f"{out_dir}/facts", added=staged, removed=known)
    return fact_store.staged_rows(spark, f"{out_dir}/facts")


def ingest_exports_into(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Ingest every landing file and merge them into a fact table.

    Written beside the facts: staged rows, profiles, notices, errors and quarantine.
    """
    grid, led = tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir)
    heads = _stored_headers(spark, tables_dir, out_dir)
    profiles = spark.read.parquet(store.publish(ingest.checked_profiles(grid, led, headers=heads),
                                                f"{out_dir}/profiles"))
    good = profiles.filter(F.col("error").isNull())
    lines = ingest.clean_projected(with_plain_dates(inference.project_lines(grid, good)), led)
    cleaned = spark.read.parquet(store.publish(lines, f"{out_dir}/cleaned"))
    intake = ingest.stage_files(grid, led, profiles, cleaned)
    store.publish(intake.staged, f"{out_dir}/staged", partition_by=("file_id",))
    store.publish(intake.errors, f"{out_dir}/errors")
    store.publish(intake.quarantine, f"{out_dir}/quarantine")
    staged = _staged_columns(store.read_current(spark, f"{out_dir}/staged"))
    collapsed = spark.read.parquet(store.publish(merge.collapse_repeats(staged, led), f"{out_dir}/collapsed"))
    store.publish(intake.notices.unionByName(ingest.merge_notices(staged, collapsed)), f"{out_dir}/notices")
    store.publish(merge.keep_sold_purchases(collapsed), f"{out_dir}/facts")
    return store.read_current(spark, f"{out_dir}/facts")


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end intake of the landing files: the merged fact table."""
    return ingest_exports_into(spark, tables_dir, _run_dir(spark, "ingest_exports"))


def quality_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file notices from intake (landing files) and from merging (all staged rows)."""
    out_dir = _run_dir(spark, "quality_notices")
    grid, led = tables.export_cells(spark, tables_dir), tables.ledger(spark, tables_dir)
    heads = _stored_headers(spark, tables_dir, out_dir)
    profiles = spark.read.parquet(store.publish(ingest.checked_profiles(grid, led, headers=heads),
                                                f"{out_dir}/profiles"))
    intake = ingest.stage_files(grid, led, profiles)
    staged = tables.facts(spark, tables_dir).unionByName(intake.staged)
    collapsed = spark.read.parquet(store.publish(merge.collapse_repeats(staged, led), f"{out_dir}/collapsed"))
    names = led.select("file_id", F.col("file_name").alias("source_file"))
    return (intake.notices.unionByName(ingest.merge_notices(staged, collapsed))
            .join(names, "file_id", "left")
            .select("file_id", "source_file", "code", "n_rows", "n_skus", "qty"))


# --- reports ---------------------------------------------------------------------------------

def _report_rows(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The fact table summed over stores and files, stored: the one scan of the raw rows a report needs."""
    rows = metrics.report_rows(tables.facts(spark, tables_dir))
    return spark.read.parquet(store.publish(rows, f"{_run_dir(spark, job)}/rows"))


def management_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures and a summary sentence for the whole fact table."""
    return reports.management_summary(_report_rows(spark, tables_dir, "management_summary"))


def period_headline(spark: SparkSession, tables_dir: str, day=REPORT_DAY, grain: str = "week") -> DataFrame:
    """One headline row per grain for the periods containing the report day."""
    return reports.period_headline(_report_rows(spark, tables_dir, "period_headline"), day, [grain])


def daily_report(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Daily report lines, with the notes users entered for the day."""
    notes = tables.read_table(spark, tables_dir, "report_notes")
    return reports.daily_report(_report_rows(spark, tables_dir, "daily_report"), day, notes=notes)


def period_report(spark: SparkSession, tables_dir: str, day=REPORT_DAY, grains=("day", "week", "month"),
                  include_pipeline: bool = True) -> DataFrame:
    """Day, week and month report lines with the deal pipeline, weather and users' notes."""
    out_dir = _run_dir(spark, "period_report")
    built = sections.around(_report_rows(spark, tables_dir, "period_report"), day, grains)
    stored = {name: spark.read.parquet(store.publish(table, f"{out_dir}/{name}")) for name, table in vars(built).items()}
    opps = opportunities.opportunity_normalize(tables.opps(spark, tables_dir))
    scan = weather_source.weather_payload_scan(tables.weather_feeds(spark, tables_dir))
    return reports.period_report(built.periods, day, grains, opps, scan, include_pipeline,
                                 notes=tables.read_table(spark, tables_dir, "report_notes"),
                                 tables=sections.PeriodTables(**stored))


def daily_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report's lines for every data day, with the notes users entered.

    Written beside the lines: ``checklist``, what each day's anomalies call for.
    """
    out_dir = _run_dir(spark, "daily_report_history")
    facts = tables.facts(spark, tables_dir)
    sold = spark.read.parquet(store.publish(archive.channel_days(facts), f"{out_dir}/channel_days"))
    history = alerts.anomaly_history(facts, "day").withColumnRenamed("as_of", "day").join(sold, "day", "left_semi")
    found = spark.read.parquet(store.publish(history, f"{out_dir}/anomalies"))
    store.publish(archive.checklists(found), f"{out_dir}/checklist")
    notes = tables.read_table(spark, tables_dir, "report_notes")
    return spark.read.parquet(store.publish(archive.report_lines(facts, sold, found, notes), f"{out_dir}/lines"))


def display_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel table with presentation columns."""
    return reports.display_format(_report_rows(spark, tables_dir, "display_format"))


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every day's, week's and month's report tables and text partitioned by period.

    Returns the number of rows per table, grain and period.
    """
    out_dir = _run_dir(spark, "report_bundle")
    paths = bundle.report_bundle(
        _report_rows(spark, tables_dir, "report_bundle"), out_dir,
        opps=opportunities.opportunity_normalize(tables.opps(spark, tables_dir)),
        weather_scan=weather_source.weather_payload_scan(tables.weather_feeds(spark, tables_dir)),
        notes=tables.read_table(spark, tables_dir, "report_notes"))
    parts = [spark.read.parquet(path).groupBy("grain", "period_start").count()
             .select(F.lit(name).alias("table"), "grain", "period_start", F.col("count").alias("rows"))
             for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_channel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel comparison for every Monday week of the history."""
    return periods.channel_history(tables.facts(spark, tables_dir), "week")


def weekly_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies as they stood at every week end (Sunday)."""
    return alerts.anomaly_history(tables.facts(spark, tables_dir), "week")
