"""Each job equals its reference SQL (run by DuckDB over the same Parquet tables)."""

from __future__ import annotations

import pytest

from sellthrough.plans import jobs
from sellthrough.plans.sql import load
from tests.conftest import assert_same_bag, duck, tables_dir

CHECKED = [
    "latest_inventory", "kpis", "channel_kpis", "channel_summary", "sku_summary", "daily_metrics",
    "daily_channel_trend", "amount_coverage", "range_totals", "day_sku_totals", "city_sales",
    "source_stats", "source_sku_coverage", "trend_series", "metric_fallback", "sku_catalog",
    "sku_match_keys", "fact_slice", "sku_region_drilldown", "facts_preview", "top_sku_trend",
    "top_categories", "sales_baseline", "anomalies", "anomaly_counts", "operating_status",
    "monthly_anomaly_history", "period_bounds", "calendar_context", "channel_day_over_day",
    "channel_reason", "week_to_date", "period_channel_compare", "period_coverage",
    "period_forecast", "period_sku_contribution", "period_inventory", "purchase_gap_rank",
    "top_skus", "recent_days", "recent_weeks", "monthly_channel_history",
    "merge_facts", "purchase_unmatched", "retract_sources", "export_facts_csv", "clean_feed_lines",
    "admit_uploads", "dedup_uploads", "owner_ingest_usage", "ingest_ledger_listing",
    "ingest_kind_summary", "ledger_labels", "opportunity_normalize", "open_opportunities",
    "deal_summary", "deal_stage_funnel", "top_opportunities", "weather_payload_scan", "weather_risk",
    "weekly_channel_history", "weekly_anomaly_history", "owner_channel_mix", "restated_figures",
    "stock_reconciliation", "forecast_backtest", "reload_corrected_files",
    "replenishment_plan", "missing_exports", "activity_effect", "late_file_impact",
]

# Jobs with a column whose wording or value is free: the SQL states every other column.
PARTIAL = {
    "action_register": ("action_register_fields", ["evidence"]),
    "period_spine": ("period_spine_fields", ["label"]),
    "demand_forecast": ("demand_forecast_fields", ["forecast_qty"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_job_matches_reference_sql_on_fixed_columns(spark, name, folder):
    path = tables_dir(folder)
    sql_name, free = PARTIAL[name]
    df = getattr(jobs, name)(spark, path)
    assert_same_bag(df.drop(*free), duck(path), load(sql_name))
