"""Statistics-side, series, probe, live-event, weather and document jobs
compared with DuckDB statements of the same results."""

import pytest

from crashlens.plans import daily, forecast, live, mining, models, reports_docs, statistics
from oracle import assert_same

CASES = [
    (statistics, "severity_class_weights"),
    (statistics, "weather_relative_risk"),
    (mining, "condition_baskets"),
    (forecast, "place_daily_series"),
    (forecast, "forecast_lag_features"),
    (forecast, "naive_forecast_error"),
    (models, "accidents_near_probes"),
    (models, "severity_feature_table"),
    (models, "hexagon_hotspot_trend"),
    (models, "live_feature_drift"),
    (live, "event_stream_decode"),
    (live, "live_window_risk"),
    (live, "high_risk_alerts"),
    (live, "alert_notifications"),
    (live, "live_kpis"),
    (live, "top_live_events"),
    (live, "live_state_rollup"),
    (live, "wmo_code_buckets"),
    (live, "weather_observation_upsert"),
    (live, "live_weather_overlay"),
    (live, "scored_event_sink"),
    (live, "live_event_retention"),
    (live, "raw_to_event_messages"),
    (daily, "register_accident_tables"),
    (reports_docs, "report_search"),
    (reports_docs, "reports_with_feature"),
    (reports_docs, "reports_by_state"),
    (reports_docs, "explicit_null_count"),
    (reports_docs, "report_bulk_changes"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, base_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, base_dir), sql, base_dir)
