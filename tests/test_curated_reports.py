"""Curated-table and raw-line jobs compared with DuckDB statements of the same results."""

import pytest

from crashlens.plans import incidents as P
from oracle import assert_same

CASES = [
    ("curate_accidents", P.CURATED_ACCIDENTS_SQL),
    ("ingest_audit", P.INGEST_AUDIT_SQL),
    ("severity_by_state", P.SEVERITY_BY_STATE_SQL),
    ("raw_state_benchmark", P.RAW_STATE_BENCHMARK_SQL),
    ("weather_light_severity", P.WEATHER_LIGHT_SEVERITY_SQL),
    ("state_peak_hours", P.STATE_PEAK_HOURS_SQL),
    ("top_cities", P.TOP_CITIES_SQL),
    ("overall_severity_summary", P.OVERALL_SEVERITY_SUMMARY_SQL),
    ("bucket_severity_crosstab", P.BUCKET_SEVERITY_CROSSTAB_SQL),
    ("city_modal_street", P.CITY_MODAL_STREET_SQL),
    ("state_yearly_counts", P.STATE_YEARLY_COUNTS_SQL),
    ("curated_partition_scan", P.CURATED_PARTITION_SCAN_SQL),
    ("weather_condition_buckets", P.WEATHER_CONDITION_BUCKETS_SQL),
    ("narrow_records", P.NARROW_RECORDS_SQL),
    ("raw_line_quality", P.RAW_LINE_QUALITY_SQL),
    ("raw_csv_parse", P.RAW_CSV_PARSE_SQL),
    ("state_hour_report", P.STATE_HOUR_REPORT_SQL),
    ("weather_severity_report", P.WEATHER_SEVERITY_REPORT_SQL),
    ("city_severity_stats", P.CITY_SEVERITY_STATS_SQL),
    ("stacked_severity_stats", P.STACKED_SEVERITY_STATS_SQL),
    ("top_streets_report", P.TOP_STREETS_REPORT_SQL),
    ("state_hour_factors", P.STATE_HOUR_FACTORS_SQL),
    ("state_hour_matrix", P.STATE_HOUR_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, base_dir, name, sql):
    assert_same(getattr(P, name)(spark, base_dir), sql, base_dir)
