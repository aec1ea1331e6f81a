"""Batch jobs over the incident export and its raw CSV lines.

Every function takes a session and the folder holding the landed tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame; the heavy lifting
is in :mod:`crashlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import curate as cur
from crashlens.operators import lines as ln
from crashlens.operators import reports as rep
from crashlens.operators.same_accident import same_accident_reports as group_reports
from crashlens.schemas import RAW_COLUMNS
from crashlens.session import work_path
from crashlens.sources.tables import read_curated, read_table, write_curated
from crashlens.sources.uploads import merge_upload


def accident_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accident_records")


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accident_csv_lines")


def curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated incidents of the landed export (computed, not stored)."""
    return cur.curate(accident_records(spark, base_dir))


def curate_to(spark: SparkSession, base_dir: str, out_path: str | None = None) -> str:
    """Run curation and write the partitioned curated table; returns its path."""
    path = out_path or work_path(spark, "curated")
    write_curated(curated(spark, base_dir), path)
    return path


# ---------------------------------------------------------------- curation

def curate_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the export, store it partitioned by state and year, read it back."""
    path = curate_to(spark, base_dir)
    return read_curated(spark, path)


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = accident_records(spark, base_dir)
    return cur.ingest_audit(raw, cur.curate(raw))


def curated_upload_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the uploaded CSV lines into the stored curated table; where each row of it comes from."""
    path = curate_to(spark, base_dir)
    merged = merge_upload(raw_csv_parse(spark, base_dir), path)
    uploaded = merged.taken.select("id", F.lit("upload").alias("origin"))
    rows = read_curated(spark, path, ["id", "start_time", "severity", "state", "year"]).join(uploaded, "id", "left")
    return rows.fillna("stored", ["origin"])


# ---------------------------------------------------------------- raw lines

def narrow_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.narrow_records(csv_lines(spark, base_dir))


def raw_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.line_quality(csv_lines(spark, base_dir))


def raw_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.parse_raw_lines(csv_lines(spark, base_dir))


def state_hour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.state_hour_counts(narrow_records(spark, base_dir))


def weather_severity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.severity_stats(narrow_records(spark, base_dir), by="weather")


def city_severity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.severity_stats(narrow_records(spark, base_dir), by="city")


def stacked_severity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.stacked_severity_stats(narrow_records(spark, base_dir))


def top_streets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.top_streets(narrow_records(spark, base_dir), top_n=25, min_count=20)


def state_hour_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.hour_factors(state_hour_report(spark, base_dir))


def state_hour_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.state_hour_matrix(state_hour_report(spark, base_dir), k=20)


# ---------------------------------------------------------------- raw export

def raw_state_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.raw_state_summary(accident_records(spark, base_dir))


def raw_state_benchmark_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark query in its Spark SQL form over a temporary view."""
    return rep.raw_state_summary_sql(spark, accident_records(spark, base_dir))


def weather_condition_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    from crashlens.functions.weather import weather_bucket

    raw = accident_records(spark, base_dir)
    counts = raw.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("weather_condition", weather_bucket("weather_condition").alias("weather_bucket"), "rows")


# ---------------------------------------------------------------- curated reports

def severity_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.severity_by_state(curated(spark, base_dir))


def state_yearly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year counts for FL, scanning only FL's partitions of the stored table."""
    path = curate_to(spark, base_dir)
    scan = read_curated(spark, path, columns=["state", "year"], states=["FL"])
    return rep.yearly_counts(scan, state="FL")


def curated_partition_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    path = curate_to(spark, base_dir)
    return read_curated(
        spark, path,
        columns=["id", "state", "year", "severity", "lat", "lng", "weather_bucket"],
        states=["FL", "CA"], years=[2021, 2022],
    )


def weather_light_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.weather_light_severity(curated(spark, base_dir))


def state_peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.peak_hours(curated(spark, base_dir), k=3, limit=60)


def top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.top_cities(curated(spark, base_dir), k=15)


def overall_severity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.overall_summary(curated(spark, base_dir))


def bucket_severity_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.contingency(curated(spark, base_dir), "weather_bucket", "severity")


def city_modal_street(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.modal_value(curated(spark, base_dir), ["city", "state"], "street")


def same_accident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accident that each curated incident reports, so that every accident can be counted once."""
    return group_reports(curated(spark, base_dir))


def sample_incidents(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    from crashlens.operators.sampling import sample_rows

    return sample_rows(curated(spark, base_dir), fraction=fraction, seed=seed)


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each reads views named after the landed tables; the tests run them with
# DuckDB and compare with the Spark jobs above.

def _on_curated(select: str) -> str:
    return f"WITH curated AS ({cur.CURATED_INCIDENTS_SQL})\nSELECT * FROM ({select}) AS q"


CURATED_ACCIDENTS_SQL = _on_curated("SELECT * FROM curated")

INGEST_AUDIT_SQL = _on_curated("""
SELECT 'raw_rows' AS metric, (SELECT count(*) FROM accident_records) AS value
UNION ALL SELECT 'kept_rows', (SELECT count(*) FROM curated)
UNION ALL SELECT 'dropped_rows', (SELECT count(*) FROM accident_records) - (SELECT count(*) FROM curated)
UNION ALL SELECT 'severity_' || CAST(severity AS VARCHAR), count(*) FROM curated GROUP BY severity
""")

SEVERITY_BY_STATE_SQL = _on_curated("""
SELECT state, count(*) AS accidents, CAST(sum(severity) AS BIGINT) AS severity_sum,
       CAST(sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS severe,
       round(sum(severity) / count(*), 4) AS avg_severity,
       round(sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) / count(*), 4) AS severe_ratio
FROM curated GROUP BY state
""")

RAW_STATE_BENCHMARK_SQL = """
WITH s AS (
  SELECT state, CASE WHEN regexp_full_match(trim(severity, ' '), '[+-]?[0-9]+')
                     THEN try_cast(trim(severity, ' ') AS INTEGER) END AS sev
  FROM accident_records)
SELECT state, count(*) AS n, avg(sev) AS avg_sev,
       sum(CASE WHEN sev >= 3 THEN 1 ELSE 0 END) / count(*) AS severe
FROM s GROUP BY state
"""

WEATHER_LIGHT_SEVERITY_SQL = _on_curated("""
SELECT weather_bucket, CASE WHEN is_night = 1 THEN 'Night' ELSE 'Day' END AS light, count(*) AS accidents,
       round(sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) / count(*), 4) AS severe_ratio
FROM curated GROUP BY 1, 2
""")

STATE_PEAK_HOURS_SQL = _on_curated("""
WITH c AS (SELECT state, hour, count(*) AS accidents FROM curated GROUP BY state, hour),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY accidents DESC) AS INTEGER) AS rnk FROM c)
SELECT state, hour, accidents, rnk FROM r WHERE rnk <= 3 ORDER BY state, rnk, hour LIMIT 60
""")

TOP_CITIES_SQL = _on_curated("""
SELECT city, state, count(*) AS accidents, round(avg(severity), 3) AS avg_severity
FROM curated GROUP BY city, state
ORDER BY accidents DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 15
""")

OVERALL_SEVERITY_SUMMARY_SQL = _on_curated("""
SELECT count(*) AS accidents, sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) / count(*) AS severe_ratio FROM curated
""")

BUCKET_SEVERITY_CROSSTAB_SQL = _on_curated("""
WITH b AS (SELECT DISTINCT weather_bucket FROM curated), s AS (SELECT DISTINCT severity FROM curated),
c AS (SELECT weather_bucket, severity, count(*) AS n FROM curated GROUP BY 1, 2)
SELECT b.weather_bucket, s.severity, coalesce(c.n, 0) AS accidents
FROM b CROSS JOIN s LEFT JOIN c ON c.weather_bucket = b.weather_bucket AND c.severity = s.severity
""")

CITY_MODAL_STREET_SQL = _on_curated("""
WITH c AS (SELECT city, state, street, count(*) AS n FROM curated GROUP BY 1, 2, 3)
SELECT city, state, street, n AS accidents FROM c
QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY n DESC, street ASC NULLS LAST) = 1
""")

STATE_YEARLY_COUNTS_SQL = _on_curated("""
SELECT year, count(*) AS accidents FROM curated WHERE state = 'FL' GROUP BY year ORDER BY year
""")

CURATED_PARTITION_SCAN_SQL = _on_curated("""
SELECT id, state, year, severity, lat, lng, weather_bucket FROM curated
WHERE state IN ('FL', 'CA') AND year IN (2021, 2022)
""")

WEATHER_CONDITION_BUCKETS_SQL = """
SELECT weather_condition,
  CASE WHEN weather_condition IS NULL OR trim(weather_condition, ' ') = '' THEN 'Unknown'
       WHEN regexp_matches(lower(weather_condition), 'thunder|t-storm|tornado|squall') THEN 'Thunderstorm'
       WHEN regexp_matches(lower(weather_condition), 'snow|sleet|ice|freezing|hail|wintry') THEN 'Snow'
       WHEN regexp_matches(lower(weather_condition), 'rain|drizzle|shower') THEN 'Rain'
       WHEN regexp_matches(lower(weather_condition), 'fog|mist|haze|smoke|dust|sand') THEN 'Fog'
       WHEN regexp_matches(lower(weather_condition), 'cloud|overcast') THEN 'Cloudy'
       WHEN regexp_matches(lower(weather_condition), 'clear|fair') THEN 'Clear'
       ELSE 'Other' END AS weather_bucket,
  count(*) AS rows
FROM accident_records GROUP BY weather_condition
"""


# Raw CSV lines split, classified and narrowed, for the line-based statements.
_LINES_SQL = r"""
WITH t AS (
  SELECT line_id, line, regexp_extract_all(line, '[^,"]+|"[^"]*(?:""[^"]*)*(?:"|$)|,') AS tok
  FROM accident_csv_lines
), idx AS (
  SELECT *, list_transform(tok, lambda x, i: len(list_filter(tok[1:i], lambda y: y = ','))) AS fidx,
         len(list_filter(tok, lambda y: y = ',')) AS ncommas
  FROM t
), f AS (
  SELECT line_id, line,
    list_transform(range(0, ncommas + 1), lambda k: array_to_string(
      list_transform(list_filter(list_zip(tok, fidx), lambda p: p[2] = k AND p[1] <> ','),
        lambda p: CASE WHEN starts_with(p[1], '"')
                       THEN replace(CASE WHEN regexp_full_match(p[1], '"[^"]*(?:""[^"]*)*"') THEN p[1][2:-2]
                                         ELSE p[1][2:] END, '""', '"')
                       ELSE p[1] END), '')) AS fields
  FROM idx
), n AS (
  SELECT line_id, line, fields,
    regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sev_t,
    regexp_replace(fields[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS start_t,
    regexp_replace(fields[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS street,
    regexp_replace(fields[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
    regexp_replace(fields[15], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
    fields[29] AS weather
  FROM f
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(sev_t, '[+-]?[0-9]+') THEN TRY_CAST(sev_t AS INTEGER) END AS severity,
    CASE WHEN length(start_t) >= 13 AND regexp_full_match(substr(start_t, 12, 2), '[+-]?[0-9]+')
         THEN TRY_CAST(substr(start_t, 12, 2) AS INTEGER) END AS hour
  FROM n
), s AS (
  SELECT *,
    CASE WHEN starts_with(line, 'ID,') THEN 'header'
         WHEN coalesce(len(fields) = 46 AND severity BETWEEN 1 AND 4 AND hour BETWEEN 0 AND 23
                       AND length(state) > 0, false) THEN 'ok'
         ELSE 'malformed' END AS status
  FROM c
), narrow AS (
  SELECT line_id, severity, hour, street, city, state,
    CASE WHEN weather IS NULL OR regexp_replace(weather, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'Unknown'
         WHEN regexp_matches(lower(weather), 'thunder|t-storm|tornado|squall') THEN 'Thunderstorm'
         WHEN regexp_matches(lower(weather), 'snow|sleet|ice|freezing|hail|wintry') THEN 'Snow'
         WHEN regexp_matches(lower(weather), 'rain|drizzle|shower') THEN 'Rain'
         WHEN regexp_matches(lower(weather), 'fog|mist|haze|smoke|dust|sand') THEN 'Fog'
         WHEN regexp_matches(lower(weather), 'cloud|overcast') THEN 'Cloudy'
         WHEN regexp_matches(lower(weather), 'clear|fair') THEN 'Clear'
         ELSE 'Other' END AS weather_bucket
  FROM s WHERE status = 'ok'
), state_hour AS (
  SELECT state, hour, count(*) AS accidents FROM narrow GROUP BY state, hour
)
"""

NARROW_RECORDS_SQL = _LINES_SQL + "SELECT * FROM narrow"

RAW_LINE_QUALITY_SQL = _LINES_SQL + "SELECT status, count(*) AS lines FROM s GROUP BY status"

RAW_CSV_PARSE_SQL = _LINES_SQL + "SELECT line_id, " + ", ".join(
    f"nullif(fields[{i + 1}], '') AS {name}" for i, name in enumerate(RAW_COLUMNS)
) + " FROM f WHERE NOT starts_with(line, 'ID,') AND len(fields) = 46"

CURATED_UPLOAD_MERGE_SQL = f"""
WITH parsed AS ({RAW_CSV_PARSE_SQL}), stored AS ({cur.CURATED_INCIDENTS_SQL}),
upload AS ({cur.CURATED_INCIDENTS_SQL.replace("FROM accident_records", "FROM parsed")}),
rivals AS (
  SELECT 'stored' AS origin, * FROM stored
  UNION ALL SELECT 'upload', * FROM upload WHERE id IS NOT NULL
)
SELECT id, start_time, severity, state, year, origin FROM rivals
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_time, end_time NULLS LAST, severity, origin) = 1
"""

STATE_HOUR_REPORT_SQL = _LINES_SQL + "SELECT * FROM state_hour"


def _line_stats(key: str) -> str:
    return f"""
SELECT {key} AS key, count(*) AS accidents, round(sum(severity) / count(*), 4) AS avg_severity,
       round(sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) / count(*), 4) AS severe_ratio
FROM narrow GROUP BY 1"""


WEATHER_SEVERITY_REPORT_SQL = _LINES_SQL + _line_stats("weather_bucket")
CITY_SEVERITY_STATS_SQL = _LINES_SQL + _line_stats("city || ', ' || state")
STACKED_SEVERITY_STATS_SQL = _LINES_SQL + " UNION ALL ".join(
    f"SELECT '{tag}' AS group_by, * FROM ({_line_stats(key)})"
    for tag, key in [("weather", "weather_bucket"), ("state", "state"), ("hour", "lpad(CAST(hour AS VARCHAR), 2, '0')")]
)

TOP_STREETS_REPORT_SQL = _LINES_SQL + """
, g AS (
  SELECT street, city, state, CAST(sum(severity) AS BIGINT) AS severity_score, count(*) AS accidents,
         sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS severe
  FROM narrow WHERE street IS NOT NULL AND street <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 20
), o AS (
  SELECT *, row_number() OVER (ORDER BY severity_score DESC, CAST(accidents AS VARCHAR) DESC,
                               printf('%.4f', severe / accidents) DESC, street || '|' || city || '|' || state DESC) AS r
  FROM g
)
SELECT CAST(r AS INTEGER) AS rank, street, city, state, severity_score, accidents,
       round(severity_score / accidents, 4) AS avg_severity, round(severe / accidents, 4) AS severe_ratio
FROM o WHERE r <= 25
"""

STATE_HOUR_FACTORS_SQL = _LINES_SQL + """
, m AS (SELECT state, avg(accidents) AS mean FROM state_hour GROUP BY state),
  hrs AS (SELECT state, mean, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM m)
SELECT hrs.state, hrs.hour, coalesce(sh.accidents, 0) / hrs.mean AS hour_factor
FROM hrs LEFT JOIN state_hour sh ON sh.state = hrs.state AND sh.hour = hrs.hour
"""

STATE_HOUR_MATRIX_SQL = _LINES_SQL + """
, top AS (SELECT state FROM state_hour GROUP BY state ORDER BY sum(accidents) DESC, state LIMIT 20)
SELECT state, hour, accidents FROM state_hour WHERE state IN (SELECT state FROM top)
"""
