"""Curation of the raw incident export into the typed incident table.

Order matters and is kept: type, bucket and validate first, then remove
repeated ids, so a repeated id whose first copy is invalid still keeps its
valid copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import parse_double, parse_flag, parse_int, parse_wall_clock
from crashlens.functions.timefeat import with_time_features
from crashlens.functions.weather import weather_bucket
from crashlens.schemas import CURATED_COLUMNS, ROAD_FLAGS


def type_incidents(raw: DataFrame) -> DataFrame:
    """Rename and cast the export text; description is kept for tie-breaking."""
    return raw.select(
        F.col("id"),
        parse_int("severity").alias("severity"),
        parse_wall_clock("start_time").alias("start_time"),
        parse_wall_clock("end_time").alias("end_time"),
        parse_double("start_lat").alias("lat"),
        parse_double("start_lng").alias("lng"),
        parse_double("distance_mi").alias("distance_mi"),
        F.trim("street").alias("street"),
        F.trim("city").alias("city"),
        F.trim("county").alias("county"),
        F.trim("state").alias("state"),
        F.col("timezone"),
        F.col("weather_condition"),
        parse_double("temperature_f").alias("temperature_f"),
        parse_double("humidity_pct").alias("humidity"),
        parse_double("pressure_in").alias("pressure_in"),
        parse_double("visibility_mi").alias("visibility_mi"),
        parse_double("wind_speed_mph").alias("wind_speed_mph"),
        F.coalesce(parse_double("precipitation_in"), F.lit(0.0)).alias("precipitation_in"),
        *[parse_flag(f).alias(f) for f in ROAD_FLAGS],
        F.when(F.col("sunrise_sunset").isNull(), F.lit(None).cast("int"))
        .otherwise((F.col("sunrise_sunset") == "Night").cast("int"))
        .alias("is_night"),
        weather_bucket("weather_condition").alias("weather_bucket"),
        F.col("description"),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep severity 1-4, a start time, lat 18..72, lng -180..-60, 2-letter state."""
    return df.where(
        F.col("severity").between(1, 4)
        & F.col("start_time").isNotNull()
        & F.col("lat").between(18.0, 72.0)
        & F.col("lng").between(-180.0, -60.0)
        & (F.length("state") == 2)
    )


def dedupe_incidents(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: earliest start, earliest end (NULL last), lowest
    severity, smallest description (NULL last), then the remaining columns.

    Written as a ``min`` over an ordered struct, which Spark aggregates
    partially before the shuffle: a key repeated millions of times collapses
    inside each map task instead of piling into one reducer.
    """
    others = [c for c in df.columns if c not in (key, "start_time", "end_time", "severity", "description")]
    order = F.struct(
        F.col("start_time").alias("k1"),
        F.col("end_time").isNull().alias("k2"),
        F.col("end_time").alias("k3"),
        F.col("severity").alias("k4"),
        F.col("description").isNull().alias("k5"),
        F.col("description").alias("k6"),
        *[F.col(c).alias(c) for c in others],
    )
    best = df.groupBy(key).agg(F.min(order).alias("_best"))
    return best.select(
        F.col(key),
        F.col("_best.k1").alias("start_time"),
        F.col("_best.k3").alias("end_time"),
        F.col("_best.k4").alias("severity"),
        F.col("_best.k6").alias("description"),
        *[F.col(f"_best.{c}").alias(c) for c in others],
    )


def curate(raw: DataFrame) -> DataFrame:
    """Raw export -> the 39-column curated incident table (one row per id)."""
    typed = filter_valid(type_incidents(raw))
    deduped = dedupe_incidents(typed)
    return with_time_features(deduped).select(*CURATED_COLUMNS)


def ingest_audit(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Raw, kept and dropped row counts and the curated severity histogram.

    Rows: ``raw_rows``, ``kept_rows``, ``dropped_rows`` and one
    ``severity_<s>`` per severity present.  Both inputs are counted in one
    union-and-aggregate pass; the per-severity list is bounded by the four
    valid severities.
    """
    rows = raw.select(F.lit("raw").alias("src"), F.lit(None).cast("int").alias("severity")).unionByName(
        curated.select(F.lit("kept").alias("src"), F.col("severity"))
    )
    counts = rows.groupBy("src", "severity").agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("src") == "kept"
    one = counts.agg(
        F.coalesce(F.sum(F.when(F.col("src") == "raw", F.col("n"))), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("bigint").alias("kept_rows"),
        F.collect_list(
            F.when(kept, F.struct(F.concat(F.lit("severity_"), F.col("severity").cast("string")).alias("metric"),
                                  F.col("n").alias("value")))
        ).alias("sev"),
    )
    metrics = F.concat(
        F.array(
            F.struct(F.lit("raw_rows").alias("metric"), F.col("raw_rows").alias("value")),
            F.struct(F.lit("kept_rows").alias("metric"), F.col("kept_rows").alias("value")),
            F.struct(F.lit("dropped_rows").alias("metric"), (F.col("raw_rows") - F.col("kept_rows")).alias("value")),
        ),
        F.col("sev"),
    )
    return one.select(F.explode(metrics).alias("m")).select(
        F.col("m.metric").alias("metric"), F.col("m.value").cast("bigint").alias("value")
    )


# DuckDB statement of the curated table over a view ``accident_records``,
# used by the tests to check ``curate``.  Ties left after the four documented
# keys are broken by the remaining columns, NULL first, as ``dedupe_incidents``
# does.
CURATED_INCIDENTS_SQL = r"""
WITH typed AS (
  SELECT id,
    CASE WHEN regexp_full_match(trim(severity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(severity, ' ') AS INTEGER) END AS severity,
    CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS end_time,
    try_cast(start_lat AS DOUBLE) AS lat, try_cast(start_lng AS DOUBLE) AS lng,
    try_cast(distance_mi AS DOUBLE) AS distance_mi,
    trim(street, ' ') AS street, trim(city, ' ') AS city, trim(county, ' ') AS county, trim(state, ' ') AS state,
    timezone, weather_condition,
    try_cast(temperature_f AS DOUBLE) AS temperature_f, try_cast(humidity_pct AS DOUBLE) AS humidity,
    try_cast(pressure_in AS DOUBLE) AS pressure_in, try_cast(visibility_mi AS DOUBLE) AS visibility_mi,
    try_cast(wind_speed_mph AS DOUBLE) AS wind_speed_mph,
    coalesce(try_cast(precipitation_in AS DOUBLE), 0.0) AS precipitation_in,
    CAST(amenity = 'True' AS INTEGER) AS amenity, CAST(bump = 'True' AS INTEGER) AS bump,
    CAST(crossing = 'True' AS INTEGER) AS crossing, CAST(give_way = 'True' AS INTEGER) AS give_way,
    CAST(junction = 'True' AS INTEGER) AS junction, CAST(no_exit = 'True' AS INTEGER) AS no_exit,
    CAST(railway = 'True' AS INTEGER) AS railway, CAST(roundabout = 'True' AS INTEGER) AS roundabout,
    CAST(station = 'True' AS INTEGER) AS station, CAST(stop = 'True' AS INTEGER) AS stop,
    CAST(traffic_calming = 'True' AS INTEGER) AS traffic_calming,
    CAST(traffic_signal = 'True' AS INTEGER) AS traffic_signal,
    CAST(sunrise_sunset = 'Night' AS INTEGER) AS is_night,
    CASE WHEN weather_condition IS NULL OR trim(weather_condition, ' ') = '' THEN 'Unknown'
         WHEN regexp_matches(lower(weather_condition), 'thunder|t-storm|tornado|squall') THEN 'Thunderstorm'
         WHEN regexp_matches(lower(weather_condition), 'snow|sleet|ice|freezing|hail|wintry') THEN 'Snow'
         WHEN regexp_matches(lower(weather_condition), 'rain|drizzle|shower') THEN 'Rain'
         WHEN regexp_matches(lower(weather_condition), 'fog|mist|haze|smoke|dust|sand') THEN 'Fog'
         WHEN regexp_matches(lower(weather_condition), 'cloud|overcast') THEN 'Cloudy'
         WHEN regexp_matches(lower(weather_condition), 'clear|fair') THEN 'Clear'
         ELSE 'Other' END AS weather_bucket,
    description
  FROM accident_records
), valid AS (
  SELECT * FROM typed
  WHERE severity BETWEEN 1 AND 4 AND start_time IS NOT NULL
    AND lat BETWEEN 18 AND 72 AND lng BETWEEN -180 AND -60 AND length(state) = 2
), deduped AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY start_time, end_time NULLS LAST, severity, description NULLS LAST,
             lat NULLS FIRST, lng NULLS FIRST, distance_mi NULLS FIRST, street NULLS FIRST, city NULLS FIRST,
             county NULLS FIRST, state NULLS FIRST, timezone NULLS FIRST, weather_condition NULLS FIRST,
             temperature_f NULLS FIRST, humidity NULLS FIRST, pressure_in NULLS FIRST, visibility_mi NULLS FIRST,
             wind_speed_mph NULLS FIRST, precipitation_in NULLS FIRST, amenity NULLS FIRST, bump NULLS FIRST,
             crossing NULLS FIRST, give_way NULLS FIRST, junction NULLS FIRST, no_exit NULLS FIRST,
             railway NULLS FIRST, roundabout NULLS FIRST, station NULLS FIRST, stop NULLS FIRST,
             traffic_calming NULLS FIRST, traffic_signal NULLS FIRST, is_night NULLS FIRST,
             weather_bucket NULLS FIRST) = 1
)
SELECT id, severity, start_time, end_time, lat, lng, distance_mi, street, city, county, state, timezone,
       weather_condition, temperature_f, humidity, pressure_in, visibility_mi, wind_speed_mph, precipitation_in,
       amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
       traffic_calming, traffic_signal, is_night, weather_bucket,
       CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
       CAST(start_time AS DATE) AS date,
       date_diff('second', start_time, end_time) / 60.0 AS duration_min
FROM deduped
"""
