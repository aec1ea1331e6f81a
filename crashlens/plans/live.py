"""Live-event jobs over the landed topic, weather replies and the export.

The topic is replayed as a stream would see it: each message belongs to the
micro-batch of its arrival minute (``broker_time``), and lateness is judged
against the watermark of the batch before, as Spark's stateful operators do.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import events as ev
from crashlens.operators import weather_obs as wo
from crashlens.plans.incidents import accident_records
from crashlens.session import work_path
from crashlens.sources.tables import read_table
from crashlens.streaming import notify, pipeline, sinks, upkeep

REPLAY_NOW = "2026-07-01 23:30:00"
STREAM_START = "2026-07-01 12:00:00"
DASHBOARD_NOW = "2026-07-01 18:00:00"
RETENTION_NOW = "2026-07-02 14:00:00"


def _instant(text: str):
    """A UTC instant literal."""
    return F.lit(f"{text}Z").cast("timestamp")


def raw_to_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.to_events(accident_records(spark, base_dir), _instant(REPLAY_NOW))


def publish_export(raw: DataFrame, sink: dict, now: Column, observations: DataFrame | None = None,
                   limit: int = 0) -> None:
    """Replay export rows as live events at the instant ``now`` and write them to the topic.

    ``observations`` lay the weather observed in the last 15 minutes over the
    events; without them, events keep the weather of the export.  ``limit``
    is the number of messages, 0 for all.
    """
    events = ev.to_events(raw, now)
    if limit:
        events = events.limit(limit)
    if observations is not None:
        events = wo.overlay_weather(events, observations, ttl_seconds=900)
    pipeline.publish_events(events, sink)


def weather_event_publisher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the whole export as live events under the observed weather, and read the topic back."""
    topic = work_path(spark, "published-events")
    publish_export(accident_records(spark, base_dir), {"format": "parquet", "path": topic}, _instant(DASHBOARD_NOW),
                   wo.normalize_weather(weather_payloads(spark, base_dir)))
    published = spark.read.schema("key string, value string").parquet(topic)
    return published.select(F.get_json_object("value", "$.id").alias("id"), F.col("key").alias("msg_key"),
                            F.col("value").alias("msg_value"))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_messages")


def event_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the landed topic as a stream, from its first message until all are read."""
    decoded = ev.decode_events(pipeline.read_event_stream(spark, f"{base_dir.rstrip('/')}/event_messages.parquet*"))
    path = work_path(spark, "decoded-events")
    query = (
        decoded.writeStream.format("parquet").option("checkpointLocation", work_path(spark, "decoding"))
        .trigger(availableNow=True).start(path)
    )
    query.awaitTermination()
    return spark.read.schema(decoded.schema).parquet(path)


def scored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events with the rule-based stand-in score and their topic."""
    return ev.standin_risk(ev.decode_events(messages(spark, base_dir), keep=("topic",)))


def live_window_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.replay_window_risk(scored_events(spark, base_dir), _instant(STREAM_START), lag=1,
                                 messages=messages(spark, base_dir))


def high_risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.high_risk_alerts(scored_events(spark, base_dir)).drop("value")


def alert_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow the topic's alerts as a stream, deliver a notification for each city's burst of alerts,
    and return the notifications as they stand in the end."""
    topic = pipeline.read_event_stream(spark, f"{base_dir.rstrip('/')}/event_messages.parquet*")
    alerts = ev.high_risk_alerts(ev.standin_risk(ev.decode_events(topic, keep=("topic",))))
    out = work_path(spark, "notifications")
    notify.start_notifications(
        alerts, out, work_path(spark, "notifying"), notify.message_channel({"path": f"{out}/messages"}),
        trigger={"availableNow": True}).awaitTermination()
    return notify.read_notifications(spark, out)


def live_events_table(spark: SparkSession, base_dir: str, path: str | None = None) -> str:
    """Write the live-events table as the stream's sink would (one partition
    per ingest date and micro-batch) and return its location."""
    scored = scored_events(spark, base_dir).withColumn(
        "batch_id", ev.trigger_of(F.col("ingested_at"), _instant(STREAM_START))
    )
    rows = ev.live_event_rows(scored)
    out = path or work_path(spark, "live-events")
    sinks.write_live_events(rows, out)
    return out


def scored_event_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    live = sinks.read_live_events(spark, live_events_table(spark, base_dir))
    return live.select("kafka_partition", "msg_offset", "event_id", "event_time", "ingested_at", "location",
                       "weather", "is_night", "p_severe", "risk_score", "batch_id")


def _live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scored_events(spark, base_dir)
    return ev.live_event_rows(scored)


def live_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    recent = ev.recent_events(_live_rows(spark, base_dir), _instant(DASHBOARD_NOW), minutes=5, cap=2000)
    return ev.live_kpis(recent)


def top_live_events(spark: SparkSession, base_dir: str) -> DataFrame:
    recent = ev.recent_events(_live_rows(spark, base_dir), _instant(DASHBOARD_NOW), minutes=5, cap=2000)
    return ev.top_live_events(recent, k=10)


def live_state_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.live_state_rollup(live_window_risk(spark, base_dir), _instant(DASHBOARD_NOW), minutes=10, k=15)


def live_event_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    path = live_events_table(spark, base_dir)
    sinks.expire_live_events(spark, path, _instant(RETENTION_NOW), ttl_hours=24)
    return sinks.read_live_events(spark, path).select("kafka_partition", "msg_offset", "ingested_at")


def live_windows_table(spark: SparkSession, base_dir: str, path: str | None = None) -> str:
    """Write the live windows, each in the trigger that changed it last, and return their location."""
    kept = ev.kept_rows(scored_events(spark, base_dir), _instant(STREAM_START), lag=1, messages=messages(spark, base_dir))
    out = path or work_path(spark, "live-windows")
    sinks.write_windows(ev.window_risk(kept, last_trigger=True), out)
    return out


def live_table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the files of the live tables' closed dates, and count rows and files of every date."""
    today = date.fromisoformat(RETENTION_NOW[:10])
    tables = [
        ("live_events", live_events_table(spark, base_dir), sinks.LIVE_EVENTS_SCHEMA, "ingest_date"),
        ("live_windows", live_windows_table(spark, base_dir), sinks.LIVE_WINDOWS_SCHEMA, "window_date"),
    ]
    merged = [upkeep.merge_closed_dates(spark, path, schema, day, today).select(F.lit(name).alias("table_name"), "*")
              for name, path, schema, day in tables]
    return merged[0].union(merged[1])


# ---------------------------------------------------------------- weather

def weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_payloads")


def weather_observation_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise the landed replies and upsert them into a fresh observation table."""
    obs = wo.normalize_weather(weather_payloads(spark, base_dir))
    empty = spark.createDataFrame([], obs.schema)
    path = work_path(spark, "weather-observations")
    wo.upsert(empty, obs, ["cell_lat", "cell_lng", "observed_at"]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def wmo_code_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return wo.code_buckets(weather_payloads(spark, base_dir))


def live_weather_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = wo.normalize_weather(weather_payloads(spark, base_dir))
    out = wo.overlay_weather(ev.decode_events(messages(spark, base_dir)), obs, ttl_seconds=900)
    return out.select("kafka_partition", "msg_offset", "temperature_f", "humidity", "visibility_mi",
                      "wind_speed_mph", "precipitation_in", "weather_condition", "weather_bucket", "is_night",
                      "weather_source")


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each reads views named after the landed tables; the tests run them with
# DuckDB (session time zone UTC) and compare with the jobs above.

_DECODED_SQL = """
WITH m AS (
  SELECT * FROM event_messages WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), d AS (
  SELECT kafka_partition, msg_offset, topic, broker_time,
    json_extract_string(msg_value, '$.id') AS id,
    TRY_CAST(json_extract_string(msg_value, '$.event_time') AS TIMESTAMPTZ) AS event_time,
    json_extract_string(msg_value, '$.local_time') AS local_time,
    TRY_CAST(json_extract(msg_value, '$.lat') AS DOUBLE) AS lat,
    TRY_CAST(json_extract(msg_value, '$.lng') AS DOUBLE) AS lng,
    json_extract_string(msg_value, '$.city') AS city,
    json_extract_string(msg_value, '$.state') AS state,
    json_extract_string(msg_value, '$.street') AS street,
    TRY_CAST(json_extract(msg_value, '$.severity_actual') AS INTEGER) AS severity_actual,
    TRY_CAST(json_extract(msg_value, '$.temperature_f') AS DOUBLE) AS temperature_f,
    TRY_CAST(json_extract(msg_value, '$.humidity') AS DOUBLE) AS humidity,
    TRY_CAST(json_extract(msg_value, '$.visibility_mi') AS DOUBLE) AS visibility_mi,
    TRY_CAST(json_extract(msg_value, '$.wind_speed_mph') AS DOUBLE) AS wind_speed_mph,
    TRY_CAST(json_extract(msg_value, '$.precipitation_in') AS DOUBLE) AS precipitation_in,
    json_extract_string(msg_value, '$.weather_condition') AS weather_condition,
    json_extract_string(msg_value, '$.weather_bucket') AS weather_bucket,
    json_extract_string(msg_value, '$.weather_source') AS weather_source,
    TRY_CAST(json_extract(msg_value, '$.is_night') AS INTEGER) AS is_night,
    TRY_CAST(json_extract(msg_value, '$.amenity') AS INTEGER) AS amenity,
    TRY_CAST(json_extract(msg_value, '$.bump') AS INTEGER) AS bump,
    TRY_CAST(json_extract(msg_value, '$.crossing') AS INTEGER) AS crossing,
    TRY_CAST(json_extract(msg_value, '$.give_way') AS INTEGER) AS give_way,
    TRY_CAST(json_extract(msg_value, '$.junction') AS INTEGER) AS junction,
    TRY_CAST(json_extract(msg_value, '$.no_exit') AS INTEGER) AS no_exit,
    TRY_CAST(json_extract(msg_value, '$.railway') AS INTEGER) AS railway,
    TRY_CAST(json_extract(msg_value, '$.roundabout') AS INTEGER) AS roundabout,
    TRY_CAST(json_extract(msg_value, '$.station') AS INTEGER) AS station,
    TRY_CAST(json_extract(msg_value, '$.stop') AS INTEGER) AS stop,
    TRY_CAST(json_extract(msg_value, '$.traffic_calming') AS INTEGER) AS traffic_calming,
    TRY_CAST(json_extract(msg_value, '$.traffic_signal') AS INTEGER) AS traffic_signal
  FROM m
), decoded AS (
  SELECT *, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS _local FROM d
  WHERE event_time IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
), scored AS (
  SELECT *, CAST(least(100, 20 * coalesce(severity_actual, 0) + 10 * coalesce(is_night, 0)
                        + 10 * coalesce(junction, 0)) AS DOUBLE) AS risk_score,
         CAST(floor((epoch_us(broker_time) - epoch_us(TIMESTAMPTZ '2026-07-01 12:00:00+00')) / 60000000.0)
              AS BIGINT) AS batch_id
  FROM decoded
), arrived AS (
  SELECT DISTINCT CAST(floor((epoch_us(broker_time) - epoch_us(TIMESTAMPTZ '2026-07-01 12:00:00+00')) / 60000000.0)
                       AS BIGINT) AS batch_id
  FROM event_messages WHERE broker_time IS NOT NULL
), triggers AS (
  SELECT batch_id, max(event_time) AS mx FROM arrived LEFT JOIN scored USING (batch_id) GROUP BY batch_id
), marks AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                   - INTERVAL 2 MINUTE AS wm FROM triggers
), windows AS (
  SELECT state, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
         count(*) AS events, round(avg(risk_score), 2) AS avg_risk, max(risk_score) AS max_risk,
         count(*) FILTER (WHERE risk_score >= 70) AS high_risk_events
  FROM scored JOIN marks USING (batch_id)
  WHERE wm IS NULL OR time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE > wm
  GROUP BY 1, 2, 3
), recent AS (
  SELECT * FROM scored
  WHERE broker_time > TIMESTAMPTZ '2026-07-01 17:55:00+00' AND broker_time <= TIMESTAMPTZ '2026-07-01 18:00:00+00'
  ORDER BY broker_time DESC, kafka_partition DESC, msg_offset DESC LIMIT 2000
)
"""

EVENT_STREAM_DECODE_SQL = _DECODED_SQL + """
SELECT kafka_partition, msg_offset, id, event_time, local_time, lat, lng, city, state, street, severity_actual,
       temperature_f, humidity, visibility_mi, wind_speed_mph, precipitation_in, weather_condition, weather_bucket,
       weather_source, is_night, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station,
       stop, traffic_calming, traffic_signal, broker_time AS ingested_at,
       CAST(hour(_local) AS INTEGER) AS hour, CAST(dayofweek(_local) + 1 AS INTEGER) AS day_of_week,
       CAST(month(_local) AS INTEGER) AS month
FROM decoded
"""

LIVE_WINDOW_RISK_SQL = _DECODED_SQL + "SELECT * FROM windows"

HIGH_RISK_ALERTS_SQL = _DECODED_SQL + """
SELECT kafka_partition, msg_offset, regexp_replace(topic, '^(.*\\.)?[^.]*$', '\\1alerts') AS topic,
       state AS msg_key, id, event_time, risk_score
FROM scored WHERE risk_score >= 70
"""

ALERT_NOTIFICATIONS_SQL = _DECODED_SQL.rstrip() + """, alerts AS (
  SELECT DISTINCT id, event_time, city, state, street, lat, lng, weather_bucket, severity_actual, risk_score
  FROM scored WHERE risk_score >= 70
), marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY state, city ORDER BY event_time)
                     <= INTERVAL 10 MINUTE, false) AS follows
  FROM alerts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT follows) OVER (PARTITION BY state, city ORDER BY event_time
                                                      ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked
)
SELECT state, city, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS alerts,
       max(risk_score) AS max_risk
FROM numbered GROUP BY state, city, burst
"""

LIVE_KPIS_SQL = _DECODED_SQL + """
SELECT count(*) AS events, avg(risk_score) AS avg_risk, count(*) FILTER (WHERE risk_score >= 70) AS high_risk,
       count(DISTINCT state) AS states
FROM recent
"""

TOP_LIVE_EVENTS_SQL = _DECODED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, broker_time DESC, kafka_partition, msg_offset) AS INTEGER)
       AS rank, id, state, event_time, risk_score
FROM recent ORDER BY risk_score DESC, broker_time DESC, kafka_partition, msg_offset LIMIT 10
"""

LIVE_STATE_ROLLUP_SQL = _DECODED_SQL + """
SELECT state, CAST(sum(events) AS BIGINT) AS events, avg(avg_risk) AS avg_risk FROM windows
WHERE window_start >= TIMESTAMPTZ '2026-07-01 17:50:00+00' AND state IS NOT NULL
GROUP BY state ORDER BY events DESC, state LIMIT 15
"""

_WEATHER_SQL = """
WITH v AS (
  SELECT *, json_extract(body, '$.current') AS cur FROM weather_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.current') = 'OBJECT'
), obs AS (
  SELECT payload_id,
    CAST(round_even(req_lat / 0.25, 0) AS BIGINT) AS cell_lat,
    CAST(round_even(req_lng / 0.25, 0) AS BIGINT) AS cell_lng,
    fetched_at AS observed_at,
    TRY_CAST(json_extract(cur, '$.temperature_2m') AS DOUBLE) AS temperature_f,
    TRY_CAST(json_extract(cur, '$.relative_humidity_2m') AS DOUBLE) AS humidity,
    coalesce(TRY_CAST(json_extract(cur, '$.precipitation') AS DOUBLE), 0.0) AS precipitation_in,
    TRY_CAST(json_extract(cur, '$.wind_speed_10m') AS DOUBLE) AS wind_speed_mph,
    round(TRY_CAST(json_extract(cur, '$.visibility') AS DOUBLE) / 1609.34, 2) AS visibility_mi,
    coalesce(TRY_CAST(json_extract(cur, '$.is_day') AS INTEGER), 1) AS is_day,
    CASE WHEN json_type(cur, '$.weather_code') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(cur, '$.weather_code') AS INTEGER) END AS weather_code
  FROM v
), bucketed AS (
  SELECT *, CASE WHEN weather_code IS NULL THEN 'Unknown'
                 WHEN weather_code IN (0, 1) THEN 'Clear'
                 WHEN weather_code IN (2, 3) THEN 'Cloudy'
                 WHEN weather_code IN (45, 48) THEN 'Fog'
                 WHEN weather_code IN (56, 57, 66, 67, 71, 72, 73, 74, 75, 76, 77, 85, 86) THEN 'Snow'
                 WHEN weather_code IN (51, 52, 53, 54, 55, 61, 62, 63, 64, 65, 80, 81, 82) THEN 'Rain'
                 WHEN weather_code BETWEEN 95 AND 99 THEN 'Thunderstorm'
                 ELSE 'Other' END AS bucket
  FROM obs
)
"""

WMO_CODE_BUCKETS_SQL = _WEATHER_SQL + """
SELECT weather_code, any_value(bucket) AS bucket, count(*) AS payloads FROM bucketed GROUP BY weather_code
"""

WEATHER_OBSERVATION_UPSERT_SQL = _WEATHER_SQL + """
SELECT cell_lat, cell_lng, observed_at, temperature_f, humidity, precipitation_in, wind_speed_mph, visibility_mi,
       is_day, weather_code, bucket
FROM bucketed
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lng, observed_at ORDER BY payload_id DESC) = 1
"""

LIVE_WEATHER_OVERLAY_SQL = _DECODED_SQL.rstrip() + ",\n" + _WEATHER_SQL.strip()[len("WITH"):] + """,
obs_best AS (
  SELECT * FROM bucketed
  QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lng, observed_at ORDER BY payload_id DESC) = 1
), ev AS (
  SELECT *, CAST(round_even(lat / 0.25, 0) AS BIGINT) AS cy, CAST(round_even(lng / 0.25, 0) AS BIGINT) AS cx
  FROM decoded
), j AS (
  SELECT ev.*, o.observed_at AS o_at, o.temperature_f AS o_temp, o.humidity AS o_hum,
         o.visibility_mi AS o_vis, o.wind_speed_mph AS o_wind, o.precipitation_in AS o_prec,
         o.bucket AS o_bucket, o.is_day AS o_day
  FROM ev ASOF LEFT JOIN obs_best o
    ON ev.cy = o.cell_lat AND ev.cx = o.cell_lng AND ev.event_time >= o.observed_at
), h AS (
  SELECT *, o_at IS NOT NULL AND epoch_us(event_time) - epoch_us(o_at) < 900000000 AS hit FROM j
)
SELECT kafka_partition, msg_offset,
  CASE WHEN hit THEN o_temp ELSE temperature_f END AS temperature_f,
  CASE WHEN hit THEN o_hum ELSE humidity END AS humidity,
  CASE WHEN hit THEN o_vis ELSE visibility_mi END AS visibility_mi,
  CASE WHEN hit THEN o_wind ELSE wind_speed_mph END AS wind_speed_mph,
  CASE WHEN hit THEN o_prec ELSE precipitation_in END AS precipitation_in,
  CASE WHEN hit THEN o_bucket ELSE weather_condition END AS weather_condition,
  CASE WHEN hit THEN o_bucket ELSE weather_bucket END AS weather_bucket,
  CASE WHEN hit THEN CAST(1 - o_day AS INTEGER) ELSE is_night END AS is_night,
  CASE WHEN hit THEN 'open-meteo' ELSE weather_source END AS weather_source
FROM h
"""

SCORED_EVENT_SINK_SQL = _DECODED_SQL + """
SELECT kafka_partition, msg_offset, id AS event_id, event_time, broker_time AS ingested_at,
       {'type': 'Point', 'coordinates': [lng, lat]} AS location, weather_bucket AS weather,
       coalesce(is_night = 1, false) AS is_night, round(risk_score / 100.0, 4) AS p_severe, risk_score, batch_id
FROM scored
"""

LIVE_EVENT_RETENTION_SQL = _DECODED_SQL + """
SELECT kafka_partition, msg_offset, broker_time AS ingested_at FROM scored
WHERE broker_time >= TIMESTAMPTZ '2026-07-01 14:00:00+00'
"""

RAW_TO_EVENT_MESSAGES_SQL = """
WITH r AS (
  SELECT *, CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'UTC' END AS tz
  FROM accident_records
  WHERE regexp_full_match(trim(start_lat, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND regexp_full_match(trim(start_lng, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
), e AS (
  SELECT *, timezone(tz, TIMESTAMPTZ '2026-07-01 23:30:00+00') AS local_time FROM r
)
SELECT coalesce(state, '') AS msg_key, id, TIMESTAMPTZ '2026-07-01 23:30:00+00' AS event_time, local_time,
  TRY_CAST(start_lat AS DOUBLE) AS lat, TRY_CAST(start_lng AS DOUBLE) AS lng, city, state, street,
  CASE WHEN regexp_full_match(trim(severity, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(severity, ' ') AS INTEGER) END
    AS severity_actual,
  TRY_CAST(temperature_f AS DOUBLE) AS temperature_f, TRY_CAST(humidity_pct AS DOUBLE) AS humidity,
  TRY_CAST(visibility_mi AS DOUBLE) AS visibility_mi, TRY_CAST(wind_speed_mph AS DOUBLE) AS wind_speed_mph,
  coalesce(TRY_CAST(precipitation_in AS DOUBLE), 0.0) AS precipitation_in, weather_condition,
  CASE WHEN weather_condition IS NULL OR trim(weather_condition, ' ') = '' THEN 'Unknown'
       WHEN regexp_matches(lower(weather_condition), 'thunder|t-storm|tornado|squall') THEN 'Thunderstorm'
       WHEN regexp_matches(lower(weather_condition), 'snow|sleet|ice|freezing|hail|wintry') THEN 'Snow'
       WHEN regexp_matches(lower(weather_condition), 'rain|drizzle|shower') THEN 'Rain'
       WHEN regexp_matches(lower(weather_condition), 'fog|mist|haze|smoke|dust|sand') THEN 'Fog'
       WHEN regexp_matches(lower(weather_condition), 'cloud|overcast') THEN 'Cloudy'
       WHEN regexp_matches(lower(weather_condition), 'clear|fair') THEN 'Clear'
       ELSE 'Other' END AS weather_bucket,
  'historic' AS weather_source,
  CASE WHEN hour(local_time) < 6 OR hour(local_time) >= 19 THEN 1 ELSE 0 END AS is_night,
  coalesce(CAST(amenity = 'True' AS INTEGER), 0) AS amenity, coalesce(CAST(bump = 'True' AS INTEGER), 0) AS bump,
  coalesce(CAST(crossing = 'True' AS INTEGER), 0) AS crossing,
  coalesce(CAST(give_way = 'True' AS INTEGER), 0) AS give_way,
  coalesce(CAST(junction = 'True' AS INTEGER), 0) AS junction,
  coalesce(CAST(no_exit = 'True' AS INTEGER), 0) AS no_exit,
  coalesce(CAST(railway = 'True' AS INTEGER), 0) AS railway,
  coalesce(CAST(roundabout = 'True' AS INTEGER), 0) AS roundabout,
  coalesce(CAST(station = 'True' AS INTEGER), 0) AS station, coalesce(CAST(stop = 'True' AS INTEGER), 0) AS stop,
  coalesce(CAST(traffic_calming = 'True' AS INTEGER), 0) AS traffic_calming,
  coalesce(CAST(traffic_signal = 'True' AS INTEGER), 0) AS traffic_signal
FROM e
"""
