"""Live incident events: replaying the export as messages, decoding the topic,
risk scores, windowed risk, alerts and the dashboard's live figures.

The same transforms serve the stream (see :mod:`crashlens.streaming`) and
batch reads of a landed topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.geo import geojson_point
from crashlens.functions.parsing import is_decimal_text, parse_double, parse_int
from crashlens.functions.timefeat import is_night_hour, local_wall_clock
from crashlens.functions.weather import weather_bucket
from crashlens.schemas import EVENT_FIELDS, EVENT_SCHEMA, ROAD_FLAGS

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
HIGH_RISK = 70.0
#: An ISO 8601 instant: date, time and offset.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


# ---------------------------------------------------------------- replay of the export

def to_events(raw: DataFrame, now: Column) -> DataFrame:
    """Historic export rows re-stamped to the instant ``now`` as live events.

    Rows whose start coordinates are not decimal numbers are skipped; other
    bad numbers become NULL, missing precipitation 0 and flags 0 unless
    exactly ``'True'``.  ``local_time`` is ``now`` on the row's own wall clock
    (UTC for a missing or unknown zone) and decides ``is_night``.
    """
    located = raw.where(is_decimal_text("start_lat") & is_decimal_text("start_lng"))
    local = local_wall_clock(now, F.col("timezone"))
    out = located.select(
        F.coalesce(F.col("state"), F.lit("")).alias("msg_key"),
        F.col("id"),
        now.cast("timestamp").alias("event_time"),
        local.alias("local_time"),
        parse_double("start_lat").alias("lat"),
        parse_double("start_lng").alias("lng"),
        "city", "state", "street",
        parse_int("severity").alias("severity_actual"),
        parse_double("temperature_f").alias("temperature_f"),
        parse_double("humidity_pct").alias("humidity"),
        parse_double("visibility_mi").alias("visibility_mi"),
        parse_double("wind_speed_mph").alias("wind_speed_mph"),
        F.coalesce(parse_double("precipitation_in"), F.lit(0.0)).alias("precipitation_in"),
        "weather_condition",
        weather_bucket("weather_condition").alias("weather_bucket"),
        F.lit("historic").alias("weather_source"),
        is_night_hour(F.hour(local)).alias("is_night"),
        *[F.coalesce((F.col(f) == "True").cast("int"), F.lit(0)).alias(f) for f in ROAD_FLAGS],
    )
    return out


def event_messages(events: DataFrame) -> DataFrame:
    """Keyed messages of events: key = state (or ``''``), value = the 30 fields as JSON.

    Event times carry their offset, and a fraction only if they have one.
    """
    instant = F.regexp_replace(F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"), r"\.000000", "")
    value = F.to_json(
        F.struct(*[
            (instant.alias("event_time") if c == "event_time"
             else F.date_format("local_time", "yyyy-MM-dd HH:mm:ss").alias("local_time") if c == "local_time"
             else F.col(c))
            for c in EVENT_COLUMNS
        ]),
        {"ignoreNullFields": "false"},
    )
    return events.select(F.col("msg_key").alias("key"), value.alias("value"))


# ---------------------------------------------------------------- decoding the topic

def decode_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the landed topic (batch or stream).

    A message gives no row when its event time is missing or not an instant,
    or it has no lat or lng; text that is not JSON, or was cut off, has no
    fields at all.  Of a repeated field the last one counts.  Replays stay.
    Hour, day of week (1 = Sunday) and month come from the local wall clock.
    Columns named in ``keep`` (for example the topic) are carried along.
    """
    parsed = messages.select(
        "kafka_partition", "msg_offset", "broker_time", *keep,
        F.from_json("msg_value", EVENT_SCHEMA).alias("e"),
    )
    fields = [F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_time"]
    typed = parsed.select(
        "kafka_partition", "msg_offset", "broker_time", *keep,
        F.when(F.col("e.event_time").rlike(INSTANT), F.col("e.event_time")).try_cast("timestamp").alias("event_time"),
        *fields,
    ).where(F.col("event_time").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    local = F.try_to_timestamp(F.col("local_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    order = ["kafka_partition", "msg_offset", "id", "event_time", "local_time", "lat", "lng", "city", "state",
             "street", "severity_actual", "temperature_f", "humidity", "visibility_mi", "wind_speed_mph",
             "precipitation_in", "weather_condition", "weather_bucket", "weather_source", "is_night", *ROAD_FLAGS]
    return typed.select(
        *order,
        F.col("broker_time").alias("ingested_at"),
        F.hour(local).alias("hour"),
        F.dayofweek(local).alias("day_of_week"),
        F.month(local).alias("month"),
        *keep,
    )


# ---------------------------------------------------------------- scores

def standin_risk(events: DataFrame) -> DataFrame:
    """A rule-based risk score standing in for the model:
    min(100, 20 * severity + 10 * night + 10 * junction), NULL terms as 0.
    ``predicted_severity`` is the actual severity."""
    s = (F.lit(20) * F.coalesce(F.col("severity_actual"), F.lit(0))
         + F.lit(10) * F.coalesce(F.col("is_night"), F.lit(0))
         + F.lit(10) * F.coalesce(F.col("junction"), F.lit(0)))
    risk = F.least(F.lit(100), s).cast("double")
    return events.withColumns({
        "risk_score": risk,
        "p_severe": F.round(risk / F.lit(100.0), 4),
        "predicted_severity": F.col("severity_actual"),
    })


# ---------------------------------------------------------------- windows and lateness

def trigger_of(ts: Column, start: Column, every_seconds: int = 60) -> Column:
    """Index of the micro-batch a row arrives in: whole trigger intervals since ``start``."""
    return F.floor((F.unix_micros(ts) - F.unix_micros(start)) / F.lit(every_seconds * 1_000_000)).cast("bigint")


def replay_watermark(scored: DataFrame, start: Column, every_seconds: int = 60,
                     delay_seconds: int = 120, lag: int = 0, messages: DataFrame | None = None) -> DataFrame:
    """Rows tagged with their trigger and the watermark that judges them late.

    With ``lag=0`` the watermark of a trigger is the latest event time seen
    in all earlier triggers minus the delay.  Spark's stateful operators
    judge late input against the watermark of the previous batch (and evict
    state with the current one); ``lag=1`` reproduces that.  The per-trigger
    table has one row per interval.  With ``messages``, the topic that the
    rows come from, intervals whose messages gave no row are triggers too.
    """
    tagged = scored.withColumn("batch_id", trigger_of(F.col("ingested_at"), start, every_seconds))
    per_trigger = tagged.groupBy("batch_id").agg(F.max("event_time").alias("_max"))
    if messages is not None:
        arrived = messages.where(F.col("broker_time").isNotNull()).select(
            trigger_of(F.col("broker_time"), start, every_seconds).alias("batch_id")).distinct()
        per_trigger = arrived.join(per_trigger, "batch_id", "left")
    wm = per_trigger.select(
        "batch_id",
        (F.max("_max").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1 - lag))
         - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    )
    return tagged.join(wm, "batch_id", "left")


def window_risk(rows: DataFrame, window: str = "1 minute", threshold: float = HIGH_RISK,
                last_trigger: bool = False) -> DataFrame:
    """Per state and tumbling event-time window: events, mean risk (2
    decimals), maximum risk and events at or above the threshold; with
    ``last_trigger``, also the ``batch_id`` of the last trigger that added a row."""
    g = rows.groupBy("state", F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
        F.count(F.when(F.col("risk_score") >= threshold, 1)).alias("high_risk_events"),
        *([F.max("batch_id").alias("batch_id")] if last_trigger else []),
    )
    return g.select(
        "state", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events",
        F.round("avg_risk", 2).alias("avg_risk"), F.col("max_risk").cast("double"), "high_risk_events",
        *(["batch_id"] if last_trigger else []),
    )


def kept_rows(scored: DataFrame, start: Column, window: str = "1 minute", every_seconds: int = 60,
              delay_seconds: int = 120, lag: int = 0, messages: DataFrame | None = None) -> DataFrame:
    """The rows of a replayed stream that are not late: those whose window ends
    after the watermark that judges them (see :func:`replay_watermark`)."""
    tagged = replay_watermark(scored, start, every_seconds, delay_seconds, lag, messages)
    w_end = F.window("event_time", window)["end"]
    return tagged.where(F.col("watermark").isNull() | (w_end > F.col("watermark")))


def replay_window_risk(scored: DataFrame, start: Column, window: str = "1 minute", every_seconds: int = 60,
                       delay_seconds: int = 120, threshold: float = HIGH_RISK, lag: int = 0,
                       messages: DataFrame | None = None) -> DataFrame:
    """Final windowed risk of a stream replayed in triggers of
    ``every_seconds`` of arrival time, without late rows (see :func:`kept_rows`)."""
    kept = kept_rows(scored, start, window, every_seconds, delay_seconds, lag, messages)
    return window_risk(kept, window, threshold)


# ---------------------------------------------------------------- sinks and alerts

def alerts_topic(topic: Column) -> Column:
    """The input topic with its last dot-separated segment replaced by ``alerts``."""
    return F.regexp_replace(topic, r"^(.*\.)?[^.]*$", "$1alerts")


def high_risk_alerts(scored: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """One alert message per event at or above the threshold (late rows and replays too)."""
    hot = scored.where(F.col("risk_score") >= threshold)
    value = F.to_json(F.struct("id", "event_time", "city", "state", "street", "lat", "lng", "weather_bucket",
                               "predicted_severity", "risk_score"),
                      {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return hot.select(
        "kafka_partition", "msg_offset", alerts_topic(F.col("topic")).alias("topic"),
        F.col("state").alias("msg_key"), "id", "event_time", "risk_score", value.alias("value"),
    )


def live_event_rows(scored: DataFrame) -> DataFrame:
    """The live-events table shape of scored events (the batch id is kept when present)."""
    extra = ["batch_id"] if "batch_id" in scored.columns else []
    return scored.select(
        "kafka_partition", "msg_offset",
        F.col("id").alias("event_id"), "event_time", "ingested_at",
        geojson_point("lat", "lng").alias("location"),
        "city", "state", "street",
        F.col("weather_bucket").alias("weather"), "weather_source",
        F.coalesce(F.col("is_night") == 1, F.lit(False)).alias("is_night"),
        F.col("predicted_severity").cast("int"), F.col("severity_actual").cast("int"),
        F.round("p_severe", 4).alias("p_severe"), F.col("risk_score").cast("double"),
        *extra,
    )


# ---------------------------------------------------------------- dashboard figures

def recent_events(live: DataFrame, now: Column, minutes: int = 5, cap: int | None = 2000) -> DataFrame:
    """Events ingested in (now - minutes, now], the newest ``cap`` of them."""
    start = now - F.make_interval(mins=F.lit(minutes))
    r = live.where((F.col("ingested_at") > start) & (F.col("ingested_at") <= now))
    if cap is None:
        return r
    return r.orderBy(F.col("ingested_at").desc(), F.col("kafka_partition").desc(), F.col("msg_offset").desc()).limit(cap)


def live_kpis(recent: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    return recent.agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("risk_score").alias("avg_risk"),
        F.count(F.when(F.col("risk_score") >= threshold, 1)).alias("high_risk"),
        F.count_distinct("state").alias("states"),
    )


def top_live_events(recent: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("risk_score").desc(), F.col("ingested_at").desc(), F.col("kafka_partition").asc(),
             F.col("msg_offset").asc()]
    top = recent.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("event_id").alias("id"), "state", "event_time", "risk_score",
    )


def live_state_rollup(windows: DataFrame, now: Column, minutes: int = 10, k: int = 15,
                      weighted: bool = False) -> DataFrame:
    """Per state over windows starting in the last ``minutes``: total events
    and the mean of window averages (each window once, unless ``weighted``)."""
    w = windows.where((F.col("window_start") >= now - F.make_interval(mins=F.lit(minutes))) & F.col("state").isNotNull())
    avg = (F.sum(F.col("avg_risk") * F.col("events")) / F.sum("events")) if weighted else F.avg("avg_risk")
    g = w.groupBy("state").agg(F.sum("events").alias("events"), avg.alias("avg_risk"))
    return g.orderBy(F.col("events").desc(), F.col("state").asc()).limit(k)


def retain(live: DataFrame, now: Column, ttl_hours: int = 24) -> DataFrame:
    """Rows ingested at or after ``now - ttl``."""
    return live.where(F.col("ingested_at") >= now - F.make_interval(hours=F.lit(ttl_hours)))
