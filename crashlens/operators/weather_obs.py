"""Landed weather-service replies: observations per grid cell, upserts, and
the as-of overlay of fresh observations on live events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.geo import cell_index
from crashlens.functions.weather import wmo_bucket
from crashlens.schemas import WEATHER_CURRENT_SCHEMA

CELL_DEG = 0.25
METRES_PER_MILE = 1609.34
OBS_COLUMNS = ["temperature_f", "humidity", "precipitation_in", "wind_speed_mph", "visibility_mi", "is_day",
               "weather_code", "bucket"]


def valid_replies(payloads: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is JSON with an object ``current``;
    adds the typed ``current`` struct and presence flags of two fields."""
    body = F.try_parse_json("body")
    cur_kind = F.schema_of_variant(F.try_variant_get(body, "$.current", "variant"))
    parsed = payloads.select(
        "*",
        F.from_json("body", T.StructType([T.StructField("current", WEATHER_CURRENT_SCHEMA)])).alias("_j"),
        cur_kind.alias("_kind"),
    )
    return parsed.where(
        (F.col("http_status") == 200) & F.col("_kind").isNotNull() & F.col("_kind").startswith("OBJECT")
    )


def normalize_weather(payloads: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Observations: one per (cell_lat, cell_lng, observed_at), the reply with
    the largest payload id winning.  Visibility in miles (2 decimals),
    missing precipitation 0, missing ``is_day`` 1, bucket from the code."""
    v = valid_replies(payloads)
    c = F.col("_j.current")
    obs = v.select(
        "payload_id",
        cell_index("req_lat", cell_deg).alias("cell_lat"),
        cell_index("req_lng", cell_deg).alias("cell_lng"),
        F.col("fetched_at").alias("observed_at"),
        c["temperature_2m"].alias("temperature_f"),
        c["relative_humidity_2m"].alias("humidity"),
        F.coalesce(c["precipitation"], F.lit(0.0)).alias("precipitation_in"),
        c["wind_speed_10m"].alias("wind_speed_mph"),
        F.round(c["visibility"] / F.lit(METRES_PER_MILE), 2).alias("visibility_mi"),
        F.coalesce(c["is_day"], F.lit(1)).alias("is_day"),
        c["weather_code"].alias("weather_code"),
        wmo_bucket(c["weather_code"]).alias("bucket"),
    )
    # Latest landing per key; repeated landings are identical and collapse.
    best = obs.groupBy("cell_lat", "cell_lng", "observed_at").agg(
        F.max(F.struct("payload_id", *OBS_COLUMNS)).alias("b")
    )
    return best.select("cell_lat", "cell_lng", "observed_at", *[F.col(f"b.{x}").alias(x) for x in OBS_COLUMNS])


def code_buckets(payloads: DataFrame) -> DataFrame:
    """Replies per weather code among valid replies (repeats counted), with the bucket."""
    v = valid_replies(payloads).select(F.col("_j.current.weather_code").alias("weather_code"))
    return v.groupBy("weather_code").agg(F.count(F.lit(1)).alias("payloads")).select(
        "weather_code", wmo_bucket("weather_code").alias("bucket"), "payloads"
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` with matched keys replaced by ``updates``; new keys added.

    Keys compare NULL-safe.  The result is a new table version; write it to
    a new location rather than over the version being read.
    """
    cols = target.columns
    t = target.withColumn("_src", F.lit(0))
    u = updates.select(*cols).withColumn("_src", F.lit(1))
    both = t.unionByName(u)
    # Per key, the update (source 1) wins over the current row (source 0).
    best = both.groupBy(*keys).agg(F.max(F.struct("_src", *[c for c in cols if c not in keys])).alias("b"))
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in cols if c not in keys]).select(*cols)


def validity_intervals(obs: DataFrame, ttl_seconds: int = 900) -> DataFrame:
    """Each observation's interval of use: from its time until the cell's
    next observation or until it is ``ttl_seconds`` old, whichever is first.

    Intervals of one cell never overlap, so an event falls in at most one.
    """
    nxt = F.lead("observed_at").over(Window.partitionBy("cell_lat", "cell_lng").orderBy("observed_at"))
    expiry = F.col("observed_at") + F.make_interval(secs=F.lit(ttl_seconds))
    return obs.withColumns({
        "valid_from": F.col("observed_at"),
        "valid_to": F.when(nxt.isNull(), expiry).otherwise(F.least(nxt, expiry)),
    })


def overlay_weather(events: DataFrame, obs: DataFrame, ttl_seconds: int = 900,
                    cell_deg: float = CELL_DEG) -> DataFrame:
    """As-of join: each event takes the latest observation of its cell that
    is at or before the event time and less than ``ttl_seconds`` older.

    Observations become validity intervals; an interval spans at most two
    time buckets of ``ttl_seconds``, so it is listed under both and events
    join on (cell, bucket) with a range condition.  Each event meets at most
    one interval, so the left join needs no aggregation and also works for a
    stream against the static observation table.  On a hit the readings,
    condition, bucket, night flag and source come from the observation; on
    a miss the event is unchanged.
    """
    step = F.lit(ttl_seconds * 1_000_000)
    iv = validity_intervals(obs, ttl_seconds)
    first_b = F.floor(F.unix_micros("valid_from") / step)
    last_b = F.floor((F.unix_micros("valid_to") - F.lit(1)) / step)
    ob = iv.select(
        F.col("cell_lat").alias("_cy"), F.col("cell_lng").alias("_cx"),
        F.explode(F.sequence(first_b, last_b)).alias("_tb"),
        F.struct("valid_from", "valid_to", *OBS_COLUMNS).alias("_o"),
    )
    ev = events.select(
        "*",
        cell_index("lat", cell_deg).alias("_cy"),
        cell_index("lng", cell_deg).alias("_cx"),
        F.floor(F.unix_micros("event_time") / step).alias("_tb"),
    )
    cond = (
        (ev["_cy"] == ob["_cy"]) & (ev["_cx"] == ob["_cx"]) & (ev["_tb"] == ob["_tb"])
        & (ev["event_time"] >= ob["_o.valid_from"]) & (ev["event_time"] < ob["_o.valid_to"])
    )
    j = ev.join(ob, cond, "left")
    hit = ob["_o"].isNotNull()
    o = ob["_o"]

    def pick(name: str, value):
        return F.when(hit, value).otherwise(ev[name]).alias(name)

    replaced = {
        "temperature_f": pick("temperature_f", o["temperature_f"]),
        "humidity": pick("humidity", o["humidity"]),
        "visibility_mi": pick("visibility_mi", o["visibility_mi"]),
        "wind_speed_mph": pick("wind_speed_mph", o["wind_speed_mph"]),
        "precipitation_in": pick("precipitation_in", o["precipitation_in"]),
        "weather_condition": pick("weather_condition", o["bucket"]),
        "weather_bucket": pick("weather_bucket", o["bucket"]),
        "is_night": pick("is_night", (F.lit(1) - o["is_day"]).cast("int")),
        "weather_source": pick("weather_source", F.lit("open-meteo")),
    }
    return j.select(*[replaced.get(c, ev[c]) for c in events.columns])
