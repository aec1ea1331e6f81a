"""Replaying the export as events, and the weather overlay against a direct search."""

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from crashlens.operators import events as ev
from crashlens.operators import weather_obs as wo
from crashlens.plans import live
from crashlens.schemas import RAW_COLUMNS

NOW = datetime(2026, 7, 1, 23, 30, tzinfo=timezone.utc)


def _raw_row(**values):
    row = {c: None for c in RAW_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def test_events_take_local_wall_clock_and_defaults(spark):
    # Made-up export rows.
    rows = [
        _raw_row(id="E-1", severity="3", start_lat="25.76", start_lng="-80.19", state="FL", timezone="US/Eastern",
                 weather_condition="T-Storm", junction="True", bump="true"),
        _raw_row(id="E-2", severity="x", start_lat="40.0", start_lng="-105.0", state="CO", timezone="Mars/Olympus"),
        _raw_row(id="E-3", severity="2", start_lat="n/a", start_lng="-105.0", state="CO", timezone="US/Mountain"),
        _raw_row(id="E-4", severity=" 2 ", start_lat="47.6", start_lng="-122.3", state=None, timezone=None,
                 precipitation_in="0.2"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = {r["id"]: r for r in ev.to_events(raw, F.lit(NOW)).collect()}
    assert set(out) == {"E-1", "E-2", "E-4"}
    e1 = out["E-1"]
    assert e1["local_time"] == datetime(2026, 7, 1, 19, 30)
    assert e1["is_night"] == 1 and e1["weather_source"] == "historic" and e1["weather_bucket"] == "Thunderstorm"
    assert e1["junction"] == 1 and e1["bump"] == 0 and e1["precipitation_in"] == 0.0
    assert out["E-2"]["severity_actual"] is None
    assert out["E-2"]["local_time"] == datetime(2026, 7, 1, 23, 30)
    assert out["E-4"]["msg_key"] == "" and out["E-4"]["severity_actual"] == 2
    assert out["E-4"]["local_time"] == datetime(2026, 7, 1, 23, 30)
    msgs = ev.event_messages(ev.to_events(raw, F.lit(NOW))).collect()
    assert {m["key"] for m in msgs} == {"FL", "CO", ""}


def _decoded(spark, rows):
    schema = ("kafka_partition int, msg_offset long, event_time timestamp, lat double, lng double, "
              "temperature_f double, humidity double, visibility_mi double, wind_speed_mph double, "
              "precipitation_in double, weather_condition string, weather_bucket string, is_night int, "
              "weather_source string")
    return spark.createDataFrame(rows, schema)


def test_overlay_hit_and_miss(spark):
    t = datetime(2026, 7, 1, 12, 0, tzinfo=timezone.utc)
    # Made-up events and one observation 10 minutes before the first event.
    events = _decoded(spark, [
        (0, 1, t, 40.0, -105.0, 80.0, 20.0, 10.0, 3.0, 0.0, "Fair", "Clear", 1, "historic"),
        (0, 2, datetime(2026, 7, 1, 12, 15, tzinfo=timezone.utc), 40.0, -105.0, 80.0, 20.0, 10.0, 3.0, 0.0,
         "Fair", "Clear", 1, "historic"),
        (0, 3, t, 41.0, -105.0, 80.0, 20.0, 10.0, 3.0, 0.0, "Fair", "Clear", 1, "historic"),
    ])
    obs = spark.createDataFrame(
        [(160, -420, datetime(2026, 7, 1, 11, 50, tzinfo=timezone.utc), 30.0, 90.0, 0.1, 12.0, 0.8, 1, 71, "Snow")],
        "cell_lat long, cell_lng long, observed_at timestamp, temperature_f double, humidity double, "
        "precipitation_in double, wind_speed_mph double, visibility_mi double, is_day int, weather_code int, "
        "bucket string")
    out = {r["msg_offset"]: r for r in wo.overlay_weather(events, obs).collect()}
    hit = out[1]
    assert (hit["temperature_f"], hit["humidity"], hit["visibility_mi"], hit["wind_speed_mph"]) == (30.0, 90.0, 0.8, 12.0)
    assert hit["weather_bucket"] == "Snow" and hit["weather_condition"] == "Snow"
    assert hit["is_night"] == 0 and hit["weather_source"] == "open-meteo"
    # 25 minutes after the observation is past the 900 s freshness limit.
    assert out[2]["weather_source"] == "historic" and out[2]["temperature_f"] == 80.0
    # Another cell.
    assert out[3]["weather_source"] == "historic"


def test_overlay_matches_direct_search(spark, base_dir):
    events = live.event_stream_decode(spark, base_dir)
    obs = wo.normalize_weather(live.weather_payloads(spark, base_dir))
    got = wo.overlay_weather(events, obs).toPandas().set_index(["kafka_partition", "msg_offset"])
    ev_pd = events.toPandas()
    ob_pd = obs.toPandas()
    ev_pd["cy"] = (ev_pd["lat"] / 0.25).round().astype("int64")
    ev_pd["cx"] = (ev_pd["lng"] / 0.25).round().astype("int64")
    hits = 0
    for _, e in ev_pd.iterrows():
        cand = ob_pd[(ob_pd["cell_lat"] == e["cy"]) & (ob_pd["cell_lng"] == e["cx"])]
        age = (e["event_time"] - cand["observed_at"]).dt.total_seconds()
        cand = cand[(age >= 0) & (age < 900)]
        row = got.loc[(e["kafka_partition"], e["msg_offset"])]
        if len(cand):
            best = cand.sort_values("observed_at").iloc[-1]
            hits += 1
            assert row["weather_source"] == "open-meteo"
            assert row["weather_bucket"] == best["bucket"]
            assert pd.isna(row["temperature_f"]) and pd.isna(best["temperature_f"]) or \
                row["temperature_f"] == best["temperature_f"]
        else:
            assert row["weather_source"] == e["weather_source"]
    assert hits > 0


def test_published_events_decode_to_the_same_values(spark, base_dir):
    now = F.lit(datetime(2026, 7, 1, 18, 0, tzinfo=timezone.utc))
    raw = live.accident_records(spark, base_dir)
    obs = wo.normalize_weather(live.weather_payloads(spark, base_dir))
    sent = wo.overlay_weather(ev.to_events(raw, now), obs)
    topic = live.weather_event_publisher(spark, base_dir).select(
        F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("msg_offset"), "msg_value",
        F.current_timestamp().alias("broker_time"))
    columns = [c for c in ev.EVENT_COLUMNS if c != "local_time"]
    read = ev.decode_events(topic).select(*columns)
    sent = sent.select(*columns)
    assert read.count() == sent.count() > 0
    assert read.exceptAll(sent).count() == 0
    assert sent.where("weather_source = 'open-meteo'").count() > 0
