"""The streaming pipeline against its batch replay, lateness and restarts.

All messages below are made up for the test.
"""

import json
import tempfile
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F

from crashlens.operators import events as ev
from crashlens.plans import live
from crashlens.schemas import MESSAGE_SCHEMA, ROAD_FLAGS
from crashlens.streaming import pipeline, sinks, upkeep

START = datetime(2026, 7, 1, 12, 0, 0, tzinfo=timezone.utc)


def _event(i, t, state, sev, junction=0, night=0, lat=34.0, lng=-118.0):
    body = {"id": f"T-{i}", "event_time": t, "local_time": "2026-07-01 05:00:00", "lat": lat, "lng": lng,
            "city": "Testville", "state": state, "street": "Main St", "severity_actual": sev,
            "temperature_f": 70.0, "humidity": 50.0, "visibility_mi": 10.0, "wind_speed_mph": 3.0,
            "precipitation_in": 0.0, "weather_condition": "Fair", "weather_bucket": "Clear",
            "weather_source": "historic", "is_night": night}
    body.update({f: 0 for f in ROAD_FLAGS})
    body["junction"] = junction
    return json.dumps(body)


def _messages():
    def at(minute, second):
        return datetime(2026, 7, 1, 12, minute, second, tzinfo=timezone.utc)

    rows = [
        # minute 0
        (0, 0, "incidents.live", "CA", _event(1, "2026-07-01T12:00:10+00:00", "CA", 3), at(0, 11)),
        (1, 0, "incidents.live", "TX", _event(2, "2026-07-01T12:00:30+00:00", "TX", 4, junction=1), at(0, 31)),
        # minute 1: pushes the newest event time to 12:10:05
        (2, 0, "incidents.live", "CA", _event(3, "2026-07-01T12:01:20+00:00", "CA", 2), at(1, 21)),
        (3, 0, "incidents.live", "CA", _event(4, "2026-07-01T12:10:05+00:00", "CA", 3, night=1), at(1, 40)),
        # minute 2: one row inside the watermark, one too late, one bad, one unlocated
        (4, 0, "incidents.live", "CA", _event(5, "2026-07-01T12:08:30+00:00", "CA", 2), at(2, 5)),
        (5, 0, "incidents.live", "TX", _event(6, "2026-07-01T12:00:20+00:00", "TX", 4), at(2, 10)),
        (6, 0, "incidents.live", "TX", '{"id": "T-7", "event_time": "2026-07-01T12:02', at(2, 20)),
        (7, 0, "incidents.live", "", _event(8, "2026-07-01T12:02:00+00:00", None, 2, lat=None), at(2, 30)),
        # minute 3: a replay of the first message under a new offset
        (8, 0, "incidents.live", "CA", _event(1, "2026-07-01T12:00:10+00:00", "CA", 3), at(3, 1)),
    ]
    return rows


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for minute in range(4):
        part = df.where(ev.trigger_of(F.col("broker_time"), F.lit(START)) == minute)
        part.coalesce(1).write.parquet(f"{folder}/minute={minute:03d}")
    return df


def test_stream_matches_batch_replay(spark):
    spark.conf.set("spark.sql.streaming.schemaInference", "false")
    root = tempfile.mkdtemp(prefix="crashlens-stream-")
    src = f"{root}/topic"
    batch = _land(spark, _messages(), src)
    stream = pipeline.read_event_stream(spark, f"{src}/*", fmt="parquet", max_files_per_trigger=1)
    queries = pipeline.start_live_pipeline(stream, f"{root}/out", f"{root}/cp", trigger={"availableNow": True})
    pipeline.run_available(queries)

    scored = ev.standin_risk(ev.decode_events(batch))
    # The engine judges late rows against the previous batch's watermark.
    expected = ev.replay_window_risk(scored, F.lit(START), lag=1)
    got = sinks.read_windows(spark, f"{root}/out/live_windows")
    cols = ["state", "window_start", "events", "avg_risk", "max_risk", "high_risk_events"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())

    live = sinks.read_live_events(spark, f"{root}/out/live_events")
    assert live.count() == scored.count() == 7
    alerts = spark.read.parquet(f"{root}/out/alerts")
    assert alerts.count() == scored.where("risk_score >= 70").count()
    assert {r["topic"] for r in alerts.collect()} == {"incidents.alerts"}

    # A restart from the checkpoints finds nothing new and duplicates nothing.
    again = pipeline.start_live_pipeline(
        pipeline.read_event_stream(spark, f"{src}/*", fmt="parquet", max_files_per_trigger=1),
        f"{root}/out", f"{root}/cp", trigger={"availableNow": True})
    pipeline.run_available(again)
    assert sinks.read_live_events(spark, f"{root}/out/live_events").count() == 7


def test_replay_drops_rows_behind_the_watermark(spark):
    batch = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    scored = ev.standin_risk(ev.decode_events(batch))
    out = ev.replay_window_risk(scored, F.lit(START))
    by_key = {(r["state"], r["window_start"].minute): r["events"] for r in out.collect()}
    # 12:00:20 (TX) arrives when the watermark is 12:08:05: its window is closed.
    assert by_key[("TX", 0)] == 1
    # 12:08:30 (CA) arrives late but its window is still open.
    assert by_key[("CA", 8)] == 1
    # The replay of the first message arrives after its window closed.
    assert by_key[("CA", 0)] == 1


def test_landed_topic_is_judged_one_trigger_behind(spark):
    def events(rows):
        root = tempfile.mkdtemp(prefix="crashlens-late-")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/event_messages.parquet")
        return {(r["state"], r["window_start"].minute): r["events"] for r in live.live_window_risk(spark, root).collect()}

    # 12:00:20 (TX) arrives in minute 2 and is judged by the watermark after minute 0, the replay by that after minute 1.
    late = events(_messages())
    assert late[("TX", 0)] == 2 and late[("CA", 0)] == 1
    # Minute 2 is a trigger even if none of its messages gives an event.
    assert events([r for r in _messages() if r[0] not in (4, 5)])[("CA", 0)] == 1


def test_replayed_batch_replaces_its_output(spark):
    root = tempfile.mkdtemp(prefix="crashlens-sink-")
    batch = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    rows = ev.live_event_rows(ev.standin_risk(ev.decode_events(batch)))
    write = sinks.live_events_batch_writer(f"{root}/live", "run-1")
    write(rows, 5)
    write(rows, 5)
    assert sinks.read_live_events(spark, f"{root}/live").count() == rows.count()


def test_new_checkpoints_keep_stored_events_and_supersede_windows(spark):
    root = tempfile.mkdtemp(prefix="crashlens-runs-")
    first, second = _messages()[:3], _messages()[:2]
    # Made up for the test: the second run sees another event in the first one's window.
    second[1] = (20, 0, "incidents.live", "CA", _event(20, "2026-07-01T12:00:40+00:00", "CA", 4), second[1][5])
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/{name}/part")
        for _ in range(2):  # the second start resumes from the checkpoints
            stream = pipeline.read_event_stream(spark, f"{root}/{name}/*")
            pipeline.run_available(pipeline.start_live_pipeline(
                stream, f"{root}/out", f"{root}/cp-{name}", trigger={"availableNow": True}))
    live = [r["event_id"] for r in sinks.read_live_events(spark, f"{root}/out/live_events").collect()]
    assert sorted(live) == ["T-1", "T-1", "T-2", "T-20", "T-3"]
    windows = {(r["state"], r["window_start"].minute): r["events"]
               for r in sinks.read_windows(spark, f"{root}/out/live_windows").collect()}
    assert windows == {("CA", 0): 2, ("TX", 0): 1, ("CA", 1): 1}


def test_retention_rewrites_only_expired_dates(spark):
    root = tempfile.mkdtemp(prefix="crashlens-ttl-")
    batch = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    rows = ev.live_event_rows(ev.standin_risk(ev.decode_events(batch))).withColumn(
        "batch_id", ev.trigger_of(F.col("ingested_at"), F.lit(START)))
    sinks.write_live_events(rows, f"{root}/live")
    now = F.lit(datetime(2026, 7, 2, 12, 1, 30, tzinfo=timezone.utc))
    sinks.expire_live_events(spark, f"{root}/live", now, ttl_hours=24)
    left = sinks.read_live_events(spark, f"{root}/live")
    assert left.where("ingested_at < timestamp'2026-07-01 12:01:30'").count() == 0
    assert left.count() == rows.where("ingested_at >= timestamp'2026-07-01 12:01:30'").count()
    sinks.expire_live_events(spark, f"{root}/live", now, ttl_hours=24)
    assert sinks.read_live_events(spark, f"{root}/live").count() == left.count()


def test_stream_overlays_observed_weather(spark):
    root = tempfile.mkdtemp(prefix="crashlens-overlay-")
    src = f"{root}/topic"
    _land(spark, _messages(), src)
    # A made-up observation for the events' cell, eight minutes before 12:01:20.
    obs = spark.createDataFrame(
        [(136, -472, datetime(2026, 7, 1, 11, 55, tzinfo=timezone.utc), 30.0, 90.0, 0.1, 12.0, 0.8, 0, 71, "Snow")],
        "cell_lat long, cell_lng long, observed_at timestamp, temperature_f double, humidity double, "
        "precipitation_in double, wind_speed_mph double, visibility_mi double, is_day int, weather_code int, "
        "bucket string")
    stream = pipeline.read_event_stream(spark, f"{src}/*", fmt="parquet", max_files_per_trigger=1)
    queries = pipeline.start_live_pipeline(stream, f"{root}/out", f"{root}/cp", trigger={"availableNow": True},
                                           observations=obs)
    pipeline.run_available(queries)
    live = {r["event_id"]: r for r in sinks.read_live_events(spark, f"{root}/out/live_events").collect()}
    # 12:00:10 and 12:00:30 are within 15 minutes of 11:55; 12:10:05 is not.
    assert live["T-1"]["weather"] == "Snow" and live["T-1"]["is_night"] is True
    assert live["T-1"]["weather_source"] == "open-meteo"
    assert live["T-4"]["weather_source"] == "historic"


def test_merging_closed_dates_changes_no_row(spark):
    root = tempfile.mkdtemp(prefix="crashlens-merge-")
    batch = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    rows = ev.live_event_rows(ev.standin_risk(ev.decode_events(batch)))
    path = f"{root}/live"
    write = sinks.live_events_batch_writer(path, "run-1")
    for minute in range(4):
        write(rows.where(F.minute("ingested_at") == minute), minute)
    next_day = rows.limit(2).withColumn("ingested_at", F.lit(datetime(2026, 7, 2, 1, tzinfo=timezone.utc)))
    write(next_day, 9)

    def read():
        return sorted(map(repr, sinks.read_live_events(spark, path).collect()))

    def merge():
        done = upkeep.merge_closed_dates(spark, path, sinks.LIVE_EVENTS_SCHEMA, "ingest_date", date(2026, 7, 2)).collect()
        return {r["date"].day: (r["table_rows"], r["files_before"], r["files_after"]) for r in done}

    before = read()
    first = merge()
    assert first[1][0] == 7 and first[1][1] >= 4 and first[1][2] == 1 and first[2][1] == first[2][2]
    assert read() == before
    files = {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}
    assert merge()[1] == (7, 1, 1)
    assert {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")} == files
    # A repeated trigger replaces its own rows, here with one row less; the next run merges them again.
    again = rows.where(F.minute("ingested_at") == 1).limit(1)
    write(again, 1)
    assert len(read()) == len(before) - 1
    assert merge()[1][0] == 6 and merge()[1] == (6, 1, 1) and len(read()) == len(before) - 1
    # Expired rows do not come back from the merged copy.
    now = F.lit(datetime(2026, 7, 2, 12, 1, 30, tzinfo=timezone.utc))
    left = rows.where("ingested_at >= timestamp'2026-07-01 12:01:30'").count() + 2
    sinks.expire_live_events(spark, path, now, ttl_hours=24)
    assert len(read()) in (left, left - 1)
    assert sinks.read_live_events(spark, path).where("ingested_at < timestamp'2026-07-01 12:01:30'").count() == 0


def test_both_live_tables_are_merged(spark, base_dir):
    done = {(r["table_name"], str(r["date"])): r for r in live.live_table_compaction(spark, base_dir).collect()}
    assert set(done) == {("live_events", "2026-07-01"), ("live_windows", "2026-07-01")}
    assert done["live_events", "2026-07-01"]["table_rows"] == live.scored_event_sink(spark, base_dir).count()
    assert done["live_windows", "2026-07-01"]["table_rows"] == live.live_window_risk(spark, base_dir).count()
    assert all(r["files_before"] > 100 and r["files_after"] == 1 for r in done.values())
