"""Notifications from alert messages: bursts, late and repeated alerts, restarts.

All alerts below are made up for the test.
"""

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crashlens.operators import notifications as no
from crashlens.streaming import notify

NOON = datetime(2026, 7, 1, 12, tzinfo=timezone.utc)


def _alert(minute, city="Testville", state="CA", risk=80.0, name="made-up"):
    return json.dumps({"id": name, "event_time": (NOON + timedelta(minutes=minute)).isoformat(), "city": city,
                       "state": state, "street": None, "lat": 1.0, "lng": 2.0, "weather_bucket": "Clear",
                       "predicted_severity": 4, "risk_score": risk})


def _minutes(row):
    return tuple(round((row[t] - NOON.timestamp()) / 60, 6) for t in ("first", "last"))


def _found(bursts):
    rows = bursts.select("state", "city", F.unix_micros("first_time").alias("f"), F.unix_micros("last_time").alias("l"),
                         "alerts", "max_risk").collect()
    return sorted((r.state or "", r.city or "", *_minutes({"first": r.f / 1e6, "last": r.l / 1e6}), r.alerts, r.max_risk)
                  for r in rows)


class Follower:
    """Lands alert messages and follows them with a channel that remembers what it got."""

    def __init__(self, spark):
        self.spark, self.root, self.got, self.broken = spark, tempfile.mkdtemp(prefix="crashlens-notify-"), [], False

    def channel(self, new):
        if self.broken:
            raise OSError("the channel is down")
        self.got += _found(new)

    def land(self, *values):
        self.spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/topic")

    def follow(self, checkpoints="cp"):
        stream = self.spark.readStream.schema("value string").parquet(f"{self.root}/topic")
        notify.start_notifications(stream, f"{self.root}/out", f"{self.root}/{checkpoints}", self.channel,
                                   {"availableNow": True}).awaitTermination()
        return _found(notify.read_notifications(self.spark, f"{self.root}/out"))


def test_late_alerts_join_notifications_and_nothing_is_delivered_twice(spark):
    f = Follower(spark)
    f.land(_alert(0), _alert(0), _alert(15, risk=90.0), "no alert", None)
    apart = [("CA", "Testville", 0, 0, 1, 80), ("CA", "Testville", 15, 15, 1, 90)]
    assert f.follow() == apart and sorted(f.got) == apart
    f.land(_alert(7), _alert(0), _alert(2000))
    joined = [("CA", "Testville", 0, 15, 3, 90), ("CA", "Testville", 2000, 2000, 1, 80)]
    assert f.follow() == joined
    assert f.got[2:] == joined[1:]
    assert f.follow() == joined and f.follow("new-checkpoints") == joined
    assert len(f.got) == 3


def test_a_failed_channel_loses_no_notification(spark):
    f = Follower(spark)
    f.land(_alert(0))
    f.broken = True
    with pytest.raises(Exception, match="the channel is down"):
        f.follow()
    f.broken = False
    assert f.follow() == f.got == [("CA", "Testville", 0, 0, 1, 80)]


def test_a_stop_before_the_alerts_are_stored_repeats_no_delivery(spark, monkeypatch):
    f = Follower(spark)
    f.land(_alert(0), _alert(30))
    store = notify._append

    def stop(rows, time, path):
        if path.endswith("alerts"):
            raise OSError("stopped")
        store(rows, time, path)

    monkeypatch.setattr(notify, "_append", stop)
    with pytest.raises(Exception, match="stopped"):
        f.follow()
    monkeypatch.undo()
    assert f.follow() == sorted(f.got) and len(f.got) == 2


def test_bursts_equal_a_walk_over_the_sorted_alerts(spark):
    rng = random.Random(5)
    rows = {(rng.choice(["A", "B", None]), rng.choice(["CA", None]), rng.randrange(-400, 400) * 2.5) for _ in range(300)}
    # Exactly ten minutes apart is one burst; a microsecond more is two.
    rows |= {("Edge", "CA", 0), ("Edge", "CA", 10), ("Edge", "CA", 20 + 1 / 60_000_000)}
    expected, last = [], {}
    for city, state, minute in sorted(rows, key=lambda r: r[2]):
        burst = last.get((city, state))
        if burst is None or minute - burst[3] > 10:
            burst = last[city, state] = [state or "", city or "", minute, minute, 0, 80.0]
            expected.append(burst)
        burst[3], burst[4] = minute, burst[4] + 1
    messages = spark.createDataFrame([(_alert(m, c, s),) for c, s, m in rows] * 2, "value string")
    got = _found(no.alert_bursts(no.different_alerts(messages)))
    assert got == sorted((s, c, round(a, 6), round(b, 6), n, r) for s, c, a, b, n, r in expected)


def test_messages_name_the_place(spark):
    alerts = spark.createDataFrame([(_alert(0),), (_alert(0, None, None),)], "value string")
    messages = no.notification_messages(no.alert_bursts(no.different_alerts(alerts))).collect()
    assert {(m.key, json.loads(m.value)["text"]) for m in messages} == {
        ("CA", "High accident risk in Testville, CA since 2026-07-01 12:00 UTC, up to 80 of 100"),
        ("", "High accident risk in an unknown place since 2026-07-01 12:00 UTC, up to 80 of 100")}


def test_no_alerts_give_no_notifications(spark):
    f = Follower(spark)
    f.land("{}")
    assert f.follow() == [] == f.got
