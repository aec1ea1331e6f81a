"""Rules for event messages, changes below null fields and weather texts."""

import json

import pytest
from pyspark.sql import functions as F
from crashlens.operators import changes, events
from crashlens.schemas import EVENT_FIELDS
from crashlens.sources.tables import read_table


@pytest.mark.parametrize("time, rows", [
    ("2026-07-01T12:30:00Z", 1), ("2026-07-01T12:30:00.5+02:00", 1), ("2026", 0), ("2026-07-01", 0), ("12:30", 0),
])
def test_only_full_instants_are_event_times(spark, time, rows):
    value = json.dumps({"id": "made-up", "event_time": time, "lat": 1.0, "lng": 2.0})
    messages = spark.createDataFrame([(0, 1, value)], "kafka_partition int, msg_offset long, msg_value string")
    decoded = events.decode_events(messages.withColumn("broker_time", F.current_timestamp()))
    assert decoded.count() == rows


def test_messages_carry_null_fields(spark):
    kinds = {"event_time": "timestamp", "local_time": "timestamp"}
    columns = [F.lit(None).cast(kinds.get(name, "string")).alias(name) for name, _ in EVENT_FIELDS]
    row = events.event_messages(spark.range(1).select(*columns, F.lit("").alias("msg_key"))).collect()[0].asDict()
    value = next(v for v in row.values() if isinstance(v, str) and v.startswith("{"))
    assert list(json.loads(value)) == [name for name, _ in EVENT_FIELDS]


def test_a_field_below_one_set_to_null_makes_a_new_object():
    patch = changes.compose_updates([("set", '{"road": null}'), ("set", '{"road.city": "B"}')])
    assert json.loads(changes.apply_patches('{"road": {"city": "A", "state": "X"}}', [patch]))["road"] == {"city": "B"}


def test_scans_are_not_redistributed(spark, base_dir):
    plan = read_table(spark, base_dir, "accident_records")._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Repartition" not in plan
