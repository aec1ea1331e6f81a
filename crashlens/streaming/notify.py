"""Delivery of notifications from the stream of alert messages.

Two tables lie below the output folder.  ``alerts`` holds every different
alert once, by day, and ``delivered`` the notifications handed to the channel.
Notifications as they stand now are read from the alerts, so late alerts
count like all others and may join two notifications into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators import notifications as no

Channel = Callable[[DataFrame], None]

_ALERTS = f"{no.ALERT_FIELDS}, day date"
_DELIVERED = ("state string, city string, first_time timestamp, last_time timestamp, alerts bigint, max_risk double, "
              "day date")


def message_channel(sink: dict) -> Channel:
    """A channel that writes notifications as keyed JSON messages.

    ``sink`` names the writer: ``{"format": "kafka", "topic": ...,
    "kafka.bootstrap.servers": ...}`` or a file format with a ``path``.
    """
    def deliver(notifications: DataFrame) -> None:
        options = dict(sink)
        writer = no.notification_messages(notifications).write.format(options.pop("format", "json"))
        writer.mode("append").options(**options).save()
    return deliver


def start_notifications(messages: DataFrame, out_dir: str, checkpoint_dir: str, channel: Channel,
                        trigger: dict | None = None, gap_minutes: int = no.GAP_MINUTES) -> StreamingQuery:
    """Follow alert messages (column ``value``) and hand each new notification to ``channel``.

    The channel gets a DataFrame with the columns of
    :func:`crashlens.operators.notifications.alert_bursts`, as far as the
    alerts have come in; later alerts of a notification are stored but not
    delivered.  What was delivered is not delivered again, neither after a
    restart nor with new checkpoints.  Only a stop between the channel's work
    and the note of it, or within either, repeats the notifications of that trigger.
    One query at a time may write to an output folder.
    """
    spark, out = messages.sparkSession, out_dir.rstrip("/")
    for name, schema in (("alerts", _ALERTS), ("delivered", _DELIVERED)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("day").parquet(f"{out}/{name}")
    return (
        messages.select("value").writeStream.foreachBatch(_batch_writer(out, channel, gap_minutes))
        .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"processingTime": "1 minute"}))
        .queryName("notifications").start()
    )


def read_notifications(spark: SparkSession, out_dir: str, gap_minutes: int = no.GAP_MINUTES) -> DataFrame:
    """All notifications as they stand, from every alert stored so far."""
    return no.alert_bursts(spark.read.schema(_ALERTS).parquet(f"{out_dir.rstrip('/')}/alerts"), gap_minutes)


def _day(time: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86400)).cast("int"))


def _batch_writer(out: str, channel: Channel, gap_minutes: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = no.different_alerts(batch).persist()
        span = arrived.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first()
        if span[0] is not None:
            # Equal alerts have equal times, and alerts further away than the gap can't touch a new burst.
            gap = gap_minutes * 60_000_000
            since, until = F.timestamp_micros(F.lit(span[0] - gap)), F.timestamp_micros(F.lit(span[1] + gap))
            stored = spark.read.schema(_ALERTS).parquet(f"{out}/alerts").where(
                F.col("day").between(_day(since), _day(until)) & F.col("event_time").between(since, until)).drop("day")
            delivered = spark.read.schema(_DELIVERED).parquet(f"{out}/delivered").where(
                (F.col("day") >= _day(since)) & (F.col("last_time") >= since) & (F.col("first_time") <= until)).drop("day")
            fresh = arrived.subtract(stored).persist()
            known = no.alert_bursts(stored, gap_minutes).union(delivered)
            new = no.bursts_without(no.alert_bursts(fresh, gap_minutes), known, gap_minutes).persist()
            # The alerts are stored last: after a stop before that, the repeated trigger finds them new again.
            if not new.isEmpty():
                channel(new)
                _append(new, F.col("last_time"), f"{out}/delivered")
            _append(fresh, F.col("event_time"), f"{out}/alerts")
            new.unpersist()
            fresh.unpersist()
        arrived.unpersist()
    return write


def _append(rows: DataFrame, time: Column, path: str) -> None:
    rows.withColumn("day", _day(time)).write.mode("append").partitionBy("day").parquet(path)
