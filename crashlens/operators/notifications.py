"""Notifications for people: one for each burst of alerts of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 10
ALERT_FIELDS = ("id string, event_time timestamp, city string, state string, street string, lat double, lng double, "
                "weather_bucket string, predicted_severity double, risk_score double")


def different_alerts(messages: DataFrame) -> DataFrame:
    """The alerts in the ``value`` of alert messages, each once however often it was sent.

    Messages that are equal in all ten fields are one alert (NULL equals
    NULL).  Text that is no alert, or has no event time, gives none.
    """
    alerts = messages.select(F.from_json("value", ALERT_FIELDS).alias("alert")).select("alert.*")
    return alerts.where(F.col("event_time").isNotNull()).distinct()


def alert_bursts(alerts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``state, city, first_time, last_time, alerts, max_risk`` of every burst of different alerts.

    Alerts of one state and city at most ``gap_minutes`` apart belong to the
    same burst, and so do those linked through others; NULL is a place of its
    own.  Alerts are first counted in slots as long as the gap, which never
    part a burst, so a busy city reaches the ordering step as a few rows an hour.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("event_time")
    slots = alerts.groupBy("state", "city", (time - F.pmod(time, F.lit(gap))).alias("slot")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count("*").alias("alerts"), F.max("risk_score").alias("max_risk"))
    place = Window.partitionBy("state", "city").orderBy("slot")
    pause = F.unix_micros("first_time") - F.lag(F.unix_micros("last_time")).over(place)
    starts = slots.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    return starts.withColumn("burst", F.sum("starts").over(place)).groupBy("state", "city", "burst").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("alerts").alias("alerts"), F.max("max_risk").alias("max_risk")).drop("burst")


def bursts_without(bursts: DataFrame, known: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The bursts that belong to none of the ``known`` ones: those of the same place are further away than the gap."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    new, old = bursts.alias("new"), known.alias("old")
    return new.join(
        old,
        F.col("new.state").eqNullSafe(F.col("old.state")) & F.col("new.city").eqNullSafe(F.col("old.city"))
        & (F.col("old.first_time") <= F.col("new.last_time") + gap)
        & (F.col("old.last_time") >= F.col("new.first_time") - gap),
        "left_anti")


def notification_messages(bursts: DataFrame) -> DataFrame:
    """Messages of new notifications: key = state (or ``''``), value = its fields and a sentence as JSON."""
    place = F.concat_ws(", ", "city", "state")
    text = F.format_string("High accident risk in %s since %s UTC, up to %.0f of 100",
                           F.when(place == "", "an unknown place").otherwise(place),
                           F.date_format(F.to_utc_timestamp("first_time", F.current_timezone()), "yyyy-MM-dd HH:mm"),
                           F.col("max_risk"))
    value = F.to_json(F.struct("state", "city", "first_time", "last_time", "alerts", "max_risk", text.alias("text")),
                      {"ignoreNullFields": "false"})
    return bursts.select(F.coalesce("state", F.lit("")).alias("key"), value.alias("value"))
