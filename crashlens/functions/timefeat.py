"""Calendar features, durations and wall-clock conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_time_features(df: DataFrame, start: str = "start_time", end: str | None = "end_time") -> DataFrame:
    """Add year, month, hour, day_of_week (1 = Sunday), date and duration_min.

    ``duration_min`` is the signed number of minutes from start to end, NULL
    when either is missing and negative when the end precedes the start.
    """
    s = _col(start)
    out = df.withColumns(
        {
            "year": F.year(s),
            "month": F.month(s),
            "hour": F.hour(s),
            "day_of_week": F.dayofweek(s),
            "date": F.to_date(s),
        }
    )
    if end is not None:
        out = out.withColumn("duration_min", F.timestamp_diff("SECOND", s, _col(end)) / F.lit(60.0))
    return out


def known_zone(tz) -> Column:
    """The zone name when the JVM knows it, else ``'UTC'`` (also for NULL)."""
    z = _col(tz)
    return F.coalesce(F.when(F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), z).isNotNull(), z), F.lit("UTC"))


def local_wall_clock(instant, tz) -> Column:
    """Wall-clock time (timestamp without zone) of an instant in a zone.

    Daylight saving is included; a NULL or unknown zone gives UTC.
    """
    # The cast renders the instant in the session zone; re-base it on UTC.
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(instant).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), known_zone(tz), utc_wall)


def is_night_hour(hour) -> Column:
    """1 when a local hour is before 6 or from 19 on, else 0."""
    h = _col(hour)
    return F.when((h < 6) | (h >= 19), F.lit(1)).otherwise(F.lit(0))
