"""Raw CSV text lines: classification, the 46-field parse and the narrow record.

Validity is decided once per line here, so every line-based report agrees
on which lines count.  A line is a header when it starts with ``ID,``; a
data line is ``ok`` when it has exactly 46 fields, an integer severity 1-4,
an hour 0-23 in characters 12-13 of the start time and a non-blank state;
everything else (short and long rows, junk, empty lines) is ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.csv_fields import with_csv_fields
from crashlens.functions.parsing import INTEGER_TEXT, control_trim
from crashlens.functions.weather import weather_bucket
from crashlens.schemas import RAW_COLUMNS

N_FIELDS = len(RAW_COLUMNS)
_POS = {name: i for i, name in enumerate(RAW_COLUMNS)}


def _field(fields: Column, name: str) -> Column:
    return F.get(fields, _POS[name])


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (array of text) and ``status`` (header / ok / malformed),
    plus the narrow-record columns severity, hour, street, city, state and
    weather_bucket (meaningful on ok lines)."""
    with_fields = with_csv_fields(lines, line_col, "fields")
    f = F.col("fields")
    sev_text = control_trim(_field(f, "severity"))
    start_text = control_trim(_field(f, "start_time"))
    hour_text = F.substring(start_text, 12, 2)
    state = control_trim(_field(f, "state"))
    severity = F.when(sev_text.rlike(INTEGER_TEXT), sev_text.try_cast("int"))
    hour = F.when((F.length(start_text) >= 13) & hour_text.rlike(INTEGER_TEXT), hour_text.try_cast("int"))
    ok = (
        (F.size(f) == N_FIELDS)
        & F.coalesce(severity.between(1, 4), F.lit(False))
        & F.coalesce(hour.between(0, 23), F.lit(False))
        & (F.coalesce(F.length(state), F.lit(0)) > 0)
    )
    status = (
        F.when(F.col(line_col).startswith("ID,"), F.lit("header"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return with_fields.select(
        "*",
        status.alias("status"),
        severity.alias("severity"),
        hour.alias("hour"),
        control_trim(_field(f, "street")).alias("street"),
        control_trim(_field(f, "city")).alias("city"),
        state.alias("state"),
        weather_bucket(_field(f, "weather_condition"), blank="controls").alias("weather_bucket"),
    )


def narrow_records(lines: DataFrame) -> DataFrame:
    """The six-field narrow record of every ok line (no dedupe, no coordinate check)."""
    return (
        classify_lines(lines)
        .where(F.col("status") == "ok")
        .select("line_id", "severity", "hour", "street", "city", "state", "weather_bucket")
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Number of lines per parse status."""
    return classify_lines(lines).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """The 46 export fields of every well-formed data line, as text.

    Headers and lines without exactly 46 fields give no row; an empty field
    is NULL; nothing is trimmed or converted.
    """
    parsed = with_csv_fields(lines.where(~F.col("line").startswith("ID,")).select("line_id", "line"), "line", "fields")
    parsed = parsed.where(F.size("fields") == N_FIELDS)
    return parsed.select(
        "line_id",
        *[F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(name) for i, name in enumerate(RAW_COLUMNS)],
    )
