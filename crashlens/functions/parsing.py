"""Null-safe parsing of export text into typed values.

Everything here is a native column expression, so parsing stays inside
whole-stage code generation and never raises on dirty text (ANSI mode is
respected: bad values become NULL instead of failing the job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Characters up to U+0020 (controls and space), the set a Java-style trim removes.
CONTROL_OR_SPACE = r"[\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs included)."""
    return F.regexp_replace(_col(c), rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")


def parse_int(c, trim_controls: bool = False) -> Column:
    """Integer in the text, optional sign, surrounding spaces allowed; else NULL.

    ``'2.0'``, ``'x'`` and the empty string give NULL.
    """
    t = control_trim(c) if trim_controls else F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_double(c) -> Column:
    """Number in the text as a double; anything unparseable is NULL."""
    return _col(c).try_cast("double")


def is_decimal_text(c) -> Column:
    """True when the text (spaces trimmed) is a plain decimal number."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_TEXT), F.lit(False))


def parse_wall_clock(c) -> Column:
    """First 19 characters as ``yyyy-MM-dd HH:mm:ss`` wall-clock time; else NULL."""
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(WALL_CLOCK_TEXT), head.try_cast("timestamp_ntz"))


def parse_flag(c) -> Column:
    """1 for exactly ``'True'``, 0 for any other text, NULL stays NULL."""
    return F.when(_col(c).isNull(), F.lit(None).cast("int")).otherwise((_col(c) == "True").cast("int"))
