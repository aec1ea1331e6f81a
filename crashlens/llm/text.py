"""Column expressions on text shared by the operators.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; lower-casing touches A-Z only, so a key
is the same on every machine and in every language.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# Letters beyond ASCII that Unicode lower-casing would change too.
_OTHER_CAPITALS = r"[\p{Lu}\p{Lt}\p{Nl}\p{So}&&[^\x00-\x7F]]"


def stripped(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(SPACES))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Plain ``lower`` gives the same result, much faster, unless the text has
    a capital letter beyond ASCII.
    """
    return F.when(
        text.rlike(_OTHER_CAPITALS), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    inner = stripped(F.coalesce(text, F.lit("")))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def hash128(value: Column) -> list[Column]:
    """Two independent 64-bit hashes of ``value``, named ``hash_a`` and ``hash_b``."""
    return [F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b")]


def text_hash(text: Column) -> Column:
    """A 64-bit hash of ``text``, null as empty, named ``text_hash``."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash")


def row_id(doc_id: Column) -> Column:
    """``doc_id`` as text that is never null, named ``row_id``."""
    return F.coalesce(doc_id.cast("string"), F.lit("")).alias("row_id")


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """``row_id`` and ``row_hash``, which tell rows apart even where ids are missing or repeated.

    Rows that share both columns have the same text, so whatever is worked
    out for one of them holds for the others.
    """
    return [row_id(doc_id), text_hash(text).alias("row_hash")]


def pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` computed once per row.

    The optimizer would otherwise move an array expression into the lambda
    functions that use it and compute it again for every element.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))
