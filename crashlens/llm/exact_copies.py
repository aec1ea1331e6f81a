"""Finding documents whose texts are equal up to white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null is empty."""
    # Single spaces already are what they become, so they need no replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: which copy stays, how many there are, and the text's SHA-256.

    Texts are grouped by a 128-bit content hash together with their bytes,
    so texts whose hashes collide stay apart.  Each task sends one row per
    distinct text, however many copies it has read.  Of equal texts the row
    with the smallest id stays.

    A null text counts as empty.  A row without an id stays only if no copy
    has one.  Of repeated rows (same id, same text) exactly one stays.  Only
    the two named columns are read, so other columns cannot clash.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("content"))
    groups = (
        rows.groupBy(content_hash(F.col("content")).alias("content_hash"), "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.groupBy(
        content_hash(F.col("content")).alias("content_hash"), F.sha2("content", 256).alias("text_sha256"), "doc_id"
    ).agg(F.count("*").alias("times"))
    return (
        members.join(groups, ["content_hash", "text_sha256"])
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )
