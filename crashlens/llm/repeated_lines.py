"""Dropping lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.text import ascii_lower, hash128, pinned, row_key, stripped


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """``docs`` as a ``doc`` struct with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at both ends, A-Z
    lower-cased.  A key of at least ``min_chars`` characters found in at
    least ``min_docs`` documents loses all its lines, except in the document
    with the largest id.  The other lines stay, joined as they were.

    Keys travel as 128-bit hashes.  A key's documents are counted in two
    partial sums, so a line found everywhere sends one row per task.  The
    positions to drop then return to their document, which is shuffled once.

    A null or empty text is one empty line.  Rows without an id count as one
    document, smaller than every other.  Rows that repeat an id count as one
    document too, and each gets its own result.
    """
    ident = F.col(doc_id)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = (
        docs.select(ident.alias("doc_id"), *row_key(ident, body), F.posexplode(F.split(body, "\n")))
        .withColumn("key", stripped(F.col("col")))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "row_id", "row_hash", "pos", *hash128(ascii_lower(F.col("key"))))
    )
    repeated = (
        lines.select("hash_a", "hash_b", "doc_id")
        .distinct()
        .groupBy("hash_a", "hash_b")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    drops = (
        lines.join(stored(repeated, "repeated-lines"), ["hash_a", "hash_b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    found = docs.select(F.struct("*").alias("doc"), body.alias("body"), *row_key(ident, body)).join(
        drops, ["row_id", "row_hash"], "left"
    )
    n_lines = F.size("lines")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped"), lambda i: F.get("lines", i)
    )
    return pinned(found, lines=F.split("body", "\n")).select(
        "doc",
        F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
