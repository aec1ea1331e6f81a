"""Merging uploads into the stored curated table without rebuilding it."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.curate import curate, ingest_audit
from crashlens.schemas import CURATED_COLUMNS
from crashlens.session import checkpointed
from crashlens.sources.tables import read_curated

STORED, UPLOADED = 0, 1


class Merged(NamedTuple):
    """What a merge did."""

    taken: DataFrame  # the uploaded rows that are in the table now
    audit: DataFrame  # the upload's row counts, as metric and value
    partitions: list[tuple[str, int]]  # the partitions written again


def _order(origin: int) -> Column:
    """Of rows with one id the smallest stays; equal ones stay as stored."""
    return F.struct("start_time", F.col("end_time").isNull().alias("open"), "end_time", "severity",
                    F.lit(origin).alias("origin"), "state", "year")


def _in_partitions(partitions: list[tuple[str, int]]) -> Column:
    """A filter on partition columns only, so that Spark lists no other folders."""
    years: dict[str, list[int]] = {}
    for state, year in partitions:
        years.setdefault(state, []).append(year)
    return reduce(lambda a, b: a | b, ((F.col("state") == s) & F.col("year").isin(y) for s, y in years.items()))


def merge_upload(raw: DataFrame, path: str) -> Merged:
    """Merge raw export rows into the curated table at ``path``.

    The rows are typed, validated and reduced to one per id as in a full
    curation; rows without an id are dropped.  For an id that is stored
    already, the row with the earlier start, then the earlier end (none last),
    then the lower severity stays, and the stored one if these are equal.

    Of the stored table only ids and the columns that decide are read in
    full.  Partitions that gain or lose a row are written again; all others
    keep their files.  A row whose state or year changed moves.  Each
    partition is complete in the checkpoint folder before it is replaced.  If
    a merge stops halfway, merging the same upload again completes it;
    merging it once more changes nothing.
    """
    spark = raw.sparkSession
    upload = checkpointed(curate(raw).where(F.col("id").isNotNull()))
    audit = ingest_audit(raw, upload)
    keys = ["id", "start_time", "end_time", "severity", "state", "year"]
    known = read_curated(spark, path, keys).join(upload.select("id"), "id", "left_semi")
    rivals = checkpointed(known.select("id", _order(STORED).alias("row")).union(
        upload.select("id", _order(UPLOADED).alias("row"))))
    best = rivals.groupBy("id").agg(F.min("row").alias("best"))
    judged = checkpointed(rivals.join(best, "id").select("id", "row", (F.col("row") == F.col("best")).alias("stays")))
    uploaded = F.col("row.origin") == UPLOADED
    taken = upload.join(judged.where(uploaded & F.col("stays")).select("id"), "id", "left_semi").select(*CURATED_COLUMNS)
    lost = judged.where(~uploaded & ~F.col("stays")).select("id", "row")
    # One row per state and year.
    changed = lost.select("row.state", "row.year").union(taken.select("state", "year")).distinct().collect()
    changed = sorted((r["state"], r["year"]) for r in changed)
    if changed:
        kept = read_curated(spark, path).where(_in_partitions(changed)).withColumn("row", _order(STORED)).join(
            lost, ["id", "row"], "left_anti").select(*CURATED_COLUMNS)
        _replace_partitions(kept.union(taken), path, changed)
    return Merged(taken, audit, changed)


def _replace_partitions(rows: DataFrame, path: str, partitions: list[tuple[str, int]]) -> None:
    """Replace these partitions of the table by ``rows``; one without rows becomes empty."""
    rows = checkpointed(rows)
    filled = {tuple(r) for r in rows.select("state", "year").distinct().collect()}
    (
        rows.hint("rebalance", F.col("state"), F.col("year"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("state", "year")
        .parquet(path)
    )
    for state, year in partitions:
        if (state, year) not in filled:
            none = rows.where(F.lit(False)).drop("state", "year")
            none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/state={state}/year={year}")
