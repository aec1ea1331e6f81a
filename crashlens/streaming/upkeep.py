"""Merging the many small files that a stream leaves for each finished day.

A live table is partitioned by date, run and micro-batch.  Merged copies of
whole dates lie in its hidden folder ``_merged`` with a list that names the
current copy of each date.  Readers take a merged date from there, so they
open few files, and add what was written since, such as a repeated trigger.
The stream's own files are not touched.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_FILE_BYTES = 100_000_000
_LIST = "day date, number long, version string, newest timestamp"
_BATCH = ["run_id", "batch_id"]


def _merged_days(spark: SparkSession, path: str) -> dict[date, tuple[int, str | None, datetime]]:
    """For each date the number and name of its latest copy, and the time of the newest file in it."""
    try:
        rows = spark.read.schema(_LIST).parquet(f"{path}/_merged/list")
        latest = rows.groupBy("day").agg(F.max(F.struct("number", "version", "newest")).alias("last"))
        # One row per merged date.
        return {r["day"]: tuple(r["last"]) for r in latest.collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _name_copy(spark: SparkSession, path: str, day: date, version: str | None, newest: datetime | None) -> None:
    number = _merged_days(spark, path).get(day, (0,))[0] + 1
    row = spark.createDataFrame([(day, number, version, newest)], _LIST)
    row.coalesce(1).write.mode("append").parquet(f"{path}/_merged/list")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the stream's own files, each with its ``file``."""
    return spark.read.schema(schema).parquet(path).select("*", F.col("_metadata").alias("file"))


def _current(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    stored = _stored(spark, path, schema)
    merged = {d: m for d, m in _merged_days(spark, path).items() if m[1]}
    if not merged:
        return stored
    is_merged = F.coalesce(F.col(day).isin(list(merged)), F.lit(False))
    # The first condition on the time holds for all dates, so Spark skips older files without opening them.
    changed = F.col("file.file_modification_time")
    since = F.coalesce(*(F.when(F.col(day) == F.lit(d), F.lit(m[2])) for d, m in merged.items()))
    newer = stored.where(is_merged & (changed > F.lit(min(m[2] for m in merged.values()))) & (changed > since))
    copies = spark.read.schema(schema).parquet(*(f"{path}/_merged/{m[1]}" for m in merged.values()))
    copies = copies.select("*", F.col("_metadata").alias("file"))
    repeated = newer.select(day, *_BATCH).distinct()
    return stored.where(~is_merged).union(newer).union(copies.join(repeated, [day, *_BATCH], "left_anti").select(stored.columns))


def read_live_table(spark: SparkSession, path: str, schema: StructType, day: str) -> DataFrame:
    """All rows of a live table whose partition column ``day`` holds the date."""
    return _current(spark, path.rstrip("/"), schema, day).drop("file")


def forget_copy(spark: SparkSession, path: str, day: date) -> None:
    """Read this date from the stream's own files again, for example after they were written anew."""
    path = path.rstrip("/")
    if _merged_days(spark, path).get(day, (0, None))[1]:
        _name_copy(spark, path, day, None, None)


def merge_closed_dates(spark: SparkSession, path: str, schema: StructType, day: str, before: date) -> DataFrame:
    """Merge the files of every date earlier than ``before``; one row per date of the table.

    Returns ``date``, ``table_rows``, ``files_before`` and ``files_after``,
    counting the files that readers open.  A date's files become one, or as
    many as 100 MB each need.  Readers find the same rows at any time, as the
    new copy counts only once it is complete.  The stream may go on writing:
    a date that gets a file while it is merged is left for the next run.
    """
    path = path.rstrip("/")

    def files() -> DataFrame:
        """One row per date with its rows and files."""
        each = _current(spark, path, schema, day).groupBy(
            F.col(day).alias("date"), F.col("file.file_path").alias("name"), F.col("file.file_size").alias("bytes")
        ).agg(F.count(F.lit(1)).alias("rows"))
        own = F.count_if(~F.col("name").contains("/_merged/"))
        return each.groupBy("date").agg(F.sum("rows").alias("table_rows"), F.count(F.lit(1)).alias("files"),
                                        F.sum("bytes").alias("bytes"), own.alias("own"))

    def newest(d: date) -> tuple:
        rows = _stored(spark, path, schema).where(F.col(day) == F.lit(d))
        return rows.agg(F.max("file.file_modification_time"), F.count_distinct("file.file_path")).first()

    found = files().collect()
    for r in found:
        if r["date"] is not None and r["date"] < before and r["own"] and r["files"] > 1:
            seen, version = newest(r["date"]), uuid.uuid4().hex
            rows = _current(spark, path, schema, day).where(F.col(day) == F.lit(r["date"])).drop("file")
            rows.repartition(-(-r["bytes"] // _FILE_BYTES)).write.parquet(f"{path}/_merged/{version}")
            if newest(r["date"]) == seen:
                _name_copy(spark, path, r["date"], version, seen[0])
    earlier = spark.createDataFrame([(r["date"], r["files"]) for r in found], "date date, files_before long")
    return files().join(earlier, "date").select(
        "date", "table_rows", "files_before", F.col("files").alias("files_after"))
