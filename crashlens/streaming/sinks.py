"""Sinks of the live pipeline: the live-events table, window upserts and alerts.

Writes are idempotent per micro-batch: every batch lands in its own
``run_id`` and ``batch_id`` partition and a replayed batch overwrites exactly
that partition, so a restart never duplicates rows.  Batch ids start again
with new checkpoints; the run id tells such batches apart.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.events import retain
from crashlens.session import checkpointed
from crashlens.streaming.upkeep import forget_copy, read_live_table

LIVE_EVENTS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("location", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("weather_source", T.StringType()),
    T.StructField("is_night", T.BooleanType()),
    T.StructField("predicted_severity", T.IntegerType()),
    T.StructField("severity_actual", T.IntegerType()),
    T.StructField("p_severe", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


LIVE_WINDOWS_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("avg_risk", T.DoubleType()),
    T.StructField("max_risk", T.DoubleType()),
    T.StructField("high_risk_events", T.LongType()),
    T.StructField("window_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def checkpoint_run(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id of the run that these checkpoints belong to.

    It is made at the first start and stored beside the checkpoints, so a
    restart finds it again.  Ids begin with their time: later runs sort last.
    """
    path = f"{checkpoint_dir.rstrip('/')}/run"
    made = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    # A start that was lost while writing leaves a folder without a row.
    for mode in ("ignore", "append"):
        spark.range(1).select(F.lit(made).alias("run_id")).write.mode(mode).parquet(path)
        stored = spark.read.schema("run_id string").parquet(path).agg(F.min("run_id")).first()[0]
        if stored:
            break
    return stored


def write_live_events(rows: DataFrame, path: str, run_id: str = "replay") -> None:
    """Write live-event rows (with ``batch_id``) partitioned by ingest date, run and batch.

    Dynamic partition overwrite replaces only the partitions present in
    ``rows``: replaying a micro-batch rewrites its own output.
    """
    out = rows.withColumns({"ingest_date": F.to_date("ingested_at"), "run_id": F.lit(run_id)})
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date", "run_id", "batch_id").parquet(path))


def live_events_batch_writer(path: str, run_id: str):
    """``foreachBatch`` callback appending one micro-batch idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_live_events(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, run_id)
    return write


def read_live_events(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in LIVE_EVENTS_SCHEMA.fields if f.name != "ingest_date"]
    return read_live_table(spark, path, LIVE_EVENTS_SCHEMA, "ingest_date").select(*cols)


def expire_live_events(spark: SparkSession, path: str, now: Column, ttl_hours: int = 24) -> list:
    """Remove rows ingested before ``now - ttl`` by rewriting only the ingest
    dates that hold such rows; returns the rewritten dates.

    The survivors of an affected date are checkpointed (lineage cut, data in
    the shared checkpoint folder) before the date's folder is overwritten,
    so the table is never overwritten while it is being read.
    """
    table = read_live_table(spark, path, LIVE_EVENTS_SCHEMA, "ingest_date")
    cutoff = now - F.make_interval(hours=F.lit(ttl_hours))
    # One row per affected ingest date: bounded by the days the table spans.
    # Later dates hold no such rows and are not read.
    old = table.where((F.col("ingest_date") <= F.to_date(cutoff)) & (F.col("ingested_at") < cutoff))
    dates = [r[0] for r in old.select("ingest_date").distinct().collect()]
    for d in dates:
        part = table.where(F.col("ingest_date") == F.lit(d))
        keep = checkpointed(retain(part, now, ttl_hours).drop("ingest_date"))
        (keep.write.mode("overwrite").partitionBy("run_id", "batch_id")
         .parquet(f"{path.rstrip('/')}/ingest_date={d.isoformat()}"))
        forget_copy(spark, path, d)
    return dates


def window_batch_writer(path: str, run_id: str):
    """``foreachBatch`` callback for update-mode window aggregates: each
    batch's changed windows are stored under their date, its run and batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_windows(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, run_id)
    return write


def write_windows(windows: DataFrame, path: str, run_id: str = "replay") -> None:
    """Write windows (with ``batch_id``); a repeated batch replaces its own."""
    stamped = windows.withColumns({"window_date": F.to_date("window_start"), "run_id": F.lit(run_id)})
    (stamped.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("window_date", "run_id", "batch_id").parquet(path))


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The upserted window table: per (state, window_start) the row of the latest run's latest batch."""
    raw = read_live_table(spark, path, LIVE_WINDOWS_SCHEMA, "window_date").drop("window_date")
    version = ["run_id", "batch_id"]
    cols = [c for c in raw.columns if c not in version]
    best = raw.groupBy(F.col("state").alias("_s"), F.col("window_start").alias("_w")).agg(
        F.max(F.struct(*version, *cols)).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) for c in cols])
