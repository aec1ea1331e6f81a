"""The live pipeline as Structured Streaming queries.

Source: the broker topic (Kafka) or landed message files with the same
columns.  Three queries run side by side, each with its own checkpoint so
each resumes independently after a restart:

* scored events -> the live-events table (idempotent per micro-batch),
* event-time windows of risk per state -> window upserts (update mode,
  state bounded by the watermark),
* high-risk alerts -> an alerts topic or files (at least once).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators import events as ev
from crashlens.operators import severity as sv
from crashlens.operators.weather_obs import overlay_weather
from crashlens.schemas import MESSAGE_SCHEMA
from crashlens.streaming import sinks


def read_event_stream(spark: SparkSession, source: str, fmt: str = "parquet", topic: str | None = None,
                      starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to the topic with an explicit message schema.

    ``fmt='kafka'`` reads the broker (``source`` is the bootstrap servers)
    and tolerates offsets lost to retention; any file format reads landed
    message files with the topic's columns.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"), "topic",
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_time"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(source)


def score_events(decoded: DataFrame, model: PipelineModel | None = None,
                 calibration: IsotonicRegressionModel | None = None) -> DataFrame:
    """Risk scores of decoded events: the saved severity pipeline when given
    (loaded once, applied to every micro-batch), else the rule-based score.

    With the model's calibration, ``p_severe`` is the calibrated probability;
    ``risk_score`` stays as it is, and so do the thresholds of alerts."""
    if model is None:
        return ev.standin_risk(decoded)
    scored = sv.with_risk_score(model.transform(decoded.withColumn("severity", F.col("severity_actual"))))
    if calibration is not None:
        scored = calibration.transform(scored).drop("p_severe").withColumnRenamed("probability_severe", "p_severe")
    return scored.withColumn("p_severe", F.round("p_severe", 4)).drop(
        "features", "rawPrediction", "probability", "prediction", "label", "severity", "bucket_idx",
        *[c for c in scored.columns if c.startswith("f_")],
    )


def start_live_pipeline(messages: DataFrame, out_dir: str, checkpoint_dir: str, model: PipelineModel | None = None,
                        threshold: float = ev.HIGH_RISK, trigger: dict | None = None, window: str = "1 minute",
                        delay: str = "2 minutes", alerts_sink: dict | None = None,
                        observations: DataFrame | None = None, ttl_seconds: int = 900,
                        calibration: IsotonicRegressionModel | None = None) -> list[StreamingQuery]:
    """Start the three sinks; returns their queries.

    With ``observations`` (the static observation table), fresh observed
    weather is overlaid on each event before scoring (a stream-static
    as-of join).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "5 seconds"}`` or ``{"availableNow": True}``).
    ``alerts_sink`` selects the alerts writer: by default Parquet files under
    ``out_dir/alerts``; ``{"format": "kafka", "kafka.bootstrap.servers": ...}``
    publishes to the broker instead.

    With new checkpoints the pipeline is a new run: what it writes is added
    to what earlier runs stored, and its windows supersede theirs.
    """
    trig = trigger or {"processingTime": "5 seconds"}
    decoded = ev.decode_events(messages, keep=("topic",))
    if observations is not None:
        decoded = overlay_weather(decoded, observations, ttl_seconds)
    scored = score_events(decoded, model, calibration)
    base = out_dir.rstrip("/")
    cp = checkpoint_dir.rstrip("/")
    run_id = sinks.checkpoint_run(messages.sparkSession, cp)

    events_q = (
        ev.live_event_rows(scored).writeStream
        .foreachBatch(sinks.live_events_batch_writer(f"{base}/live_events", run_id))
        .option("checkpointLocation", f"{cp}/live_events").trigger(**trig).queryName("live_events").start()
    )
    windows = ev.window_risk(with_lateness(scored, delay), window, threshold)
    windows_q = (
        windows.writeStream.outputMode("update")
        .foreachBatch(sinks.window_batch_writer(f"{base}/live_windows", run_id))
        .option("checkpointLocation", f"{cp}/live_windows").trigger(**trig).queryName("live_windows").start()
    )
    alerts = ev.high_risk_alerts(scored, threshold).select(
        F.col("msg_key").alias("key"), "value", "topic", "kafka_partition", "msg_offset"
    )
    sink = dict(alerts_sink or {})
    fmt = sink.pop("format", "parquet")
    if fmt == "kafka":
        alerts = alerts.select("key", "value", "topic")
    else:
        sink.setdefault("path", f"{base}/alerts")
    alerts_q = (
        alerts.writeStream.format(fmt).options(**sink).option("checkpointLocation", f"{cp}/alerts")
        .trigger(**trig).queryName("alerts").start()
    )
    return [events_q, windows_q, alerts_q]


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()


def with_lateness(stream: DataFrame, delay: str = "2 minutes", column: str = "event_time") -> DataFrame:
    """Bound the state of event-time aggregations: rows whose window closed
    before the watermark (latest event time minus ``delay``) are dropped."""
    return stream.withWatermark(column, delay)


def publish_events(events: DataFrame, sink: dict) -> None:
    """Write events as keyed messages (key = state or ``''``, value = JSON).

    ``sink`` names the writer: ``{"format": "kafka", "topic": ...,
    "kafka.bootstrap.servers": ...}`` or a file format with a ``path``.
    Works for batch and streaming DataFrames (a stream also needs a
    ``checkpointLocation``).
    """
    msgs = ev.event_messages(events)
    opts = dict(sink)
    fmt = opts.pop("format", "json")
    if events.isStreaming:
        msgs.writeStream.format(fmt).options(**opts).start()
    elif fmt == "kafka":
        msgs.write.format("kafka").options(**opts).save()
    else:
        path = opts.pop("path")
        msgs.write.mode("append").format(fmt).options(**opts).save(path)
