"""The daily batch layer and the streaming job, end to end.

``daily_batch_layer`` lands the export, runs and publishes the line reports,
curates, refreshes the catalog partitions and runs the five model and
statistics jobs, each reading the stored curated table.  ``live_risk_stream``
trains and saves the severity model, then runs the live pipeline over the
topic with that model.  Both return one row per table they wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import hotspots as hs
from crashlens.operators import lines as ln
from crashlens.operators import reports as rep
from crashlens.operators import rules as ru
from crashlens.operators import series as se
from crashlens.operators import severity as sv
from crashlens.operators import stats as st
from crashlens.operators.curate import curate
from crashlens.operators.sampling import sample_rows
from crashlens.plans import publish
from crashlens.session import checkpointed, work_path
from crashlens.sources import catalog
from crashlens.sources.tables import read_curated, read_table, write_curated
from crashlens.streaming import pipeline, sinks


def _summary(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """(step, table, path) rows with the row count of each written table."""
    parts = []
    for step, table, path in rows:
        if "/views/" in path:
            rows_of = catalog.read_view(spark, path)
        else:
            rows_of = spark.read.format("text" if table.endswith("_export") else "parquet").load(path)
        parts.append(rows_of.select(
            F.lit(step).alias("step"), F.lit(table).alias("table"), F.lit(path).alias("path")
        ).groupBy("step", "table", "path").agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_line_reports(spark: SparkSession, lines: DataFrame, out: str, run_id: str, at: str) -> list:
    """State-hour counts, severity statistics and top streets from the raw
    lines: exported as text, read back and published as result tables."""
    narrow = ln.narrow_records(lines).persist()
    written = []
    state_hour = rep.state_hour_counts(narrow)
    catalog.export_report(catalog.report_lines(state_hour), f"{out}/exports/state_hour")
    back = catalog.import_report(spark, f"{out}/exports/state_hour", ["state", "hour", "accidents"],
                                 {"hour": "int", "accidents": "bigint"})
    catalog.replace_view(back, f"{out}/views/state_hour", run_id, at)
    written += [("line reports", "state_hour_export", f"{out}/exports/state_hour"),
                ("line reports", "state_hour", f"{out}/views/state_hour")]
    stacked = rep.stacked_severity_stats(narrow, by=("weather", "state", "city", "hour"))
    for by in ("weather", "state", "city", "hour"):
        part = stacked.where(F.col("group_by") == by).drop("group_by")
        catalog.export_report(catalog.report_lines(part, ratio_cols=("avg_severity", "severe_ratio")),
                              f"{out}/exports/severity_{by}")
    published = stacked.where(F.col("group_by").isin("weather", "state", "hour"))
    catalog.replace_view(published, f"{out}/views/severity_stats", run_id, at)
    written.append(("line reports", "severity_stats", f"{out}/views/severity_stats"))
    streets = rep.top_streets(narrow)
    lines_out = streets.select(
        F.concat_ws("\t", F.col("rank").cast("string"), F.col("severity_score").cast("string"),
                    F.col("accidents").cast("string"), F.format_string("%.4f", "avg_severity"),
                    F.format_string("%.4f", "severe_ratio"), F.concat_ws("|", "street", "city", "state")).alias("line")
    )
    catalog.export_report(lines_out, f"{out}/exports/top_streets")
    back = catalog.split_place(catalog.import_report(
        spark, f"{out}/exports/top_streets", ["rank", "severity_score", "accidents", "avg_severity",
                                               "severe_ratio", "place"],
        {"rank": "int", "severity_score": "bigint", "accidents": "bigint", "avg_severity": "double",
         "severe_ratio": "double"}))
    catalog.replace_view(back, f"{out}/views/top_streets", run_id, at)
    written.append(("line reports", "top_streets", f"{out}/views/top_streets"))
    narrow.unpersist()
    return written


def model_jobs(spark: SparkSession, cur: DataFrame, out: str, run_id: str, at: str,
               hotspot_k: int = 0, candidates=(50, 100, 150, 200)) -> list:
    """Hotspots, severity tree, forecast, rules and statistics over the curated table."""
    written = []
    # Hotspots
    points = cur.select("id", "lat", "lng", "severity", "city", "state", "street")
    k = hotspot_k
    if not k:
        k = hs.sweep_k(sample_rows(points, 0.1, seed=7), candidates).where("chosen").first()["k"]
    views = f"{out}/views"
    model, assigned = hs.cluster_points(points, k)
    model.write().overwrite().save(f"{out}/models/hotspots")
    publish.publish_hotspots(assigned, views, run_id, at)
    # Severity tree
    weights = st.class_weights(cur)
    train, test = sv.split_by_id(cur, 0.8, seed=11)
    tree = sv.train_tree(train, weights)
    publish.publish_severity_model(tree, test, f"{out}/models/severity", views, run_id, at)
    # Forecast
    series = se.fill_calendar(se.top_place_daily_counts(cur))
    split = se.with_split(checkpointed(se.lag_features(series)))
    reg = se.train_forecaster(split)
    publish.publish_forecasts(reg, split, f"{out}/models/forecast", views, run_id, at)
    # Rules and statistics
    catalog.replace_view(ru.severe_rules(ru.condition_baskets(cur)), f"{views}/rules", run_id, at)
    publish.publish_statistics(cur, views, run_id, at)
    tables = {"hotspots": ["hotspots"], "severity tree": ["models"], "forecast": ["forecasts"], "rules": ["rules"],
              "statistics": ["stats_tests", "weather_risk", "meta"]}
    written += [(step, name, f"{views}/{name}") for step, names in tables.items() for name in names]
    return written


def run_daily_batch(spark: SparkSession, base_dir: str, out: str, run_id: str | None = None,
                    hotspot_k: int = 0, candidates=(50, 100, 150, 200)) -> DataFrame:
    run_id = run_id or uuid.uuid4().hex[:12]
    at = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    raw = read_table(spark, base_dir, "accident_records")
    # Land the export as CSV text, the format the raw catalog table reads.
    raw.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').csv(f"{out}/raw")
    written = [("land", "raw_export", f"{out}/raw")]
    written += publish_line_reports(spark, read_table(spark, base_dir, "accident_csv_lines"), out, run_id, at)
    write_curated(curate(raw), f"{out}/curated")
    written.append(("curate", "curated", f"{out}/curated"))
    db = f"crashlens_{run_id}"
    parts = catalog.register_tables(spark, db, f"{out}/raw", f"{out}/curated")
    catalog.replace_view(parts, f"{out}/views/partitions", run_id, at)
    written.append(("refresh partitions", "partitions", f"{out}/views/partitions"))
    cur = read_curated(spark, f"{out}/curated")
    written += model_jobs(spark, cur, out, run_id, at, hotspot_k, candidates)
    return _summary(spark, [(s, t, p) for s, t, p in written if not p.endswith("/raw")] + [
        ("land", "raw_export_export", f"{out}/raw")])


def daily_batch_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_batch(spark, base_dir, work_path(spark, "daily-batch"))


def register_accident_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate to a stored table, register it and the raw export, list the partitions."""
    out = work_path(spark, "catalog")
    write_curated(curate(read_table(spark, base_dir, "accident_records")), f"{out}/curated")
    db = f"crashlens_{uuid.uuid4().hex[:8]}"
    return catalog.register_tables(spark, db, f"{base_dir.rstrip('/')}/accident_records.parquet", f"{out}/curated",
                                   raw_format="parquet")


def live_risk_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the severity model, then stream the topic through it
    into the live-events, window and alert sinks; one row per sink."""
    out = work_path(spark, "live")
    cur = checkpointed(curate(read_table(spark, base_dir, "accident_records")))
    weights = st.class_weights(cur)
    train, _ = sv.split_by_id(cur, 0.8, seed=11)
    sv.train_tree(train, weights).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    # A file stream source watches a folder or a pattern, so the landed topic
    # file is named through a pattern.
    stream = pipeline.read_event_stream(spark, f"{base_dir.rstrip('/')}/event_messages.parquet*", fmt="parquet")
    queries = pipeline.start_live_pipeline(stream, f"{out}/sinks", f"{out}/checkpoints", model=model,
                                           trigger={"availableNow": True})
    pipeline.run_available(queries)
    live = sinks.read_live_events(spark, f"{out}/sinks/live_events")
    windows = sinks.read_windows(spark, f"{out}/sinks/live_windows")
    alerts = spark.read.parquet(f"{out}/sinks/alerts")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows")

    return count(live, "live_events").unionByName(count(windows, "live_windows")).unionByName(count(alerts, "alerts"))


def _partitions_sql() -> str:
    from crashlens.plans.incidents import _on_curated

    return _on_curated("""
SELECT DISTINCT 'state=' || state || '/year=' || CAST(year AS VARCHAR) AS partition, state, year FROM curated
""")


# DuckDB statement of the partitions the catalog lists after discovery.
REGISTER_ACCIDENT_TABLES_SQL = _partitions_sql()
