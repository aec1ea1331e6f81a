"""Publishing the results of the model and statistics jobs as tables.

Tables that describe one run (hotspots, test results) are replaced.  Tables
that gather runs (forecasts, weather risk, models, totals) are upserted, so
earlier days and other models stay.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geo import geojson_point
from crashlens.operators import hotspots as hs
from crashlens.operators import reports as rep
from crashlens.operators import series as se
from crashlens.operators import severity as sv
from crashlens.operators import stats as st
from crashlens.session import checkpointed
from crashlens.sources import catalog


def _metrics(report: DataFrame) -> DataFrame:
    """``metric`` and ``value`` rows as one map, rounded to 4 decimals."""
    return report.agg(F.map_from_entries(F.collect_list(F.struct("metric", F.round("value", 4)))).alias("metrics"))


def severity_model_row(model: PipelineModel, test: DataFrame) -> DataFrame:
    """The row of the models table for a severity tree, measured on the test part."""
    scored = checkpointed(sv.predict(model, test).select("label", "prediction"))
    name = F.when(F.col("metric").startswith("recall_"), F.replace("metric", F.lit("recall_"), F.lit("recall_sev")))
    name = name.when(F.col("metric").startswith("weighted_"), F.concat(F.lit("weighted"), F.initcap(F.substring("metric", 10, 99))))
    metrics = _metrics(sv.classification_report(scored).withColumn("metric", name.otherwise(F.col("metric"))))
    counts = F.array(*(f"pred_{k}" for k in range(1, 5)))
    matrix = sv.confusion_matrix(scored).select(F.concat(F.lit("actual_"), "severity").alias("key"), counts.alias("value"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("importance")).alias("order"), "feature", "importance")))
    importance = sv.feature_importance(test.sparkSession, model).agg(order.alias("features"))
    tree = model.stages[-1]
    params = {p: tree.getOrDefault(p) for p in ("maxDepth", "minInstancesPerNode")}
    # Each of these tables is a single row.
    return (
        metrics.crossJoin(matrix.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("confusion_matrix")))
        .crossJoin(importance)
        .select(
            F.lit("severity_tree").alias("name"),
            "metrics",
            F.create_map(*(F.lit(x) for pair in params.items() for x in pair)).alias("params"),
            "confusion_matrix",
            F.transform("features", lambda f: F.struct(f["feature"].alias("feature"), f["importance"].alias("importance")))
            .alias("feature_importance"),
        )
    )


def _publish_model(row: DataFrame, location: str, out: str, run_id: str, at: str) -> None:
    """Upsert a model's row by its name; columns that it does not have keep their value."""
    described = row.withColumns({"model_path": F.lit(location), "trained_at": F.lit(at).cast("timestamp")})
    catalog.upsert_view(described, f"{out}/models", ["name"], run_id, at)


def publish_hotspots(assigned: DataFrame, out: str, run_id: str, at: str, min_accidents: int = 30) -> None:
    """Replace the hotspots, each with its centre as a GeoJSON point."""
    table = hs.summarize_hotspots(assigned, min_accidents)
    located = table.withColumn("location", geojson_point("lat", "lng")).drop("lat", "lng")
    catalog.replace_view(located, f"{out}/hotspots", run_id, at)


def publish_hexagons(trend: DataFrame, out: str, run_id: str, at: str) -> None:
    """Replace the yearly hotspots on the hexagon grid, each with its centre as a GeoJSON point."""
    located = trend.withColumn("location", geojson_point("lat", "lng")).drop("lat", "lng")
    catalog.replace_view(located, f"{out}/hexagon_trend", run_id, at)


def publish_severity_model(model: PipelineModel, test: DataFrame, location: str, out: str, run_id: str, at: str,
                           calibration: IsotonicRegressionModel | None = None) -> None:
    """Save the severity model (and its calibration) at ``location`` and upsert its row in the models table."""
    sv.save_model(model, location, calibration)
    _publish_model(severity_model_row(model, test), location, out, run_id, at)


def publish_forecasts(model: PipelineModel, split: DataFrame, location: str, out: str, run_id: str, at: str) -> None:
    """Save the forecaster, upsert the next day's forecasts by place and date, and the model's row."""
    model.write().overwrite().save(location)
    catalog.upsert_view(se.forecast_next_day(model, split), f"{out}/forecasts", ["place", "date"], run_id, at)
    report = se.regression_report(model, split).select("rmse", "mae", "r2", "mae_naive_lastweek")
    row = _metrics(report.unpivot([], report.columns, "metric", "value"))
    _publish_model(row.withColumn("name", F.lit("daily_forecast_lr")), location, out, run_id, at)


def publish_statistics(curated: DataFrame, out: str, run_id: str, at: str) -> None:
    """Replace the test results; upsert the weather risks by bucket and the row of totals."""
    catalog.replace_view(st.statistical_tests(curated), f"{out}/stats_tests", run_id, at)
    catalog.upsert_view(st.relative_risk(curated), f"{out}/weather_risk", ["bucket"], run_id, at)
    totals = rep.overall_summary(curated).withColumn("name", F.lit("incidents"))
    catalog.upsert_view(totals, f"{out}/meta", ["name"], run_id, at)
