"""Model reports, hotspots and risk scores against direct calculations, and what the jobs publish."""

import math
import statistics
import tempfile
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from crashlens.operators import series as se
from crashlens.operators import severity as sv
from crashlens.plans import forecast, incidents, models, publish
from crashlens.schemas import RAW_COLUMNS
from crashlens.session import checkpointed
from crashlens.sources import catalog

PREDICTIONS = [(0, 0), (0, 1), (1, 1), (1, 1), (1, 2), (2, 2), (2, 1), (3, 1), (3, 3), (3, 3)]


def test_classification_report_and_confusion_matrix(spark):
    pred = spark.createDataFrame([(float(a), float(b)) for a, b in PREDICTIONS], "label double, prediction double")
    got = {r["metric"]: r["value"] for r in sv.classification_report(pred).collect()}
    support, guessed = Counter(a for a, _ in PREDICTIONS), Counter(b for _, b in PREDICTIONS)
    hits = Counter(a for a, b in PREDICTIONS if a == b)
    recall = {c: hits[c] / support[c] for c in support}
    precision = {c: hits[c] / guessed[c] for c in support}
    share = {c: support[c] / len(PREDICTIONS) for c in support}
    expected = {
        "accuracy": sum(hits.values()) / len(PREDICTIONS),
        "weighted_recall": sum(share[c] * recall[c] for c in support),
        "weighted_precision": sum(share[c] * precision[c] for c in support),
        "f1": sum(share[c] * 2 * precision[c] * recall[c] / (precision[c] + recall[c]) for c in support),
        **{f"recall_{c + 1}": recall[c] for c in support},
    }
    assert got == pytest.approx(expected)
    counts = Counter(PREDICTIONS)
    matrix = {r["severity"]: tuple(r)[1:] for r in sv.confusion_matrix(pred).collect()}
    assert matrix == {a + 1: tuple(counts[a, b] for b in range(4)) for a in range(4)}


def test_published_models_and_forecasts_gather_runs(spark, base_dir):
    out = tempfile.mkdtemp(prefix="crashlens-publish-")
    train, test, weights = models._train_parts(spark, base_dir)
    model = sv.train_tree(train, weights, max_depth=4)
    publish.publish_severity_model(model, test, f"{out}/tree", out, "run-1", "2026-07-01 00:00:00")
    series = se.fill_calendar(se.top_place_daily_counts(incidents.curated(spark, base_dir), 3))
    split = se.with_split(checkpointed(se.lag_features(series)))
    regression = se.train_forecaster(split)
    for run, shift in (("run-1", 0), ("run-2", 1)):
        day = split.withColumn("date", F.date_add("date", shift))
        publish.publish_forecasts(regression, day, f"{out}/{run}", out, run, "2026-07-01 00:00:00")
    forecasts = catalog.read_view(spark, f"{out}/forecasts").collect()
    assert Counter(r["run_id"] for r in forecasts) == {"run-1": 3, "run-2": 3}
    assert all(r["predicted_accidents"] >= 0 and isinstance(r["date"], date) for r in forecasts)

    rows = {r["name"]: r for r in catalog.read_view(spark, f"{out}/models").collect()}
    assert set(rows) == {"severity_tree", "daily_forecast_lr"}
    tree = rows["severity_tree"]
    metrics, matrix = tree["metrics"], tree["confusion_matrix"]
    total, diagonal = sum(map(sum, matrix.values())), sum(matrix[f"actual_{k}"][k - 1] for k in range(1, 5))
    assert total == test.count() and metrics["accuracy"] == round(diagonal / total, 4) == metrics["weightedRecall"]
    for k in range(1, 5):
        assert metrics[f"recall_sev{k}"] == round(matrix[f"actual_{k}"][k - 1] / sum(matrix[f"actual_{k}"]), 4)
    assert tree["params"] == {"maxDepth": 4, "minInstancesPerNode": 20}
    importances = [f["importance"] for f in tree["feature_importance"]]
    assert len(importances) == 15 and importances == sorted(importances, reverse=True)
    daily = rows["daily_forecast_lr"]
    assert daily["metrics"]["rmse"] >= daily["metrics"]["mae"] > 0 and daily["params"] is None
    # The stored model scores incidents.
    stored = PipelineModel.load(tree["model_path"])
    scored = sv.with_risk_score(sv.predict(stored, test)).select("p_severe", "risk_score").collect()
    assert len(scored) == total and all(r["risk_score"] == pytest.approx(100 * r["p_severe"], abs=0.051) for r in scored)


def test_comparison_of_severe_classifiers(spark, base_dir):
    train, test, _ = models._train_parts(spark, base_dir)
    several = {name: m.setMaxDepth(2) for name, m in sv.severe_classifiers().items()}
    results = {r[0]: r[1:] for r in sv.compare_severe_models(train, test, several)}
    severe = test.where("severity >= 3").count()
    assert set(results) == {"decision_tree", "random_forest", "boosted_trees"}
    assert {r[:2] for r in results.values()} == {(test.count(), severe)}
    assert all(0.5 < r[2] <= 1 and 0 <= r[3] <= 1 and 0 <= r[4] <= 1 for r in results.values())
    # Severity told by one feature alone is found by every model.
    known = [df.withColumn("hour", F.when(F.col("severity") >= 3, 20).otherwise(5)) for df in (train, test)]
    assert all(r[3:] == (1.0, 1.0, 1.0) for r in sv.compare_severe_models(*known, several))


def test_forest_is_judged_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up incidents: those at 20 o'clock are severe.
    rows = spark.range(200).select(
        F.when(F.col("id") % 2 == 0, 3).otherwise(2).alias("severity"), F.lit("Clear").alias("weather_bucket"),
        *(F.when(F.col("id") % 2 == 0, 20).otherwise(5).alias(c) for c in sv.NUMERIC_FEATURES),
    )
    forest = sv.severe_classifiers(max_depth=2)["random_forest"]
    assert sv.compare_severe_models(rows, rows, {"forest": forest}) == [("forest", 200, 100, 1.0, 1.0, 1.0)]


def test_forecasts_do_not_depend_on_later_days(spark, tmp_path):
    # Made-up incidents: three places with some every day.
    first, days = date(2022, 1, 1), 130
    rows = [
        (f"{city}-{day}-{n}", "2", f"{first + timedelta(days=day)} 08:00:00", "34.0", "-118.0", city, "CA")
        for day in range(days) for size, city in enumerate("ABC", 1) for n in range((day * size) % 7 % 3 + 1)
    ]
    names = ["id", "severity", "start_time", "start_lat", "start_lng", "city", "state"]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    raw = raw.select(*(c if c in names else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS))
    last = first + timedelta(days=days - 1)
    records = {}
    for name, until in (("all", last), ("cut", last - timedelta(days=1))):
        folder = f"{tmp_path}/{name}"
        raw.where(F.substring("start_time", 1, 10) <= str(until)).write.parquet(f"{folder}/accident_records.parquet")
        records[name] = {(r["place"], r["date"]): r for r in forecast.forecast_track_record(
            spark, folder, days=1, top_n=2, test_days=30, out=folder).collect()}
    shared = records["all"].keys() & records["cut"].keys()
    assert len(shared) == 2 and len(records["all"]) == 4
    for key in shared:
        assert records["all"][key]["predicted_accidents"] == records["cut"][key]["predicted_accidents"]
        assert records["cut"][key]["actual"] is None
    counts = Counter((f"{city}, CA", date.fromisoformat(start[:10])) for _, _, start, _, _, city, _ in rows)
    for key, r in records["all"].items():
        assert r["actual"] == (counts[key] if key[1] <= last else None)
        assert r["abs_error"] == (None if r["actual"] is None else pytest.approx(abs(r["predicted_accidents"] - r["actual"])))
    # Running everything again adds no row.
    assert forecast.forecast_track_record(spark, folder, days=1, top_n=2, test_days=30, out=folder).count() == 4
