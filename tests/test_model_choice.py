"""Choosing parameters of the severity tree and the number of hotspots, and scoring with the saved tree."""

import os
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from crashlens.operators import severity as sv
from crashlens.plans import incidents, models


def test_risk_score_adds_the_severe_probabilities(spark):
    rows = [(0.0, Vectors.dense(0.5, 0.25, 0.15, 0.1)), (3.0, Vectors.dense(0.0, 0.1, 0.2, 0.7)),
            # Trained without any incident of the highest severity, or of the two highest.
            (2.0, Vectors.dense(0.1, 0.3, 0.6)), (1.0, Vectors.dense(0.4, 0.6))]
    scored = sv.with_risk_score(spark.createDataFrame(rows, ["prediction", "probability"]))
    got = {r["predicted_severity"]: (r["p_severe"], r["risk_score"]) for r in scored.collect()}
    assert {k: v[0] for k, v in got.items()} == pytest.approx({1: 0.25, 4: 0.9, 3: 0.6, 2: 0.0})
    assert {k: v[1] for k, v in got.items()} == {1: 25.0, 4: 90.0, 3: 60.0, 2: 0.0}


def test_tuning_finds_the_depth_that_the_data_need(spark):
    # Made-up incidents: severe only at a junction in the afternoon, which takes two splits to tell.
    columns = {c: F.lit(0) for c in sv.NUMERIC_FEATURES} | {"weather_bucket": F.lit("Clear")}
    columns |= {"hour": (F.col("n") % 24).cast("int"), "junction": (F.floor(F.col("n") / 24) % 2).cast("int")}
    rows = spark.range(2400).withColumnRenamed("id", "n").withColumns(columns).withColumns({
        "id": F.col("n").cast("string"),
        "severity": F.when((F.col("hour") >= 12) & (F.col("junction") == 1), 4).otherwise(2)})
    got = {(d, m): f1 for d, m, f1 in sv.tune_tree(rows, sv.class_weights_of(rows), depths=(1, 2), min_rows=(5, 2000))}
    assert got[2, 5] == pytest.approx(1.0)
    assert got[1, 5] < 0.9 and got[1, 2000] < 0.9
    # No split leaves 2000 rows on both sides, so depth doesn't matter.
    assert got[1, 2000] == got[2, 2000]


def test_saved_tree_scores_every_incident(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = models.batch_severity_scoring(spark, base).collect()
    assert Counter(r["id"] for r in scored) == Counter(r["id"] for r in incidents.curated(spark, base).select("id").collect())
    assert all(r["risk_score"] == pytest.approx(100 * r["p_severe"], abs=0.0501) and 0 <= r["p_severe"] <= 1 for r in scored)
    # The most likely severity is 3 or 4 only if both together are not unlikely, and 1 or 2 only if these are not.
    assert all(r["p_severe"] >= 0.25 if r["predicted_severity"] > 2 else r["p_severe"] <= 0.75 for r in scored)


def test_training_reads_only_what_the_models_use(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    train, _, _ = models._train_parts(spark, base)
    assert set(train.columns) == {"id", "severity", "weather_bucket", *sv.NUMERIC_FEATURES}
    assert sv.severe_classifiers()["random_forest"].getCacheNodeIds()


def test_cached_training_rows_are_narrow_and_dealt_by_size(spark, monkeypatch):
    train, _, weights = models._train_parts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    seen, fit = [], sv.DecisionTreeClassifier.fit

    def fitted(tree, rows):
        seen.append((rows.columns, rows._jdf.queryExecution().analyzed().toString()))
        return fit(tree, rows)

    monkeypatch.setattr(sv.DecisionTreeClassifier, "fit", fitted)
    sv.train_tree(train, weights, max_depth=2)
    # Files of a stored table fill tasks unevenly.
    [(columns, plan)] = seen
    assert columns == ["features", "label", "weight"] and "RebalancePartitions" in plan
