"""Calibrated probabilities of the severity model."""

import pytest
from pyspark.sql import functions as F

from crashlens.operators import events as ev
from crashlens.operators import severity as sv
from crashlens.plans import live, models
from crashlens.streaming.pipeline import score_events


def test_calibration_pools_scores_that_fall(spark):
    # Made-up scores with 10 rows each: the share of severe incidents falls from 0.5 to 0.3 in the middle.
    severe = {0.1: 1, 0.4: 5, 0.6: 3, 0.9: 8}
    rows = [(p, 4 if n < k else 2) for p, k in severe.items() for n in range(10)]
    scored = spark.createDataFrame(rows, "p_severe double, severity int")
    calibrated = sv.fit_calibration(scored).transform(scored)
    got = {r["p_severe"]: r["probability_severe"] for r in calibrated.select("p_severe", "probability_severe").distinct().collect()}
    assert got == pytest.approx({0.1: 0.1, 0.4: 0.4, 0.6: 0.4, 0.9: 0.8})
    bins = {r["bin"]: r for r in sv.calibration_bins(calibrated).collect()}
    assert {b: (r["test_rows"], r["severe_rows"]) for b, r in bins.items()} == {1: (10, 1), 4: (20, 8), 8: (10, 8)}
    assert bins[4]["raw_mean"] == pytest.approx(0.5) and bins[4]["calibrated_error"] == pytest.approx(0.24)
    assert bins[8]["raw_error"] == pytest.approx(0.8 * 0.01 + 0.2 * 0.81)


def test_calibrated_model_on_unseen_incidents_and_live_events(spark, base_dir):
    path, test = models.train_calibrated_model(spark, base_dir)
    model, calibration = sv.load_model(path)
    scored = calibration.transform(sv.with_risk_score(sv.predict(model, test)))
    bins = sorted(sv.calibration_bins(scored).collect())
    rows = sum(r["test_rows"] for r in bins)
    assert rows == test.count()
    assert all(r["bin"] <= 10 * r["calibrated_mean"] + 1e-9 and 10 * r["calibrated_mean"] <= r["bin"] + 1 + 1e-9 for r in bins)
    assert [r["raw_mean"] for r in bins] == sorted(r["raw_mean"] for r in bins)

    def overall(column):
        return sum(r[column] * r["test_rows"] for r in bins) / rows

    assert overall("calibrated_error") < overall("raw_error")
    assert overall("calibrated_mean") == pytest.approx(sum(r["severe_rows"] for r in bins) / rows, abs=0.05)

    events = ev.decode_events(live.messages(spark, base_dir))
    key = ["kafka_partition", "msg_offset", "risk_score"]
    raw = score_events(events, model).select(*key, F.col("p_severe").alias("raw"))
    both = raw.join(score_events(events, model, calibration).select(*key, "p_severe"), key).distinct().orderBy("raw").collect()
    assert both and len({r["p_severe"] for r in both}) > 1
    steps = {}
    for r in both:
        steps.setdefault(r["raw"], set()).add(r["p_severe"])
    levels = [sorted(v) for _, v in sorted(steps.items())]
    assert all(a[-1] <= b[0] for a, b in zip(levels, levels[1:]))


def test_model_saved_without_calibration_loads(spark, base_dir, tmp_path):
    model, _, path = models.train_severity_model(spark, base_dir, str(tmp_path / "model"), max_depth=2)
    loaded, calibration = sv.load_model(path)
    assert calibration is None and loaded.stages[-1].numNodes == model.stages[-1].numNodes
