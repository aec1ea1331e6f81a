"""Model jobs: the severity tree, hotspot clustering and probe risk scores.

Fitted models are saved below the session's checkpoint folder (or a given
location) and loaded back for scoring, as batch and stream scoring do.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.geo import from_geojson
from crashlens.operators import events as ev
from crashlens.operators import hotspots as hs
from crashlens.operators import series as se
from crashlens.operators import severity as sv
from crashlens.operators.drift import feature_drift
from crashlens.operators.hexagons import hexagon_trend
from crashlens.operators.sampling import sample_rows
from crashlens.plans import forecast, publish
from crashlens.plans.incidents import _on_curated, curated, state_hour_factors
from crashlens.plans.live import EVENT_STREAM_DECODE_SQL
from crashlens.plans.statistics import weather_relative_risk
from crashlens.session import checkpointed, work_path
from crashlens.sources import catalog
from crashlens.sources.tables import read_table


# ---------------------------------------------------------------- severity tree

def severity_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = checkpointed(curated(spark, base_dir).withColumn("label", (F.col("severity") - 1).cast("int")))
    return sv.feature_table(sv.feature_stages(cur), cur)


def _train_parts(spark: SparkSession, base_dir: str, fraction: float = 1.0):
    cur = curated(spark, base_dir).select("id", "severity", "weather_bucket", *sv.NUMERIC_FEATURES)
    if fraction < 1.0:
        cur = sample_rows(cur, fraction)
    cur = checkpointed(cur)
    weights = sv.class_weights_of(cur)
    train, test = sv.split_by_id(cur, 0.8, seed=11)
    return train, test, weights


def train_severity_model(spark: SparkSession, base_dir: str, model_path: str | None = None,
                         max_depth: int = 10, fraction: float = 1.0) -> tuple[PipelineModel, DataFrame, str]:
    """Fit and save the severity pipeline; returns it, the test part and its path."""
    train, test, weights = _train_parts(spark, base_dir, fraction)
    model = sv.train_tree(train, weights, max_depth=max_depth)
    path = model_path or work_path(spark, "severity-model")
    model.write().overwrite().save(path)
    return model, test, path


def severity_tree_training(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test, _ = train_severity_model(spark, base_dir)
    return sv.classification_report(sv.predict(model, test))


def severity_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test, _ = train_severity_model(spark, base_dir)
    return sv.confusion_matrix(sv.predict(model, test))


def severity_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, _ = train_severity_model(spark, base_dir)
    return sv.feature_importance(spark, model, k=15)


def severity_tree_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _, weights = _train_parts(spark, base_dir)
    results = sv.tune_tree(train, weights)
    best = max(results, key=lambda r: r[2])
    rows = [(d, m, f, (d, m) == best[:2]) for d, m, f in results]
    return spark.createDataFrame(rows, "max_depth int, min_instances int, f1 double, chosen boolean")


def severity_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tree, a random forest and boosted trees on one split; the one with the largest area is best."""
    train, test, _ = _train_parts(spark, base_dir)
    results = sv.compare_severe_models(train, test, sv.severe_classifiers())
    best = max(results, key=lambda r: r[3])[0]
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in results],
        "model string, test_rows long, severe_rows long, auc double, precision double, recall double, best boolean",
    )


def train_calibrated_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> tuple[str, DataFrame]:
    """Train the severity tree on 60 % of the incidents and its calibration on 20 %.

    Returns the folder that holds both and the incidents that neither has seen.
    """
    cur = checkpointed(curated(spark, base_dir))
    train, rest = sv.split_by_id(cur, 0.6, seed=11)
    fit, test = sv.split_by_id(rest, 0.5, seed=12)
    model = sv.train_tree(train, sv.class_weights_of(train))
    path = model_path or work_path(spark, "calibrated-model")
    sv.save_model(model, path, sv.fit_calibration(sv.with_risk_score(sv.predict(model, fit))))
    return path, test


def severity_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the severity tree's calibrated probabilities fit unseen incidents, against its raw ones."""
    path, test = train_calibrated_model(spark, base_dir)
    model, calibration = sv.load_model(path)
    return sv.calibration_bins(calibration.transform(sv.with_risk_score(sv.predict(model, test))))


def live_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which inputs of the severity model differ between the live events and the incidents."""
    live = ev.decode_events(read_table(spark, base_dir, "event_messages"))
    return feature_drift(curated(spark, base_dir), live)


def model_registry(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Train and save the severity tree and the forecaster, and publish a row for each in the models table."""
    out = out or work_path(spark, "registry")
    run_id, at = uuid.uuid4().hex[:12], datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    train, test, weights = _train_parts(spark, base_dir)
    publish.publish_severity_model(sv.train_tree(train, weights), test, f"{out}/severity-{run_id}", out, run_id, at)
    split = forecast.split_series(spark, base_dir)
    publish.publish_forecasts(se.train_forecaster(split), split, f"{out}/forecaster-{run_id}", out, run_id, at)
    return catalog.read_view(spark, f"{out}/models").select(
        "name", "metrics", "params", "confusion_matrix", "feature_importance")


def batch_severity_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every curated incident with the saved (and reloaded) model."""
    _, _, path = train_severity_model(spark, base_dir)
    model = PipelineModel.load(path)
    scored = sv.with_risk_score(sv.predict(model, curated(spark, base_dir)))
    return scored.select("id", "predicted_severity", "p_severe", "risk_score")


# ---------------------------------------------------------------- hotspots

def incident_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated(spark, base_dir).select("id", "lat", "lng", "severity", "city", "state", "street")


def hotspot_k_sweep(spark: SparkSession, base_dir: str, candidates=(50, 100, 150, 200),
                    fraction: float = 0.1) -> DataFrame:
    sample = sample_rows(incident_points(spark, base_dir), fraction, seed=7)
    return hs.sweep_k(sample, candidates)


def hotspot_table(spark: SparkSession, base_dir: str, k: int = 0, candidates=(50, 100, 150, 200),
                  sweep_fraction: float = 0.1, min_accidents: int = 30, model_path: str | None = None) -> DataFrame:
    """Cluster all incident points (k = 0 sweeps the candidates first),
    save the model and summarise clusters with enough accidents."""
    points = checkpointed(incident_points(spark, base_dir))
    if not k:
        sweep = hs.sweep_k(sample_rows(points, sweep_fraction, seed=7), candidates)
        k = sweep.where("chosen").first()["k"]
    model, assigned = hs.cluster_points(points, k)
    model.write().overwrite().save(model_path or work_path(spark, "hotspot-model"))
    return hs.summarize_hotspots(assigned, min_accidents)


def hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspot_table(spark, base_dir)


def hexagon_hotspot_trend(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish the hexagons where accidents gather, year by year, and read the table back."""
    out = out or work_path(spark, "hexagons")
    run_id, at = uuid.uuid4().hex[:12], datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    publish.publish_hexagons(hexagon_trend(curated(spark, base_dir)), out, run_id, at)
    return from_geojson(catalog.read_view(spark, f"{out}/hexagon_trend")).select(
        "q", "r", "year", "lat", "lng", "accidents", "share", "share_change")


def risk_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "risk_probes")


def accidents_near_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.nearest_within(risk_probes(spark, base_dir), incident_points(spark, base_dir), radius_km=5.0, k=10)


def hotspot_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    hot = checkpointed(hotspot_table(spark, base_dir))
    return hs.nearest_hotspots(risk_probes(spark, base_dir), hot, k=10)


def probe_risk_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    probes = risk_probes(spark, base_dir)
    hot = checkpointed(hotspot_table(spark, base_dir))
    nearest = hs.nearest_hotspots(probes, hot, k=10)
    return hs.assess_risk(probes, nearest, weather_relative_risk(spark, base_dir), state_hour_factors(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statement of the probe join

def _near_sql() -> str:
    return _on_curated("""
WITH d AS (
  SELECT p.probe_id, c.id,
    2 * 6378.1 * asin(least(1, sqrt(pow(sin(radians(c.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - p.lng) / 2), 2)))) AS dist_km
  FROM risk_probes p CROSS JOIN curated c
), hit AS (
  SELECT *, count(*) OVER (PARTITION BY probe_id) AS in_radius,
         row_number() OVER (PARTITION BY probe_id ORDER BY dist_km, id) AS rank
  FROM d WHERE dist_km <= 5
)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, id, dist_km, in_radius FROM hit WHERE rank <= 10
""")


ACCIDENTS_NEAR_PROBES_SQL = _near_sql()


def _feature_sql() -> str:
    from crashlens.operators.severity import NUMERIC_FEATURES
    meds = ", ".join(f"quantile_disc(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in NUMERIC_FEATURES)
    cols = ", ".join(f"coalesce(CAST(c.{c} AS DOUBLE), m.m_{c}) AS {c}" for c in NUMERIC_FEATURES)
    return _on_curated(f"""
WITH m AS (SELECT {meds} FROM curated),
idx AS (
  SELECT weather_bucket, CAST(row_number() OVER (ORDER BY count(*) DESC, weather_bucket) - 1 AS DOUBLE) AS bucket_idx
  FROM curated GROUP BY weather_bucket
)
SELECT c.id, CAST(c.severity - 1 AS INTEGER) AS label, {cols}, idx.bucket_idx
FROM curated c CROSS JOIN m JOIN idx ON idx.weather_bucket = c.weather_bucket
""")


SEVERITY_FEATURE_TABLE_SQL = _feature_sql()


HEXAGON_HOTSPOT_TREND_SQL = _on_curated("""
WITH p AS (
  SELECT id, year, 6378.1 * cos(radians(38)) * radians(lng) AS x, 6378.1 * sin(radians(lat)) / cos(radians(38)) AS y
  FROM curated
), near AS (
  -- The nearest centre lies in the row of centres below the point or in the one above it.
  SELECT *, unnest([floor(y / (2.5 * sqrt(3))), floor(y / (2.5 * sqrt(3))) + 1]) AS r FROM p
), cell AS (
  SELECT id, year, CAST(round(x / 5 - r / 2) AS INTEGER) AS q, CAST(r AS INTEGER) AS r FROM near
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY pow(x - 5 * (round(x / 5 - r / 2) + r / 2), 2) + pow(y - 2.5 * sqrt(3) * r, 2)) = 1
), hot AS (
  SELECT q, r FROM cell GROUP BY q, r HAVING count(*) >= 30
), years AS (
  SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM curated
), totals AS (
  SELECT year, count(*) AS n FROM curated GROUP BY year
), here AS (
  SELECT q, r, year, count(*) AS n FROM cell GROUP BY q, r, year
), shares AS (
  SELECT q, r, year, coalesce(here.n, 0) AS accidents, coalesce(here.n / totals.n, 0.0) AS share
  FROM hot CROSS JOIN years LEFT JOIN here USING (q, r, year) LEFT JOIN totals USING (year)
)
SELECT q, r, year, degrees(asin(2.5 * sqrt(3) * r * cos(radians(38)) / 6378.1)) AS lat,
       degrees(5 * (q + r / 2) / (6378.1 * cos(radians(38)))) AS lng, accidents, share,
       share - lag(share) OVER (PARTITION BY q, r ORDER BY year) AS share_change
FROM shares
""")


def _drift_sql() -> str:
    numbers = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in sv.NUMERIC_FEATURES)
    live = EVENT_STREAM_DECODE_SQL.strip()
    return _on_curated(f"""
WITH live AS ({live}), both_sides AS (
  SELECT 1 AS t, weather_bucket, {numbers} FROM curated UNION ALL SELECT 0, weather_bucket, {numbers} FROM live
), long AS (
  FROM both_sides UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(sv.NUMERIC_FEATURES)}))
), v AS (
  SELECT feature, t, CASE WHEN NOT isnan(raw) THEN raw END AS v FROM long
), steps AS (
  SELECT feature, v, sum(sum(t)) OVER w AS a, sum(sum(1 - t)) OVER w AS b FROM v WHERE v IS NOT NULL
  GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v)
), ks AS (
  SELECT feature, max(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) AS distance
  FROM steps JOIN (SELECT feature, max(a) AS all_a, max(b) AS all_b FROM steps GROUP BY feature) USING (feature)
  GROUP BY feature
), buckets AS (
  SELECT weather_bucket, sum(t) AS a, sum(1 - t) AS b FROM both_sides WHERE weather_bucket IS NOT NULL GROUP BY 1
)
SELECT feature, count(*) FILTER (WHERE t = 1 AND v IS NULL) / nullif(sum(t), 0) AS training_missing,
       count(*) FILTER (WHERE t = 0 AND v IS NULL) / nullif(sum(1 - t), 0) AS live_missing, any_value(distance) AS distance
FROM v LEFT JOIN ks USING (feature) GROUP BY feature
UNION ALL
SELECT 'weather_bucket', count(*) FILTER (WHERE t = 1 AND weather_bucket IS NULL) / nullif(sum(t), 0),
       count(*) FILTER (WHERE t = 0 AND weather_bucket IS NULL) / nullif(sum(1 - t), 0),
       (SELECT sum(abs(a / nullif((SELECT sum(a) FROM buckets), 0) - b / nullif((SELECT sum(b) FROM buckets), 0))) / 2
        FROM buckets)
FROM both_sides
""")


LIVE_FEATURE_DRIFT_SQL = _drift_sql()
