"""The statistics job and its parts over the curated incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import stats as st
from crashlens.plans.incidents import curated


def weather_severity_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.chi_square(curated(spark, base_dir), "weather_bucket", "severity")


def night_severe_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.chi_square(st.severe_indicator(curated(spark, base_dir)), "is_night", "severe")


def visibility_severity_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.spearman(curated(spark, base_dir), "visibility_mi", "severity")


def visibility_kruskal_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    kw = st.kruskal_wallis(curated(spark, base_dir), "visibility_mi", "severity")
    return kw.select(
        F.col("severity").cast("int"), F.col("median").alias("median_visibility"), "h", "dof", "p_value", "reject_h0"
    )


def weather_relative_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.relative_risk(curated(spark, base_dir), "weather_bucket")


def severity_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.class_weights(curated(spark, base_dir))


def statistical_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.statistical_tests(curated(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

def _on_curated(select: str) -> str:
    from crashlens.plans.incidents import _on_curated as on_curated

    return on_curated(select)


SEVERITY_CLASS_WEIGHTS_SQL = _on_curated("""
SELECT CAST(severity - 1 AS INTEGER) AS label, count(*) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM curated GROUP BY severity
""")

WEATHER_RELATIVE_RISK_SQL = _on_curated("""
WITH g AS (
  SELECT weather_bucket AS bucket, count(*) AS n, CAST(sum(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS severe
  FROM curated GROUP BY weather_bucket
), p AS (
  SELECT *, severe / n AS p, sum(severe) OVER () / sum(n) OVER () AS overall FROM g
)
SELECT bucket, n, severe, round(p, 4) AS severe_ratio,
       round(greatest(0, p - 1.959964 * sqrt(p * (1 - p) / n)), 4) AS ci95_low,
       round(least(1, p + 1.959964 * sqrt(p * (1 - p) / n)), 4) AS ci95_high,
       CASE WHEN overall = 0 THEN 1.0 ELSE round(p / overall, 3) END AS relative_risk
FROM p
""")
