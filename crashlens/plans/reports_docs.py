"""Field-report document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import changes as ch
from crashlens.operators import documents as dc
from crashlens.session import work_path
from crashlens.sources.tables import read_table


def report_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_docs")


def report_docs_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return dc.typed_reports(report_docs(spark, base_dir))


def report_search(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = report_docs_typed(spark, base_dir)
    return dc.find_reports(
        typed,
        where=(F.col("severity") >= 3) & (F.col("is_night") == F.lit(True)),
        fields=[F.col("doc_id"), F.col("report_id"), F.col("severity"), F.col("road.city").alias("road_city")],
        order=[F.col("severity").desc(), F.col("report_id").asc(), F.col("doc_id").asc()],
        limit=5,
    )


def reports_with_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    return dc.with_any_feature(report_docs_typed(spark, base_dir), ["junction"]).select("doc_id", "report_id")


def explicit_null_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return dc.null_presence(report_docs(spark, base_dir), "wind_chill_f")


def reports_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return dc.reports_by_state(report_docs_typed(spark, base_dir))


def report_bulk_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a vehicle to every Texan report, then delete the minor reports.

    The result is stored as a new version of the report table.  Returned is
    one row per operation: the documents it touched, and the documents and
    vehicles left after it.  The counts are taken while the table is written.
    """
    texan, minor = F.col("road.state") == "TX", F.col("severity") < 2
    vehicles = F.coalesce("vehicles_involved", F.lit(0).cast("long"))
    updated = dc.update_where(report_docs_typed(spark, base_dir), texan, inc={"vehicles_involved": 1})
    counts = Observation()
    observed = updated.observe(
        counts,
        F.count_if(texan).alias("changed"), F.count(F.lit(1)).alias("documents"), F.sum(vehicles).alias("vehicles"),
        F.count_if(minor).alias("deleted"), F.sum(F.when(minor, vehicles)).alias("deleted_vehicles"),
    )
    dc.delete_where(observed, minor).write.mode("errorifexists").parquet(work_path(spark, "reports-bulk"))
    n = {name: value or 0 for name, value in counts.get.items()}
    return spark.createDataFrame(
        [(1, "add_vehicle", n["changed"], n["documents"], n["vehicles"]),
         (2, "delete_minor", n["deleted"], n["documents"] - n["deleted"], n["vehicles"] - n["deleted_vehicles"])],
        "step int, operation string, matched bigint, documents bigint, vehicles bigint",
    )


def report_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_changes")


def store_changed_reports(docs: DataFrame, changes: DataFrame, path: str) -> int:
    """Write the reports after the change feed as a new table version; returns how many were deleted."""
    ch.report_columns(ch.apply_changes(docs, changes)).write.mode("errorifexists").parquet(path)
    return ch.deleted_reports(docs, changes, docs.sparkSession.read.parquet(path)).first()["deleted"]


def report_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the change feed, store the result as a new table version, read it back."""
    path = work_path(spark, "reports")
    store_changed_reports(report_docs(spark, base_dir), report_changes(spark, base_dir), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- DuckDB statements of the same results

_TYPED_SQL = """
WITH p AS (
  SELECT doc_id, loaded_at, body, CASE WHEN json_valid(body) THEN body END AS j FROM report_docs
), typed AS (
  SELECT doc_id, loaded_at,
    CASE WHEN json_type(j, '$.report_id') = 'VARCHAR' THEN json_extract_string(j, '$.report_id') END AS report_id,
    CASE WHEN json_type(j, '$.severity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.severity') AS INTEGER) END
      AS severity,
    CASE WHEN json_type(j, '$.is_night') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_night') AS BOOLEAN) END AS is_night,
    json_extract_string(j, '$.road.city') AS road_city,
    CASE WHEN json_type(j, '$.road.state') = 'VARCHAR' THEN json_extract_string(j, '$.road.state') END AS road_state,
    CASE WHEN json_type(j, '$.road.features') = 'ARRAY'
         THEN CAST(json_extract(j, '$.road.features') AS VARCHAR[]) END AS features
  FROM p
)
"""

REPORT_SEARCH_SQL = _TYPED_SQL + """
SELECT doc_id, report_id, severity, road_city FROM typed
WHERE severity >= 3 AND is_night
ORDER BY severity DESC, report_id, doc_id LIMIT 5
"""

REPORTS_WITH_FEATURE_SQL = _TYPED_SQL + """
SELECT doc_id, report_id FROM typed WHERE list_contains(features, 'junction')
"""

REPORTS_BY_STATE_SQL = _TYPED_SQL + """
SELECT road_state AS state, count(*) AS accidents, avg(severity) AS avg_severity FROM typed GROUP BY road_state
"""

EXPLICIT_NULL_COUNT_SQL = """
SELECT CASE WHEN json_type(body, '$.wind_chill_f') IS NULL THEN 'absent'
            WHEN json_type(body, '$.wind_chill_f') = 'NULL' THEN 'null' ELSE 'value' END AS status,
       count(*) AS docs
FROM report_docs WHERE json_valid(body) GROUP BY 1
"""

REPORT_BULK_CHANGES_SQL = """
WITH typed AS (
  SELECT coalesce(json_type(body, '$.road.state') = 'VARCHAR' AND json_extract_string(body, '$.road.state') = 'TX', false)
           AS texan,
    coalesce(json_type(body, '$.severity') IN ('UBIGINT', 'BIGINT')
             AND TRY_CAST(json_extract(body, '$.severity') AS INTEGER) < 2, false) AS minor,
    CASE WHEN json_type(body, '$.vehicles_involved') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(body, '$.vehicles_involved') AS BIGINT) END AS vehicles
  FROM (SELECT CASE WHEN json_valid(body) THEN body END AS body FROM report_docs)
), after AS (
  SELECT texan, minor, coalesce(vehicles, 0) + CASE WHEN texan THEN 1 ELSE 0 END AS vehicles FROM typed
)
SELECT 1::INTEGER AS step, 'add_vehicle' AS operation, count(*) FILTER (WHERE texan) AS matched,
       count(*) AS documents, CAST(coalesce(sum(vehicles), 0) AS BIGINT) AS vehicles FROM after
UNION ALL
SELECT 2::INTEGER, 'delete_minor', count(*) FILTER (WHERE minor), count(*) FILTER (WHERE NOT minor),
       CAST(coalesce(sum(vehicles) FILTER (WHERE NOT minor), 0) AS BIGINT) FROM after
"""
