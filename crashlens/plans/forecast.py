"""The forecast job: daily series of the busiest places, lag features,
one regression over all places and next-day forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import series as se
from crashlens.plans.incidents import curated
from crashlens.session import checkpointed, work_path
from crashlens.sources import catalog


def place_daily_series(spark: SparkSession, base_dir: str, top_n: int = 25) -> DataFrame:
    return se.fill_calendar(se.top_place_daily_counts(curated(spark, base_dir), top_n))


def forecast_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.lag_features(place_daily_series(spark, base_dir))


def split_series(spark: SparkSession, base_dir: str, test_days: int = 90) -> DataFrame:
    feats = checkpointed(forecast_lag_features(spark, base_dir))
    return se.with_split(feats, test_days)


def naive_forecast_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.naive_error(split_series(spark, base_dir))


def forecast_regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_series(spark, base_dir)
    return se.regression_report(se.train_forecaster(split), split)


def daily_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_series(spark, base_dir)
    return se.forecast_next_day(se.train_forecaster(split), split)


def forecast_track_record(spark: SparkSession, base_dir: str, days: int = 7, top_n: int = 25,
                          test_days: int = 90, out: str | None = None) -> DataFrame:
    """Run the daily forecast for each of the last days in turn and compare every forecast with what followed.

    Each run sees only incidents dated up to its day and upserts its
    forecasts into one table.  The incidents are counted once per place and
    day; the runs work on these counts.
    """
    path = f"{out or work_path(spark, 'track-record')}/forecasts"
    counts = checkpointed(se.daily_counts(curated(spark, base_dir)))
    last = se.fill_calendar(se.busiest_places(counts, top_n), 0).agg(F.max("date")).first()[0]
    at = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for back in range(days, -1, -1):
        day = last - timedelta(days=back)
        series = se.fill_calendar(se.busiest_places(counts.where(F.col("date") <= F.lit(day)), top_n))
        split = se.with_split(checkpointed(se.lag_features(series)), test_days)
        forecasts = se.forecast_next_day(se.train_forecaster(split), split)
        catalog.upsert_view(forecasts, path, ["place", "date"], f"until-{day}", at)
    actual = counts.groupBy(se.place_name().alias("place"), "date").agg(F.sum("n").alias("actual"))
    followed = F.when(F.col("date") <= F.lit(last), F.coalesce("actual", F.lit(0)))
    return (
        catalog.read_view(spark, path).join(actual, ["place", "date"], "left")
        .select("place", "date", "predicted_accidents", followed.alias("actual"))
        .withColumn("abs_error", F.abs(F.col("predicted_accidents") - F.col("actual")))
    )


# ---------------------------------------------------------------- DuckDB statements of the same results

def _series_sql(select: str) -> str:
    from crashlens.plans.incidents import _on_curated

    return _on_curated("""
WITH top AS (
  SELECT city, state FROM curated GROUP BY city, state
  ORDER BY count(*) DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 25
), daily AS (
  SELECT CASE WHEN c.city IS NULL THEN c.state ELSE c.city || ', ' || c.state END AS place, c.date, count(*) AS n
  FROM curated c JOIN top t ON c.city IS NOT DISTINCT FROM t.city AND c.state = t.state
  GROUP BY 1, 2
), spans AS (
  SELECT place, min(date) AS first, max(max(date)) OVER () AS last FROM daily GROUP BY place
), cal AS (
  SELECT place, last, CAST(unnest(generate_series(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans
), series AS (
  SELECT cal.place, cal.date,
         CASE WHEN cal.date > cal.last THEN NULL ELSE coalesce(daily.n, 0) END AS cnt
  FROM cal LEFT JOIN daily ON daily.place = cal.place AND daily.date = cal.date
), lags AS (
  SELECT place, date, cnt,
    lag(cnt, 1) OVER w AS lag1, lag(cnt, 7) OVER w AS lag7,
    avg(cnt) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean7,
    avg(cnt) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean28,
    CAST(dayofweek(date) + 1 AS VARCHAR) AS dow, CAST(month(date) AS DOUBLE) AS month,
    CASE WHEN dayofweek(date) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend
  FROM series WINDOW w AS (PARTITION BY place ORDER BY date)
), feats AS (
  SELECT * FROM lags WHERE lag7 IS NOT NULL
)
""" + select)


PLACE_DAILY_SERIES_SQL = _series_sql("SELECT place, date, cnt FROM series")
FORECAST_LAG_FEATURES_SQL = _series_sql("SELECT * FROM feats")
NAIVE_FORECAST_ERROR_SQL = _series_sql("""
SELECT count(*) AS n, avg(abs(cnt - lag7)) AS mae_naive_lastweek FROM feats
WHERE cnt IS NOT NULL AND date > (SELECT max(date) FROM feats WHERE cnt IS NOT NULL) - INTERVAL 90 DAY
""")
