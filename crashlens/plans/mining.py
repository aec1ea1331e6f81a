"""The rules job: condition baskets, frequent itemsets, severe rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import rules as ru
from crashlens.operators.sampling import sample_rows
from crashlens.plans.incidents import curated


def condition_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ru.condition_baskets(curated(spark, base_dir))


def condition_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.005) -> DataFrame:
    return ru.frequent_itemsets(condition_baskets(spark, base_dir), min_support)


def severe_condition_rules(spark: SparkSession, base_dir: str, min_support: float = 0.005,
                           min_confidence: float = 0.2, fraction: float = 1.0) -> DataFrame:
    baskets = condition_baskets(spark, base_dir)
    if fraction < 1.0:
        baskets = sample_rows(baskets, fraction)
    return ru.severe_rules(baskets, min_support, min_confidence, k=50)


# ---------------------------------------------------------------- DuckDB statement of the baskets

def _baskets_sql() -> str:
    from crashlens.plans.incidents import _on_curated

    return _on_curated("""
SELECT id, list_sort(list_distinct(list_filter([
    'weather=' || weather_bucket,
    CASE WHEN is_night = 1 THEN 'light=Night' WHEN is_night = 0 THEN 'light=Day' END,
    CASE WHEN junction = 1 THEN 'road=Junction' END,
    CASE WHEN crossing = 1 THEN 'road=Crossing' END,
    CASE WHEN traffic_signal = 1 THEN 'road=Signal' END,
    CASE WHEN stop = 1 THEN 'road=Stop' END,
    CASE WHEN railway = 1 THEN 'road=Railway' END,
    CASE WHEN visibility_mi < 2 THEN 'vis=Low' END,
    CASE WHEN wind_speed_mph > 20 THEN 'wind=High' END,
    CASE WHEN temperature_f <= 32 THEN 'temp=Freezing' END,
    CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19 THEN 'time=RushHour' END,
    CASE WHEN day_of_week IN (1, 7) THEN 'day=Weekend' END,
    CASE WHEN severity >= 3 THEN 'sev=High' ELSE 'sev=Low' END], lambda x: x IS NOT NULL))) AS items
FROM curated
""")


CONDITION_BASKETS_SQL = _baskets_sql()
