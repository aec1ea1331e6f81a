"""Condition baskets and association rules that conclude a severe outcome.

Frequent itemsets and rules come from MLlib's parallel FP-Growth, which
counts items and mines conditional trees per item group across the cluster.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schemas import SEVERE_MIN

SEVERE_ITEM = "sev=High"

# Road flags that become basket items, with their item names.
ROAD_ITEMS = [
    ("junction", "road=Junction"),
    ("crossing", "road=Crossing"),
    ("traffic_signal", "road=Signal"),
    ("stop", "road=Stop"),
    ("railway", "road=Railway"),
]


def condition_baskets(curated: DataFrame) -> DataFrame:
    """One basket per incident: the distinct condition items, sorted.

    A NULL reading adds no item.
    """
    c = F.col
    items = [
        F.concat(F.lit("weather="), c("weather_bucket")),
        F.when(c("is_night") == 1, F.lit("light=Night")).when(c("is_night") == 0, F.lit("light=Day")),
        *[F.when(c(flag) == 1, F.lit(item)) for flag, item in ROAD_ITEMS],
        F.when(c("visibility_mi") < 2, F.lit("vis=Low")),
        F.when(c("wind_speed_mph") > 20, F.lit("wind=High")),
        F.when(c("temperature_f") <= 32, F.lit("temp=Freezing")),
        F.when(c("hour").between(7, 9) | c("hour").between(16, 19), F.lit("time=RushHour")),
        F.when(c("day_of_week").isin(1, 7), F.lit("day=Weekend")),
        F.when(c("severity") >= SEVERE_MIN, F.lit(SEVERE_ITEM)).when(c("severity").isNotNull(), F.lit("sev=Low")),
    ]
    return curated.select("id", F.array_sort(F.array_distinct(F.array_compact(F.array(*items)))).alias("items"))


def _fp_model(baskets: DataFrame, min_support: float, min_confidence: float = 0.0):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    # The files of a stored table fill tasks unevenly, and the baskets are kept in memory by task.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fp.fit(baskets.select("items").repartition(tasks))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every itemset contained in at least ceil(min_support * N) baskets."""
    model = _fp_model(baskets, min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def severe_rules(baskets: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2,
                 k: int | None = 50) -> DataFrame:
    """Rules A => sev=High, A without any ``sev=`` item, ranked by lift.

    confidence = freq(A + sev=High) / freq(A); lift = confidence / share of
    severe baskets; support = freq(A + sev=High) / N.  Ties in lift go to
    the rule text; the first ``k`` are kept.
    """
    model = _fp_model(baskets, min_support, min_confidence)
    rules = model.associationRules.where(
        (F.size("consequent") == 1)
        & (F.get(F.col("consequent"), 0) == SEVERE_ITEM)
        & ~F.exists("antecedent", lambda i: i.startswith("sev="))
    )
    ante = F.array_sort("antecedent")
    ranked = rules.select(
        ante.alias("antecedent"), "consequent", "confidence", "lift", "support",
        F.concat(F.array_join(ante, " AND "), F.lit(" => severe")).alias("rule"),
    ).orderBy(F.col("lift").desc(), F.col("rule").asc())
    if k is not None:
        ranked = ranked.limit(k)
    # Ranking uses the exact lift; the published figures are rounded.
    return ranked.select(
        "antecedent", "consequent",
        F.round("confidence", 4).alias("confidence"),
        F.round("lift", 4).alias("lift"),
        F.round("support", 5).alias("support"),
        "rule",
    )
