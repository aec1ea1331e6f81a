"""Severity reports over narrow records or curated incidents.

All reports are partial + final aggregates (map-side combine before the
shuffle); top-k reports end in ``TakeOrderedAndProject`` so only k rows per
task reach the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.schemas import SEVERE_MIN
from crashlens.session import checkpointed

GROUPINGS = ("weather", "state", "city", "hour")


def _severe() -> Column:
    return F.when(F.col("severity") >= SEVERE_MIN, F.lit(1)).otherwise(F.lit(0))


def grouping_key(by: str) -> Column:
    """Key expression of a severity grouping: weather, state, city or hour.

    ``city`` keys read ``'city, state'``; ``hour`` keys are two digits.
    An unknown grouping is an error.
    """
    if by == "weather":
        return F.col("weather_bucket")
    if by == "state":
        return F.col("state")
    if by == "city":
        return F.concat(F.col("city"), F.lit(", "), F.col("state"))
    if by == "hour":
        return F.lpad(F.col("hour").cast("string"), 2, "0")
    raise ValueError(f"unknown grouping {by!r}; expected one of {', '.join(GROUPINGS)}")


def _stat_columns(n: Column, total: Column, severe: Column, digits: int = 4) -> list[Column]:
    return [
        n.alias("accidents"),
        F.round(total / n, digits).alias("avg_severity"),
        F.round(severe / n, digits).alias("severe_ratio"),
    ]


def severity_stats(df: DataFrame, by: str = "weather") -> DataFrame:
    """Count, mean severity and severe ratio (4 decimals) per grouping key."""
    key = grouping_key(by)
    agg = df.groupBy(key.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("severity").alias("total"), F.sum(_severe()).alias("severe")
    )
    return agg.select("key", *_stat_columns(F.col("n"), F.col("total"), F.col("severe")))


def stacked_severity_stats(df: DataFrame, by: Sequence[str] = ("weather", "state", "hour")) -> DataFrame:
    """Several severity groupings in one table, tagged by ``group_by``.

    One scan: the groupings become grouping sets of a single aggregate.
    """
    names = list(by)
    keyed = df.select(
        *[grouping_key(b).alias(f"k_{b}") for b in names], F.col("severity"), _severe().alias("is_severe")
    )
    key_cols = [f"k_{b}" for b in names]
    agg = keyed.groupingSets([[c] for c in key_cols], *key_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("severity").alias("total"),
        F.sum("is_severe").alias("severe"),
        *[F.grouping(c).alias(f"g_{c}") for c in key_cols],
    )
    tag = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for b, c in zip(names, key_cols):
        tag = F.when(F.col(f"g_{c}") == 0, F.lit(b)).otherwise(tag)
        key = F.when(F.col(f"g_{c}") == 0, F.col(c)).otherwise(key)
    return agg.select(tag.alias("group_by"), key.alias("key"),
                      *_stat_columns(F.col("n"), F.col("total"), F.col("severe")))


def state_hour_counts(df: DataFrame) -> DataFrame:
    """Accidents per (state, hour); pairs without records have no row."""
    return df.groupBy("state", "hour").agg(F.count(F.lit(1)).alias("accidents"))


def top_streets(df: DataFrame, top_n: int = 25, min_count: int = 20) -> DataFrame:
    """The most dangerous streets by total severity.

    Streets are (street, city, state) with a non-empty street and at least
    ``min_count`` records.  Equal scores are ordered by the record count as
    text, the severe ratio as 4-decimal text, then ``street|city|state``,
    all descending.
    """
    g = (
        df.where(F.col("street").isNotNull() & (F.col("street") != ""))
        .groupBy("street", "city", "state")
        .agg(F.count(F.lit(1)).alias("accidents"), F.sum("severity").alias("severity_score"),
             F.sum(_severe()).alias("severe"))
        .where(F.col("accidents") >= min_count)
    )
    order = [
        F.col("severity_score").desc(),
        F.col("accidents").cast("string").desc(),
        F.format_string("%.4f", F.col("severe") / F.col("accidents")).desc(),
        F.concat_ws("|", "street", "city", "state").desc(),
    ]
    top = g.orderBy(*order).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        "street", "city", "state",
        F.col("severity_score").cast("bigint"),
        F.col("accidents"),
        F.round(F.col("severity_score") / F.col("accidents"), 4).alias("avg_severity"),
        F.round(F.col("severe") / F.col("accidents"), 4).alias("severe_ratio"),
    )


def raw_state_summary(raw: DataFrame) -> DataFrame:
    """The benchmark query: per raw state text, rows, mean integer severity
    and the share of rows whose integer severity is 3 or more (rows without
    an integer severity count as not severe).  No cleaning, no rounding."""
    from crashlens.functions.parsing import parse_int

    sev = parse_int("severity")
    return raw.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(sev).alias("avg_sev"),
        (F.sum(F.when(sev >= SEVERE_MIN, F.lit(1)).otherwise(F.lit(0))) / F.count(F.lit(1))).alias("severe"),
    )


RAW_STATE_SUMMARY_SQL = """
SELECT state,
       COUNT(*) AS n,
       AVG(CASE WHEN trim(severity) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(severity) AS INT) END) AS avg_sev,
       SUM(CASE WHEN CASE WHEN trim(severity) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(severity) AS INT) END >= 3
                THEN 1 ELSE 0 END) / COUNT(*) AS severe
FROM {table}
GROUP BY state
"""


def raw_state_summary_sql(spark, raw: DataFrame) -> DataFrame:
    """The same benchmark query through Spark SQL on a temporary view."""
    name = "raw_state_summary_input"
    raw.createOrReplaceTempView(name)
    return spark.sql(RAW_STATE_SUMMARY_SQL.format(table=name))


def severity_by_state(curated: DataFrame) -> DataFrame:
    """Accidents, severity sum, severe count, mean severity and severe ratio per state."""
    agg = curated.groupBy("state").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum("severity").cast("bigint").alias("severity_sum"),
        F.sum(_severe()).cast("bigint").alias("severe"),
    )
    return agg.select(
        "state", "accidents", "severity_sum", "severe",
        F.round(F.col("severity_sum") / F.col("accidents"), 4).alias("avg_severity"),
        F.round(F.col("severe") / F.col("accidents"), 4).alias("severe_ratio"),
    )


def yearly_counts(curated: DataFrame, state: str = "FL") -> DataFrame:
    """Accidents per year for one state (exact match), in year order.

    On a partitioned scan the state filter prunes to that state's folders.
    """
    return (
        curated.where(F.col("state") == state)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("accidents"))
        .orderBy("year")
    )


def weather_light_severity(curated: DataFrame) -> DataFrame:
    """Accidents and severe ratio per (weather bucket, Night/Day), highest ratio first.

    A NULL night flag counts as Day.
    """
    light = F.when(F.col("is_night") == 1, F.lit("Night")).otherwise(F.lit("Day"))
    agg = curated.groupBy("weather_bucket", light.alias("light")).agg(
        F.count(F.lit(1)).alias("accidents"), F.sum(_severe()).alias("severe")
    )
    return agg.select(
        "weather_bucket", "light", "accidents",
        F.round(F.col("severe") / F.col("accidents"), 4).alias("severe_ratio"),
    ).orderBy(F.col("severe_ratio").desc(), "weather_bucket", "light")


def peak_hours(curated: DataFrame, k: int = 3, limit: int = 60) -> DataFrame:
    """Busiest hours per state by competition rank (ties kept), first ``limit`` rows."""
    counts = curated.groupBy("state", "hour").agg(F.count(F.lit(1)).alias("accidents"))
    w = Window.partitionBy("state").orderBy(F.col("accidents").desc())
    ranked = counts.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= k)
    return ranked.orderBy("state", "rnk", "hour").limit(limit).select(
        "state", "hour", "accidents", F.col("rnk").cast("int")
    )


def top_cities(curated: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest (city, state) pairs with mean severity to 3 decimals."""
    agg = curated.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("accidents"), F.avg("severity").alias("avg")
    )
    return (
        agg.orderBy(F.col("accidents").desc(), F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last())
        .limit(k)
        .select("city", "state", "accidents", F.round("avg", 3).alias("avg_severity"))
    )


def hour_factors(state_hour: DataFrame) -> DataFrame:
    """Hour factor per state and hour 0-23: accidents at the hour over the
    state's mean across its hours with accidents; an empty hour gives 0.

    Each state's hours fit in one small map (24 entries at most), so no
    join is needed to fill the empty hours.
    """
    per_state = state_hour.groupBy("state").agg(
        F.avg("accidents").alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("hour", "accidents"))).alias("by_hour"),
    )
    hours = per_state.select("state", "mean", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.select(
        "state",
        F.col("hour").cast("int"),
        (F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0)) / F.col("mean")).alias("hour_factor"),
    )


def state_hour_matrix(state_hour: DataFrame, k: int = 20) -> DataFrame:
    """Hourly counts of the ``k`` states with most accidents (ties by state)."""
    totals = state_hour.groupBy("state").agg(F.sum("accidents").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("state").asc_nulls_last()).limit(k).select("state")
    # ``top`` holds at most k rows, so broadcasting it is bounded by the parameter.
    return state_hour.join(F.broadcast(top), on="state", how="left_semi").select("state", "hour", "accidents")


def overall_summary(curated: DataFrame) -> DataFrame:
    """Total accidents and the unrounded overall severe ratio (one row)."""
    return curated.agg(
        F.count(F.lit(1)).alias("accidents"),
        (F.sum(_severe()) / F.count(F.lit(1))).cast("double").alias("severe_ratio"),
    )


def contingency(df: DataFrame, row: str, col: str, weight: str | None = None) -> DataFrame:
    """Zero-filled cross-tabulation in long form: (row, col, accidents).

    The grid is every row value present by every column value present
    (NULL being a value of its own).  Column values are few (a category).
    The input is read once, for the counts.
    With ``weight`` the input rows are pre-aggregated counts to add up.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = checkpointed(df.groupBy(row, col).agg(n.alias("accidents")))
    # A single row with all column values.
    values = F.broadcast(counts.agg(F.collect_set(F.struct(col)).alias("_values")))
    grid = counts.select(row).distinct().crossJoin(values).select(row, F.inline("_values"))
    joined = grid.join(
        counts.withColumnsRenamed({row: "_r", col: "_c"}),
        on=grid[row].eqNullSafe(F.col("_r")) & grid[col].eqNullSafe(F.col("_c")),
        how="left",
    )
    return joined.select(row, col, F.coalesce(F.col("accidents"), F.lit(0)).cast("bigint").alias("accidents"))


def modal_value(df: DataFrame, group: Sequence[str], value: str, count_name: str = "accidents") -> DataFrame:
    """Most frequent ``value`` per group; NULL is a value and can win.

    Ties go to the smallest value, NULL last.  The pick is a ``min`` over an
    ordered struct, aggregated partially before the shuffle.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*group).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).isNull().alias("isnull"),
                       F.col(value).alias("v"))).alias("_b")
    )
    return best.select(*group, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_name))


def leaderboard(view: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a result table in the given order, with their
    position (top hotspots by risk, top rules by lift, latest forecasts,
    streets by rank)."""
    top = view.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
