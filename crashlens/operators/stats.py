"""Hypothesis tests computed in Spark over all rows.

The statistics are standard: Pearson's chi-square test of independence
(Yates' correction on 2x2 grids), Spearman's rank correlation, the
Kruskal-Wallis H test and a Wald interval for a severe ratio.  Tail
probabilities come from the regularized gamma and beta functions of the
Apache Commons Math library that ships with Spark, called through SQL
``reflect`` so they are evaluated on the executors.

Ranks are never computed by sorting all rows in one window: rows are first
reduced to counts per distinct value, and ranks and medians come from running
sums over ranges of values (see :func:`running_counts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.reports import contingency
from crashlens.schemas import SEVERE_MIN
from crashlens.session import checkpointed

ALPHA = 0.05
Z95 = 1.959964


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    q = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                  (dof / F.lit(2.0)).cast("double"), (stat / F.lit(2.0)).cast("double"))
    return F.when((dof > 0) & stat.isNotNull(), q.cast("double"))


def t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    x = dof / (dof + t * t)
    b = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                  x.cast("double"), (dof / F.lit(2.0)).cast("double"), F.lit(0.5))
    return F.when((dof > 0) & t.isNotNull(), b.cast("double"))


def running_counts(counts: DataFrame, value: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """``counts`` with ``upto`` and ``total``: rows of the group with at most this value, and all its rows.

    ``counts`` has one row per group (``by``, not NULL) and value, with the
    number of rows ``n``.  Spark cuts the ordered keys into ranges of like
    size, as many as its shuffles have partitions unless ``buckets`` is
    given.  Each range has a running sum of its own, to which the sums of
    the ranges before it are added, so no window grows with the data.
    """
    keys = [*by, value]
    dealt = counts.repartitionByRange(buckets, *keys) if buckets else counts.repartitionByRange(*keys)
    # Range borders are sampled, so the ranges are stored before they are used twice.
    ranged = checkpointed(dealt.select(*keys, F.col("n").cast("bigint"), F.spark_partition_id().alias("_range")))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    offsets = ranged.groupBy(*by, "_range").agg(F.sum("n").alias("_n")).select(
        *by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*by)).alias("total"),
    )
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_inside", F.sum("n").over(inside))
        .join(offsets, [*by, "_range"])
        .select(*keys, "n", (F.col("_before") + F.col("_inside")).alias("upto"), "total")
    )


def mid_ranks(counts: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Mid-rank of every distinct value, given one row per value with its count ``n``.

    Returns ``value, n, rank, total``.  Tied values share the mean of their positions.
    """
    rank = F.col("upto") - (F.col("n") - F.lit(1)) / F.lit(2.0)
    return running_counts(counts, value, buckets=buckets).select(value, "n", rank.cast("double").alias("rank"), "total")


def _count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count(F.lit(1))


def chi_square(df: DataFrame, row: str, col: str, weight: str | None = None) -> DataFrame:
    """Chi-square test of independence of two categorical columns.

    The grid is every row value by every column value present (NULL is a
    category), zeros included.  Returns one row: chi2, dof, n, p_value,
    cramers_v, reject_h0.  ``weight`` names a count column when the rows
    are already aggregated.
    """
    grid = contingency(df, row, col, weight=weight).withColumnRenamed("accidents", "o")
    all_rows = Window.partitionBy()
    # The grid has one row per category pair, so these windows are small.
    g = grid.select(
        row, col, "o",
        F.sum("o").over(Window.partitionBy(row)).alias("rt"),
        F.sum("o").over(Window.partitionBy(col)).alias("ct"),
        F.sum("o").over(all_rows).alias("n"),
    )
    g = g.withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
    d = F.abs(F.col("o") - F.col("e"))
    dy = F.greatest(d - F.lit(0.5), F.lit(0.0))
    # Both sums in one pass; Yates' form is used when the grid is 2 x 2.
    cells = g.agg(
        F.first("n").alias("n"),
        F.count_distinct(F.col(col)).alias("c"),
        F.count_distinct(F.coalesce(F.col(row).cast("string"), F.lit("\u0000null"))).alias("r"),
        F.sum(d * d / F.col("e")).alias("plain"),
        F.sum(dy * dy / F.col("e")).alias("yates"),
    )
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    chi2 = F.when(dof == 1, F.col("yates")).otherwise(F.col("plain"))
    out = cells.select(chi2.alias("chi2"), dof.alias("dof"), F.col("n").cast("bigint").alias("n"),
                       F.least("r", "c").alias("k"))
    return out.select(
        "chi2", "dof", "n",
        chi2_upper_tail(F.col("chi2"), F.col("dof")).alias("p_value"),
        F.sqrt(F.try_divide(F.col("chi2"), F.col("n") * (F.col("k") - 1))).alias("cramers_v"),
    ).withColumn("reject_h0", F.col("p_value") < ALPHA)


def spearman(df: DataFrame, x: str, y: str, weight: str | None = None) -> DataFrame:
    """Spearman's rho of two columns over rows where both are present.

    One row: rho, n, p_value, reject_h0.  Rows are reduced to counts per
    (x, y) pair before ranks are attached, and the correlation is computed
    on centred ranks so large n does not lose precision.
    """
    present = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = checkpointed(present.groupBy(x, y).agg(_count(weight).alias("n")))
    rx = mid_ranks(pairs.groupBy(x).agg(F.sum("n").alias("n")), x).select(x, F.col("rank").alias("rx"))
    ry = mid_ranks(pairs.groupBy(y).agg(F.sum("n").alias("n")), y).select(y, F.col("rank").alias("ry"),
                                                                         F.col("total"))
    j = pairs.join(rx, on=x).join(ry, on=y)
    m = (F.col("total") + F.lit(1)) / F.lit(2.0)
    dx, dy = F.col("rx") - m, F.col("ry") - m
    s = j.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * dx * dy).alias("sxy"),
        F.sum(F.col("n") * dx * dx).alias("sxx"),
        F.sum(F.col("n") * dy * dy).alias("syy"),
    )
    rho = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    rho = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)))
    out = s.select(rho.alias("rho"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    dof = (F.col("n") - 2).cast("double")
    t = F.col("rho") * F.sqrt(F.try_divide(dof, F.lit(1.0) - F.col("rho") * F.col("rho")))
    p = F.when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0)).otherwise(t_two_sided(t, dof))
    return out.select("rho", "n", p.alias("p_value")).withColumn("reject_h0", F.col("p_value") < ALPHA)


def kruskal_wallis_stat(df: DataFrame, value: str, group: str, min_size: int = 6,
                        weight: str | None = None) -> DataFrame:
    """Kruskal-Wallis H over the groups with at least ``min_size`` rows.

    One row: h, dof, n (rows in the kept groups), p_value, reject_h0.
    """
    data = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    pairs = data.groupBy(group, value).agg(_count(weight).alias("n"))
    sizes = pairs.groupBy(group).agg(F.sum("n").alias("size"))
    kept = sizes.where(F.col("size") >= min_size).select(group)
    kept_pairs = pairs.join(kept, on=group, how="left_semi")
    ranks = mid_ranks(kept_pairs.groupBy(value).agg(F.sum("n").alias("n")), value)
    ties = ranks.agg(
        F.sum(F.pow(F.col("n").cast("double"), 3) - F.col("n")).alias("tie"),
        F.first("total").alias("big_n"),
    )
    rank_sums = (
        kept_pairs.join(ranks.select(value, "rank"), on=value)
        .groupBy(group)
        .agg(F.sum(F.col("n") * F.col("rank")).alias("r"), F.sum("n").alias("ng"))
    )
    parts = rank_sums.agg(F.sum(F.col("r") * F.col("r") / F.col("ng")).alias("s"),
                          F.count(F.lit(1)).alias("groups"))
    big_n = F.col("big_n").cast("double")
    h = (F.lit(12.0) / (big_n * (big_n + 1)) * F.col("s") - F.lit(3.0) * (big_n + 1)) / (
        F.lit(1.0) - F.try_divide(F.col("tie"), F.pow(big_n, 3) - big_n)
    )
    # Both sides are single-row aggregates.
    stat = parts.crossJoin(ties).select(
        h.alias("h"), (F.col("groups") - 1).cast("int").alias("dof"), F.col("big_n").cast("bigint").alias("n")
    )
    return stat.withColumn("p_value", chi2_upper_tail(F.col("h"), F.col("dof"))).withColumn(
        "reject_h0", F.col("p_value") < ALPHA
    )


def kruskal_wallis(df: DataFrame, value: str, group: str, min_size: int = 6) -> DataFrame:
    """Kruskal-Wallis test with the exact median of every group present.

    Columns: group, median, h, dof, n, p_value, reject_h0 (the test columns
    repeat on every row).
    """
    data = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    pairs = checkpointed(data.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")))
    twice = F.col("upto") * 2
    medians = running_counts(pairs, value, [group]).groupBy(group).agg(
        ((F.min(F.when(twice >= F.col("total"), F.col(value))) + F.min(F.when(twice > F.col("total"), F.col(value))))
         / 2).alias("median")
    )
    # The statistic is a single row attached to every group row.
    return medians.crossJoin(F.broadcast(kruskal_wallis_stat(pairs, value, group, min_size, weight="n")))


def relative_risk(df: DataFrame, by: str = "weather_bucket") -> DataFrame:
    """Severe ratio per category with a 95% Wald interval and the relative
    risk against the overall severe ratio (category included)."""
    g = df.groupBy(F.col(by).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("severity") >= SEVERE_MIN, 1).otherwise(0)).cast("bigint").alias("severe"),
    )
    # One row per category: the overall window is small.
    every = Window.partitionBy()
    g = g.withColumns({
        "p": F.col("severe") / F.col("n"),
        "overall": F.sum("severe").over(every) / F.sum("n").over(every),
    })
    half = F.lit(Z95) * F.sqrt(F.col("p") * (F.lit(1.0) - F.col("p")) / F.col("n"))
    return g.select(
        "bucket", "n", "severe",
        F.round("p", 4).alias("severe_ratio"),
        F.round(F.greatest(F.lit(0.0), F.col("p") - half), 4).alias("ci95_low"),
        F.round(F.least(F.lit(1.0), F.col("p") + half), 4).alias("ci95_high"),
        F.when(F.col("overall") == 0, F.lit(1.0)).otherwise(F.round(F.col("p") / F.col("overall"), 3))
        .alias("relative_risk"),
    )


def class_weights(df: DataFrame, label_of: Column | None = None) -> DataFrame:
    """Weights that rebalance classes: total / (classes present * class rows)."""
    label = label_of if label_of is not None else (F.col("severity") - 1)
    g = df.groupBy(label.cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    return g.select(
        "label", "rows",
        (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).cast("double").alias("weight"),
    )


#: The two columns that each test compares.
TESTED_COLUMNS = {
    "chi2_independence": ("weather_bucket", "severity"),
    "chi2_night_vs_severe": ("is_night", "severe"),
    "spearman_visibility_severity": ("visibility_mi", "severity"),
    "kruskal_visibility_by_severity": ("visibility_mi", "severity"),
}


def null_hypothesis(test: str) -> str:
    """What ``test`` tries to reject, in terms of its columns."""
    first, second = TESTED_COLUMNS[test]
    return f"no association between {first} and {second}"


def severe_indicator(df: DataFrame) -> DataFrame:
    return df.withColumn("severe", F.when(F.col("severity") >= SEVERE_MIN, 1).otherwise(0))


def statistical_tests(curated: DataFrame) -> DataFrame:
    """The four tests of the statistics job as one table (one row per test).

    The incidents are scanned once: all four tests only need the joint
    counts of (weather bucket, severity, night flag, visibility), a table
    bounded by the number of distinct combinations, which is stored once
    (checkpoint) and shared by the tests.
    """
    cols = ["test", "h0", "statistic", "dof", "n", "p_value", "cramers_v", "reject_h0"]
    profile = checkpointed(severe_indicator(
        curated.groupBy("weather_bucket", "severity", "is_night", "visibility_mi").agg(F.count(F.lit(1)).alias("w"))
    ))

    def tag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("test"), F.lit(null_hypothesis(name)).alias("h0"), *df.columns)

    chi_w = tag(chi_square(profile, "weather_bucket", "severity", weight="w"), "chi2_independence").select(
        "test", "h0", F.col("chi2").alias("statistic"), "dof", "n", "p_value", "cramers_v", "reject_h0")
    chi_n = tag(chi_square(profile, "is_night", "severe", weight="w"), "chi2_night_vs_severe").select(
        "test", "h0", F.col("chi2").alias("statistic"), "dof", "n", "p_value", "cramers_v", "reject_h0")
    sp = tag(spearman(profile, "visibility_mi", "severity", weight="w"), "spearman_visibility_severity").select(
        "test", "h0", F.col("rho").alias("statistic"), F.lit(None).cast("int").alias("dof"), "n", "p_value",
        F.lit(None).cast("double").alias("cramers_v"), "reject_h0")
    kw = tag(kruskal_wallis_stat(profile, "visibility_mi", "severity", weight="w"),
             "kruskal_visibility_by_severity").select(
        "test", "h0", F.col("h").alias("statistic"), "dof", "n", "p_value",
        F.lit(None).cast("double").alias("cramers_v"), "reject_h0")
    return chi_w.unionByName(chi_n).unionByName(sp).unionByName(kw).select(*cols)
