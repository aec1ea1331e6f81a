"""Drift of the severity model's inputs between training and live data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.severity import FEATURE_NAMES, NUMERIC_FEATURES
from crashlens.operators.stats import running_counts
from crashlens.session import checkpointed


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """Rows per feature and value; numbers and texts have a column each, and missing values are NULL in both."""
    def number(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value)

    values = [F.struct(F.lit(c).alias("feature"), number(c).alias("number"), F.lit(None).cast("string").alias("text"))
              for c in NUMERIC_FEATURES]
    values.append(F.struct(F.lit("weather_bucket").alias("feature"), F.lit(None).cast("double").alias("number"),
                           F.col("weather_bucket").alias("text")))
    counted = rows.select(F.inline(F.array(*values))).groupBy("feature", "number", "text").agg(F.count("*").alias("n"))
    return counted.select("feature", "number", "text", *(
        (F.col("n") if side == name else F.lit(0).cast("bigint")).alias(name) for name in ("training", "live")))


def _part(count: Column | str, total: Column | str) -> Column:
    """A share, NULL of nothing."""
    return F.try_divide(count, total)


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """How far each feature of the live rows is from the training rows, one row per feature.

    ``training_missing`` and ``live_missing`` are the shares of rows without
    the value (NaN counts as missing).  ``distance`` compares the values that
    are there, from 0 (alike) to 1 (nothing in common): the Kolmogorov-Smirnov
    distance of numbers, the total variation distance of weather buckets.  It
    is NULL if one side has no value.

    Both inputs are counted per value first, so later steps grow with the
    number of different values only.
    """
    counts = checkpointed(
        _value_counts(training, "training").union(_value_counts(live, "live"))
        .groupBy("feature", "number", "text").agg(F.sum("training").alias("training"), F.sum("live").alias("live"))
    )
    missing = F.col("number").isNull() & F.col("text").isNull()
    shares = counts.groupBy("feature").agg(*(
        _part(F.sum(F.when(missing, F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_missing")
        for side in ("training", "live")))

    numbers = counts.where(F.col("number").isNotNull())
    upto = [
        running_counts(numbers.select("feature", "number", F.col(side).alias("n")), "number", ["feature"])
        .select("feature", "number", _part("upto", "total").alias(side))
        for side in ("training", "live")
    ]
    steps = upto[0].join(upto[1], ["feature", "number"])
    numeric = steps.groupBy("feature").agg(F.max(F.abs(F.col("training") - F.col("live"))).alias("distance"))

    buckets = counts.where(F.col("text").isNotNull())
    # One row: how many rows of each side have a bucket.
    totals = buckets.agg(F.sum("training").alias("all_training"), F.sum("live").alias("all_live"))
    apart = F.abs(_part("training", "all_training") - _part("live", "all_live"))
    bucket = buckets.crossJoin(F.broadcast(totals)).groupBy("feature").agg(
        F.least(F.lit(1.0), F.sum(apart) / 2).alias("distance"))

    names = training.sparkSession.createDataFrame([(name,) for name in FEATURE_NAMES], "feature string")
    return names.join(shares, "feature", "left").join(numeric.union(bucket), "feature", "left").select(
        "feature", "training_missing", "live_missing", "distance")
