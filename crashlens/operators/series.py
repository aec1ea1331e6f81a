"""Daily accident series of the busiest places and a one-day-ahead forecaster."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAG_FEATURES = ["lag1", "lag7", "mean7", "mean28", "month", "is_weekend"]


def place_name():
    """``'city, state'``, or just the state when the city is NULL."""
    return F.when(F.col("city").isNull(), F.col("state")).otherwise(F.concat(F.col("city"), F.lit(", "), F.col("state")))


def top_place_daily_counts(curated: DataFrame, top_n: int = 25, size: Column | None = None) -> DataFrame:
    """Daily counts (place, date, n) of the ``top_n`` busiest (city, state) pairs.

    ``size`` is an aggregate that gives the incidents of several rows, by
    default their number.

    Ties in the ranking go to city, then state, ascending with NULL last.
    """
    size = F.count(F.lit(1)) if size is None else size
    busiest = (
        curated.groupBy("city", "state").agg(size.alias("n"))
        .orderBy(F.col("n").desc(), F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last())
        .limit(top_n)
        .select("city", "state")
    )
    # At most top_n rows, so the broadcast side is bounded by the parameter.
    cond = curated["city"].eqNullSafe(busiest["city"]) & (curated["state"] == busiest["state"])
    rows = curated.join(F.broadcast(busiest), on=cond, how="left_semi")
    return rows.groupBy(place_name().alias("place"), F.col("date")).agg(size.alias("n"))


def daily_counts(curated: DataFrame) -> DataFrame:
    """Incidents (n) of every city, state and date."""
    return curated.groupBy("city", "state", "date").agg(F.count(F.lit(1)).alias("n"))


def busiest_places(counts: DataFrame, top_n: int = 25) -> DataFrame:
    """:func:`top_place_daily_counts` from the table of :func:`daily_counts`."""
    return top_place_daily_counts(counts, top_n, F.sum("n"))


def fill_calendar(daily: DataFrame, horizon: int = 1) -> DataFrame:
    """Every date from the place's own first day to the global last day +
    ``horizon``: missing days count 0, future days are NULL."""
    spans = daily.groupBy("place").agg(F.min("date").alias("first"))
    # One row per place: the global maximum window is small.
    last = daily.groupBy("place").agg(F.max("date").alias("m")).select(
        "place", F.max("m").over(Window.partitionBy()).alias("last")
    )
    cal = spans.join(last, on="place").select(
        "place", "last", F.explode(F.sequence("first", F.date_add("last", horizon))).alias("date")
    )
    j = cal.join(daily, on=["place", "date"], how="left")
    cnt = F.when(F.col("date") > F.col("last"), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    return j.select("place", "date", cnt.alias("cnt"))


def lag_features(series: DataFrame) -> DataFrame:
    """Lag and calendar features per place in date order; the first 7 rows
    of each place (no lag7) are dropped, the future row is kept."""
    w = Window.partitionBy("place").orderBy("date")
    dow = F.dayofweek("date")
    out = series.select(
        "place", "date", "cnt",
        F.lag("cnt", 1).over(w).alias("lag1"),
        F.lag("cnt", 7).over(w).alias("lag7"),
        F.avg("cnt").over(w.rowsBetween(-7, -1)).alias("mean7"),
        F.avg("cnt").over(w.rowsBetween(-28, -1)).alias("mean28"),
        dow.cast("string").alias("dow"),
        F.month("date").cast("double").alias("month"),
        F.when(dow.isin(1, 7), F.lit(1.0)).otherwise(F.lit(0.0)).alias("is_weekend"),
    )
    return out.where(F.col("lag7").isNotNull())


def with_split(features: DataFrame, test_days: int = 90) -> DataFrame:
    """Tag rows ``train`` (up to the last known day - test_days), ``test``
    (later known days) or ``future`` (no count)."""
    known_last = features.where(F.col("cnt").isNotNull()).agg(F.max("date").alias("last"))
    # A single-row aggregate attached to every row.
    j = features.crossJoin(F.broadcast(known_last))
    part = (
        F.when(F.col("cnt").isNull(), F.lit("future"))
        .when(F.col("date") <= F.date_sub("last", test_days), F.lit("train"))
        .otherwise(F.lit("test"))
    )
    return j.withColumn("part", part).drop("last")


def naive_error(split: DataFrame) -> DataFrame:
    """Mean absolute error of the same-day-last-week forecast on test rows."""
    t = split.where(F.col("part") == "test")
    return t.agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("cnt") - F.col("lag7"))).cast("double").alias("mae_naive_lastweek"))


def forecaster(reg_param: float = 0.1, elastic_net: float = 0.2) -> Pipeline:
    """Elastic-net regression on lags, calendar and one-hot place and weekday."""
    return Pipeline(stages=[
        StringIndexer(inputCol="place", outputCol="place_idx", handleInvalid="keep"),
        StringIndexer(inputCol="dow", outputCol="dow_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["place_idx", "dow_idx"], outputCols=["place_oh", "dow_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=LAG_FEATURES + ["place_oh", "dow_oh"], outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                         elasticNetParam=elastic_net),
    ])


def train_forecaster(split: DataFrame) -> PipelineModel:
    train = split.where(F.col("part") == "train").withColumn("label", F.col("cnt").cast("double"))
    return forecaster().fit(train.fillna(0.0, subset=["mean7", "mean28"]))


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df.fillna(0.0, subset=["mean7", "mean28"]).withColumn("label", F.col("cnt").cast("double")))


def regression_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Test RMSE, MAE and R2, training R2 and the naive last-week MAE."""
    pred = _predict(model, split.where(F.col("part").isin("train", "test")))
    err = F.col("prediction") - F.col("label")
    is_test = F.col("part") == "test"
    is_train = F.col("part") == "train"
    sums = pred.agg(
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("rmse"),
        F.avg(F.when(is_test, F.abs(err))).alias("mae"),
        F.sum(F.when(is_test, err * err)).alias("sse_test"),
        F.var_pop(F.when(is_test, F.col("label"))).alias("var_test"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.sum(F.when(is_train, err * err)).alias("sse_train"),
        F.var_pop(F.when(is_train, F.col("label"))).alias("var_train"),
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.avg(F.when(is_test, F.abs(F.col("cnt") - F.col("lag7")))).alias("mae_naive_lastweek"),
    )
    def r2(sse: str, var: str, n: str):
        return F.lit(1.0) - F.try_divide(F.col(sse), F.col(var) * F.col(n))

    return sums.select(
        "rmse", "mae", r2("sse_test", "var_test", "n_test").alias("r2"),
        r2("sse_train", "var_train", "n_train").alias("train_r2"),
        F.col("mae_naive_lastweek").cast("double"),
    )


def forecast_next_day(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Forecast of each place's future row, never below zero."""
    fut = _predict(model, split.where(F.col("part") == "future"))
    return fut.select(
        "place", "date",
        F.round(F.greatest(F.lit(0.0), F.col("prediction")), 1).alias("predicted_accidents"),
        F.round(F.coalesce(F.col("mean7"), F.lit(0.0)), 1).alias("trailing_7d_mean"),
        F.lit("linear_regression").alias("model"),
    )
