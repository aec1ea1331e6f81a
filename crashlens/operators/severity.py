"""Severity model: features, class weights, a weighted decision tree and its reports.

The fitted pipeline (imputation, bucket indexing, assembly, tree) is one
``PipelineModel``, saved once and loaded by batch scoring and the stream.
Medians are exact and computed in Spark from counts per distinct value; no
feature column is collected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.stats import class_weights, running_counts
from crashlens.schemas import ROAD_FLAGS, SEVERE_MIN

# Numeric model features, in vector order; the indexed weather bucket is the 24th.
NUMERIC_FEATURES = [
    "hour", "day_of_week", "month", "is_night", "lat", "lng", "temperature_f", "humidity",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
] + ROAD_FLAGS
FEATURE_NAMES = NUMERIC_FEATURES + ["weather_bucket"]


def exact_lower_medians(df: DataFrame, columns: list[str], buckets: int | None = None) -> dict[str, float | None]:
    """Per column, the smallest value v with at least half of the non-NULL
    values <= v.

    All columns are unpivoted into (feature, value) counts, whose running
    sums give the medians.  Only one number per column comes back to the
    driver.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in columns]))
        .alias("p")
    ).select("p.f", "p.v").where(F.col("v").isNotNull())
    counts = running_counts(long.groupBy("f", "v").agg(F.count(F.lit(1)).alias("n")), "v", ["f"], buckets)
    med = counts.where(F.col("upto") * 2 >= F.col("total")).groupBy("f").agg(F.min("v").alias("median"))
    got = {r["f"]: r["median"] for r in med.collect()}
    return {c: got.get(c) for c in columns}


def imputer_stage(medians: dict[str, float | None]) -> SQLTransformer:
    """Casts the numeric features to double and fills NULLs with the medians."""
    parts = []
    for c in NUMERIC_FEATURES:
        m = medians.get(c)
        fill = "CAST(NULL AS DOUBLE)" if m is None else repr(float(m))
        parts.append(f"coalesce(CAST({c} AS DOUBLE), {fill}) AS f_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def feature_stages(df: DataFrame) -> PipelineModel:
    """Fit imputation and bucket indexing on ``df`` and return the fitted stages."""
    medians = exact_lower_medians(df, NUMERIC_FEATURES)
    pipe = Pipeline(stages=[
        imputer_stage(medians),
        StringIndexer(inputCol="weather_bucket", outputCol="bucket_idx", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"f_{c}" for c in NUMERIC_FEATURES] + ["bucket_idx"], outputCol="features",
                        handleInvalid="keep"),
    ])
    return pipe.fit(df)


def feature_table(model: PipelineModel, df: DataFrame) -> DataFrame:
    """id, label and the 24 features as columns."""
    out = model.transform(df.withColumn("label", (F.col("severity") - 1).cast("int")))
    return out.select("id", "label", *[F.col(f"f_{c}").alias(c) for c in NUMERIC_FEATURES],
                      F.col("bucket_idx").cast("double"))


def split_by_id(df: DataFrame, train_share: float = 0.8, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Repeatable random split on a seeded hash of the id."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < train_share), df.where(u >= train_share)


def with_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight (one row per class: a tiny broadcast)."""
    return df.join(F.broadcast(weights.select("label", "weight")), on="label", how="left").fillna(1.0, ["weight"])


def train_tree(train: DataFrame, weights: DataFrame, max_depth: int = 10, min_instances: int = 20,
               max_bins: int = 64, seed: int = 11) -> PipelineModel:
    """Fit feature stages and a class-weighted tree on the training part."""
    labelled = train.withColumn("label", (F.col("severity") - 1).cast("int"))
    feats = feature_stages(labelled)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_instances, seed=seed)
    prepared = with_weights(feats.transform(labelled), weights).select(
        "id", "features", F.col("label").cast("double").alias("label"), "weight")
    # The files of a stored table fill tasks unevenly, so the rows are dealt anew by measured size.
    # Their order decides which rows the bins are sampled from, so it is fixed.
    prepared = prepared.hint("rebalance", "id").sortWithinPartitions("id").drop("id").persist()
    fitted = tree.fit(prepared)
    prepared.unpersist()
    return PipelineModel(stages=list(feats.stages) + [fitted])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the pipeline; adds prediction and probability."""
    return model.transform(df.withColumn("label", (F.col("severity") - 1).cast("double")))


def confusion_counts(pred: DataFrame) -> DataFrame:
    """(label, prediction, n): one aggregation over the scored rows."""
    return pred.groupBy(F.col("label").cast("int").alias("label"),
                        F.col("prediction").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def classification_report(pred: DataFrame) -> DataFrame:
    """accuracy, weighted f1/precision/recall and recall per severity, as
    (metric, value) rows, from the small confusion table."""
    cm = confusion_counts(pred)
    every = Window.partitionBy()
    per = cm.select(
        "label", "prediction", "n",
        F.sum("n").over(Window.partitionBy("label")).alias("support"),
        F.sum("n").over(Window.partitionBy("prediction")).alias("predicted"),
        F.sum("n").over(every).alias("total"),
    )
    tp = per.where(F.col("label") == F.col("prediction")).select("label", F.col("n").alias("tp"))
    classes = per.select("label", "support", "total").distinct()
    predicted = per.select(F.col("prediction").alias("label"), "predicted").distinct()
    c = classes.join(tp, "label", "left").join(predicted, "label", "left").fillna(0, ["tp", "predicted"])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.col("tp") / F.col("support")
    c = c.select("label", "support", "total", "tp", prec.alias("p"), rec.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    w = F.col("support") / F.col("total")
    overall = c.agg(
        (F.sum("tp") / F.first("total")).alias("accuracy"),
        F.sum(w * f1).alias("f1"),
        F.sum(w * F.col("p")).alias("weighted_precision"),
        F.sum(w * F.col("r")).alias("weighted_recall"),
    )
    head = overall.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ["accuracy", "f1", "weighted_precision", "weighted_recall"]
    ])).alias("m")).select("m.metric", "m.value")
    recalls = c.select(F.concat(F.lit("recall_"), (F.col("label") + 1).cast("string")).alias("metric"),
                       F.col("r").cast("double").alias("value"))
    return head.unionByName(recalls)


def weighted_f1(pred: DataFrame) -> DataFrame:
    return classification_report(pred).where(F.col("metric") == "f1")


def confusion_matrix(pred: DataFrame, classes: int = 4) -> DataFrame:
    """One row per actual severity with zero-filled counts per predicted severity."""
    cm = confusion_counts(pred)
    return cm.groupBy((F.col("label") + 1).cast("int").alias("severity")).agg(*[
        F.coalesce(F.sum(F.when(F.col("prediction") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(f"pred_{k + 1}")
        for k in range(classes)
    ])


def feature_importance(spark: SparkSession, model: PipelineModel, k: int = 15) -> DataFrame:
    """The ``k`` most important features (ties by name) with tree size and depth."""
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(FEATURE_NAMES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return (
        df.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
        .withColumns({"num_nodes": F.lit(int(tree.numNodes)), "depth": F.lit(int(tree.depth))})
    )


def with_risk_score(pred: DataFrame) -> DataFrame:
    """predicted_severity, p_severe (probability of severities 3 and 4) and
    risk_score = round(100 * p_severe, 1).  The tree is trained on rebalanced
    classes, so the score ranks risk but is not a calibrated probability."""
    probs = vector_to_array("probability")
    p = F.coalesce(F.get(probs, 2), F.lit(0.0)) + F.coalesce(F.get(probs, 3), F.lit(0.0))
    return pred.withColumns({
        "predicted_severity": (F.col("prediction") + 1).cast("int"),
        "p_severe": p,
        "risk_score": F.round(p * 100.0, 1),
    })


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising function from ``p_severe`` to the share of severe incidents, fitted on scored rows.

    The rows must not have trained the model.  They are counted per score
    first: a tree has no more scores than leaves, so the fit, which Spark
    ends on one machine, stays small.
    """
    severe = (F.col("severity") >= SEVERE_MIN).cast("double")
    counts = scored.where(severe.isNotNull()).groupBy("p_severe").agg(
        F.avg(severe).alias("severe"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="p_severe", labelCol="severe", weightCol="n",
                              predictionCol="probability_severe").fit(counts)


def save_model(model: PipelineModel, path: str, calibration: IsotonicRegressionModel | None = None) -> None:
    """Save a severity model, with its calibration in the same folder."""
    model.write().overwrite().save(path)
    if calibration is not None:
        calibration.write().save(f"{path}/calibration")


def load_model(path: str) -> tuple[PipelineModel, IsotonicRegressionModel | None]:
    """A saved severity model and its calibration, None for a model saved without."""
    model = PipelineModel.load(path)
    try:
        return model, IsotonicRegressionModel.load(f"{path}/calibration")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return model, None


def calibration_bins(calibrated: DataFrame, bins: int = 10) -> DataFrame:
    """Raw and calibrated probabilities against what happened, per bin of the calibrated one.

    The errors are mean squared differences from the outcome (Brier scores).
    """
    severe = (F.col("severity") >= SEVERE_MIN).cast("double")
    at = F.least(F.floor(F.col("probability_severe") * bins), F.lit(bins - 1)).cast("int")
    return calibrated.groupBy(at.alias("bin")).agg(
        F.count("*").alias("test_rows"),
        F.sum(severe).cast("bigint").alias("severe_rows"),
        F.avg("p_severe").alias("raw_mean"),
        F.avg("probability_severe").alias("calibrated_mean"),
        F.avg((F.col("p_severe") - severe) ** 2).alias("raw_error"),
        F.avg((F.col("probability_severe") - severe) ** 2).alias("calibrated_error"),
    )


def tune_tree(train: DataFrame, weights: DataFrame, depths=(6, 10, 14), min_rows=(5, 20, 100),
              seed: int = 11, parallelism: int = 2) -> list[tuple[int, int, float]]:
    """Weighted F1 on a validation split for every grid point.

    The training part is split 80/20 on the id hash; imputation and bucket
    indexing are fitted once on the fit part, and the trees of the grid are
    fitted ``parallelism`` at a time on the same cached features.
    """
    from concurrent.futures import ThreadPoolExecutor

    fit_part, val_part = split_by_id(train, 0.8, seed + 1)
    labelled = fit_part.withColumn("label", (F.col("severity") - 1).cast("int"))
    feats = feature_stages(labelled)
    fit_df = with_weights(feats.transform(labelled), weights).withColumn("label", F.col("label").cast("double"))
    fit_df = fit_df.persist()
    val_df = feats.transform(val_part.withColumn("label", (F.col("severity") - 1).cast("double"))).persist()

    def score(point: tuple[int, int]) -> tuple[int, int, float]:
        depth, rows = point
        tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      maxDepth=depth, maxBins=64, minInstancesPerNode=rows, seed=seed).fit(fit_df)
        f1 = weighted_f1(tree.transform(val_df)).first()["value"]
        return depth, rows, float(f1)

    grid = [(d, m) for d in depths for m in min_rows]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(score, grid))
    fit_df.unpersist()
    val_df.unpersist()
    return results


def severe_classifiers(max_depth: int = 10, seed: int = 11) -> dict:
    """Models that tell severe incidents from the rest, by name."""
    common = {"featuresCol": "features", "labelCol": "severe", "weightCol": "weight", "maxBins": 64, "seed": seed,
              "minInstancesPerNode": 20}
    return {
        "decision_tree": DecisionTreeClassifier(maxDepth=max_depth, **common),
        # Remembering the node of each row saves walking down 40 trees again for every level.
        "random_forest": RandomForestClassifier(maxDepth=max_depth, numTrees=40, cacheNodeIds=True, **common),
        "boosted_trees": GBTClassifier(maxDepth=5, maxIter=20, **common),
    }


def compare_severe_models(train: DataFrame, test: DataFrame, models: dict) -> list[tuple]:
    """(name, test rows, severe rows, area under the ROC curve, precision, recall) of each model.

    All models see the same features, fitted on the training part, in which
    the severe incidents and the others have the same total weight.  The
    test part is unweighted; an incident is predicted severe at a
    probability above one half.  A test part without both kinds has area 0.5.
    """
    severe = (F.col("severity") >= SEVERE_MIN).cast("double")
    train, test = train.withColumn("severe", severe), test.withColumn("severe", severe)
    share = train.agg(F.avg("severe")).first()[0] or 0.0
    weight = F.when(F.col("severe") == 1, 1.0 - share).otherwise(share)
    features = feature_stages(train)
    fit_on = features.transform(train).select("features", "severe", weight.alias("weight")).persist()
    judge_on = features.transform(test).select("features", "severe").persist()
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="severe", numBins=0)
    results = []
    for name, model in models.items():
        # A copy leaves behind the forest's training summary, which holds the session and can't be sent to tasks
        # once any query of the session was observed.
        fitted = model.fit(fit_on).copy()
        scored = fitted.transform(judge_on).select("severe", "probability").persist()
        predicted = F.get(vector_to_array("probability"), 1) > 0.5
        rows, positives, found, hits = scored.agg(
            F.count("*"), F.count_if(F.col("severe") == 1), F.count_if(predicted),
            F.count_if(predicted & (F.col("severe") == 1)),
        ).first()
        auc = area.evaluate(scored) if 0 < positives < rows else 0.5
        results.append((name, rows, positives, auc, hits / found if found else 0.0, hits / positives if positives else 0.0))
        scored.unpersist()
    fit_on.unpersist()
    judge_on.unpersist()
    return results


def class_weights_of(curated: DataFrame) -> DataFrame:
    return class_weights(curated)
