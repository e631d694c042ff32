"""Tree and forest models that predict where a trip ends.

Each trainer returns a fitted ``PipelineModel`` together with its test
predictions and metrics, so callers can save, reuse or score with it.
Training rows are cached while a model is fitted, since tree learners pass
over them many times; the jobs feed them from a checkpointed table, so a
lost cached block is recomputed from stored data, not from the raw files.

Classifiers predict the destination zone (or station); regressors predict
one end coordinate each.  Settings are MLlib's defaults, stated explicitly:
depth 5, 32 bins, gini or variance impurity, 20 trees per forest with
bootstrap samples and square-root (classification) or one-third
(regression) feature subsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.features import drop_invalid_features
from tripflow.operators.metrics import classification_metrics, rmse
from pyspark import StorageLevel

_CACHE = StorageLevel.MEMORY_AND_DISK

TIME_FEATURES = ["month", "day_of_week", "hour_sin", "hour_cos"]
ZONE_FEATURES = ["start_zone"] + TIME_FEATURES
MAX_DEPTH = 5
MAX_BINS = 32
NUM_TREES = 20
MODEL_SEED = 7
#: Integer slots with at most this many values are treated as categorical.
CLASSIFIER_MAX_CATEGORIES = 20
REGRESSOR_MAX_CATEGORIES = 4


def tree_classifier(kind: str, label: str, features: str = "indexed", max_bins: int = MAX_BINS):
    """A decision tree (``kind='tree'``) or 20-tree forest (``'forest'``) classifier."""
    common = dict(labelCol=label, featuresCol=features, maxDepth=MAX_DEPTH, maxBins=max_bins,
                  impurity="gini", minInstancesPerNode=1, seed=MODEL_SEED)
    if kind == "tree":
        return DecisionTreeClassifier(**common)
    if kind == "forest":
        return RandomForestClassifier(numTrees=NUM_TREES, featureSubsetStrategy="sqrt",
                                      bootstrap=True, subsamplingRate=1.0, **common)
    raise ValueError(f"unknown model kind: {kind}")


def tree_regressor(kind: str, label: str, features: str, prediction: str):
    """A decision tree or 20-tree forest regressor for one target."""
    common = dict(labelCol=label, featuresCol=features, predictionCol=prediction, maxDepth=MAX_DEPTH,
                  maxBins=MAX_BINS, impurity="variance", seed=MODEL_SEED)
    if kind == "tree":
        return DecisionTreeRegressor(**common)
    if kind == "forest":
        return RandomForestRegressor(numTrees=NUM_TREES, featureSubsetStrategy="onethird",
                                     bootstrap=True, subsamplingRate=1.0, **common)
    raise ValueError(f"unknown model kind: {kind}")


@dataclass(frozen=True)
class TrainedClassifier:
    model: PipelineModel
    predictions: DataFrame  # test rows with ``label`` and ``prediction`` columns
    metrics: DataFrame  # one row: accuracy, weighted_precision, weighted_recall, weighted_f1


def train_classifier(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    kind: str = "tree",
    label: str = "end_zone",
    max_categories: int = CLASSIFIER_MAX_CATEGORIES,
) -> TrainedClassifier:
    """Fit assembler, categorical indexer and tree/forest on ``train``; score ``test``.

    Rows with a null feature are left out of both sides.  The indexer is
    fitted on training rows and keeps unseen values, so a zone or month seen
    only at scoring time is scored without error.
    """
    train = drop_invalid_features(train, features).where(F.col(label).isNotNull()).persist(_CACHE)
    test = drop_invalid_features(test, features).where(F.col(label).isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories,
                      handleInvalid="keep"),
        tree_classifier(kind, label),
    ])
    model = pipeline.fit(train)
    train.unpersist()
    predictions = model.transform(test)
    return TrainedClassifier(model, predictions, classification_metrics(predictions, label, "prediction"))


def train_station_classifier(
    train: DataFrame, test: DataFrame, kind: str = "tree",
    features: list[str] = TIME_FEATURES,
) -> TrainedClassifier:
    """Predict ``end_name`` from ``start_name`` (categorical) and the time features.

    Both names are indexed on training rows; a start name seen only at
    scoring time maps to an extra "unknown" category.  ``maxBins`` is raised
    to the number of start-name categories so every name can be split on.
    Metrics compare names: ``predicted_name`` against ``end_name``.
    """
    cols = ["start_name", "end_name"] + list(features)
    train = drop_invalid_features(train, cols).persist(_CACHE)
    test = drop_invalid_features(test, cols)
    start_idx = StringIndexer(inputCol="start_name", outputCol="start_idx", handleInvalid="keep").fit(train)
    label_idx = StringIndexer(inputCol="end_name", outputCol="label", handleInvalid="keep").fit(train)
    bins = max(MAX_BINS, len(start_idx.labels) + 1)
    pipeline = Pipeline(stages=[
        start_idx,
        label_idx,
        VectorAssembler(inputCols=["start_idx"] + list(features), outputCol="indexed"),
        tree_classifier(kind, "label", "indexed", max_bins=bins),
        IndexToString(inputCol="prediction", outputCol="predicted_name", labels=label_idx.labels),
    ])
    model = pipeline.fit(train)
    train.unpersist()
    predictions = model.transform(test)
    return TrainedClassifier(model, predictions, classification_metrics(predictions, "end_name", "predicted_name"))


@dataclass(frozen=True)
class TrainedRegressors:
    model: PipelineModel  # both coordinate models, one pass to score
    paired: DataFrame  # test trips with actual_* and predicted_* coordinates
    metrics: DataFrame  # rows: target, n, rmse


def coordinate_features(axis: str, base: list[str] = TIME_FEATURES) -> list[str]:
    return [f"start_{axis}"] + list(base)


def _regressor_stages(kind: str, target: str, feats: list[str], vec: str, prediction: str) -> list:
    """Assembler, categorical indexer and tree or forest of one target."""
    return [
        VectorAssembler(inputCols=feats, outputCol=vec),
        VectorIndexer(inputCol=vec, outputCol=f"{vec}_indexed", maxCategories=REGRESSOR_MAX_CATEGORIES, handleInvalid="keep"),
        tree_regressor(kind, target, f"{vec}_indexed", prediction),
    ]


@dataclass(frozen=True)
class BacktestResult:
    model: PipelineModel
    train_rows: int
    test_rows: int
    rmse: float
    mean_rmse: float  # of always predicting the training rows' mean


def backtest_regressor(train: DataFrame, test: DataFrame, axis: str) -> BacktestResult | None:
    """Fit a tree for one end coordinate on ``train`` and judge it on ``test``; None if either is empty."""
    target = f"end_{axis}"
    train_rows, mean = train.agg(F.count("*"), F.avg(target)).first()
    if not train_rows or test.isEmpty():
        return None
    train = train.persist(_CACHE)
    model = Pipeline(stages=_regressor_stages("tree", target, coordinate_features(axis), "features", "predicted")).fit(train)
    train.unpersist()
    error = lambda predicted: F.sqrt(F.avg(F.pow(F.col(target) - predicted, 2)))
    found = model.transform(test).agg(F.count("*"), error(F.col("predicted")), error(F.lit(mean))).first()
    return BacktestResult(model, train_rows, *found)


def train_coordinate_regressors(
    train: DataFrame,
    test: DataFrame,
    kind: str = "tree",
    feature_sets: dict[str, list[str]] | None = None,
) -> TrainedRegressors:
    """Two regressors, for ``end_latitude`` and ``end_longitude``, on one shared split.

    Each target is fitted and scored on the rows where its own features and
    label are valid.  The paired table holds test trips valid for both, scored
    by one combined ``PipelineModel`` (two narrow passes, no join).
    """
    feature_sets = feature_sets or {
        "end_latitude": coordinate_features("latitude"),
        "end_longitude": coordinate_features("longitude"),
    }
    short = {"end_latitude": "latitude", "end_longitude": "longitude"}
    train = train.persist(_CACHE)
    stages, metric_frames = [], []
    for target, feats in feature_sets.items():
        axis = short[target]
        vec = f"features_{axis}"
        stage_list = _regressor_stages(kind, target, feats, vec, f"predicted_{axis}")
        rows = drop_invalid_features(train, feats + [target])
        fitted = Pipeline(stages=stage_list).fit(rows)
        stages.extend(fitted.stages)
        scored = fitted.transform(drop_invalid_features(test, feats + [target]))
        metric_frames.append(rmse(scored, target, f"predicted_{axis}").select(F.lit(target).alias("target"), "n", "rmse"))
    train.unpersist()
    model = PipelineModel(stages=stages)
    all_feats = sorted({f for fs in feature_sets.values() for f in fs} | set(feature_sets))
    paired = model.transform(drop_invalid_features(test, all_feats)).select(
        "trip_id",
        F.col("end_latitude").alias("actual_latitude"),
        F.col("end_longitude").alias("actual_longitude"),
        "predicted_latitude",
        "predicted_longitude",
    )
    metrics = metric_frames[0]
    for m in metric_frames[1:]:
        metrics = metrics.unionByName(m)
    return TrainedRegressors(model, paired, metrics)


def score(model: PipelineModel, rows: DataFrame, features: list[str] = ZONE_FEATURES) -> DataFrame:
    """Apply a fitted zone classifier to rows with all features present."""
    return model.transform(drop_invalid_features(rows, features))
