"""Training, comparing and applying the destination models.

The zone classifiers learn from zone-labelled trips balanced by
undersampling; the coordinate regressors learn from enriched trips.  Every
split, fold and sample is keyed by ``trip_id`` (see
:mod:`tripflow.operators.sampling`), so all rows of a trip fall on the same
side and reruns give the same sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import features as feature_ops
from tripflow.operators import metrics, models, ranking, sampling, spatial
from tripflow.plans.context import TripData
from tripflow.plans.sql_views import ENRICHED_SQL
from tripflow.session import cut_lineage, new_output_dir, stored

CLASSIFIER_NAMES = {"tree": "decision_tree_classifier", "forest": "random_forest_classifier"}
REGRESSOR_NAMES = {"tree": "decision_tree_regressor", "forest": "random_forest_regressor"}
MODEL_CODES = {"dtc": ("classifier", "tree"), "rfc": ("classifier", "forest"),
               "dtr": ("regressor", "tree"), "rfr": ("regressor", "forest")}
#: Undersampling ratio of the zone classifiers: keep up to twice the smallest zone.
BALANCE_RATIO = 2.0
DEFAULT_FEATURES = ["start_latitude", "start_longitude", "month", "day_of_week", "hour_sin", "hour_cos", "temperature"]
CATEGORICAL_CANDIDATES = ["month", "day_of_week", "hour", "is_member"]


# ---------------------------------------------------------------- classifiers

def fit_zone_classifier(data: TripData, kind: str = "tree", seed: int = sampling.DEFAULT_SEED,
                        balance_first: bool = True) -> models.TrainedClassifier:
    """Balance zone-labelled trips (ratio 2), split 80/20 and fit a tree or forest.

    With ``balance_first`` (the default order) the test rows are balanced
    too; otherwise only the training rows are undersampled.
    """
    trips = data.model_zone_trips
    if balance_first:
        train, test = sampling.train_test_split(sampling.undersample(trips, "end_zone", BALANCE_RATIO, seed), seed=seed)
    else:
        train, test = sampling.train_test_split(trips, seed=seed)
        train = sampling.undersample(train, "end_zone", BALANCE_RATIO, seed)
    return models.train_classifier(train, test, models.ZONE_FEATURES, kind)


def _zone_classifier_metrics(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    fitted = fit_zone_classifier(TripData(spark, data_dir), kind)
    return metrics.metrics_long(fitted.metrics, model=CLASSIFIER_NAMES[kind])


def train_zone_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree predicting the destination zone; four test metrics."""
    return _zone_classifier_metrics(spark, data_dir, "tree")


def train_zone_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree random forest predicting the destination zone; four test metrics."""
    return _zone_classifier_metrics(spark, data_dir, "forest")


# ----------------------------------------------------------------- regressors

@dataclass(frozen=True)
class RegressionRun:
    fitted: models.TrainedRegressors
    paired_path: str | None
    map_path: str | None


def fit_coordinate_regressors(data: TripData, kind: str = "tree", seed: int = sampling.DEFAULT_SEED,
                              write: bool = True) -> RegressionRun:
    """Two regressors (end latitude, end longitude) on one shared 80/20 split.

    With ``write`` the paired actual/predicted test positions and the
    prediction map layer are written under the work folder.
    """
    trips = data.model_trips
    train, test = sampling.train_test_split(trips, seed=seed)
    fitted = models.train_coordinate_regressors(train, test, kind)
    if not write:
        return RegressionRun(fitted, None, None)
    spark = trips.sparkSession
    paired_path = new_output_dir(spark, f"paired_{kind}")
    fitted.paired.write.mode("overwrite").parquet(paired_path)
    map_path = new_output_dir(spark, f"prediction_map_{kind}")
    spatial.write_features(spatial.prediction_map_layer(spark.read.parquet(paired_path)), map_path)
    return RegressionRun(fitted, paired_path, map_path)


def _regressor_rmse(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    run = fit_coordinate_regressors(TripData(spark, data_dir), kind)
    return run.fitted.metrics.select(F.lit(REGRESSOR_NAMES[kind]).alias("model"), "target", "rmse")


def train_coordinate_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree regressors for end latitude and longitude; test RMSE of each."""
    return _regressor_rmse(spark, data_dir, "tree")


def train_coordinate_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree forest regressors for end latitude and longitude; test RMSE of each."""
    return _regressor_rmse(spark, data_dir, "forest")


# ------------------------------------------------------------------ comparison

def compare_models(spark: SparkSession, data_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Metrics of any subset of dtc, rfc, dtr, rfr on one shared, once-enriched input.

    Unknown codes are rejected before any work; zones are built only when a
    classifier is requested.
    """
    codes = list(codes or MODEL_CODES)
    unknown = [c for c in codes if c not in MODEL_CODES]
    if unknown:
        raise ValueError(f"unknown model codes: {unknown}; expected some of {sorted(MODEL_CODES)}")
    data = TripData(spark, data_dir)
    frames = []
    for code in dict.fromkeys(codes):
        family, kind = MODEL_CODES[code]
        if family == "classifier":
            fitted = fit_zone_classifier(data, kind)
            frames.append(
                metrics.metrics_long(fitted.metrics, model=code, target="end_zone")
            )
        else:
            run = fit_coordinate_regressors(data, kind, write=False)
            frames.append(run.fitted.metrics.select(
                F.lit(code).alias("model"), "target", F.lit("rmse").alias("metric"),
                F.col("rmse").cast("double").alias("value"),
            ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "target", "metric", "value")


# ------------------------------------------------------------------- scoring

def save_model(model: PipelineModel, spark: SparkSession, name: str) -> str:
    path = new_output_dir(spark, name)
    model.write().overwrite().save(path)
    return path


def score_trips(model: PipelineModel, zone_trips: DataFrame) -> DataFrame:
    """One prediction per zone-labelled row whose features are all present."""
    return models.score(model, zone_trips).select(
        "trip_id", "end_zone", F.col("prediction").cast("int").alias("predicted_zone")
    )


def score_trips_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the zone tree, save and reload it, and score every zone-labelled trip."""
    data = TripData(spark, data_dir)
    fitted = fit_zone_classifier(data, "tree")
    model = PipelineModel.load(save_model(fitted.model, spark, "zone_tree_model"))
    out = new_output_dir(spark, "zone_predictions")
    score_trips(model, data.model_zone_trips).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------ sampling and features

def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination zone: rows before, keep fraction and rows kept (ratio 2)."""
    _, report = sampling.undersample_report(TripData(spark, data_dir).model_zone_trips, "end_zone", BALANCE_RATIO)
    return report


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side (train or test) of every enriched trip, 80/20."""
    trips = TripData(spark, data_dir).enriched.table()
    return sampling.with_side(trips.select("trip_id")).select("trip_id", "side")


def drop_invalid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips whose default model features are all present and numeric."""
    trips = TripData(spark, data_dir).enriched.table()
    return feature_ops.drop_invalid_features(trips, DEFAULT_FEATURES).select("trip_id", *DEFAULT_FEATURES)


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which integer features are categorical (at most 20 distinct values)."""
    trips = TripData(spark, data_dir).enriched.table()
    return feature_ops.index_categorical_features(trips, CATEGORICAL_CANDIDATES, 20)


INDEX_CATEGORICAL_SQL = "WITH " + ENRICHED_SQL + """,
v AS (SELECT 'month' AS feature, month AS value FROM enriched UNION
      SELECT 'day_of_week', day_of_week FROM enriched UNION
      SELECT 'hour', hour FROM enriched UNION
      SELECT 'is_member', is_member FROM enriched),
c AS (SELECT feature, count(value) AS n_distinct, list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS vals
      FROM v GROUP BY feature)
SELECT feature, n_distinct, n_distinct <= 20 AS categorical,
       CASE WHEN n_distinct <= 20 THEN vals ELSE [] END AS categories
FROM c"""


# -------------------------------------------------------------- experiments

def fit_station_classifier(data: TripData, kind: str = "tree",
                           seed: int = sampling.DEFAULT_SEED) -> models.TrainedClassifier:
    train, test = sampling.train_test_split(data.model_trips, seed=seed)
    return models.train_station_classifier(train, test, kind)


def station_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree predicting the end station by name; four test metrics."""
    fitted = fit_station_classifier(TripData(spark, data_dir), "tree")
    return metrics.metrics_long(fitted.metrics, model="tree")


def classifier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest metrics for station labels, zones, zones + temperature, balanced zones."""
    data = TripData(spark, data_dir)
    zone_trips = data.model_zone_trips
    z_train, z_test = sampling.train_test_split(zone_trips)
    frames = []
    for kind in ("tree", "forest"):
        runs = {
            "stations": fit_station_classifier(data, kind),
            "zones": models.train_classifier(z_train, z_test, models.ZONE_FEATURES, kind),
            "zones_temperature": models.train_classifier(
                z_train, z_test, models.ZONE_FEATURES + ["temperature"], kind),
            "zones_balanced": models.train_classifier(
                sampling.undersample(z_train, "end_zone", BALANCE_RATIO), z_test, models.ZONE_FEATURES, kind),
        }
        for version, fitted in runs.items():
            frames.append(metrics.metrics_long(fitted.metrics, version=version, model=kind))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def regressor_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of tree and forest regressors on both start coordinates, without and with temperature."""
    data = TripData(spark, data_dir)
    trips = data.model_trips
    train, test = sampling.train_test_split(trips)
    base = ["start_latitude", "start_longitude"] + models.TIME_FEATURES
    versions = {"base": base, "temperature": base + ["temperature"]}
    frames = []
    for version, feats in versions.items():
        for kind in ("tree", "forest"):
            fitted = models.train_coordinate_regressors(
                train, test, kind, {"end_latitude": feats, "end_longitude": feats})
            frames.append(fitted.metrics.select(
                F.lit(version).alias("version"), F.lit(kind).alias("model"), "target", "rmse"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def backtest_coordinate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate trees trained on all earlier seasons and tested on the next; every model is written.

    One row per season and target with trips on both sides, beside the error of
    always predicting the mean target of the training trips.
    """
    trips = TripData(spark, data_dir).model_trips
    seasons = sorted(r.season for r in trips.select("season").distinct().collect() if r.season is not None)
    results = []
    for season in seasons[1:]:
        for axis in ("latitude", "longitude"):
            target = f"end_{axis}"
            rows = feature_ops.drop_invalid_features(trips, models.coordinate_features(axis) + [target])
            result = models.backtest_regressor(rows.where(F.col("season") < season), rows.where(F.col("season") == season), axis)
            if result is not None:
                save_model(result.model, spark, f"backtest_{season}_{target}")
                results.append((season, target, result.train_rows, result.test_rows, result.rmse, result.mean_rmse))
    return spark.createDataFrame(
        results, "season int, target string, train_trips bigint, test_trips bigint, rmse double, mean_rmse double")


def cross_validated_zone_classifier(spark: SparkSession, data_dir: str, k: int = 3,
                                    seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """k-fold cross-validation of the zone tree: per fold, test rows, accuracy and weighted F1."""
    data = TripData(spark, data_dir)
    rows = feature_ops.drop_invalid_features(data.model_zone_trips, models.ZONE_FEATURES)
    folded = cut_lineage(sampling.with_fold(rows, k, seed))
    frames = []
    for fold in range(k):
        train = folded.where(F.col("fold") != fold)
        test = folded.where(F.col("fold") == fold)
        fitted = models.train_classifier(train, test, models.ZONE_FEATURES, "tree")
        summary = metrics.classification_summary(fitted.predictions, "end_zone", "prediction")
        frames.append(summary.select(
            F.lit(fold).alias("fold"), F.col("n").alias("n_test"), "accuracy", "weighted_f1"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hyperparameter_search_forest(spark: SparkSession, data_dir: str,
                                 grid: tuple[tuple[int, int], ...] = ((10, 4), (10, 6), (20, 4), (20, 6)),
                                 seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Forest settings (trees, depth) compared on a validation split of the training trips.

    The balanced zone trips are split 80/20 into training and test as in the
    zone classifiers; the training part is split again 80/20 (another seed)
    into fitting and validation rows.  Each setting reports validation and
    test accuracy and weighted F1; ``best`` marks the highest validation
    accuracy.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler, VectorIndexer

    data = TripData(spark, data_dir)
    balanced = sampling.undersample(data.model_zone_trips, "end_zone", BALANCE_RATIO, seed)
    rows = feature_ops.drop_invalid_features(balanced, models.ZONE_FEATURES)
    train, test = sampling.train_test_split(rows, seed=seed)
    fit_rows, valid = sampling.train_test_split(cut_lineage(train), seed=seed + 1)
    fit_rows = cut_lineage(fit_rows)
    results = []
    for trees, depth in grid:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=models.ZONE_FEATURES, outputCol="features"),
            VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=20, handleInvalid="keep"),
            RandomForestClassifier(labelCol="end_zone", featuresCol="indexed", numTrees=trees, maxDepth=depth,
                                   maxBins=models.MAX_BINS, featureSubsetStrategy="sqrt", seed=models.MODEL_SEED),
        ])
        model = pipeline.fit(fit_rows)
        v = metrics.classification_metrics(model.transform(valid), "end_zone", "prediction").first()
        t = metrics.classification_metrics(model.transform(test), "end_zone", "prediction").first()
        results.append((trees, depth, v.accuracy, v.weighted_f1, t.accuracy, t.weighted_f1))
    best = max(results, key=lambda r: (r[2], -r[0], -r[1]))
    rows_out = [(*r, r == best) for r in results]
    return spark.createDataFrame(
        rows_out,
        "num_trees int, max_depth int, validation_accuracy double, validation_weighted_f1 double, "
        "test_accuracy double, test_weighted_f1 double, best boolean",
    )


def zone_classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the zone tree on its test rows: which zones it mixes up."""
    fitted = fit_zone_classifier(TripData(spark, data_dir), "tree")
    return fitted.predictions.groupBy(
        F.col("end_zone").cast("int").alias("end_zone"),
        F.col("prediction").cast("int").alias("predicted_zone"),
    ).agg(F.count("*").alias("trips"))


def zone_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the zone tree on its test rows per weekday and hour of the start."""
    fitted = fit_zone_classifier(TripData(spark, data_dir), "tree")
    hit = (F.col("prediction").cast("int") == F.col("end_zone")).cast("int")
    return fitted.predictions.groupBy("day_of_week", "hour").agg(
        F.count("*").alias("trips"),
        F.sum(hit).cast("bigint").alias("correct"),
        (F.sum(hit) / F.count("*")).alias("accuracy"),
    )


def rank_destination_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a trip ends at one of its k likeliest stations, learned from all seasons but the latest.

    The ranking of every context and the ten ranked stations of every trip of
    the latest season are written.
    """
    known = TripData(spark, data_dir).enriched.trips.where("start_name is not null and end_name is not null")
    trips = stored(known.select("trip_id", "season", "start_name", "end_name", "day_of_week", "hour"), "named_trips")
    latest = trips.agg(F.max("season")).first()[0]
    tables = ranking.fit_destination_ranking(trips.where(F.col("season") < F.lit(latest)))
    ranked = stored(ranking.rank_destinations(trips.where(F.col("season") == F.lit(latest)), tables), "ranked_destinations")
    popular = tables[0].first()
    return ranking.hit_rates(ranked, popular.stations if popular else [])
