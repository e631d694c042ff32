"""Evaluation jobs with the stand-in predictor "the trip ends where it starts".

The stand-in makes every metric and map reproducible from the data alone,
which is how the metric code itself is tested; the model jobs reuse the
same operators on real predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import metrics, spatial
from tripflow.plans.context import TripData
from tripflow.plans.sql_views import ENRICHED_SQL
from tripflow.session import cut_lineage, new_output_dir


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = TripData(spark, data_dir).enriched.table()
    return trips.where(F.col("start_name").isNotNull() & F.col("end_name").isNotNull())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the stand-in station predictor."""
    return metrics.classification_metrics(_named(spark, data_dir), "end_name", "start_name")


_CLASS_COUNTS_SQL = "WITH " + ENRICHED_SQL + """,
p AS (SELECT end_name AS l, start_name AS p FROM enriched WHERE start_name IS NOT NULL AND end_name IS NOT NULL),
c AS (
  SELECT class, sum(n_label) AS n_label, sum(n_predicted) AS n_predicted, sum(tp) AS tp FROM (
    SELECT l AS class, count(*) AS n_label, 0 AS n_predicted, count(*) FILTER (WHERE l = p) AS tp FROM p GROUP BY l
    UNION ALL
    SELECT p AS class, 0, count(*), 0 FROM p GROUP BY p) GROUP BY class
)"""

CLASSIFICATION_METRICS_SQL = _CLASS_COUNTS_SQL + """
SELECT sum(tp) / sum(n_label) AS accuracy,
       sum(n_label * CASE WHEN n_predicted > 0 THEN tp / n_predicted ELSE 0 END) / sum(n_label) AS weighted_precision,
       sum(n_label * CASE WHEN n_label > 0 THEN tp / n_label ELSE 0 END) / sum(n_label) AS weighted_recall,
       sum(n_label * CASE WHEN n_label + n_predicted > 0 THEN 2 * tp / (n_label + n_predicted) ELSE 0 END)
         / sum(n_label) AS weighted_f1
FROM c"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, precision, recall and F1 per destination for the stand-in predictor."""
    return metrics.per_class_metrics(_named(spark, data_dir), "end_name", "start_name")


PER_CLASS_METRICS_SQL = _CLASS_COUNTS_SQL + """
SELECT class, CAST(n_label AS BIGINT) AS n_label, CAST(n_predicted AS BIGINT) AS n_predicted, CAST(tp AS BIGINT) AS tp,
       CASE WHEN n_predicted > 0 THEN tp / n_predicted ELSE 0 END AS precision,
       CASE WHEN n_label > 0 THEN tp / n_label ELSE 0 END AS recall,
       CASE WHEN n_label + n_predicted > 0 THEN 2 * tp / (n_label + n_predicted) ELSE 0 END AS f1
FROM c"""


def coordinate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-axis RMSE of the stand-in prediction of the end coordinates."""
    trips = TripData(spark, data_dir).enriched.table()
    lat = metrics.rmse(trips, "end_latitude", "start_latitude").select(F.lit("end_latitude").alias("target"), "n", "rmse")
    lon = metrics.rmse(trips, "end_longitude", "start_longitude").select(F.lit("end_longitude").alias("target"), "n", "rmse")
    return lat.unionByName(lon)


COORDINATE_RMSE_SQL = "WITH " + ENRICHED_SQL + """
SELECT 'end_latitude' AS target, count(*) AS n, sqrt(avg(pow(end_latitude - start_latitude, 2))) AS rmse
FROM enriched WHERE end_latitude IS NOT NULL AND start_latitude IS NOT NULL
  AND NOT isnan(end_latitude) AND NOT isnan(start_latitude)
UNION ALL
SELECT 'end_longitude', count(*), sqrt(avg(pow(end_longitude - start_longitude, 2)))
FROM enriched WHERE end_longitude IS NOT NULL AND start_longitude IS NOT NULL
  AND NOT isnan(end_longitude) AND NOT isnan(start_longitude)"""


def _stand_in_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = TripData(spark, data_dir).enriched.table()
    paired = trips.select(
        "trip_id",
        F.col("start_latitude").alias("predicted_latitude"),
        F.col("start_longitude").alias("predicted_longitude"),
        F.col("end_latitude").alias("actual_latitude"),
        F.col("end_longitude").alias("actual_longitude"),
    )
    return spatial.prediction_distance(paired)


def prediction_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground distance between the stand-in predicted and the actual destination."""
    return _stand_in_pairs(spark, data_dir)


def destination_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and stand-in predicted destinations per 0.01-degree grid cell."""
    return spatial.destination_density(_stand_in_pairs(spark, data_dir))


DESTINATION_DENSITY_SQL = "WITH " + ENRICHED_SQL + """,
p AS (SELECT * FROM enriched WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL
        AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL),
ev AS (
  SELECT CAST(floor(end_latitude * 100.0) AS INTEGER) AS cell_lat, CAST(floor(end_longitude * 100.0) AS INTEGER) AS cell_lon,
         1 AS a, 0 AS p FROM p
  UNION ALL
  SELECT CAST(floor(start_latitude * 100.0) AS INTEGER), CAST(floor(start_longitude * 100.0) AS INTEGER), 0, 1 FROM p
)
SELECT cell_lat, cell_lon, CAST(sum(a) AS BIGINT) AS actual, CAST(sum(p) AS BIGINT) AS predicted FROM ev GROUP BY 1, 2"""


def prediction_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON points of actual and stand-in predicted destinations of the first 500 trips; written as text."""
    layer = cut_lineage(spatial.prediction_map_layer(_stand_in_pairs(spark, data_dir)))
    spatial.write_features(layer, new_output_dir(spark, "prediction_map"))
    return layer
