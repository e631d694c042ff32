"""Jobs about stations: the catalogue, moves, code reuse, zones and their map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import catalogue, communities, quality, reports, spatial, zones
from tripflow.plans.context import TripData
from tripflow.plans.planning_jobs import RIDES_SQL
from tripflow.plans.sql_views import LOCATED_SQL, TYPED_STATIONS_SQL, TYPED_TRIPS_SQL
from tripflow.session import new_output_dir, stored


def station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station names and positions over all seasons."""
    return catalogue.station_catalogue(TripData(spark, data_dir).stations)


STATION_CATALOGUE_SQL = "WITH " + TYPED_STATIONS_SQL + """
SELECT DISTINCT name, latitude, longitude FROM typed_stations"""


def count_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct station names in the catalogue."""
    return catalogue.count_station_names(catalogue.station_catalogue(TripData(spark, data_dir).stations))


COUNT_STATION_NAMES_SQL = "WITH " + TYPED_STATIONS_SQL + """
SELECT count(*) AS n_names FROM (SELECT DISTINCT name FROM typed_stations)"""


def station_moves_between_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names seen at several positions, with the largest distance between them."""
    return catalogue.station_moves_between_seasons(TripData(spark, data_dir).stations)


STATION_MOVES_SQL = "WITH " + TYPED_STATIONS_SQL + """,
pos AS (SELECT DISTINCT name, latitude, longitude FROM typed_stations
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.name, max(2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))))
         AS max_distance_m
  FROM pos a JOIN pos b USING (name) GROUP BY a.name
),
n AS (SELECT name, count(*) AS n_positions FROM pos GROUP BY name HAVING count(*) >= 2),
s AS (SELECT name, min(season) AS first_season, max(season) AS last_season FROM typed_stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY name)
SELECT n.name, CAST(n.n_positions AS INTEGER) AS n_positions, p.max_distance_m, s.first_season, s.last_season
FROM n JOIN pairs p USING (name) JOIN s USING (name)"""


def station_code_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that name different stations in different seasons."""
    return catalogue.station_code_reassignments(TripData(spark, data_dir).stations)


CODE_REASSIGNMENTS_SQL = "WITH " + TYPED_STATIONS_SQL + """,
k AS (SELECT code, season, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS key
      FROM typed_stations WHERE code IS NOT NULL AND name IS NOT NULL)
SELECT code, CAST(count(DISTINCT key) AS INTEGER) AS n_names,
       list_sort(list_distinct(list(season))) AS seasons, list_sort(list_distinct(list(key))) AS names
FROM k GROUP BY code HAVING count(DISTINCT key) >= 2"""


def build_station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means zones (k = 10) of the catalogue positions; the zone table is written."""
    data = TripData(spark, data_dir)
    out = new_output_dir(spark, "zones")
    data.zones.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre of each station zone."""
    return zones.zone_centroids(TripData(spark, data_dir).zones)


def choose_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cost for k = 2..20 over the catalogue positions."""
    return zones.choose_zone_count(TripData(spark, data_dir).enriched.catalogue)


def cluster_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON points of every zoned station position, coloured by zone; written as text."""
    layer = spatial.cluster_map_layer(TripData(spark, data_dir).zones)
    spatial.write_features(layer, new_output_dir(spark, "cluster_map"))
    return layer


def unmatched_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station codes with no station of their season, and how many trips carry them."""
    data = TripData(spark, data_dir)
    return quality.unmatched_station_codes(data.typed, data.stations)


UNMATCHED_STATION_CODES_SQL = "WITH " + TYPED_TRIPS_SQL + "," + TYPED_STATIONS_SQL + """,
codes AS (SELECT DISTINCT season, code FROM typed_stations WHERE code IS NOT NULL),
probes AS (
  SELECT season, 'start' AS side, start_station_code AS code FROM typed_trips
  UNION ALL
  SELECT season, 'end' AS side, end_station_code AS code FROM typed_trips
)
SELECT p.season, p.side, p.code, count(*) AS trips
FROM probes p
WHERE p.code IS NULL OR NOT EXISTS (SELECT 1 FROM codes c WHERE c.season = p.season AND c.code = p.code)
GROUP BY 1, 2, 3"""


def station_activity_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per station name and season."""
    return reports.station_activity_by_season(TripData(spark, data_dir).located)


STATION_ACTIVITY_SQL = "WITH " + LOCATED_SQL + """,
ev AS (
  SELECT season, start_name AS name, 1 AS dep, 0 AS arr FROM located
  UNION ALL
  SELECT season, end_name AS name, 0 AS dep, 1 AS arr FROM located
)
SELECT season, name, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_inflow
FROM ev GROUP BY season, name"""


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master record of every physical station over all seasons; the registry is written."""
    data = TripData(spark, data_dir)
    return stored(catalogue.station_registry(data.stations, data.scanned), "station_registry")


STATION_REGISTRY_SQL = "WITH " + TYPED_TRIPS_SQL + "," + TYPED_STATIONS_SQL + """,
k AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS station
      FROM typed_stations WHERE name IS NOT NULL),
p AS (SELECT station, latitude, longitude FROM k WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station ORDER BY season DESC, latitude, longitude) = 1),
c AS (SELECT DISTINCT station, season, code FROM k),
d AS (SELECT station, count(*) AS n FROM c JOIN scanned t ON t.season = c.season AND t.start_station_code = c.code GROUP BY 1),
a AS (SELECT station, count(*) AS n FROM c JOIN scanned t ON t.season = c.season AND t.end_station_code = c.code GROUP BY 1)
SELECT station, list_sort(list(DISTINCT name)) AS spellings,
       coalesce(list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)), []) AS codes,
       list_sort(list(DISTINCT season)) AS seasons, any_value(p.latitude) AS latitude, any_value(p.longitude) AS longitude,
       coalesce(any_value(d.n), 0) AS departures, coalesce(any_value(a.n), 0) AS arrivals
FROM k LEFT JOIN p USING (station) LEFT JOIN d USING (station) LEFT JOIN a USING (station) GROUP BY station"""


def travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the trips between them; the community table is written."""
    data = TripData(spark, data_dir)
    links = communities.station_links(quality.dedupe_trip_records(data.scanned), data.stations)
    return stored(communities.travel_communities(links), "travel_communities")


#: Stations and their trips; how they are grouped has no fixed answer.
LINKED_STATIONS_SQL = "WITH " + RIDES_SQL + "," + TYPED_STATIONS_SQL + """,
c AS (SELECT DISTINCT season, code, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS station
      FROM typed_stations WHERE name IS NOT NULL AND code IS NOT NULL),
p AS (SELECT a.station AS x, b.station AS y FROM distinct_trips d
      JOIN c a ON a.season = d.season AND a.code = d.start_station_code
      JOIN c b ON b.season = d.season AND b.code = d.end_station_code WHERE a.station <> b.station)
SELECT station, count(*) AS trips FROM (SELECT x AS station FROM p UNION ALL SELECT y FROM p) GROUP BY 1"""


def station_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations added and removed per season and the trips that start at the new ones."""
    data = TripData(spark, data_dir)
    return catalogue.station_network_changes(data.stations, data.located)


STATION_NETWORK_CHANGES_SQL = "WITH " + LOCATED_SQL + """,
l AS (SELECT DISTINCT season, name FROM typed_stations WHERE code IS NOT NULL AND name IS NOT NULL),
o AS (SELECT season, lag(season) OVER (ORDER BY season) AS earlier FROM (SELECT DISTINCT season FROM l)),
f AS (SELECT min(season) AS first FROM l),
a AS (SELECT c.season, c.name FROM l c JOIN o USING (season)
      WHERE NOT EXISTS (SELECT 1 FROM l p WHERE p.season = o.earlier AND p.name = c.name)),
r AS (SELECT o.season, count(*) AS removed FROM l p JOIN o ON o.earlier = p.season
      WHERE NOT EXISTS (SELECT 1 FROM l c WHERE c.season = o.season AND c.name = p.name) GROUP BY 1),
s AS (SELECT season, count(*) AS stations_listed FROM l GROUP BY 1),
ad AS (SELECT season, count(*) AS added FROM a GROUP BY 1),
d AS (SELECT t.season, count(*) AS departures_from_added FROM located t
      JOIN a ON a.season = t.season AND a.name = t.start_name GROUP BY 1)
SELECT s.season, s.stations_listed,
       CASE WHEN s.season <> f.first THEN coalesce(ad.added, 0) END AS added,
       CASE WHEN s.season <> f.first THEN coalesce(r.removed, 0) END AS removed,
       CASE WHEN s.season <> f.first THEN coalesce(d.departures_from_added, 0) END AS departures_from_added
FROM s CROSS JOIN f LEFT JOIN ad USING (season) LEFT JOIN r USING (season) LEFT JOIN d USING (season)"""
