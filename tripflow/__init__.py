"""tripflow: bike-share trip analytics and destination prediction on Apache Spark.

The library turns the raw exports of a bike-share system (monthly trip files,
per-season station lists, hourly weather readings and the listing of the data
folder) into one typed, located, weather-joined trip table, groups stations
into geographic zones, and trains and evaluates tree and forest models that
predict where a trip ends.  Every step is a function from DataFrames to a
DataFrame, so the same code runs on a laptop and on a cluster.

Packages:
    sources    reading the input tables and the data-folder listing
    functions  column expressions (time parsing, calendar parts, distances, hashing)
    operators  DataFrame -> DataFrame building blocks (typing, joins, zones, metrics, ...)
    plans      end-to-end jobs that compose operators and write tables
    streaming  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
