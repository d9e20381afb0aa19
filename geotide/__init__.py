"""geotide: place-and-time analytics over geotagged messages and incident records, on Spark.

The library turns raw message exports and incident complaint records into per-place, per-time
features, audits and forecasts.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
function built from Spark SQL expressions, joins, windows and ``pyspark.ml`` stages, so the
heavy work runs on the cluster and Catalyst can push filters and prune columns to the scan.
"""

__version__ = "0.1.0"
