"""Place jobs: geofences, reverse geocoding, nearest office, enrichment, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import clustering, spatial
from riskflow.plans.common import clean_locations
from riskflow.session import new_run_dir
from riskflow.sources.raw import read_table
from riskflow.sources.tables import overwrite_table, stored


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and positions of the clean events, stored for jobs that read them several times."""
    events = clean_locations(spark, folder).select("event_id", "user_id", "latitude", "longitude")
    return stored(events, "positions")


def geofence_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every (clean event, geofence containing it) pair with the distance to the centre."""
    return spatial.geofence_membership(clean_locations(spark, folder), read_table(spark, folder, "geofences"))


def restricted_zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per restricted geofence: events, distinct users, first and last time seen."""
    return spatial.restricted_zone_visits(clean_locations(spark, folder), read_table(spark, folder, "geofences"))


def reverse_geocode_events(spark: SparkSession, folder: str, max_km: float = 50.0) -> DataFrame:
    """Nearest known place within ``max_km`` of each clean event."""
    return spatial.reverse_geocode(_positions(spark, folder), read_table(spark, folder, "places"), max_km)


def nearest_office_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest office of each clean event and its distance, without a radius limit."""
    offices = read_table(spark, folder, "pois").filter(F.col("kind") == "office")
    return spatial.nearest_point(_positions(spark, folder), offices, "poi_id")


def _enriched(spark: SparkSession, folder: str, zones: str) -> DataFrame:
    run = new_run_dir(spark, "location_geo_enriched")
    silver = stored(clean_locations(spark, folder), "location_silver")  # each lookup reads it again
    overwrite_table(spatial.geo_enrich(silver, read_table(spark, folder, zones), read_table(spark, folder, "places"),
                                       read_table(spark, folder, "pois")), f"{run}/location_geo_enriched")
    return spark.read.parquet(f"{run}/location_geo_enriched")


def location_geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched location table and return it."""
    return _enriched(spark, folder, "geofences")


def location_geo_enrich_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched location table, judged by the restricted zones in force when each event happened."""
    return _enriched(spark, folder, "zone_periods")


def location_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k-means clusters of clean event positions on the unit sphere."""
    return clustering.cluster_positions(_positions(spark, folder), k)


def location_cluster_summary(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Where each location cluster lies, and how many events and users it holds."""
    return clustering.cluster_summary(location_clusters(spark, folder, k))
