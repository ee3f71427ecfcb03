"""Streaming jobs over a landing location: ingest, silver, quality counts, triggered refresh.

Every job runs with ``trigger(availableNow=True)``: it takes what has landed
since the last run, stops, and resumes from its checkpoint next time.  The
``source`` of a job is the landing folder (or one landed file); the jobs
registered for a folder of tables use that folder's raw table as the
landing source and a new run folder for tables and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import devices, movement, quality, sessions, spatial, wifi
from riskflow.session import new_run_dir
from riskflow.sources.raw import LOCATION_RAW_SCHEMA, WIFI_RAW_SCHEMA, read_table, table_path
from riskflow.sources.tables import overwrite_table
from riskflow.streaming import ingest, silver


# ---- building blocks with explicit paths -----------------------------------------------------


def stream_location_silver(spark: SparkSession, source_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Run the streaming location silver from ``source_stream`` into ``table``."""
    silver.run_to_table(silver.location_silver_stream(source_stream), table, checkpoint)


def stream_wifi_silver(spark: SparkSession, source_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Run the streaming WiFi silver from ``source_stream`` into ``table``."""
    silver.run_to_table(silver.wifi_silver_stream(source_stream), table, checkpoint)


def refresh_location_layers(spark: SparkSession, source: str, root: str, zones: DataFrame | None = None,
                            places: DataFrame | None = None, pois: DataFrame | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Landed files -> bronze -> silver (incremental), then rebuild gold and the enriched table.

    ``root`` holds the tables and checkpoints and is reused across runs.
    Returns the gold table.
    """
    ingest.ingest_locations(spark, source, f"{root}/bronze", f"{root}/_checkpoints/bronze", max_files=max_files)
    stream_location_silver(spark, ingest.bronze_stream(spark, f"{root}/bronze", LOCATION_RAW_SCHEMA),
                           f"{root}/silver", f"{root}/_checkpoints/silver")
    clean = silver.read_table(spark, f"{root}/silver")
    overwrite_table(movement.location_gold(clean, is_stored=True), f"{root}/gold")
    if zones is not None and places is not None and pois is not None:
        overwrite_table(spatial.geo_enrich(clean, zones, places, pois), f"{root}/geo_enriched")
    return spark.read.parquet(f"{root}/gold")


def refresh_wifi_layers(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Landed WiFi files -> bronze -> silver (incremental), then rebuild gold."""
    ingest.ingest_connections(spark, source, f"{root}/bronze", f"{root}/_checkpoints/bronze", max_files=max_files)
    stream_wifi_silver(spark, ingest.bronze_stream(spark, f"{root}/bronze", WIFI_RAW_SCHEMA),
                       f"{root}/silver", f"{root}/_checkpoints/silver")
    overwrite_table(wifi.wifi_gold(silver.read_table(spark, f"{root}/silver")), f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


def refresh_sessions(spark: SparkSession, source: str, root: str, gap: str = "6 hours", max_files: int | None = None) -> DataFrame:
    """New location files -> silver (incremental), then stays and trips of all users.

    Late events lengthen or join earlier sessions; ``root`` is reused across runs.
    """
    landed = ingest.landed_stream(spark, source, LOCATION_RAW_SCHEMA, max_files)
    stream_location_silver(spark, landed, f"{root}/silver", f"{root}/_checkpoints/silver")
    overwrite_table(sessions.stays_and_trips(silver.read_table(spark, f"{root}/silver"), gap), f"{root}/sessions")
    return spark.read.parquet(f"{root}/sessions")


def match_device_positions(spark: SparkSession, connections: str, events: str, root: str,
                           max_files: int | None = None) -> DataFrame:
    """Both landed feeds -> silver streams -> conflicts between them, each pair once.

    The clean rows of either side wait in the join's state, which survives
    restarts, so a late row meets its partner whichever comes first.
    """
    stream_wifi_silver(spark, ingest.landed_stream(spark, connections, WIFI_RAW_SCHEMA, max_files),
                       f"{root}/wifi", f"{root}/_checkpoints/wifi")
    stream_location_silver(spark, ingest.landed_stream(spark, events, LOCATION_RAW_SCHEMA, max_files),
                           f"{root}/location", f"{root}/_checkpoints/location")
    made, seen = (spark.readStream.schema(silver.read_table(spark, f"{root}/{side}").schema)
                  .option("recursiveFileLookup", "true").parquet(f"{root}/{side}") for side in ("wifi", "location"))
    silver.run_to_table(devices.position_conflicts(made, seen), f"{root}/conflicts", f"{root}/_checkpoints/conflicts", "append")
    return silver.read_table(spark, f"{root}/conflicts")


# ---- jobs over a folder of tables -----------------------------------------------------------


def location_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed location records into a new bronze table and return it."""
    root = new_run_dir(spark, "location_bronze")
    ingest.ingest_locations(spark, table_path(folder, "location_raw"), f"{root}/bronze", f"{root}/_ck")
    return ingest.bronze_table(spark, f"{root}/bronze", LOCATION_RAW_SCHEMA)


def wifi_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed WiFi records into a new bronze table and return it."""
    root = new_run_dir(spark, "wifi_bronze")
    ingest.ingest_connections(spark, table_path(folder, "wifi_raw"), f"{root}/bronze", f"{root}/_ck")
    return ingest.bronze_table(spark, f"{root}/bronze", WIFI_RAW_SCHEMA)


def location_stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed location records into silver, with running rule counts."""
    root = new_run_dir(spark, "location_stream_silver")
    src = ingest.landed_stream(spark, table_path(folder, "location_raw"), LOCATION_RAW_SCHEMA)
    stream_location_silver(spark, src, f"{root}/silver", f"{root}/_ck_silver")
    typed = quality.conform_location(ingest.landed_stream(spark, table_path(folder, "location_raw"),
                                                          LOCATION_RAW_SCHEMA))
    silver.run_quality_counts(typed, quality.location_rules(), f"{root}/quality", f"{root}/_ck_quality")
    return silver.read_table(spark, f"{root}/silver")


def wifi_stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed WiFi records into silver, with running rule counts."""
    root = new_run_dir(spark, "wifi_stream_silver")
    src = ingest.landed_stream(spark, table_path(folder, "wifi_raw"), WIFI_RAW_SCHEMA)
    stream_wifi_silver(spark, src, f"{root}/silver", f"{root}/_ck_silver")
    typed = quality.conform_wifi(ingest.landed_stream(spark, table_path(folder, "wifi_raw"), WIFI_RAW_SCHEMA))
    silver.run_quality_counts(typed, quality.wifi_rules(), f"{root}/quality", f"{root}/_ck_quality")
    return silver.read_table(spark, f"{root}/silver")


def location_stream_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-rule pass and fail counts of the location stream."""
    root = new_run_dir(spark, "location_stream_quality")
    typed = quality.conform_location(ingest.landed_stream(spark, table_path(folder, "location_raw"),
                                                          LOCATION_RAW_SCHEMA))
    silver.run_quality_counts(typed, quality.location_rules(), f"{root}/quality", f"{root}/_ck")
    return spark.read.parquet(f"{root}/quality")


def wifi_stream_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-rule pass and fail counts of the WiFi stream."""
    root = new_run_dir(spark, "wifi_stream_quality")
    typed = quality.conform_wifi(ingest.landed_stream(spark, table_path(folder, "wifi_raw"), WIFI_RAW_SCHEMA))
    silver.run_quality_counts(typed, quality.wifi_rules(), f"{root}/quality", f"{root}/_ck")
    return spark.read.parquet(f"{root}/quality")


def location_layer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One triggered refresh of the location layers; returns the gold table."""
    root = new_run_dir(spark, "location_layers")
    return refresh_location_layers(spark, table_path(folder, "location_raw"), root,
                                   read_table(spark, folder, "geofences"), read_table(spark, folder, "places"),
                                   read_table(spark, folder, "pois"))


def wifi_layer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One triggered refresh of the WiFi layers; returns the gold table."""
    root = new_run_dir(spark, "wifi_layers")
    return refresh_wifi_layers(spark, table_path(folder, "wifi_raw"), root)


def user_stays_and_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed location records into silver and split each user's events into stays and trips."""
    return refresh_sessions(spark, table_path(folder, "location_raw"), new_run_dir(spark, "stays_and_trips"))


def device_position_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds and list sightings of one device that contradict each other."""
    return match_device_positions(spark, table_path(folder, "wifi_raw"), table_path(folder, "location_raw"),
                                  new_run_dir(spark, "device_conflicts"))


def stream_score_and_alert(spark: SparkSession, folder: str, threshold: float = 0.6) -> DataFrame:
    """Train and save a detector, then stream the landed events through scoring and alerting.

    A fitted forest rarely scores beyond the 0.9 alert threshold, so this job
    alerts at 0.6 by default.  Returns the alert table.
    """
    from riskflow.plans.models import train_location_model
    from riskflow.streaming import score_alert

    root = new_run_dir(spark, "stream_score_and_alert")
    train_location_model(spark, folder, f"{root}/training")
    score_alert.score_and_alert(spark, table_path(folder, "location_raw"), f"{root}/stream",
                                f"{root}/training/location_model", threshold)
    return score_alert.alerts_table(spark, f"{root}/stream")
