"""Shared inputs of the jobs: raw tables, clean events and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.parsing import utc_instant
from riskflow.operators import movement, quality
from riskflow.sources.raw import read_table

# Clock of the alert and detection jobs when none is given: they replay the
# scoring log as of this instant.  Pass a different ``now`` for live runs.
REPLAY_NOW = "2024-03-28 00:00:00"


# Dates at which the replayed model history retrains.
RETRAIN_DATES = ("2024-03-11", "2024-03-21", "2024-03-31")


def rows_before(df: DataFrame, column: str, cutoff=None) -> DataFrame:
    """Rows whose time in ``column`` lies before ``cutoff`` (None: all rows)."""
    return df if cutoff is None else df.filter(F.col(column) < utc_instant(cutoff))


def clean_locations(spark: SparkSession, folder: str, known_by=None) -> DataFrame:
    """Clean location events, optionally as of an earlier time: only rows that had arrived before ``known_by``."""
    return quality.location_silver(rows_before(read_table(spark, folder, "location_raw"), "arrival_ts", known_by))


def clean_positions(spark: SparkSession, folder: str, known_by=None) -> DataFrame:
    """Ids, time and position of :func:`clean_locations`, which is all that movement features need."""
    return quality.event_positions(rows_before(read_table(spark, folder, "location_raw"), "arrival_ts", known_by))


def clean_connections(spark: SparkSession, folder: str, known_by=None) -> DataFrame:
    """Clean WiFi connections, optionally only of rows that had arrived before ``known_by``."""
    return quality.wifi_silver(rows_before(read_table(spark, folder, "wifi_raw"), "arrival_ts", known_by))


def features_for(spark: SparkSession, folder: str, users: DataFrame | None = None) -> DataFrame:
    """Movement features, optionally only for the users in ``users`` (exact per user)."""
    silver = clean_positions(spark, folder)
    if users is not None:
        silver = silver.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return movement.movement_features(silver)


def score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "location_score_log")
