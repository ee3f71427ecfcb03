"""Stays and trips: a user's events, cut wherever the user falls silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.geo import haversine_km
from riskflow.operators.movement import ORDER, POSITION, USER, cell_columns
from riskflow.operators.trajectory import sequence


def stays_and_trips(silver: DataFrame, gap: str = "6 hours") -> DataFrame:
    """One row per session of a user, with its times, events, km, distinct place cells and kind.

    An event later than ``gap`` after the user's previous one starts a new
    session.  A session within one place cell is a 'stay', any other a 'trip'.
    The start is carried forward over the user's sequence, and only partial
    sums are shuffled, so a user who never falls silent needs no task of its own.
    """
    legs = sequence(silver.select("event_id", USER, *POSITION), USER, ORDER, lag_cols=POSITION)
    starts = F.col("prev_timestamp").isNull() | (F.col("timestamp") > F.col("prev_timestamp") + F.expr(f"interval {gap}"))
    km = F.when(~starts, haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude"))
    rows = legs.select("event_id", USER, "timestamp", F.when(starts, F.col("timestamp")).alias("start"), km.alias("km"),
                       *[c.alias(name) for name, c in cell_columns().items()])
    placed = sequence(rows, USER, ORDER, carry_cols=("start",))
    cells = placed.groupBy(USER, "last_start", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("events"), F.sum("km").alias("km"), F.max("timestamp").alias("last"))
    return cells.groupBy(USER, F.col("last_start").alias("session_start")).agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"), F.count(F.lit(1)).alias("cells")) \
        .withColumn("kind", F.when(F.col("cells") == 1, "stay").otherwise("trip"))
