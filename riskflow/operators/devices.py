"""Devices seen by both feeds: where a device was when it joined a network, and sightings that contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.calendar import epoch_seconds
from riskflow.functions.geo import haversine_km
from riskflow.operators.trajectory import sequence

POSITION_COLUMNS = ("position_event_id", "position_user_id", "position_timestamp", "latitude", "longitude")


def valid_position(lat: str, lon: str) -> Column:
    """True for coordinates on the sphere; false for NULL and NaN."""
    return F.coalesce(F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0), F.lit(False))


def last_known_positions(connections: DataFrame, events: DataFrame) -> DataFrame:
    """Each connection with the last position of its device at or before it, its age and the distance to the reported place.

    Both tables form one sequence per device, in which positions are carried
    forward, so no task holds a whole device.  Equal times go to the greatest
    event_id, then user_id; a position at the very time of a connection counts.
    Connections without a device, or before its first event, have NULLs.
    """
    known = F.coalesce(F.col("device_id") != "", F.lit(False))
    position = F.struct(F.col("event_id").alias("position_event_id"), F.col("user_id").alias("position_user_id"),
                        F.col("timestamp").alias("position_timestamp"), "latitude", "longitude")
    connection = F.struct("connection_id", "location_lat", "location_lon")
    seen = events.where(known).select("device_id", "timestamp", F.lit(0).alias("_kind"), F.col("event_id").alias("_id"),
                                      F.col("user_id").alias("_user"), position.alias("position"),
                                      F.lit(None).cast("struct<connection_id:bigint,location_lat:double,location_lon:double>")
                                      .alias("connection"))
    joined = connections.where(known).select("device_id", "timestamp", F.lit(1).alias("_kind"),
                                             F.col("connection_id").alias("_id"), F.lit("").alias("_user"),
                                             F.lit(None).cast(seen.schema["position"].dataType).alias("position"),
                                             connection.alias("connection"))
    rows = sequence(seen.unionByName(joined), "device_id", ("timestamp", "_kind", "_id", "_user"), carry_cols=("position",))
    placed = rows.where("_kind = 1").select("connection.*", "device_id", "timestamp", "last_position.*")
    others = connections.where(~known).select("connection_id", "location_lat", "location_lon", "device_id", "timestamp")
    both = placed.unionByName(others, allowMissingColumns=True)
    age = (epoch_seconds("timestamp") - epoch_seconds("position_timestamp")) / 3600.0
    distance = F.when(valid_position("location_lat", "location_lon"),
                      haversine_km("latitude", "longitude", "location_lat", "location_lon"))
    return both.select("connection_id", "device_id", "timestamp", *POSITION_COLUMNS, age.alias("age_hours"),
                       distance.alias("distance_km"))


def position_conflicts(connections: DataFrame, events: DataFrame, max_kmh: float = 800.0, hours: int = 1) -> DataFrame:
    """Pairs of a connection and an event of one device that are too far apart for the time between them.

    Works on tables and on streams.  The pairs lie at most ``hours`` apart.
    The join is on the device and a time slot, with each connection in three
    slots, so a busy device is spread over as many tasks as it has slots.
    """
    slot = 3600 * hours
    made = connections.where(F.coalesce(F.col("device_id") != "", F.lit(False)) & valid_position("location_lat", "location_lon"))
    own = F.floor(epoch_seconds("timestamp") / slot)
    left = made.select("connection_id", F.col("device_id").alias("_device"), F.col("timestamp").alias("connected_at"),
                       "location_lat", "location_lon", F.explode(F.array(own - 1, own, own + 1)).alias("_near"))
    right = events.select("event_id", "user_id", "device_id", F.col("timestamp").alias("located_at"), "latitude",
                          "longitude", own.alias("_slot"))
    limit = F.expr(f"interval {hours} hours")
    close = ((F.col("_device") == F.col("device_id")) & (F.col("_near") == F.col("_slot"))
             & (F.col("located_at") >= F.col("connected_at") - limit) & (F.col("located_at") <= F.col("connected_at") + limit))
    gap = F.abs(epoch_seconds("connected_at") - epoch_seconds("located_at"))
    pairs = left.join(right, close).select(
        "connection_id", "event_id", "user_id", "device_id", "connected_at", "located_at",
        haversine_km("latitude", "longitude", "location_lat", "location_lon").alias("distance_km"), gap.alias("gap_seconds"))
    return pairs.where(F.when(F.col("gap_seconds") == 0, F.col("distance_km") > 0)
                       .otherwise(F.col("distance_km") * 3600 / F.greatest("gap_seconds", F.lit(1)) > max_kmh))
