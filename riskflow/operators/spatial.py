"""Spatial joins of events with circles and points on the sphere.

A theta join on distance would compare every event with every zone.  Instead
each circle is expanded into the cells of a latitude/longitude grid that its
bounding box touches, events are joined to circles on the cell (an equi-join
that Spark can broadcast or shuffle), and only those candidates are checked
with the exact great-circle distance.  The box widens with latitude, wraps
at ±180° and covers every longitude when the circle reaches a pole, so the
grid never loses a true match.  There are several grids, and each circle uses
the finest one that is no finer than its own radius: one huge zone leaves the
small ones their small cells.

Nearest points come from an index of grid cells.  For a cell,
the nearest point to its centre bounds how far the nearest point to any place
inside can be, and only points within that bound stay candidates.  The index
starts with large cells and hands each cell's candidates down to the smaller
cells inside, until few are left; an event then compares those of its cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km
from riskflow.sources.tables import stored

#: Cell sizes in degrees of the grids for circles; they divide 180 evenly, so cells tile the sphere.
CELL_SIZES = (0.25, 1.0, 5.0, 30.0, 180.0)


def cell_size_for(radius_km: Column) -> Column:
    """Smallest grid cell (degrees) at least as tall as the radius."""
    size = F.lit(CELL_SIZES[-1])
    for smaller in reversed(CELL_SIZES[:-1]):
        size = F.when(radius_km <= smaller * KM_PER_DEGREE, F.lit(smaller)).otherwise(size)
    return size


def point_cell(lat: Column, lon: Column, size: float) -> tuple[Column, Column]:
    """Grid cell (row, column) holding a point."""
    nlat, nlon = int(round(180 / size)), int(round(360 / size))
    row = F.least(F.floor((lat + 90.0) / size), F.lit(nlat - 1)).cast("int")
    col = F.pmod(F.floor((lon + 180.0) / size), F.lit(nlon)).cast("int")
    return row, col


def circle_cells(circles: DataFrame, lat: str, lon: str, radius: str) -> DataFrame:
    """One row per (circle, grid cell touched by its bounding box): adds _size, _row, _col."""
    circles = circles.withColumn("_size", cell_size_for(F.col(radius)))
    size = F.col("_size")
    nlat, nlon = F.round(180 / size).cast("int"), F.round(360 / size).cast("int")
    r = F.col(radius) / EARTH_RADIUS_KM  # angular radius in radians
    dlat = F.degrees(r) + 1e-9  # margin against rounding at the box edge
    lat_lo, lat_hi = F.col(lat) - dlat, F.col(lat) + dlat
    cos_lat = F.cos(F.radians(F.col(lat)))
    sin_r = F.sin(F.least(r, F.lit(math.pi / 2)))
    # Longitude half-width of a spherical cap; all longitudes when it holds a pole.
    all_lon = (lat_hi >= 90.0) | (lat_lo <= -90.0) | (r >= math.pi / 2) | (sin_r >= cos_lat)
    dlon = F.when(all_lon, F.lit(180.0)).otherwise(F.degrees(F.asin(sin_r / cos_lat)) + 1e-9)
    row_lo = F.greatest(F.floor((lat_lo + 90.0) / size), F.lit(0)).cast("int")
    row_hi = F.least(F.floor((lat_hi + 90.0) / size), nlat - 1).cast("int")
    col_lo = F.floor((F.col(lon) - dlon + 180.0) / size).cast("int")
    col_hi = F.floor((F.col(lon) + dlon + 180.0) / size).cast("int")
    col_hi = F.when(col_hi - col_lo >= nlon, col_lo + nlon - 1).otherwise(col_hi)
    # The column range spans at most nlon cells, so wrapped cells never repeat.
    return (circles
            .withColumn("_row", F.explode(F.sequence(row_lo, row_hi)))
            .withColumn("_col", F.explode(F.sequence(col_lo, col_hi)))
            .withColumn("_col", F.pmod(F.col("_col"), nlon)))


def _events_with_cells(events: DataFrame, sizes: Sequence[float], lat: str, lon: str) -> DataFrame:
    """Every event once per grid in use: adds _size, _row, _col."""
    cells = []
    for size in sizes:
        row, col = point_cell(F.col(lat), F.col(lon), size)
        cells.append(F.struct(F.lit(size).alias("_size"), row.alias("_row"), col.alias("_col")))
    return events.select("*", F.inline(F.array(*cells)))


def circles_containing(events: DataFrame, circles: DataFrame, circle_lat: str, circle_lon: str,
                       radius_col: str, keep: Sequence[str], lat: str = "latitude",
                       lon: str = "longitude", mark: str | None = None, only: Column | None = None) -> DataFrame:
    """Every (event, circle) pair with great-circle distance <= radius, plus ``distance_km``.

    Circles with a NULL radius contain nothing.  With ``mark``, every event
    comes once instead, and this column tells whether any circle holds it.
    Events then stay where they are, unless there are too many circles to
    broadcast.  ``only`` is a further condition on such a circle, in which
    columns of the event are marked as ``outer()``.
    """
    circles = circles.filter(F.col(radius_col).isNotNull())
    cells = circle_cells(circles.select(*keep, circle_lat, circle_lon, radius_col), circle_lat, circle_lon, radius_col)
    sizes = sorted(r[0] for r in circles.select(cell_size_for(F.col(radius_col))).distinct().collect())
    if mark is not None:
        event_lat, event_lon = F.col(lat).outer(), F.col(lon).outer()
        near = haversine_km(F.col(circle_lat), F.col(circle_lon), event_lat, event_lon) <= F.col(radius_col)
        holding = cells.where(near if only is None else near & only)
        inside = F.lit(False)
        for size in sizes:
            row, col = point_cell(event_lat, event_lon, size)
            inside = inside | holding.where((F.col("_size") == size) & (F.col("_row") == row) & (F.col("_col") == col)).exists()
        return events.withColumn(mark, inside)
    if not sizes:
        sizes = [CELL_SIZES[-1]]
    pairs = _events_with_cells(events, sizes, lat, lon).join(cells, ["_size", "_row", "_col"]).drop("_size", "_row", "_col")
    dist = haversine_km(F.col(circle_lat), F.col(circle_lon), F.col(lat), F.col(lon))
    return pairs.withColumn("distance_km", dist).filter(F.col("distance_km") <= F.col(radius_col))


ZONE_COLUMNS = ("zone_id", "zone_name", "restricted")


def geofence_membership(events: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (clean event, geofence containing it)."""
    pairs = circles_containing(events.select("event_id", "user_id", "latitude", "longitude"), zones, "center_lat",
                               "center_lon", "radius_km", ZONE_COLUMNS)
    return pairs.select("event_id", "user_id", *ZONE_COLUMNS, "distance_km")


def restricted_zone_visits(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Per restricted zone with visits: events, distinct users, first and last time."""
    inside = circles_containing(events.select("user_id", "timestamp", "latitude", "longitude"),
                                zones.filter(F.col("restricted").eqNullSafe(True)), "center_lat", "center_lon",
                                "radius_km", ZONE_COLUMNS)
    return inside.groupBy("zone_id").agg(
        F.first("zone_name").alias("zone_name"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


#: Cell sizes in degrees of the nearest-point index, each a whole multiple of the next.
INDEX_SIZES = (30.0, 5.0, 1.0, 0.2, 0.04)
#: The index goes on to smaller cells while a cell has more candidates than this.
FEW_CANDIDATES = 64


def _cell_centre(size: float) -> tuple[Column, Column, Column]:
    """Latitude and longitude of a cell's centre, and its distance to the farthest corner."""
    lat, lon = (F.col("_row") + 0.5) * size - 90.0, (F.col("_col") + 0.5) * size - 180.0
    corners = [haversine_km(lat, lon, lat + d, lon + size / 2) for d in (-size / 2, size / 2)]
    return lat, lon, F.greatest(*corners) + 1e-6


def nearest_index(events: DataFrame, points: DataFrame, max_km: float | None = None,
                  few: int = FEW_CANDIDATES) -> tuple[DataFrame, float]:
    """Candidates (_plat, _plon and all columns of ``points``) of every cell, and the cells' size.

    With ``max_km``, points that are farther from the whole cell are left out.
    Cells below one degree are searched only where there are ``events``.
    """
    whole = INDEX_SIZES[0]
    pairs = points.withColumn("_row", F.explode(F.sequence(F.lit(0), F.lit(int(180 / whole) - 1)))) \
        .withColumn("_col", F.explode(F.sequence(F.lit(0), F.lit(int(360 / whole) - 1))))
    for size, smaller in zip(INDEX_SIZES, (*INDEX_SIZES[1:], None)):
        if size < 1:
            row, col = point_cell(F.col("latitude"), F.col("longitude"), size)
            pairs = pairs.join(events.select(row.alias("_row"), col.alias("_col")).distinct(), ["_row", "_col"])
        lat, lon, reach = _cell_centre(size)
        measured = pairs.withColumns({"_away": haversine_km("_plat", "_plon", lat, lon), "_reach": reach})
        if max_km is not None:
            measured = measured.where(F.col("_away") - F.col("_reach") <= max_km)
        bound = measured.groupBy("_row", "_col").agg((F.min("_away") + 2 * F.max("_reach")).alias("_bound"))
        near = measured.join(bound, ["_row", "_col"]).where("_away <= _bound").drop("_away", "_reach", "_bound")
        cells = stored(near, "nearest-index")
        most = cells.groupBy("_row", "_col").count().agg(F.max("count")).first()[0]
        if smaller is None or (most or 0) <= few:
            return cells, size
        parts = int(round(size / smaller))
        for c in ("_row", "_col"):
            cells = cells.withColumn(c, F.explode(F.sequence(F.col(c) * parts, F.col(c) * parts + parts - 1)))
        pairs = cells


def with_nearest(events: DataFrame, points: DataFrame, id_col: str, columns: Sequence[str] = (), name: str = "nearest",
                 max_km: float | None = None, few: int = FEW_CANDIDATES) -> DataFrame:
    """``events`` with the struct ``name``: distance_km, ``id_col`` and ``columns`` of the nearest point (ties by smaller id).

    ``points`` have the columns lat and lon.  The struct is NULL without a
    point, or, with ``max_km``, without one that near.  Events are read again
    where points lie very close together, so they should be a stored table.
    """
    cells, size = nearest_index(events, points.select(id_col, *columns, F.col("lat").alias("_plat"),
                                                        F.col("lon").alias("_plon")), max_km, few)
    lists = cells.groupBy("_row", "_col").agg(F.collect_list(F.struct(id_col, *columns, "_plat", "_plon")).alias("_near"))
    row, col = point_cell(F.col("latitude"), F.col("longitude"), size)
    joined = events.withColumns({"_row": row, "_col": col}).join(lists, ["_row", "_col"], "left")
    measured = F.transform("_near", lambda p: F.struct(
        haversine_km(p["_plat"], p["_plon"], F.col("latitude"), F.col("longitude")).alias("distance_km"),
        p[id_col].alias(id_col), *[p[c].alias(c) for c in columns]))
    out = joined.select(*events.columns, F.array_min(measured).alias(name))
    if max_km is not None:
        out = out.withColumn(name, F.when(F.col(f"{name}.distance_km") <= max_km, F.col(name)))
    return out


def reverse_geocode(events: DataFrame, places: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Nearest place within ``max_km``; 'UNKNOWN' names and NULL id/distance otherwise."""
    found = with_nearest(events.select("event_id", "user_id", "latitude", "longitude"), places, "place_id",
                         ("country_code", "city"), max_km=max_km)
    return found.select("event_id", "user_id", F.col("nearest.place_id").alias("place_id"),
                        F.coalesce(F.col("nearest.country_code"), F.lit("UNKNOWN")).alias("country_code"),
                        F.coalesce(F.col("nearest.city"), F.lit("UNKNOWN")).alias("city"),
                        F.col("nearest.distance_km").alias("distance_km"))


def nearest_point(events: DataFrame, points: DataFrame, id_col: str,
                  keys: Sequence[str] = ("event_id", "user_id")) -> DataFrame:
    """Nearest point to every event with no distance limit: keys, ``id_col`` and ``distance_km``.

    Ties go to the smaller id; events are left out only when ``points`` is empty.
    """
    found = with_nearest(events.select(*keys, "latitude", "longitude"), points, id_col)
    return found.where("nearest is not null").select(*keys, f"nearest.{id_col}", "nearest.distance_km")


def in_restricted_zone(events: DataFrame, zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``events`` with ``in_restricted_zone``: whether a restricted zone holds the event; never without one of its ``keys``.

    Zones with the columns valid_from (inclusive) and valid_to (exclusive) are
    periods and count only for events between them; NULL means no limit.
    """
    limits = [c for c in ("valid_from", "valid_to") if c in zones.columns]
    live = zones.filter(F.col("restricted").eqNullSafe(True)).select("center_lat", "center_lon", "radius_km", *limits)
    at, in_force = F.col("timestamp").outer(), F.lit(True)
    if "valid_from" in limits:
        in_force = in_force & (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
    if "valid_to" in limits:
        in_force = in_force & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    marked = circles_containing(events, live, "center_lat", "center_lon", "radius_km", limits, mark="in_restricted_zone",
                                only=in_force)
    named = reduce(and_, [F.col(c).isNotNull() for c in keys])
    return marked.withColumn("in_restricted_zone", named & F.col("in_restricted_zone"))


def geo_enrich(silver: DataFrame, zones: DataFrame | None = None, places: DataFrame | None = None,
               pois: DataFrame | None = None, max_place_km: float = 50.0) -> DataFrame:
    """Silver plus zone flag, nearest place names, office distance and risk score.

    ``zones`` may be periods of zones; see :func:`in_restricted_zone`.
    Without lookup tables the columns take their neutral values: not in a
    restricted zone, 'UNKNOWN' country and city, office distance 0.0.
    """
    keys = ["event_id", "user_id"]
    if zones is None or places is None or pois is None:
        return silver.select(*silver.columns, F.lit(False).alias("in_restricted_zone"),
                             F.lit("UNKNOWN").alias("country_code"), F.lit("UNKNOWN").alias("city"),
                             F.lit(0.0).alias("distance_to_nearest_office_km"),
                             F.lit(0.0).alias("geographic_risk_score"))
    marked = in_restricted_zone(silver, zones, keys)
    near = with_nearest(marked, places, "place_id", ("country_code", "city"), "_place", max_place_km)
    near = with_nearest(near, pois.filter(F.col("kind") == "office"), "poi_id", name="_office")
    return near.select(
        *silver.columns, "in_restricted_zone",
        F.coalesce(F.col("_place.country_code"), F.lit("UNKNOWN")).alias("country_code"),
        F.coalesce(F.col("_place.city"), F.lit("UNKNOWN")).alias("city"),
        F.col("_office.distance_km").alias("distance_to_nearest_office_km"),
        F.when(F.col("in_restricted_zone"), 1.0).otherwise(0.0).alias("geographic_risk_score"))
