"""Grid spatial joins equal brute force, at the poles and across the date line."""

import datetime as dt
import math
import random

import pytest

from riskflow.operators import spatial

R = 6371.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, x)))


def made_up_points(seed=5, n=400):
    """Invented positions, dense near the poles and the date line."""
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            lat, lon = rng.uniform(88, 90), rng.uniform(-180, 180)
        elif kind == 1:
            lat, lon = rng.uniform(-20, -15), rng.choice([-1, 1]) * rng.uniform(179.5, 180)
        elif kind == 2:
            lat, lon = rng.uniform(-90, -87), rng.uniform(-180, 180)
        else:
            lat, lon = rng.uniform(-60, 60), rng.uniform(-180, 180)
        pts.append((i, f"u{i % 7}", lat, lon))
    return pts


# Zones made up for the test: around the north pole, across the date line, around the south pole.
ZONES = [(1, "north", 89.95, 10.0, 50.0, True), (2, "dateline", -17.01, 179.98, 80.0, False),
         (3, "south", -89.5, 0.0, 120.0, None), (4, "none", 0.0, 0.0, None, True),
         (5, "wide", -17.0, -179.9, 300.0, True)]


def test_geofence_membership_equals_brute_force(spark):
    pts = made_up_points()
    events = spark.createDataFrame(pts, "event_id long, user_id string, latitude double, longitude double")
    zones = spark.createDataFrame(ZONES, "zone_id long, zone_name string, center_lat double, center_lon double, "
                                         "radius_km double, restricted boolean")
    got = {(r.event_id, r.zone_id) for r in spatial.geofence_membership(events, zones).collect()}
    want = {(e, z) for e, _, lat, lon in pts for z, _, clat, clon, rad, _ in ZONES
            if rad is not None and hav(clat, clon, lat, lon) <= rad}
    assert got == want and len(want) > 50


@pytest.mark.parametrize("few,near_by", [(64, 12), (2, 12), (5, 150)])
def test_nearest_point_equals_brute_force(spark, few, near_by, monkeypatch):
    monkeypatch.setattr(spatial.with_nearest, "__defaults__", (*spatial.with_nearest.__defaults__[:-1], few))
    pts = made_up_points(n=200)
    events = spark.createDataFrame(pts, "event_id long, user_id string, latitude double, longitude double")
    rng = random.Random(9)
    offices = [(100 + i, "office", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(near_by)]
    offices += [(900 + i, "office", *at) for i, at in enumerate([(90.0, 5.0), (-89.99, 0.0), (-17.0, 180.0)])]
    pois = spark.createDataFrame(offices, "poi_id long, kind string, lat double, lon double")
    got = {r.event_id: (r.poi_id, r.distance_km) for r in spatial.nearest_point(events, pois, "poi_id").collect()}
    for e, _, lat, lon in pts:
        best = min((hav(lat, lon, a, b), pid) for pid, _, a, b in offices)
        assert got[e][0] == best[1] and abs(got[e][1] - best[0]) < 1e-6


def test_reverse_geocode_radius_and_ties(spark):
    events = spark.createDataFrame([(1, "a", 0.0, 179.99), (2, "a", 45.0, 45.0), (3, "a", 10.0, 10.0)],
                                   "event_id long, user_id string, latitude double, longitude double")
    places = spark.createDataFrame(
        [(11, "AA", "West", 0.0, -179.99), (12, "BB", "Far", 0.0, 170.0),
         (21, "CC", "Tie2", 10.0, 10.1), (20, "DD", "Tie1", 10.0, 9.9)],
        "place_id long, country_code string, city string, lat double, lon double")
    got = {r.event_id: (r.place_id, r.city) for r in spatial.reverse_geocode(events, places, 50.0).collect()}
    assert got == {1: (11, "West"), 2: (None, "UNKNOWN"), 3: (20, "Tie1")}


def test_nearest_without_points_or_events(spark):
    events = spark.createDataFrame([(1, "a", 0.0, 0.0)], "event_id long, user_id string, latitude double, longitude double")
    points = spark.createDataFrame([(7, 1.0, 1.0)], "poi_id long, lat double, lon double")
    assert spatial.nearest_point(events, points.limit(0), "poi_id").count() == 0
    assert spatial.nearest_point(events.limit(0), points, "poi_id").count() == 0
    assert spatial.with_nearest(events, points, "poi_id", max_km=100.0).first().nearest is None


def test_each_zone_uses_cells_of_its_own_size(spark):
    zones = spark.createDataFrame([(0.0, 0.0, 5.0), (0.0, 0.0, 15000.0)], "lat double, lon double, km double")
    cells = spatial.circle_cells(zones, "lat", "lon", "km").groupBy("km").agg({"_size": "max", "_row": "count"}).collect()
    assert {r.km: r["max(_size)"] for r in cells} == {5.0: 0.25, 15000.0: 180.0}
    assert max(r["count(_row)"] for r in cells) <= 9


def test_enrichment_marks_restricted_zones_without_moving_events(spark):
    points = [*made_up_points(), (None, "u1", -17.0, -179.9), (7, None, -17.0, -179.9)]
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    # Events made up for the test, at two times; those without an id or user lie in no zone.
    silver = spark.createDataFrame([(*p, (early, late)[i % 2]) for i, p in enumerate(points)],
                                   "event_id long, user_id string, latitude double, longitude double, timestamp timestamp")
    zones = spark.createDataFrame([(*z, dt.datetime(2024, 2, 1) if z[0] == 5 else None, late if z[0] == 1 else None) for z in ZONES],
                                  "zone_id long, zone_name string, center_lat double, center_lon double, radius_km double, "
                                  "restricted boolean, valid_from timestamp, valid_to timestamp")
    places = spark.createDataFrame([(1, "AA", "Town", 0.0, 0.0)], "place_id long, country_code string, city string, lat double, lon double")
    pois = spark.createDataFrame([(1, "office", 0.0, 0.0)], "poi_id long, kind string, lat double, lon double")
    for lookup, timed in ((zones.drop("valid_from", "valid_to"), False), (zones, True)):
        out = spatial.geo_enrich(silver, lookup, places, pois)
        assert "hashpartitioning(event_id" not in out._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.event_id or -1, r.user_id or "", r.in_restricted_zone, r.geographic_risk_score) for r in out.collect())
        want = []
        for i, (e, u, lat, lon) in enumerate(points):
            held = {z for z, _, clat, clon, rad, closed in ZONES if closed and rad is not None and hav(clat, clon, lat, lon) <= rad}
            if timed:
                held -= {1} if i % 2 else {5}  # over by the late events, and not yet begun at the early ones
            inside = bool(held) and e is not None and u is not None
            want.append((e or -1, u or "", inside, float(inside)))
        assert got == sorted(want) and sum(w[2] for w in want) > 20
