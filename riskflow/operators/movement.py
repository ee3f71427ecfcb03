"""Movement features of clean location events.

Per user, events are ordered by (timestamp, event_id); a *leg* joins an event
to the one before it.  The jobs here derive legs (distance, duration, speed,
heading), typical positions over the previous N events or 30 days, place-cell
visit counts and the per-event feature tables that feed the anomaly model.
All per-user ordering goes through :mod:`riskflow.operators.trajectory`, so a
user with a very large share of the events is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import geo
from riskflow.functions.calendar import calendar_columns, epoch_seconds, flag
from riskflow.operators.quality import fill_numeric
from riskflow.operators.trajectory import from_steps, rolling_previous, sequence

USER = "user_id"
ORDER = ("timestamp", "event_id")
POSITION = ("latitude", "longitude", "timestamp")

MODEL_FEATURES = ("hour_of_day", "day_of_week", "is_weekend", "is_night", "is_business_hours",
                  "distance_from_prev_km", "time_since_prev_hours", "velocity_kmh",
                  "distance_from_typical_km", "location_visit_count", "impossible_velocity",
                  "far_from_typical", "is_new_location", "unusual_time")
FEATURE_TABLE_COLUMNS = ("event_id", "user_id", "timestamp", "latitude", "longitude") + MODEL_FEATURES
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "is_weekend", "is_night", "is_business_hours",
                    "unusual_time")


def cell_columns(decimals: int = 2) -> dict:
    """Place cell: latitude and longitude rounded, halves away from zero."""
    return {"cell_lat": geo.round_half_away(F.col("latitude"), decimals),
            "cell_lon": geo.round_half_away(F.col("longitude"), decimals)}


def time_flags(silver: DataFrame, wrap_night: bool = True) -> DataFrame:
    """Calendar flags per clean event (UTC)."""
    cal = calendar_columns("timestamp", wrap_night=wrap_night)
    return silver.select("event_id", "user_id", "timestamp",
                         *[cal[c].alias(c) for c in CALENDAR_COLUMNS])


def previous_positions(silver: DataFrame) -> DataFrame:
    """Each event with its user's previous position and time (NULL on the first)."""
    seq = sequence(silver.select("event_id", USER, *POSITION), USER, ORDER, lag_cols=POSITION)
    return seq.select("event_id", USER, "timestamp", "prev_latitude", "prev_longitude",
                      "prev_timestamp")


def _legs(seq: DataFrame) -> DataFrame:
    hours = (epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")) / 3600.0
    dist = geo.haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    return seq.withColumns({"_hours": hours, "_dist": dist})


def leg_metrics(silver: DataFrame, max_kmh: float = 800.0) -> DataFrame:
    """One row per leg: distance, hours, speed, heading and the impossible-travel flag.

    Movement in zero or negative time counts as impossible travel.
    """
    seq = sequence(silver.select("event_id", USER, *POSITION), USER, ORDER, lag_cols=POSITION)
    legs = _legs(seq).filter(F.col("prev_timestamp").isNotNull())
    return legs.select(
        "event_id", USER,
        F.col("_dist").alias("distance_km"),
        F.col("_hours").alias("hours"),
        geo.speed_kmh(F.col("_dist"), F.col("_hours")).alias("velocity_kmh"),
        geo.bearing_degrees("prev_latitude", "prev_longitude", "latitude", "longitude")
        .alias("bearing_degrees"),
        geo.is_impossible_travel(F.col("_dist"), F.col("_hours"), max_kmh).alias("impossible_travel"))


def typical_position(silver: DataFrame, rows: int = 720) -> DataFrame:
    """Mean and sample deviation of the previous ``rows`` positions, and distance to the mean."""
    seq = sequence(silver.select("event_id", USER, "timestamp", "latitude", "longitude"), USER, ORDER,
                   sum_cols=("latitude", "longitude"), square_cols=("latitude", "longitude"), frame_rows=rows)
    roll = rolling_previous(seq, USER, rows, mean_cols=("latitude", "longitude"),
                            std_cols=("latitude", "longitude"), prefix="user_")
    return roll.select(
        "event_id", USER,
        F.col("user_avg_latitude"), F.col("user_avg_longitude"),
        F.col("user_std_latitude"), F.col("user_std_longitude"),
        geo.haversine_km("latitude", "longitude", "user_avg_latitude", "user_avg_longitude")
        .alias("distance_from_typical_km"))


def place_visits(silver: DataFrame, decimals: int = 2) -> DataFrame:
    """Visits per (user, place cell) with first and last visit times."""
    cells = silver.select(USER, "timestamp", *[v.alias(k) for k, v in cell_columns(decimals).items()])
    return cells.groupBy(USER, "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("visits"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def first_visits(silver: DataFrame, decimals: int = 2) -> DataFrame:
    """Marks an event whose cell the user has not visited before (no look-ahead)."""
    cells = silver.select("event_id", USER, "timestamp", *[v.alias(k) for k, v in cell_columns(decimals).items()])
    seq = sequence(cells, [USER, "cell_lat", "cell_lon"], ORDER)
    return seq.select("event_id", USER, flag(F.col("_seq") == 1).alias("is_first_visit"),
                      F.col("_seq").alias("visit_number"))


def movement_features(silver: DataFrame, rows: int = 720, max_kmh: float = 800.0,
                      far_km: float = 100.0, wrap_night: bool = True, keep: Sequence[str] = (),
                      is_stored: bool = False) -> DataFrame:
    """Per-event model features: calendar flags, leg, typical-position distance, visits.

    Distances are great-circle km.  The typical position is the plain mean of
    the previous ``rows`` events.  A user's first event has no leg or typical
    position; those features become 0.  The columns ``keep`` of ``silver`` come
    last.  ``is_stored`` says that ``silver`` comes straight from a stored table.
    """
    seq = sequence(silver.select("event_id", USER, *POSITION, *keep), USER, ORDER, lag_cols=POSITION,
                   sum_cols=("latitude", "longitude"), frame_rows=rows, same_cols=cell_columns(), is_stored=is_stored)
    roll = rolling_previous(seq, USER, rows, mean_cols=("latitude", "longitude"), prefix="user_")
    legs = _legs(roll)
    cal = calendar_columns("timestamp", wrap_night=wrap_night)
    feats = legs.select(
        "event_id", USER, "timestamp", "latitude", "longitude",
        *[cal[c].alias(c) for c in CALENDAR_COLUMNS],
        F.coalesce(F.col("_dist"), F.lit(0.0)).alias("distance_from_prev_km"),
        F.coalesce(F.col("_hours"), F.lit(0.0)).alias("time_since_prev_hours"),
        geo.speed_kmh(F.col("_dist"), F.col("_hours")).alias("velocity_kmh"),
        F.coalesce(geo.haversine_km("latitude", "longitude", "user_avg_latitude", "user_avg_longitude"),
                   F.lit(0.0)).alias("distance_from_typical_km"),
        F.col("_same").alias("location_visit_count"), *keep)
    feats = feats.withColumns({
        "impossible_velocity": flag(F.col("velocity_kmh") > max_kmh),
        "far_from_typical": flag(F.col("distance_from_typical_km") > far_km),
        "is_new_location": flag(F.col("location_visit_count") == 1),
    })
    return feats.select(*FEATURE_TABLE_COLUMNS, *keep)


GOLD_EXTRA = ("prev_timestamp", "prev_latitude", "prev_longitude", "lat_diff", "lon_diff",
              "user_avg_latitude", "user_avg_longitude", "lat_from_typical", "lon_from_typical")


def location_gold(silver: DataFrame, rows: int = 100, max_kmh: float = 800.0,
                  far_km: float = 100.0, wrap_night: bool = True, is_stored: bool = False) -> DataFrame:
    """The wide gold table: silver columns, grid-distance movement features, working columns.

    Distances use the rough grid metric 111 · (|Δlat| + |Δlon|) and the
    typical position is the mean of the previous ``rows`` events.  Finally
    every NULL number becomes 0 (so a first event has previous and typical
    position (0, 0)); ``prev_timestamp`` stays NULL.  ``is_stored`` says that
    ``silver`` comes straight from a stored table.
    """
    seq = sequence(silver, USER, ORDER, lag_cols=POSITION, sum_cols=("latitude", "longitude"),
                   frame_rows=rows, same_cols=cell_columns(), is_stored=is_stored)
    roll = rolling_previous(seq, USER, rows, mean_cols=("latitude", "longitude"), prefix="user_")
    hours = (epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")) / 3600.0
    cal = calendar_columns("timestamp", wrap_night=wrap_night)
    work = roll.withColumns({
        "lat_diff": F.abs(F.col("latitude") - F.col("prev_latitude")),
        "lon_diff": F.abs(F.col("longitude") - F.col("prev_longitude")),
        "lat_from_typical": F.abs(F.col("latitude") - F.col("user_avg_latitude")),
        "lon_from_typical": F.abs(F.col("longitude") - F.col("user_avg_longitude")),
        "time_since_prev_hours": hours,
        **{c: cal[c] for c in CALENDAR_COLUMNS},
    })
    work = work.withColumns({
        "distance_from_prev_km": geo.KM_PER_DEGREE_GRID * (F.col("lat_diff") + F.col("lon_diff")),
        "distance_from_typical_km": geo.KM_PER_DEGREE_GRID * (F.col("lat_from_typical") + F.col("lon_from_typical")),
    })
    work = work.withColumn("velocity_kmh", geo.speed_kmh(F.col("distance_from_prev_km"), F.col("time_since_prev_hours")))
    work = work.withColumns({
        "location_visit_count": F.col("_same"),
        "impossible_velocity": flag(F.col("velocity_kmh") > max_kmh),
        "far_from_typical": flag(F.col("distance_from_typical_km") > far_km),
        "is_new_location": flag(F.col("_same") == 1),
    })
    out = work.select(*silver.columns, *MODEL_FEATURES, *GOLD_EXTRA)
    return fill_numeric(out, 0)


def travel_summary(silver: DataFrame, max_kmh: float = 800.0, decimals: int = 2) -> DataFrame:
    """Per user: events, legs, total km, top speed, impossible legs, distinct cells, first/last seen."""
    seq = sequence(silver.select("event_id", USER, *POSITION), USER, ORDER, lag_cols=POSITION)
    legs = _legs(seq).withColumns(cell_columns(decimals))
    speed = geo.speed_kmh(F.col("_dist"), F.col("_hours"))
    has_leg = F.col("prev_timestamp").isNotNull()
    return legs.groupBy(USER).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(has_leg).alias("legs"),
        F.coalesce(F.sum(F.when(has_leg, F.col("_dist"))), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.max(F.when(has_leg, speed)), F.lit(0.0)).alias("max_velocity_kmh"),
        F.count_if(has_leg & (speed > max_kmh)).alias("impossible_legs"),
        F.count_distinct("cell_lat", "cell_lon").alias("distinct_cells"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def typical_position_by_time(silver: DataFrame, days: int = 30) -> DataFrame:
    """Typical position over the previous ``days`` of a user's events (a time frame).

    With s the whole epoch second of an event, the frame holds the user's
    events with seconds in [s - days·86400, s - 1]; events in the same second
    are excluded.  Each event adds two probe rows, at s - days·86400 and at s,
    that sort before any event of the same second and carry no weight; the
    inclusive prefix sum at a probe is then the sum over all earlier seconds,
    and the frame is the difference of the two probes.  The prefix sums come
    from the chunked :func:`~riskflow.operators.trajectory.sequence`, so no
    task holds a whole user.
    """
    span = days * 86400
    sec = epoch_seconds("timestamp")
    base = silver.select("event_id", USER, "latitude", "longitude", sec.alias("_sec"))
    events = base.select(USER, "_sec", F.lit(1).alias("_kind"), "event_id",
                         F.lit(1).alias("_one"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                         F.lit(None).cast("string").alias("_probe"))
    probes = [base.select(USER, (F.col("_sec") - span if which == "lo" else F.col("_sec")).alias("_sec"),
                          F.lit(0).alias("_kind"), "event_id", F.lit(0).alias("_one"), F.lit(0.0).alias("_lat"),
                          F.lit(0.0).alias("_lon"), F.lit(which).alias("_probe"))
              for which in ("lo", "hi")]
    rows = events.unionByName(probes[0]).unionByName(probes[1]) \
        .withColumn("_t", F.timestamp_seconds(F.col("_sec")))
    seq = sequence(rows, USER, ("_t", "_kind", "event_id", "_probe"), sum_cols=("_one", "_lat", "_lon"))
    at = seq.filter(F.col("_probe").isNotNull())

    def edge(which, c):
        return F.max(F.when(F.col("_probe") == which, F.col(f"_cum_{c}")))

    frame = at.groupBy("event_id", USER).agg(
        *[from_steps(edge("hi", c) - edge("lo", c)).alias(c) for c in ("_one", "_lat", "_lon")])
    n = F.col("_one").cast("long")
    out = frame.join(base, ["event_id", USER]).select(
        "event_id", USER, n.alias("events_30d"),
        F.when(n > 0, F.col("_lat") / n).alias("avg_latitude_30d"),
        F.when(n > 0, F.col("_lon") / n).alias("avg_longitude_30d"), "latitude", "longitude")
    return out.select("event_id", USER, "events_30d", "avg_latitude_30d", "avg_longitude_30d",
                      geo.haversine_km("latitude", "longitude", "avg_latitude_30d", "avg_longitude_30d")
                      .alias("distance_from_typical_30d_km"))


def home_cells(silver: DataFrame, decimals: int = 2) -> DataFrame:
    """Each user's most visited place cell, its visits and share of the user's events.

    Ties go to the cell visited first, then the smaller cell.  Built from
    the (user, cell) aggregate with a partial ``min_by`` per user, so a busy
    user is reduced in every task before the shuffle.
    """
    visits = place_visits(silver, decimals)
    best = visits.groupBy(USER).agg(
        F.min_by(F.struct("cell_lat", "cell_lon", "visits", "first_seen", "last_seen"),
                 F.struct(-F.col("visits"), F.col("first_seen"), F.col("cell_lat"), F.col("cell_lon")))
        .alias("_home"),
        F.sum("visits").alias("_events"))
    return best.select(USER, F.col("_home.cell_lat").alias("cell_lat"), F.col("_home.cell_lon").alias("cell_lon"),
                       F.col("_home.visits").alias("visits"),
                       (F.col("_home.visits") / F.col("_events")).alias("share"),
                       F.col("_home.first_seen").alias("first_seen"), F.col("_home.last_seen").alias("last_seen"))
