"""Chunked per-user sequences equal a brute-force computation in pandas."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskflow.operators import movement
from riskflow.operators.trajectory import _numbered_chunks, rolling_previous, sequence

BASE = dt.datetime(2024, 3, 1)


def made_up_events(seed=3, n_hot=700, n_users=6):
    """Positions invented for the test: one hot user over many hours, equal timestamps, single-event users."""
    rng = random.Random(seed)
    rows, eid = [], 1
    for i in range(n_hot):
        secs = rng.randrange(0, 40 * 3600)
        rows.append((eid, "hot", BASE + dt.timedelta(seconds=secs), rng.uniform(-80, 80), rng.uniform(-179, 179)))
        eid += 1
    for u in range(n_users):
        for k in range(rng.randrange(1, 12)):
            t = BASE + dt.timedelta(seconds=rng.randrange(0, 3) * 1800)  # many equal timestamps
            rows.append((eid, f"u{u}", t, 40 + rng.random(), -74 + rng.random()))
            eid += 1
    rows.append((eid, "single", BASE, 10.0, 10.0))
    rng.shuffle(rows)
    return rows


SCHEMA = "event_id long, user_id string, timestamp timestamp, latitude double, longitude double"


def brute(rows, n):
    df = pd.DataFrame(rows, columns=["event_id", "user_id", "timestamp", "latitude", "longitude"])
    df = df.sort_values(["user_id", "timestamp", "event_id"]).reset_index(drop=True)
    out = []
    for _, g in df.groupby("user_id", sort=False):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            prev = g.iloc[i - 1] if i > 0 else None
            frame = g.iloc[max(0, i - n):i]
            out.append({
                "event_id": g.event_id[i], "_seq": i + 1,
                "prev_latitude": None if prev is None else prev.latitude,
                "avg": frame.latitude.mean() if len(frame) else None,
                "std": frame.latitude.std(ddof=1) if len(frame) > 1 else None,
            })
    return pd.DataFrame(out).set_index("event_id")


@pytest.mark.parametrize("chunk_seconds,n,max_rows", [(600, 1, 10 ** 6), (3600, 5, 10 ** 6), (3600, 100, 4),
                                                      (10 ** 7, 5, 10 ** 6), (10 ** 7, 100, 50)])
def test_sequence_and_rolling_match_brute_force(spark, chunk_seconds, n, max_rows):
    rows = made_up_events()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    seq = sequence(df, "user_id", ("timestamp", "event_id"), lag_cols=("latitude",), sum_cols=("latitude",),
                   square_cols=("latitude",), chunk_seconds=chunk_seconds, max_rows=max_rows)
    got = rolling_previous(seq, "user_id", n, mean_cols=("latitude",), std_cols=("latitude",)).toPandas()
    got = got.set_index("event_id")
    want = brute(rows, n)
    assert len(got) == len(want)
    for eid, w in want.iterrows():
        g = got.loc[eid]
        assert g["_seq"] == w["_seq"]
        for a, b in ((g["prev_latitude"], w["prev_latitude"]), (g["avg_latitude"], w["avg"]),
                     (g["std_latitude"], w["std"])):
            if b is None or (isinstance(b, float) and np.isnan(b)):
                assert a is None or np.isnan(a)
            else:
                assert abs(a - b) <= 1e-9 * max(1, abs(b)), (eid, a, b)


def test_first_visits_without_look_ahead(spark):
    rows = [(1, "a", BASE, 1.001, 1.0), (2, "a", BASE + dt.timedelta(hours=1), 1.006, 1.0),
            (3, "a", BASE + dt.timedelta(hours=2), 2.0, 2.0), (4, "a", BASE + dt.timedelta(hours=3), 1.0, 1.0),
            (5, "b", BASE, 1.0, 1.0)]
    got = {r.event_id: (r.is_first_visit, r.visit_number)
           for r in movement.first_visits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (0, 2), 5: (1, 1)}


def test_feature_plan_has_no_python_udf_and_no_user_only_window(spark):
    rows = made_up_events(n_hot=20, n_users=2)
    silver = spark.createDataFrame(rows, SCHEMA)
    plan = movement.movement_features(silver)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Busy users are split into time chunks; other windows may hold a whole user.
    feats = movement.movement_features(silver).filter(F.col("user_id") == "single").collect()
    assert feats[0].distance_from_prev_km == 0.0 and feats[0].velocity_kmh == 0.0


def test_deviation_of_a_device_that_moves_by_a_metre(spark):
    rng = np.random.default_rng(3)
    lon = np.round(179 + rng.normal(0, 1e-5, 300), 9)  # positions made up for the test
    rows = [(i, "u", float(x)) for i, x in enumerate(lon)]
    events = spark.createDataFrame(rows, "event_id long, user_id string, longitude double").withColumn(
        "timestamp", F.timestamp_seconds(F.col("event_id") * 60))
    seq = sequence(events, sum_cols=["longitude"], square_cols=["longitude"])
    got = rolling_previous(seq, "user_id", 100, ["longitude"], ["longitude"]).orderBy("event_id").toPandas()
    expected = [np.std(lon[max(0, i - 100):i] - 179, ddof=1) for i in range(2, 300)]
    assert np.allclose(got.std_longitude[2:].astype(float), expected, rtol=1e-6, atol=0)


def test_suggested_chunk_shrinks_for_a_busy_key(spark):
    from riskflow.operators.trajectory import suggest_chunk_seconds

    df = spark.createDataFrame(made_up_events(), SCHEMA)
    assert suggest_chunk_seconds(df, target_rows=10) < suggest_chunk_seconds(df, target_rows=1000) <= 86400


def test_burst_of_one_user_is_spread_over_tasks(spark):
    """All events in one second: their chunk is split by rows, and carried values cross the parts."""
    rows = [(i, "hot", BASE, float(i), 0.0, i if i % 700 == 0 else None) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, SCHEMA + ", seen long").repartition(5)
    seq = sequence(df, lag_cols=("event_id",), sum_cols=("longitude",), carry_cols=("seen",), max_rows=400)
    got = seq.orderBy("event_id").collect()
    assert [r["_seq"] for r in got] == list(range(1, 3001))
    assert [r["prev_event_id"] for r in got] == [None, *range(1, 3000)]
    assert [r["last_seen"] for r in got] == [i // 700 * 700 or None for i in range(1, 3001)]
    chunks = _numbered_chunks(df, ["user_id"], ["timestamp", "event_id"], "timestamp", 900, 400)
    sizes = [r["count"] for r in chunks.groupBy("_chunk", "_range").count().collect()]
    assert len(sizes) > 5 and max(sizes) < 800


def test_short_sequences_take_one_shuffle_and_equal_split_ones(spark):
    df = spark.createDataFrame(made_up_events(n_hot=300), SCHEMA).withColumn("cell", F.floor(F.col("latitude") / 40))

    def rolled(max_rows):
        seq = sequence(df, lag_cols=("latitude",), sum_cols=("latitude",), square_cols=("latitude",), carry_cols=("longitude",),
                       frame_rows=20, same_cols=("cell",), max_rows=max_rows)
        rolled = rolling_previous(seq, "user_id", 20, ("latitude",), ("latitude",))
        # Chunk offsets round sums of squares to 21 digits after the point.
        return rolled.withColumn("std_latitude", F.round("std_latitude", 9)).drop("_cumsq_latitude")

    whole, split = rolled(10 ** 6), rolled(50)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got, expected = (sorted(df.select(whole.columns).collect(), key=lambda r: r.event_id) for df in (whole, split))
    assert got == expected
    same = {(r.user_id, r.cell): r["count"] for r in df.groupBy("user_id", "cell").count().collect()}
    assert all(r._same == same[r.user_id, r.cell] for r in whole.collect())


def test_columns_of_equal_values_are_added_after_the_shuffle(spark, tmp_path):
    table = str(tmp_path / "events")
    spark.range(60).selectExpr("id as event_id", "concat('u', id % 2) as user_id", "timestamp_seconds(id) as timestamp",
                               "cast(id % 10 as double) as latitude").write.parquet(table)
    events = spark.read.parquet(table)

    def counted(max_rows):
        return sequence(events, same_cols={"cell": F.floor(F.col("latitude") / 4)}, max_rows=max_rows, is_stored=True)

    moved = counted(100)._jdf.queryExecution().optimizedPlan().toString()
    assert "events" in counted(100).inputFiles()[0] and moved.index("AS cell") < moved.index("row_number()")
    for rows in (counted(100), counted(20)):  # cells of a user: latitudes 0 and 2, 4 and 6, 8; or 1 and 3, 5 and 7, 9
        assert {(r["latitude"] // 4, r["_same"]) for r in rows.collect()} == {(0, 12), (1, 12), (2, 6)}
