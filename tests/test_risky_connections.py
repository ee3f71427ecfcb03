"""Risky connections before a detection equal a comparison of all pairs."""

import datetime as dt
import random

from riskflow.operators.wifi import risky_before

BASE = dt.datetime(2024, 3, 1)


def test_counts_match_all_pairs(spark):
    """Accounts, devices and networks are made up; many times lie exactly on the ends of the period."""
    rng = random.Random(5)

    def at():
        return BASE + dt.timedelta(hours=rng.randrange(60))

    devices = sorted({(rng.choice("abc"), f"d{rng.randrange(6)}") for _ in range(12)})
    risky = [(i, at(), f"net{rng.randrange(5)}", f"d{rng.randrange(8)}") for i in range(80)]
    found = [(1000 + i, rng.choice("abcz"), at()) for i in range(60)]
    out = risky_before(spark.createDataFrame(found, "event_id long, user_id string, timestamp timestamp"),
                       spark.createDataFrame(devices, "user_id string, device_id string"),
                       spark.createDataFrame(risky, "connection_id long, timestamp timestamp, ssid string, device_id string"), 10)
    got = {r.event_id: tuple(r) for r in out.collect()}
    assert len(got) == len(found)
    for event, user, time in found:
        near = [r for r in risky if (user, r[3]) in devices and time - dt.timedelta(hours=10) <= r[1] <= time]
        last = max(near, key=lambda r: (r[1], r[0]), default=(None, None, None))
        assert got[event] == (event, user, time, len(near), len({r[2] for r in near}), last[0], last[2], last[1])


def test_detections_do_not_multiply_with_devices(spark):
    """A shared account with many devices and detections: the plan never pairs the two."""
    found = spark.range(300).selectExpr("id event_id", "'shared' user_id", "timestamp_seconds(1700000000 + id) timestamp")
    devices = spark.range(200).selectExpr("'shared' user_id", "concat('d', id) device_id")
    risky = spark.range(200).selectExpr("id connection_id", "timestamp_seconds(1700000000 - id) timestamp", "'net' ssid",
                                        "concat('d', id) device_id")
    out = risky_before(found, devices, risky)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert {(r.risky_connections, r.risky_networks, r.last_connection_id) for r in out.collect()} == {(200, 1, 0)}
