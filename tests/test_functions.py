"""Boundary cases of the column functions, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskflow.functions import calendar, geo, parsing, tiers

NY, LA = (40.7128, -74.0060), (34.0522, -118.2437)
LONDON, PARIS = (51.5074, -0.1278), (48.8566, 2.3522)


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_event_time_parsing(spark):
    texts = ["2024-03-05T14:22:31.123Z", "2024-03-05 14:22:31", "2024-03-05T16:22:31+02:00",
             "2024-13-45 99:00:00", "1709403569000", "05/03/2024 14:22", "", None, "unknown", "2024-03-05"]
    got = one(spark, parsing.parse_event_time("s").cast("string"), [(t,) for t in texts], "s string")
    assert got[:3] == ["2024-03-05 14:22:31.123", "2024-03-05 14:22:31", "2024-03-05 14:22:31"]
    assert got[3:] == [None] * 7


def test_number_parsing(spark):
    got = one(spark, parsing.parse_double("s"), [("NaN",), ("-10.5",), ("n/a",), (None,), ("91.5",)], "s string")
    assert math.isnan(got[0]) and got[1:] == [-10.5, None, None, 91.5]
    ints = one(spark, parsing.parse_int("s"), [("-55",), ("n/a",), ("12",), ("-55.0",), ("99999999999",)], "s string")
    assert ints == [-55, None, 12, None, None]


def test_calendar_flags(spark):
    rows = [(dt.datetime(2024, 1, 15, 14, 30),), (dt.datetime(2024, 1, 13, 14, 30),),
            (dt.datetime(2024, 1, 15, 23, 0),), (dt.datetime(2024, 1, 15, 6, 59),), (dt.datetime(2024, 1, 15, 7, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    cols = calendar.calendar_columns("ts")
    out = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert (out[0].hour_of_day, out[0].day_of_week, out[0].is_weekend) == (14, 2, 0)
    assert out[1].is_weekend == 1 and out[1].day_of_week == 7
    assert [r.is_night for r in out] == [0, 0, 1, 1, 0]
    assert out[2].unusual_time == 1
    literal = df.select(calendar.is_night(calendar.hour_of_day("ts"), wrap=False)).collect()
    assert [r[0] for r in literal] == [0] * 5


def test_haversine_known_distances(spark):
    rows = [(*NY, *NY), (*NY, *LA), (*LONDON, *PARIS), (0.0, 0.0, 1.0, 0.0), (0.0, 179.9, 0.0, -179.9),
            (0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0)]
    got = one(spark, geo.haversine_km("a", "b", "c", "d"), rows, "a double, b double, c double, d double")
    assert got[0] == 0.0
    assert 3900 < got[1] < 4000 and 340 < got[2] < 350 and 110 < got[3] < 112
    assert abs(got[4] - 22.239) < 0.001
    assert abs(got[5] - math.pi * 6371) < 1e-6
    assert got[6] is None


def test_bearing(spark):
    rows = [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, -1.0, 0.0), (0.0, 0.0, 0.0, -1.0),
            (5.0, 5.0, 5.0, 5.0)]
    got = one(spark, geo.bearing_degrees("a", "b", "c", "d"), rows, "a double, b double, c double, d double")
    assert [round(x) for x in got] == [0, 90, 180, 270, 0]
    assert all(0 <= x < 360 for x in got)


def test_speed_and_impossible_travel(spark):
    rows = [(100.0, 0.0), (100.0, -1.0), (100.0, 2.0), (800.0, 1.0), (1000.0, 1.0), (100.0, 1 / 60), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "d double, h double")
    out = df.select(geo.speed_kmh(F.col("d"), F.col("h")), geo.is_impossible_travel(F.col("d"), F.col("h"))).collect()
    assert [r[0] for r in out[:4]] == [0.0, 0.0, 50.0, 800.0]
    assert [r[1] for r in out] == [True, True, False, False, True, True, False]
    limit = df.select(geo.is_impossible_travel(F.lit(600.0), F.lit(1.0), 500.0)).first()[0]
    assert limit is True


@pytest.mark.parametrize("signal,quality,label,weak", [
    (-45, 4, "excellent", 0), (-50, 3, "good", 0), (-55, 3, "good", 0), (-60, 2, "fair", 0),
    (-65, 2, "fair", 0), (-70, 1, "poor", 0), (-75, 1, "poor", 1), (None, 1, "poor", 0), (-100, 1, "poor", 1)])
def test_signal_bands(spark, signal, quality, label, weak):
    df = spark.createDataFrame([(signal,)], "s int")
    r = df.select(tiers.signal_quality("s"), tiers.signal_label("s"), tiers.is_weak_signal("s")).first()
    assert tuple(r) == (quality, label, weak)


def test_security_flags_and_rule_score(spark):
    rows = [("OPEN", -75), ("WEP", -50), ("WPA2", -60), ("WPA3", -40), ("open", -80), (None, -61)]
    df = spark.createDataFrame(rows, "sec string, s int")
    flags = tiers.security_flags("sec")
    out = df.select(flags["is_open_network"], flags["is_wep"], flags["is_wpa"],
                    tiers.rule_risk_score("sec", "s").alias("r")).collect()
    assert [tuple(r[:3]) for r in out] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert [round(r.r, 6) for r in out] == [0.7, 0.3, 0.2, 0.0, 0.2, 0.2]


@pytest.mark.parametrize("score,level,high", [(0.9, "critical", True), (0.8, "high", True), (0.7, "high", True),
                                              (0.6, "medium", True), (0.5, "medium", False), (0.4, "low", False),
                                              (0.3, "low", False)])
def test_risk_tiers(spark, score, level, high):
    r = spark.createDataFrame([(score,)], "x double").select(tiers.risk_level("x"), tiers.high_risk_flag("x")).first()
    assert tuple(r) == (level, high)


def test_anomaly_bins(spark):
    scores = [-0.2, -0.3, -0.31, -0.5, -0.51, -0.99]
    df = spark.createDataFrame([(s,) for s in scores], "a double")
    assert [r[0] for r in df.select(tiers.anomaly_score_bin("a")).collect()] == \
        ["low", "low", "medium", "medium", "high", "high"]
    assert [r[0] for r in df.select(tiers.anomaly_score_bin("a", literal=True)).collect()] == [None] * 6


def test_band_flag(spark):
    got = one(spark, tiers.is_5ghz("f"), [(5000,), (5001,), (2412,), (None,)], "f int")
    assert got == [0, 1, 0, 0]
