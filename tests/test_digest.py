"""Digest entries: numbering, rounding half away from zero, NULL context, total count."""

import datetime as dt

from riskflow.operators.alerts import alert_digest, digest_text

SCHEMA = ("event_id long, user_id string, timestamp timestamp, anomaly_score double, risk_level string, "
          "velocity_kmh double, distance_from_typical_km double, impossible_velocity int, "
          "inference_timestamp timestamp")


def test_digest_rounding_and_numbering(spark):
    t = dt.datetime(2024, 3, 27, 23, 30)
    # Alert rows made up for the test.
    rows = [(i, f"u{i}", t, -0.9 - i / 1000, "high", 100.25 + i, None if i == 4 else 12.05, i % 2, t)
            for i in range(1, 13)]
    rows.append((50, "u50", t, -0.93125, "high", 0.25, 0.35, 0, t))
    digest = alert_digest(spark.createDataFrame(rows, SCHEMA), k=10).collect()
    assert [r.entry_no for r in digest] == list(range(1, 11))
    assert digest[0].event_id == 50 and digest[0].score_text == "-0.9313"
    assert digest[0].velocity_text == "0.3" and digest[0].distance_text == "0.4"
    by_event = {r.event_id: r for r in digest}
    assert by_event[4].distance_text is None and by_event[12].score_text == "-0.9120"
    assert all(r.critical_count == 13 and r.threshold == 0.9 for r in digest)
    assert digest_text(digest, "2024-03-28 00:00").splitlines()[1].startswith("1. user u50")


def test_empty_digest(spark):
    assert alert_digest(spark.createDataFrame([], SCHEMA)).count() == 0
    assert digest_text([], "now") == ""
