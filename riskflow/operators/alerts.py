"""Detections, critical alerts, alert summaries and digests.

Alerts combine the score log with the movement features of the scored event
(matched on event_id and user_id).  Features are computed only for the users
that appear among the detections: a user's features depend on that user's
history alone, so the semi-join is exact and the expensive sequence work
shrinks to the users that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.parsing import utc_instant
from riskflow.sources.tables import stored

ALERT_COLUMNS = ("event_id", "user_id", "timestamp", "anomaly_score", "risk_level", "velocity_kmh",
                 "distance_from_typical_km", "impossible_velocity", "inference_timestamp")
CONTEXT_COLUMNS = ("timestamp", "velocity_kmh", "distance_from_typical_km", "impossible_velocity")
DEFAULT_THRESHOLD = 0.9


def _ts(now) -> Column:
    return utc_instant(now)


def recent_detections(log: DataFrame, now, lookback: str = "1 hour") -> DataFrame:
    """Suspicious log rows scored at or after now - lookback (no upper bound)."""
    start = _ts(now) - F.expr(f"INTERVAL {lookback}")
    return log.filter((F.col("is_suspicious") == 1) & (F.col("inference_timestamp") >= start))


def with_context(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of rows to their event's movement context (NULL when unmatched)."""
    ctx = features.select("event_id", "user_id", *CONTEXT_COLUMNS)
    return rows.join(ctx, ["event_id", "user_id"], "left")


def beyond(rows: DataFrame, threshold: float) -> DataFrame:
    """Rows with -anomaly_score > threshold, as a filter that reaches the Parquet scan."""
    return rows.filter(F.col("anomaly_score") < -threshold)


def critical_alerts(recent: DataFrame, features: DataFrame,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Recent detections with -anomaly_score > threshold, most anomalous first."""
    out = with_context(beyond(recent, threshold).dropDuplicates(), features).select(*ALERT_COLUMNS)
    return out.orderBy(F.col("anomaly_score").asc(), F.col("event_id").asc(),
                       F.col("inference_timestamp").asc())


def alert_summary(recent: DataFrame, features: DataFrame) -> DataFrame:
    """Per risk tier of recent detections: count, mean score, top velocity (NULL tier first)."""
    rows = with_context(recent.dropDuplicates(), features)
    return (rows.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("anomaly_score").alias("avg_anomaly_score"),
                 F.max("velocity_kmh").alias("max_velocity"))
            .orderBy(F.col("risk_level").asc_nulls_first()))


def _fixed(c: Column, decimals: int) -> Column:
    """Text with exactly ``decimals`` places, rounded half away from zero; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.round(c, decimals)))


def alert_digest(alerts: DataFrame, k: int = 10, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Numbered digest entries for the first ``k`` alerts in their given order.

    ``alerts`` must be ordered by (anomaly_score, event_id, inference_timestamp);
    every entry also carries the total number of critical alerts.
    """
    order = [F.col("anomaly_score").asc(), F.col("event_id").asc(), F.col("inference_timestamp").asc()]
    alerts = stored(alerts, "alerts")  # counted and read again
    total = alerts.count()
    top = alerts.orderBy(*order).limit(k)
    numbered = top.withColumn("entry_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(
        "entry_no", "user_id", "event_id", "timestamp",
        _fixed(F.col("anomaly_score"), 4).alias("score_text"),
        _fixed(F.col("velocity_kmh"), 1).alias("velocity_text"),
        _fixed(F.col("distance_from_typical_km"), 1).alias("distance_text"),
        "impossible_velocity", F.lit(total).cast("bigint").alias("critical_count"),
        F.lit(float(threshold)).alias("threshold")).orderBy("entry_no")


def digest_text(digest_rows, now, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Render collected digest rows (at most k) as a plain-text message."""
    rows = list(digest_rows)
    if not rows:
        return ""
    lines = [f"Critical location alerts at {now}: {rows[0]['critical_count']} above {threshold}"]
    for r in rows:
        travel = "impossible travel" if r["impossible_velocity"] == 1 else "-"
        lines.append(f"{r['entry_no']}. user {r['user_id']} event {r['event_id']} at {r['timestamp']}: "
                     f"score {r['score_text']}, {r['velocity_text']} km/h, "
                     f"{r['distance_text']} km from usual place, {travel}")
    return "\n".join(lines)


def alert_reasons(latest: DataFrame, features: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  max_kmh: float = 800.0, far_km: float = 100.0) -> DataFrame:
    """Latest scores that need attention, with the reasons in a fixed order."""
    joined = latest.select("event_id", "user_id", "anomaly_score").join(
        features.select("event_id", "user_id", "timestamp", "velocity_kmh", "distance_from_typical_km"),
        ["event_id", "user_id"], "inner")
    reasons = F.array_compact(F.array(
        F.when(-F.col("anomaly_score") > threshold, F.lit("high_score")),
        F.when(F.col("velocity_kmh") > max_kmh, F.lit("impossible_velocity")),
        F.when(F.col("distance_from_typical_km") > far_km, F.lit("far_from_typical"))))
    return (joined.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .select("event_id", "user_id", "timestamp", "anomaly_score", "velocity_kmh",
                    "distance_from_typical_km", "reasons"))


def new_critical_events(log: DataFrame, features: DataFrame, now, lookback: str = "1 hour",
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One alert row per event with a qualifying log row in the window.

    The row is the event's earliest qualifying one (inference time, then run).
    """
    q = beyond(recent_detections(log, now, lookback), threshold)
    first = q.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "anomaly_score", "risk_level", "inference_timestamp"),
                 F.struct("inference_timestamp", "run_id")).alias("_r"))
    rows = first.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in
                                      ("user_id", "anomaly_score", "risk_level", "inference_timestamp")])
    return with_context(rows, features).select(*ALERT_COLUMNS)
