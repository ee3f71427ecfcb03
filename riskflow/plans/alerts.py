"""Alert jobs: recent detections, critical alerts, summaries, digest and the alert run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import alerts, scores
from riskflow.plans.common import REPLAY_NOW, features_for, score_log
from riskflow.session import new_run_dir
from riskflow.sources.tables import append_table, table_exists

log = logging.getLogger(__name__)


def recent_detections(spark: SparkSession, folder: str, now=REPLAY_NOW, lookback: str = "1 hour") -> DataFrame:
    """Suspicious log rows scored within ``lookback`` before ``now``."""
    return alerts.recent_detections(score_log(spark, folder), now, lookback)


def _recent_with_features(spark, folder, now, lookback):
    recent = alerts.recent_detections(score_log(spark, folder), now, lookback)
    return recent, features_for(spark, folder, users=recent)


def critical_location_alerts(spark: SparkSession, folder: str, now=REPLAY_NOW, lookback: str = "1 hour",
                             threshold: float = alerts.DEFAULT_THRESHOLD) -> DataFrame:
    """Recent detections beyond ``threshold`` with movement context, most anomalous first."""
    recent = alerts.beyond(alerts.recent_detections(score_log(spark, folder), now, lookback), threshold)
    return alerts.critical_alerts(recent, features_for(spark, folder, users=recent), threshold)


def alert_summary_by_tier(spark: SparkSession, folder: str, now=REPLAY_NOW, lookback: str = "1 hour") -> DataFrame:
    """Recent detections per risk tier: count, mean score and top velocity."""
    recent, feats = _recent_with_features(spark, folder, now, lookback)
    return alerts.alert_summary(recent, feats)


def critical_alert_digest(spark: SparkSession, folder: str, now=REPLAY_NOW, lookback: str = "1 hour",
                          threshold: float = alerts.DEFAULT_THRESHOLD, k: int = 10) -> DataFrame:
    """Numbered digest entries of the first ``k`` critical alerts."""
    return alerts.alert_digest(critical_location_alerts(spark, folder, now, lookback, threshold), k, threshold)


def alert_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scores that need attention, with the reasons."""
    latest = scores.latest_scores(score_log(spark, folder))
    return alerts.alert_reasons(latest, features_for(spark, folder, users=latest))


def run_alert_job(spark: SparkSession, folder: str, alert_table: str, now=REPLAY_NOW,
                  lookback: str = "1 hour", threshold: float = alerts.DEFAULT_THRESHOLD) -> DataFrame:
    """One scheduled alert run against ``alert_table``; returns the rows it appended.

    Events already in the alert table are skipped, so overlapping runs (a
    one-hour lookback every 15 minutes) record each event once.  Nothing is
    written when no event qualifies.  The tier summary and the text digest
    of the run are logged.
    """
    logrows = score_log(spark, folder)
    recent = alerts.recent_detections(logrows, now, lookback)
    feats = features_for(spark, folder, users=alerts.beyond(recent, threshold))
    new = alerts.new_critical_events(logrows, feats, now, lookback, threshold)
    if table_exists(spark, alert_table):
        seen = spark.read.parquet(alert_table).select("event_id")
        new = new.join(seen, "event_id", "left_anti")
    run = new_run_dir(spark, "alert_batch")
    written = append_table(new, run)
    batch = spark.read.parquet(run)
    if written:
        append_table(batch, alert_table)
        summary = alert_summary_by_tier(spark, folder, now, lookback).collect()  # covers all recent detections
        ordered = batch.orderBy(F.col("anomaly_score").asc(), F.col("event_id").asc(),
                                F.col("inference_timestamp").asc())
        digest = alerts.alert_digest(ordered, 10, threshold).collect()
        log.info("alert run at %s: %d new alerts; by tier %s\n%s", now, written,
                 [tuple(r) for r in summary], alerts.digest_text(digest, now, threshold))
    return batch


def critical_alert_job(spark: SparkSession, folder: str, now=REPLAY_NOW, lookback: str = "1 hour",
                       threshold: float = alerts.DEFAULT_THRESHOLD) -> DataFrame:
    """The alert run against a new, empty alert table; returns the appended rows."""
    table = f"{new_run_dir(spark, 'critical_location_alerts')}/alerts"
    return run_alert_job(spark, folder, table, now, lookback, threshold)
