"""Jobs over the anomaly score log: latest scores, summaries, tiers and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import evaluation, scores
from riskflow.plans.common import score_log
from riskflow.sources.raw import read_table


def latest_event_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest score of every event in the score log, with how many runs scored it."""
    return scores.latest_with_run_counts(score_log(spark, folder))


def score_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring run: rows, anomalies, anomaly rate and mean score."""
    return scores.run_summary(score_log(spark, folder))


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: runs, rows, events, mean score, suspicious rate, time span."""
    return scores.version_comparison(score_log(spark, folder))


def anomaly_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, deviation, extremes and quartiles of the latest scores."""
    return scores.score_distribution(scores.latest_scores(score_log(spark, folder)), exact=True)


def anomaly_score_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the latest scores with sketch-based quartiles."""
    return scores.score_distribution(scores.latest_scores(score_log(spark, folder)), exact=False)


def anomaly_percentile_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tier of each latest score relative to the batch's exact p75, p90 and p95."""
    return scores.percentile_tiers(scores.latest_scores(score_log(spark, folder)), exact=True)


def anomaly_percentile_tiers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile tiers with sketch-based cut points."""
    return scores.percentile_tiers(scores.latest_scores(score_log(spark, folder)), exact=False)


def anomaly_score_bins(spark: SparkSession, folder: str, literal: bool = False) -> DataFrame:
    """Right-closed tier bins of each latest score (``literal`` keeps the original edges)."""
    return scores.score_bins(scores.latest_scores(score_log(spark, folder)), literal)


def top_anomalies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most anomalous latest scores, ranked."""
    return scores.top_anomalies(scores.latest_scores(score_log(spark, folder)), k)


def user_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: scored and suspicious events, lowest score, analyst confirmations."""
    latest = scores.latest_scores(score_log(spark, folder))
    return scores.user_risk_profile(latest, read_table(spark, folder, "location_labels"))


def labelled_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scores matched to analyst labels: label, predicted and score."""
    latest = scores.latest_scores(score_log(spark, folder))
    labels = read_table(spark, folder, "location_labels").select(
        "event_id", F.col("is_suspicious").alias("label"))
    return latest.join(labels, "event_id", "inner").select(
        "event_id", "label", F.col("is_suspicious").alias("predicted"),
        (-F.col("anomaly_score")).alias("score"))


def score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the latest scores against analyst labels."""
    return evaluation.roc_auc(labelled_latest(spark, folder), "label", "score")


def score_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled events by actual and predicted class."""
    return evaluation.confusion_matrix(labelled_latest(spark, folder))


def score_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the suspicious flag against analyst labels."""
    return evaluation.binary_metrics(labelled_latest(spark, folder))


def score_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages."""
    return evaluation.classification_report(labelled_latest(spark, folder))


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """What alert thresholds from 0.60 to 0.95 would have raised, and how much of it analysts confirmed."""
    latest = scores.latest_scores(score_log(spark, folder))
    return scores.threshold_sweep(latest, read_table(spark, folder, "location_labels"))


def detection_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious detections by day, model version and tier, with every subtotal."""
    latest = scores.latest_scores(score_log(spark, folder))
    return scores.detection_subtotals(latest, read_table(spark, folder, "location_labels"))
