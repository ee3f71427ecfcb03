"""WiFi jobs: cleaning, gold features, rule risk and network reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import tiers
from riskflow.operators import quality, wifi
from riskflow.operators.scores import latest_scores
from riskflow.plans.common import clean_connections, clean_locations
from riskflow.session import new_run_dir
from riskflow.sources.raw import read_table
from riskflow.sources.tables import overwrite_table, stored


def wifi_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw WiFi records in the ten silver columns, nothing dropped."""
    return quality.conform_wifi(read_table(spark, folder, "wifi_raw"))


def wifi_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail counts of each WiFi drop rule over all raw rows."""
    typed = quality.conform_wifi(read_table(spark, folder, "wifi_raw"))
    return quality.quality_report(typed, quality.wifi_rules())


def wifi_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the WiFi silver table and its rule counts (observed in the same pass)."""
    run = new_run_dir(spark, "wifi_silver")
    rules = quality.wifi_rules()
    typed = quality.conform_wifi(read_table(spark, folder, "wifi_raw"), keep_lineage=True)
    obs = Observation("wifi_rules")
    observed = typed.observe(obs, F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(r.passes()).alias(r.name) for r in rules])
    overwrite_table(quality.wifi_silver(observed, typed=True), f"{run}/wifi_connections_silver")
    counts = obs.get
    report = [(r.name, r.action, int(counts[r.name]), int(counts["rows"] - counts[r.name])) for r in rules]
    spark.createDataFrame(report, "rule string, action string, passed long, failed long") \
        .write.mode("overwrite").parquet(f"{run}/wifi_quality")
    return spark.read.parquet(f"{run}/wifi_connections_silver")


def wifi_connection_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Security, signal and band flags of each clean connection."""
    return wifi.connection_flags(clean_connections(spark, folder))


def wifi_gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the WiFi gold table and return it."""
    run = new_run_dir(spark, "wifi_gold")
    path = f"{run}/wifi_features_gold"
    overwrite_table(wifi.wifi_gold(clean_connections(spark, folder)), path)
    return spark.read.parquet(path)


def wifi_rule_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed security-and-signal risk score of each clean connection, with flag and tier."""
    return wifi.rule_risk(clean_connections(spark, folder))


def ssid_connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean connections per network name (exact text)."""
    return wifi.ssid_counts(clean_connections(spark, folder))


def ssid_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Per network: connections, distinct devices, mean rule risk, risky and open shares."""
    return wifi.ssid_reputation(clean_connections(spark, folder))


def ssid_reputation_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Network reputation with sketch-based device counts for large networks."""
    return wifi.ssid_reputation(clean_connections(spark, folder), approx=True)


def device_network_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: open and WEP connections, distinct networks and last exposure."""
    return wifi.device_exposure(clean_connections(spark, folder))


def device_connection_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: how often, where, when and over what kind of networks it connects."""
    return wifi.device_patterns(clean_connections(spark, folder))


def risky_wifi_before_detection(spark: SparkSession, folder: str, hours: int = 168) -> DataFrame:
    """For each suspicious detection, the risky WiFi connections of the account's devices in the week before."""
    events = stored(clean_locations(spark, folder).select("event_id", "user_id", "timestamp", "device_id"), "events")
    suspicious = latest_scores(read_table(spark, folder, "location_score_log")).where("is_suspicious = 1")
    detections = stored(suspicious.select("event_id", "user_id", "anomaly_score").join(events, ["event_id", "user_id"])
                        .select("event_id", "user_id", "timestamp", "anomaly_score"), "detections")
    devices = events.where("device_id <> ''").select("user_id", "device_id").distinct()
    connections = clean_connections(spark, folder)
    flagged = connections.where(tiers.high_risk_flag(tiers.rule_risk_score("security_type", "signal_strength")))
    return wifi.risky_before(detections, devices, flagged.select("connection_id", "timestamp", "ssid", "device_id"), hours)
