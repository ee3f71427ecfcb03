"""WiFi connection features, rule risk and network reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import tiers
from riskflow.functions.calendar import day_of_week, hour_of_day, is_weekend
from riskflow.operators.trajectory import from_steps, sequence

GOLD_COLUMNS = ("connection_id", "timestamp", "ssid", "bssid", "signal_strength", "security_type",
                "frequency", "location_lat", "location_lon", "device_id", "hour_of_day",
                "day_of_week", "is_weekend", "is_open_network", "is_wep", "signal_quality",
                "is_5ghz", "ssid_connection_count")


def connection_flags(silver: DataFrame) -> DataFrame:
    """Security, signal and band flags per clean connection."""
    sec = tiers.security_flags("security_type")
    return silver.select(
        "connection_id", "security_type", "signal_strength", "frequency",
        sec["is_open_network"].alias("is_open_network"), sec["is_wep"].alias("is_wep"),
        sec["is_wpa"].alias("is_wpa"),
        tiers.signal_quality("signal_strength").alias("signal_quality"),
        tiers.signal_label("signal_strength").alias("signal_label"),
        tiers.is_weak_signal("signal_strength").alias("is_weak_signal"),
        tiers.is_5ghz("frequency").alias("is_5ghz"))


def ssid_counts(silver: DataFrame) -> DataFrame:
    """Clean connections per network name (exact text)."""
    return silver.groupBy("ssid").agg(F.count(F.lit(1)).alias("connection_count"))


def wifi_gold(silver: DataFrame) -> DataFrame:
    """Gold features: calendar, security, signal label, band and SSID popularity.

    SSID popularity is an aggregate joined back on the name rather than a
    window over it: a popular hotspot then adds one row to the aggregate, and
    the join is either broadcast (when adaptive execution measures the
    aggregate as small) or split by skew-join handling.
    """
    sec = tiers.security_flags("security_type")
    dow = day_of_week("timestamp")
    feats = silver.select(
        *silver.columns,
        hour_of_day("timestamp").alias("hour_of_day"), dow.alias("day_of_week"),
        is_weekend(dow).alias("is_weekend"),
        sec["is_open_network"].alias("is_open_network"), sec["is_wep"].alias("is_wep"),
        tiers.signal_label("signal_strength").alias("signal_quality"),
        tiers.is_5ghz("frequency").alias("is_5ghz"))
    counts = ssid_counts(silver).withColumnRenamed("connection_count", "ssid_connection_count")
    return feats.join(counts, feats["ssid"].eqNullSafe(counts["ssid"]), "left").drop(counts["ssid"]).select(*GOLD_COLUMNS)


def rule_risk(silver: DataFrame) -> DataFrame:
    """Fixed security-and-signal score per connection, with flag and tier."""
    score = tiers.rule_risk_score("security_type", "signal_strength")
    return silver.select("connection_id", "security_type", "signal_strength", score.alias("risk_score")) \
        .withColumns({"is_high_risk": tiers.high_risk_flag("risk_score"),
                      "risk_level": tiers.risk_level("risk_score")})


def ssid_reputation(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Per network: connections, distinct devices, mean rule risk, risky and open shares.

    With ``approx`` the device count comes from a theta sketch, which is exact
    up to 16,384 devices and within about 1% beyond, in bounded memory.
    """
    score = tiers.rule_risk_score("security_type", "signal_strength")
    rows = silver.select("ssid", "device_id", "security_type", score.alias("_risk"))
    base_aggs = [
        F.count(F.lit(1)).alias("connections"),
        F.avg("_risk").alias("avg_risk"),
        (F.count_if(F.col("_risk") > 0.5) / F.count(F.lit(1))).alias("risky_share"),
        (F.count_if(F.col("security_type") == "OPEN") / F.count(F.lit(1))).alias("open_share"),
    ]
    cols = ["ssid", "connections", "devices", "avg_risk", "risky_share", "open_share"]
    if not approx:
        return rows.groupBy("ssid").agg(*base_aggs, F.count_distinct("device_id").alias("devices")).select(*cols)
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("device_id", 14))
    return rows.groupBy("ssid").agg(*base_aggs, sketch.cast("bigint").alias("devices")).select(*cols)


def device_exposure(silver: DataFrame) -> DataFrame:
    """Per device: connections, open and WEP connections, distinct SSIDs, last exposure."""
    open_ = F.col("security_type") == "OPEN"
    wep = F.col("security_type") == "WEP"
    return silver.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(open_).alias("open_connections"),
        F.count_if(wep).alias("wep_connections"),
        F.count_distinct("ssid").alias("distinct_ssids"),
        F.max(F.when(open_ | wep, F.col("timestamp"))).alias("last_exposed_at"))


def training_features(gold: DataFrame) -> tuple[str, ...]:
    """Numeric gold columns used as model inputs, in a fixed order."""
    return ("signal_strength", "frequency", "location_lat", "location_lon", "hour_of_day",
            "day_of_week", "is_weekend", "is_open_network", "is_wep", "is_5ghz",
            "ssid_connection_count")


def device_patterns(silver: DataFrame) -> DataFrame:
    """Historical connection pattern of each device.

    Per non-NULL device: connections, distinct networks and access points,
    the shares of night (22:00-06:59 UTC), weekend and open-network
    connections, the mean signal and the first and last connection time.
    """
    hour = hour_of_day("timestamp")
    dow = day_of_week("timestamp")
    n = F.count(F.lit(1))
    return silver.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        n.alias("connections"),
        F.count_distinct("ssid").alias("distinct_ssids"),
        F.count_distinct("bssid").alias("distinct_bssids"),
        (F.count_if((hour >= 22) | (hour <= 6)) / n).alias("night_share"),
        (F.count_if(dow.isin(1, 7)) / n).alias("weekend_share"),
        (F.count_if(F.col("security_type") == "OPEN") / n).alias("open_share"),
        F.avg("signal_strength").alias("avg_signal_strength"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def risky_before(detections: DataFrame, devices: DataFrame, risky: DataFrame, hours: int = 168) -> DataFrame:
    """Risky connections that the devices of a detection's account made in the ``hours`` before it.

    ``detections`` has event_id, user_id and timestamp; ``devices`` distinct
    (user_id, device_id) pairs; ``risky`` connection_id, timestamp, ssid and
    device_id.  Both ends of the period count.

    Detections never meet connections one by one.  A connection counts from its
    time until ``hours`` later, and so does its network, whose overlapping
    periods are first merged; running sums over an account's starts and ends
    then give both numbers at each detection.
    """
    after = F.expr(f"make_dt_interval(0, {int(hours)})")
    accounts = devices.join(detections.select("user_id").distinct(), "user_id", "left_semi")
    made = accounts.join(risky, "device_id").select("user_id", "connection_id", "timestamp", "ssid")
    visits = sequence(made, ["user_id", "ssid"], ("timestamp", "connection_id"), lag_cols=("timestamp",))
    last_visits = visits.groupBy("user_id", "ssid").agg(F.max("timestamp").alias("timestamp"))

    latest = F.struct("timestamp", "connection_id", "ssid")
    ended = F.col("prev_timestamp") + after < F.col("timestamp")

    # At equal times starts (0) come before detections (1), and these before ends (2).
    def change(at, kind, connections, networks, last=F.lit(None)):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(connections).alias("connections"),
                        networks.cast("int").alias("networks"),
                        last.cast("struct<timestamp:timestamp,connection_id:bigint,ssid:string>").alias("latest"))

    changes = visits.select("user_id", F.col("connection_id").alias("id"), F.inline(F.array_compact(F.array(
        change(F.col("timestamp"), 0, 1, F.coalesce(ended, F.lit(True)), latest),
        change(F.col("timestamp") + after, 2, -1, F.lit(0)),
        F.when(ended, change(F.col("prev_timestamp") + after, 2, 0, F.lit(-1)))))))
    ends = last_visits.select("user_id", F.lit(0).cast("long").alias("id"),
                              F.inline(F.array(change(F.col("timestamp") + after, 2, 0, F.lit(-1)))))
    asked = detections.select("user_id", F.col("event_id").alias("id"),
                              F.inline(F.array(change(F.col("timestamp"), 1, 0, F.lit(0)))),
                              F.struct(*detections.columns).alias("detection"))
    rows = changes.unionByName(ends).unionByName(asked, allowMissingColumns=True)
    found = sequence(rows, "user_id", ("at", "kind", "id"), sum_cols=("connections", "networks"), carry_cols=("latest",))
    n = from_steps(F.col("_cum_connections")).cast("long")
    last = F.when(n > 0, F.col("last_latest"))
    return found.where("kind = 1").select(
        "detection.*", n.alias("risky_connections"), from_steps(F.col("_cum_networks")).cast("long").alias("risky_networks"),
        last["connection_id"].alias("last_connection_id"), last["ssid"].alias("last_ssid"),
        last["timestamp"].alias("last_connected_at"))
