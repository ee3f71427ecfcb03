"""Jobs over the append-only anomaly score log.

Each scoring run appends one row per event it scored, so an event appears in
several runs and replays can repeat a row exactly.  The *latest* score of an
event is its row with the greatest inference time, then the greatest run id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.tiers import anomaly_score_bin
from riskflow.operators import stats

LOG_COLUMNS = ("run_id", "event_id", "user_id", "anomaly_score", "is_suspicious", "risk_level",
               "model_version", "inference_timestamp")


def latest_scores(log: DataFrame) -> DataFrame:
    """One row per event_id: the latest score (map-side group limit before the shuffle)."""
    w = Window.partitionBy("event_id").orderBy(F.col("inference_timestamp").desc(), F.col("run_id").desc())
    return (log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))


def latest_with_run_counts(log: DataFrame) -> DataFrame:
    """Latest score per event plus ``times_scored``, the number of distinct runs."""
    cols = [c for c in LOG_COLUMNS]
    agg = log.groupBy("event_id").agg(
        F.max_by(F.struct(*cols), F.struct("inference_timestamp", "run_id")).alias("_latest"),
        F.count_distinct("run_id").alias("times_scored"))
    return agg.select(*[F.col(f"_latest.{c}").alias(c) for c in cols], "times_scored")


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: model version, rows, anomalies, anomaly rate, mean score (replays once)."""
    rows = log.dropDuplicates()
    return rows.groupBy("run_id").agg(
        F.max("model_version").alias("model_version"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_suspicious") == 1).alias("anomalies"),
        (F.count_if(F.col("is_suspicious") == 1) / F.count(F.lit(1))).alias("anomaly_rate"),
        F.avg("anomaly_score").alias("avg_anomaly_score"))


def version_comparison(log: DataFrame) -> DataFrame:
    """Per model version: runs, rows, events, mean score, suspicious rate, tier gaps, time span."""
    rows = log.dropDuplicates()
    return rows.groupBy("model_version").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        (F.count_if(F.col("is_suspicious") == 1) / F.count(F.lit(1))).alias("suspicious_rate"),
        F.count_if(F.col("risk_level").isNull()).alias("null_tier_rows"),
        F.min("inference_timestamp").alias("first_inference"),
        F.max("inference_timestamp").alias("last_inference"))


def score_distribution(latest: DataFrame, exact: bool = True) -> DataFrame:
    """count, mean, sample stddev, min, p25, p50, p75, max of the anomaly scores.

    ``exact`` interpolates quantiles from distributed global ranks; otherwise
    a bounded-memory sketch gives values within 1/10000 of the rank.
    """
    scores = latest.select("anomaly_score")
    if exact:
        ranked = stats.value_counts_ranked(scores, "anomaly_score")
        w = F.col("_w")
        quart = [stats.interpolated_quantile(ranked, "anomaly_score", q).alias(f"p{int(q * 100)}")
                 for q in (0.25, 0.5, 0.75)]
        s = F.col("anomaly_score")
        total = F.sum(w)
        mean = F.sum(s * w) / total
        centre = ranked.agg(mean).first()[0] or 0.0
        sd = F.sqrt(F.sum(w * F.pow(s - F.lit(centre), F.lit(2))) / (total - 1))
        out = ranked.agg(total.cast("bigint").alias("count"), mean.alias("mean"),
                         F.when(total > 1, sd).alias("stddev"), F.min(s).alias("min"), *quart,
                         F.max(s).alias("max"))
        return out.select("count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    else:
        approx = F.percentile_approx("anomaly_score", [0.25, 0.5, 0.75], 10000)
        quart = [approx[i].alias(f"p{p}") for i, p in enumerate((25, 50, 75))]
        src = scores
    out = src.agg(
        F.count("anomaly_score").alias("count"), F.avg("anomaly_score").alias("mean"),
        F.stddev_samp("anomaly_score").alias("stddev"), F.min("anomaly_score").alias("min"),
        *quart, F.max("anomaly_score").alias("max"))
    return out.select("count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


TIER_QUANTILES = (0.75, 0.90, 0.95)


def percentile_tier_cuts(latest: DataFrame, exact: bool = True) -> tuple[float, float, float]:
    """Cut points p75, p90, p95 of s = -anomaly_score (three numbers reach the driver)."""
    s = latest.select((-F.col("anomaly_score")).alias("s"))
    fn = stats.exact_quantiles if exact else stats.approx_quantiles
    c75, c90, c95 = fn(s, "s", TIER_QUANTILES)
    return c75, c90, c95


def percentile_tiers(latest: DataFrame, exact: bool = True) -> DataFrame:
    """Tier relative to this batch: critical >= p95, high >= p90, medium >= p75, else low."""
    c75, c90, c95 = percentile_tier_cuts(latest, exact)
    s = -F.col("anomaly_score")
    tier = (F.when(s >= F.lit(c95), "critical").when(s >= F.lit(c90), "high")
            .when(s >= F.lit(c75), "medium").otherwise("low"))
    return latest.select("event_id", "anomaly_score", tier.alias("tier"))


def score_bins(latest: DataFrame, literal: bool = False) -> DataFrame:
    return latest.select("event_id", "anomaly_score",
                         anomaly_score_bin("anomaly_score", literal).alias("risk_tier"))


def top_anomalies(latest: DataFrame, k: int = 20, descending: bool = False) -> DataFrame:
    """The k lowest (most anomalous) scores, ties by event_id, ranked 1..k.

    ``descending=True`` ranks the highest scores first, i.e. the least
    anomalous rows.  ``orderBy().limit()`` plans as a per-task top-k and a
    final merge of k rows per task; the rank is numbered on those k rows only.
    """
    score = F.col("anomaly_score").desc() if descending else F.col("anomaly_score").asc()
    top = latest.orderBy(score, F.col("event_id").asc()).limit(k)
    w = Window.orderBy(score, F.col("event_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_id", "user_id",
                      "anomaly_score", "is_suspicious", "inference_timestamp").orderBy("rank")


def user_risk_profile(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Per user: scored and suspicious events, lowest score, last suspicious time, confirmations."""
    confirmed = labels.filter(F.col("is_suspicious") == 1).select("event_id", F.lit(1).alias("_confirmed"))
    joined = latest.join(confirmed, "event_id", "left")
    sus = F.col("is_suspicious") == 1
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("scored_events"),
        F.count_if(sus).alias("suspicious_events"),
        F.min("anomaly_score").alias("min_anomaly_score"),
        F.max(F.when(sus, F.col("inference_timestamp"))).alias("last_suspicious_at"),
        F.count_if(F.col("_confirmed") == 1).alias("confirmed_events"))


def threshold_sweep(latest: DataFrame, labels: DataFrame, percents=range(60, 100, 5)) -> DataFrame:
    """Alerts that each threshold (in percent) would raise, and how far analysts confirmed them.

    Scores are reduced to per-user counts first, so distinct users need no
    second shuffle per threshold.  Ratios are 0 where undefined.
    """
    label = labels.select("event_id", F.col("is_suspicious").alias("_label"), F.lit(True).alias("_reviewed"))
    rows = latest.select("event_id", "user_id", "anomaly_score", "is_suspicious").join(label, "event_id", "left")
    confirmed = F.coalesce(F.col("_label") == 1, F.lit(False))
    alert = {p: (F.col("is_suspicious") == 1) & (-F.col("anomaly_score") > p / 100) for p in percents}
    per_user = rows.groupBy("user_id").agg(F.count_if(confirmed).alias("positives"), *[
        F.struct(F.count_if(a).alias("alerts"), F.count_if(a & F.col("_reviewed")).alias("reviewed"),
                 F.count_if(a & confirmed).alias("confirmed")).alias(f"at{p}") for p, a in alert.items()])

    def total(c) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    entries = [F.struct(
        F.lit(p / 100).cast("decimal(3,2)").alias("threshold"), total(f"at{p}.alerts").alias("alerts"),
        F.count_if((F.col(f"at{p}.alerts") > 0) & F.col("user_id").isNotNull()).alias("users"),
        total(f"at{p}.reviewed").alias("reviewed"), total(f"at{p}.confirmed").alias("confirmed"),
        total("positives").alias("positives")) for p in percents]
    swept = per_user.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    def share(of: str) -> Column:
        return F.when(F.col(of) > 0, F.col("confirmed") / F.col(of)).otherwise(0.0)

    return swept.select("threshold", "alerts", "users", "reviewed", "confirmed", share("reviewed").alias("precision"),
                        share("positives").alias("recall"))


def detection_subtotals(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Suspicious detections by day, model version and tier, with all subtotals from one grouping pass.

    The flags all_days, all_versions and all_levels tell a summed-over column
    from one that is NULL.  Rows are reduced to one per user and combination
    before the eight groupings are formed.
    """
    confirmed = labels.where("is_suspicious = 1").select("event_id", F.lit(1).alias("_confirmed"))
    rows = latest.where("is_suspicious = 1").join(confirmed, "event_id", "left")
    by_user = rows.groupBy(F.to_date("inference_timestamp").alias("day"), "model_version", "risk_level", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("anomaly_score").alias("_sum"), F.count("_confirmed").alias("_confirmed"))
    return by_user.cube("day", "model_version", "risk_level").agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in
          (("day", "all_days"), ("model_version", "all_versions"), ("risk_level", "all_levels"))],
        F.sum("_n").alias("detections"), F.count_distinct("user_id").alias("users"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_anomaly_score"), F.sum("_confirmed").alias("confirmed"))
