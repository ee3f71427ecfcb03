"""Streaming scoring and alerting: each clean event scored once and alerted at most once across restarts."""

from pyspark.sql import functions as F

from riskflow.plans.common import clean_locations
from riskflow.plans.models import train_location_model
from riskflow.sources.raw import read_table
from riskflow.streaming import score_alert


def test_each_event_once_across_restarts(spark, sf_small, tmp_path):
    root = str(tmp_path)
    train_location_model(spark, sf_small, f"{root}/training")
    raw = read_table(spark, sf_small, "location_raw")
    cut = raw.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0]
    landing = f"{root}/landing"
    raw.filter(F.col("arrival_ts") <= cut).write.parquet(f"{landing}/drop=0")
    score_alert.score_and_alert(spark, landing, f"{root}/stream", f"{root}/training/location_model", 0.55)
    raw.filter(F.col("arrival_ts") > cut).write.parquet(f"{landing}/drop=1")
    score_alert.score_and_alert(spark, landing, f"{root}/stream", f"{root}/training/location_model", 0.55)
    score_alert.score_and_alert(spark, landing, f"{root}/stream", f"{root}/training/location_model", 0.55)
    scores = spark.read.option("basePath", f"{root}/stream/scores").parquet(f"{root}/stream/scores")
    clean = clean_locations(spark, sf_small)
    assert scores.count() == clean.count()
    assert scores.select("event_id", "user_id").distinct().count() == clean.count()
    alerts = score_alert.alerts_table(spark, f"{root}/stream")
    assert alerts.count() == alerts.select("event_id", "user_id").distinct().count()
    assert alerts.filter(F.col("anomaly_score") >= -0.55).count() == 0
