"""Continuous scoring and alerting of arriving location events.

Landed records stream through the stateful silver step (each event emitted
once, ever).  Every micro-batch of new clean events then:

1. is appended to the silver table;
2. gets its movement features from its users' history in silver (earlier
   events come by a semi-join on the batch's users, and a flag tells the new
   ones; features of an event depend on its user's history only, so this equals
   a full rebuild at that moment);
3. is scored with the saved anomaly detector and appended to the score log;
4. yields critical alerts (flagged and beyond the alert threshold) for events
   not yet in the alert table, appended once.

Batch outputs are written to folders named after the batch id, so a
replayed batch overwrites its own output instead of adding copies; the
alert step also skips event ids already recorded by earlier batches.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import alerts, movement
from riskflow.operators.isolation_forest import IsolationForestModel
from riskflow.operators.quality import POSITION_COLUMNS
from riskflow.sources.raw import LOCATION_RAW_SCHEMA
from riskflow.sources.tables import COMPRESSION
from riskflow.streaming import ingest, silver

ALERT_COLUMNS = ("event_id", "user_id", "timestamp", "anomaly_score", "risk_level", "velocity_kmh",
                 "distance_from_typical_km", "impossible_velocity", "inference_timestamp")


def _read_other_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not table_exists_any(spark, path, f"batch_id={batch_id}"):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    return df.filter(F.col("batch_id") != batch_id)


def table_exists_any(spark: SparkSession, path: str, besides: str | None = None) -> bool:
    """True when ``path`` holds the folder of a batch, one ``besides`` a given name if there is one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return any(name.startswith("batch_id=") and name != besides for name in names)


def score_and_alert(spark: SparkSession, source: str, root: str, model_path: str,
                    threshold: float = alerts.DEFAULT_THRESHOLD, max_files: int | None = None) -> None:
    """Run until the landed files are exhausted; tables live under ``root``.

    A micro-batch's features use its users' whole history, so they equal a
    batch rebuild at that moment; the cost of a micro-batch grows with the
    history of its busiest user.  Alerts are unique by event and user.
    """
    from riskflow.plans.models import score_locations

    model = IsolationForestModel.load(spark, model_path)
    silver_path, scores_path, alerts_path = f"{root}/silver", f"{root}/scores", f"{root}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{silver_path}/batch_id={batch_id}", compression=COMPRESSION)
        new = spark.read.parquet(f"{silver_path}/batch_id={batch_id}")
        history = new.select(*POSITION_COLUMNS, F.lit(True).alias("is_new"))
        before = _read_other_batches(spark, silver_path, batch_id)
        if before is not None:
            before = before.join(new.select("user_id").distinct(), "user_id", "left_semi")
            history = history.unionByName(before.select(*POSITION_COLUMNS, F.lit(False).alias("is_new")))
        feats = movement.movement_features(history, keep=["is_new"], is_stored=before is None).where("is_new")
        scored = score_locations(model, feats)
        scored.write.mode("overwrite").parquet(f"{scores_path}/batch_id={batch_id}", compression=COMPRESSION)
        scored = spark.read.parquet(f"{scores_path}/batch_id={batch_id}")
        critical = scored.filter((F.col("is_suspicious") == 1) & (F.col("anomaly_score") < -threshold))
        earlier = _read_other_batches(spark, alerts_path, batch_id)
        if earlier is not None:
            critical = critical.join(earlier.select("event_id", "user_id"), ["event_id", "user_id"], "left_anti")
        critical.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    stream = silver.location_silver_stream(ingest.landed_stream(spark, source, LOCATION_RAW_SCHEMA, max_files))
    query = (stream.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/_checkpoints/score")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/alerts"
    if not table_exists_any(spark, path):
        return spark.createDataFrame([], "event_id long, user_id string, timestamp timestamp, anomaly_score double, "
                                         "risk_level string, velocity_kmh double, distance_from_typical_km double, "
                                         "impossible_velocity int, inference_timestamp timestamp")
    return spark.read.option("basePath", path).parquet(path).drop("batch_id")
