"""Model jobs: training sets, fitting, evaluation, scoring and run metrics.

Each job that needs a model trains it in the same run (saving it under the
run folder) and then reloads it from storage, so save and load are always
exercised the way the scheduled jobs use them.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions.parsing import utc_instant
from riskflow.functions.tiers import anomaly_score_bin
from riskflow.operators import evaluation, training, wifi as wifi_ops
from riskflow.operators.classifier import RiskClassifier
from riskflow.operators.isolation_forest import (IsolationForest, IsolationForestModel,
                                                 standardization_stats, standardize)
from riskflow.operators.movement import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, movement_features
from riskflow.operators.scores import top_anomalies
from riskflow.plans.common import RETRAIN_DATES, clean_connections, clean_positions, rows_before
from riskflow.session import new_run_dir
from riskflow.sources.raw import read_table
from riskflow.sources.tables import append_table, open_table, overwrite_table, stored

log = logging.getLogger(__name__)
METRIC_SCHEMA = "metric string, value double"


def _metrics_df(spark, values: dict) -> DataFrame:
    return spark.createDataFrame(training.metric_rows(values), METRIC_SCHEMA)


def _append_metrics(spark, metrics: DataFrame, table: str, run_id: str, model: str, params: dict) -> None:
    rows = metrics.select(F.lit(run_id).alias("run_id"), F.lit(model).alias("model"), "metric", "value",
                          F.lit(json.dumps(params, sort_keys=True)).alias("params"))
    append_table(rows, table)


# ---- location: training set, isolation forest, evaluation, scoring --------------------------


def build_location_training_set(spark: SparkSession, folder: str, run: str, known_by=None) -> DataFrame:
    """Write the labelled feature table and its train and test parts under ``run``.

    With ``known_by``, only records and reviews from before that time take part.
    """
    labels = rows_before(read_table(spark, folder, "location_labels"), "reviewed_at", known_by)
    labelled = training.location_training_set(clean_positions(spark, folder, known_by), labels)
    overwrite_table(labelled, f"{run}/location_features_labelled")
    table = spark.read.parquet(f"{run}/location_features_labelled")
    overwrite_table(table.filter(F.col("split") == "train").drop("split"), f"{run}/location_features_training")
    overwrite_table(table.filter(F.col("split") == "test").drop("split"), f"{run}/location_features_test")
    return table


def location_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled movement features with a deterministic 80/20 split; writes both parts."""
    return build_location_training_set(spark, folder, new_run_dir(spark, "location_training_set"))


def _detection_metrics(scored: DataFrame, label: str, prefix: str = "") -> dict:
    """Anomaly count and rate, mean score, and precision/recall/F1 over reviewed rows."""
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("is_suspicious").alias("detected"),
                     F.avg("anomaly_score").alias("avg")).first()
    reviewed = scored.filter(F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.col("is_suspicious").alias("predicted"))
    m = evaluation.binary_metrics(reviewed).first()
    n = row["n"] or 0
    return {"n": n, "detected": float(row["detected"] or 0), "rate": (row["detected"] or 0) / n if n else None,
            "avg": row["avg"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"]}


def _scored_once(model: IsolationForestModel, rows: DataFrame) -> DataFrame:
    """Scores and review labels of a test table, stored so that several metrics share one scoring pass."""
    scored = model.transform(rows.withColumnRenamed("is_suspicious", "label"))
    return stored(scored.select("event_id", "user_id", "label", "anomaly_score", "is_suspicious"), "scored")


def train_location_model(spark: SparkSession, folder: str, run: str, known_by=None,
                         **params) -> tuple[DataFrame, DataFrame]:
    """Fit on the 'train' rows, save under ``run``/location_model, return (metrics, training set)."""
    table = build_location_training_set(spark, folder, run, known_by)
    train = spark.read.parquet(f"{run}/location_features_training")
    model, scored = IsolationForest(MODEL_FEATURES, **params).fit_transform(
        train.withColumnRenamed("is_suspicious", "label"), ["label"])
    model.save(spark, f"{run}/location_model")
    d = _detection_metrics(scored, "label")
    metrics = _metrics_df(spark, {"detected_anomalies": d["detected"], "anomaly_rate": d["rate"],
                                  "avg_anomaly_score": d["avg"], "precision": d["precision"],
                                  "recall": d["recall"], "f1_score": d["f1"]})
    log.info("location model: %d training rows, %s anomalies", d["n"], d["detected"])
    return metrics, table


def location_anomaly_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the detector; append and return its training metrics."""
    run = new_run_dir(spark, "location_anomaly_training")
    metrics, _ = train_location_model(spark, folder, run)
    _append_metrics(spark, metrics, f"{run}/model_metrics", run.rsplit("/", 1)[-1], "location_anomaly",
                    IsolationForest(MODEL_FEATURES).params())
    return metrics


def evaluate_location_model(spark: SparkSession, run: str) -> DataFrame:
    """Test metrics of the saved detector; also logs the 20 most anomalous test events."""
    model = IsolationForestModel.load(spark, f"{run}/location_model")
    test = spark.read.parquet(f"{run}/location_features_test")
    scored = _scored_once(model, test)
    d = _detection_metrics(scored, "label")
    reviewed = scored.filter(F.col("label").isNotNull()).select("label", (-F.col("anomaly_score")).alias("score"))
    auc = evaluation.roc_auc(reviewed, "label", "score").first()["auc"]
    top = top_anomalies(scored.withColumn("inference_timestamp", F.current_timestamp()), 20).collect()
    log.info("most anomalous test events: %s", [(r["event_id"], r["anomaly_score"]) for r in top])
    return _metrics_df(spark, {"test_anomaly_rate": d["rate"], "test_avg_score": d["avg"],
                               "test_samples": float(d["n"]), "test_precision": d["precision"],
                               "test_recall": d["recall"], "test_f1": d["f1"], "test_auc": auc})


def location_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the detector, reload it and measure it on the test events."""
    run = new_run_dir(spark, "location_model_evaluation")
    train_location_model(spark, folder, run)
    metrics = evaluate_location_model(spark, run)
    _append_metrics(spark, metrics, f"{run}/model_metrics", run.rsplit("/", 1)[-1], "location_anomaly",
                    IsolationForest(MODEL_FEATURES).params())
    return metrics


SCORE_COLUMNS = (*FEATURE_TABLE_COLUMNS[:3], *MODEL_FEATURES, "anomaly_score", "prediction", "is_suspicious",
                 "risk_level", "inference_timestamp")


def score_locations(model: IsolationForestModel, features: DataFrame, now=None,
                    literal_bins: bool = False) -> DataFrame:
    """Score feature rows: anomaly score, ±1 prediction, 0/1 flag, tier and run time."""
    ts = F.current_timestamp() if now is None else utc_instant(now)
    scored = model.transform(features.select(*FEATURE_TABLE_COLUMNS[:3], *MODEL_FEATURES))
    return scored.withColumns({"risk_level": anomaly_score_bin("anomaly_score", literal_bins),
                               "inference_timestamp": ts}).select(*SCORE_COLUMNS)


def score_table(spark: SparkSession, model_path: str, source: str, target: str, now=None) -> int:
    """Score a stored movement-feature table with a saved detector and append to ``target``.

    Both tables are folders or catalog tables.  Returns the number of rows appended.
    """
    model = IsolationForestModel.load(spark, model_path)
    written = append_table(score_locations(model, open_table(spark, source), now), target)
    log.info("scored %d rows of %s into %s", written, source, target)
    return written


def location_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a detector, reload it, score every clean event and append to the score log."""
    run = new_run_dir(spark, "location_anomaly_scoring")
    train_location_model(spark, folder, run)
    model = IsolationForestModel.load(spark, f"{run}/location_model")
    feats = spark.read.parquet(f"{run}/location_features_labelled")
    written = append_table(score_locations(model, feats), f"{run}/location_risk_scores")
    scores = spark.read.parquet(f"{run}/location_risk_scores")
    s = scores.agg(F.count(F.lit(1)), F.sum("is_suspicious"), F.avg("anomaly_score")).first()
    log.info("scored %d events: %s suspicious, mean score %s", written, s[1], s[2])
    return scores


def isolation_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's node table, fitted on the standardized features of all clean events."""
    feats = movement_features(clean_positions(spark, folder))
    run = new_run_dir(spark, "isolation_forest")
    overwrite_table(feats, f"{run}/features")
    model = IsolationForest(MODEL_FEATURES).fit(spark.read.parquet(f"{run}/features"))
    model.save(spark, f"{run}/model")
    return spark.read.parquet(f"{run}/model/forest")


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the 14 model features; the means and deviations are stored for scoring."""
    run = new_run_dir(spark, "feature_standardization")
    overwrite_table(movement_features(clean_positions(spark, folder)), f"{run}/features")
    feats = spark.read.parquet(f"{run}/features")
    means, scales = standardization_stats(feats, MODEL_FEATURES)
    spark.createDataFrame(list(zip(MODEL_FEATURES, means, scales)), "feature string, mean double, scale double") \
        .write.mode("overwrite").parquet(f"{run}/scaler")
    return standardize(feats, MODEL_FEATURES, ["event_id", "user_id"], means, scales)


# ---- WiFi: training set, random forest, evaluation, scoring --------------------------------


def connection_features(spark: SparkSession, folder: str, known_by=None) -> DataFrame:
    """Gold features of the clean connections, which are stored because the features read them twice."""
    return wifi_ops.wifi_gold(stored(clean_connections(spark, folder, known_by), "connections"))


def build_wifi_training_set(spark: SparkSession, folder: str, run: str, known_by=None,
                            gold: DataFrame | None = None) -> DataFrame:
    """Write the labelled WiFi feature table and its train and test parts under ``run``.

    With ``known_by``, only records and labels from before that time take part.
    ``gold`` are the features of the clean connections, if they are at hand.
    """
    gold = connection_features(spark, folder, known_by) if gold is None else gold
    labels = rows_before(read_table(spark, folder, "wifi_labels"), "labeled_at", known_by)
    labelled = training.wifi_training_set(gold, labels)
    overwrite_table(labelled, f"{run}/wifi_features_labelled")
    table = spark.read.parquet(f"{run}/wifi_features_labelled")
    overwrite_table(table.filter(F.col("split") == "train").drop("split"), f"{run}/wifi_features_training")
    overwrite_table(table.filter(F.col("split") == "test").drop("split"), f"{run}/wifi_features_test")
    return table


def wifi_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Gold features joined to risk labels with a deterministic 80/20 split; writes both parts."""
    return build_wifi_training_set(spark, folder, new_run_dir(spark, "wifi_training_set"))


def train_wifi_model(spark: SparkSession, folder: str, run: str, known_by=None,
                     gold: DataFrame | None = None) -> DataFrame:
    """Fit, save, reload and measure the classifier; returns train_auc, test_auc, test_samples."""
    build_wifi_training_set(spark, folder, run, known_by, gold)
    train = spark.read.parquet(f"{run}/wifi_features_training")
    test = spark.read.parquet(f"{run}/wifi_features_test")
    RiskClassifier.fit(train).save(spark, f"{run}/wifi_model")
    model = RiskClassifier.load(spark, f"{run}/wifi_model")
    both = train.withColumn("_split", F.lit("train")).unionByName(test.withColumn("_split", F.lit("test")))
    found = {r["_split"]: r for r in
             evaluation.roc_auc_by(model.probability(both), "_split", "is_high_risk", "risk_score").collect()}
    auc = {split: r["auc"] for split, r in found.items()}
    tested = found["test"]["positives"] + found["test"]["negatives"] if "test" in found else 0
    return _metrics_df(spark, {"train_auc": auc.get("train"), "test_auc": auc.get("test"),
                               "test_samples": float(tested)})


WIFI_PARAMS = {"num_trees": 100, "max_depth": 10, "feature_subset": "sqrt", "seed": 42}


def wifi_risk_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the WiFi classifier; append and return train and test AUC."""
    run = new_run_dir(spark, "wifi_risk_training")
    metrics = train_wifi_model(spark, folder, run)
    _append_metrics(spark, metrics, f"{run}/model_metrics", run.rsplit("/", 1)[-1], "wifi_risk", WIFI_PARAMS)
    return metrics


def evaluate_wifi_model(spark: SparkSession, run: str) -> DataFrame:
    """Per-class report, accuracy, averages and ROC area of the saved classifier on test rows."""
    model = RiskClassifier.load(spark, f"{run}/wifi_model")
    scored = model.probability(spark.read.parquet(f"{run}/wifi_features_test"))
    pairs = scored.select(F.col("is_high_risk").alias("label"),
                          F.when(F.col("risk_score") > 0.5, 1).otherwise(0).alias("predicted"))
    report = evaluation.classification_report(pairs, name_col="class")
    auc = evaluation.roc_auc(scored, "is_high_risk", "risk_score").select(
        F.lit("auc").alias("class"), F.col("auc").alias("precision"), F.col("auc").alias("recall"),
        F.col("auc").alias("f1"), (F.col("positives") + F.col("negatives")).cast("bigint").alias("support"))
    return report.unionByName(auc)


def report_metrics(report: DataFrame) -> DataFrame:
    """A per-class report as (metric, value) rows; accuracy and ROC area are one row each."""
    single = F.col("class").isin("accuracy", "auc")
    name = F.translate("class", " ", "_")
    return report.select("*", F.expr("stack(3, 'precision', precision, 'recall', recall, 'f1', f1) as (m, value)")) \
        .where((~single | (F.col("m") == "precision")) & F.col("value").isNotNull()) \
        .select(F.when(single, F.concat(F.lit("test_"), name)).otherwise(
            F.concat(F.lit("test_"), F.col("m"), F.lit("_"), name)).alias("metric"), "value")


def wifi_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the classifier, then evaluate the reloaded model on the test rows.

    The report is stored, and its numbers are appended to the metrics table.
    """
    run = new_run_dir(spark, "wifi_model_evaluation")
    train_wifi_model(spark, folder, run)
    out = evaluate_wifi_model(spark, run)
    overwrite_table(out, f"{run}/evaluation")
    report = spark.read.parquet(f"{run}/evaluation")
    _append_metrics(spark, report_metrics(report), f"{run}/model_metrics", run.rsplit("/", 1)[-1], "wifi_risk", WIFI_PARAMS)
    return report


WIFI_SCORE_COLUMNS = ("connection_id", "timestamp", "ssid", "device_id", "risk_score", "is_high_risk",
                      "risk_level", "inference_timestamp")


def score_connections(spark: SparkSession, folder: str, run: str, gold: DataFrame | None = None) -> DataFrame:
    """Gold features of every clean connection scored by the saved model, appended to the scores table."""
    model = RiskClassifier.load(spark, f"{run}/wifi_model")
    gold = connection_features(spark, folder) if gold is None else gold
    written = append_table(model.score(gold).select(*WIFI_SCORE_COLUMNS), f"{run}/wifi_risk_scores")
    log.info("wifi scoring: %d rows appended", written)
    return spark.read.parquet(f"{run}/wifi_risk_scores")


def score_connection_table(spark: SparkSession, model_path: str, source: str, target: str, now=None) -> int:
    """Score a stored WiFi feature table with a saved classifier and append to ``target``.

    Both tables are folders or catalog tables.  All columns of ``source`` are
    kept, whatever their order and names; one named like a score column becomes
    ``input_<name>``.  Null readings and repeated rows are scored too.  Returns
    the number of rows appended.
    """
    model = RiskClassifier.load(spark, model_path)
    written = append_table(model.score(open_table(spark, source), now), target)
    log.info("scored %d rows of %s into %s", written, source, target)
    return written


def wifi_score_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the WiFi features and a trained classifier, then score one with the other, catalog table in and table out."""
    run = new_run_dir(spark, "wifi_score_stored_table")
    number = run.rsplit("-", 1)[-1]
    source, target = f"wifi_features_{number}", f"wifi_scores_{number}"
    connection_features(spark, folder).write.option("path", f"{run}/wifi_features_gold").saveAsTable(source)
    gold = spark.table(source)
    train_wifi_model(spark, folder, run, gold=gold)
    scores = RiskClassifier.load(spark, f"{run}/wifi_model").score(gold)
    spark.catalog.createTable(target, path=f"{run}/wifi_scores", source="parquet", schema=scores.schema)
    score_connection_table(spark, f"{run}/wifi_model", source, target)
    return spark.table(target)


def wifi_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the classifier, then score every clean connection with the reloaded model.

    Training and scoring share one stored table of features.
    """
    run = new_run_dir(spark, "wifi_risk_scoring")
    gold = stored(connection_features(spark, folder), "wifi_gold")
    train_wifi_model(spark, folder, run, gold=gold)
    return score_connections(spark, folder, run, gold)


def top_risky_connections(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k highest model risk scores, ties by smaller connection_id."""
    scores = wifi_risk_scoring(spark, folder)
    silver = clean_connections(spark, folder).select("connection_id", "security_type", "signal_strength")
    order = [F.col("risk_score").desc(), F.col("connection_id").asc()]
    top = scores.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(silver, "connection_id", "left").select(
        "rank", "connection_id", "ssid", "security_type", "signal_strength", "risk_score", "risk_level") \
        .orderBy("rank")


# ---- both models: one run, one long metrics table --------------------------------------------


def run_models(spark: SparkSession, folder: str, run: str, run_id: str, metrics_table: str, known_by=None) -> None:
    """Train and evaluate both models, save them under ``run`` and append their metrics to ``metrics_table``.

    The table may hold other runs.  With ``known_by``, the run sees only what was known before that time.
    """
    wifi_train = train_wifi_model(spark, folder, run, known_by)
    loc_train, _ = train_location_model(spark, folder, run, known_by)
    _append_metrics(spark, wifi_train, metrics_table, run_id, "wifi_risk", WIFI_PARAMS)
    _append_metrics(spark, loc_train.unionByName(evaluate_location_model(spark, run)), metrics_table, run_id,
                    "location_anomaly", IsolationForest(MODEL_FEATURES).params())


def model_run_metrics(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Train and evaluate both models in one run; append and return the long metrics table."""
    run = new_run_dir(spark, "model_run")
    run_models(spark, folder, run, run_id or uuid.uuid4().hex[:12], f"{run}/model_metrics")
    return spark.read.parquet(f"{run}/model_metrics")


def compare_runs(metrics: DataFrame) -> DataFrame:
    """Each metric beside its value in the nearest earlier run that has it; run ids sort by time."""
    before = F.lag("value").over(Window.partitionBy("model", "metric").orderBy("run_id"))
    return metrics.select("run_id", "model", "metric", "value", before.alias("previous_value"),
                          (F.col("value") - before).alias("change"))


def model_run_history(spark: SparkSession, folder: str, dates: Sequence[str] = RETRAIN_DATES) -> DataFrame:
    """Retrain both models at each date on what was known by then, and compare each run with the one before."""
    root = new_run_dir(spark, "model_run_history")
    for date in dates:
        run_models(spark, folder, f"{root}/{date}", date, f"{root}/model_metrics", known_by=f"{date} 00:00:00")
    return compare_runs(spark.read.parquet(f"{root}/model_metrics"))
