"""Model jobs on the small tables: sizes, names and laws of metrics, reload equality, scoring table to table."""

import pytest
from pyspark.sql import functions as F

from riskflow.operators.classifier import RiskClassifier, build_pipeline
from riskflow.operators.isolation_forest import IsolationForestModel
from riskflow.operators.movement import MODEL_FEATURES
from riskflow.plans import models
from riskflow.plans.common import clean_connections, clean_locations
from riskflow.session import new_run_dir


@pytest.fixture(scope="module")
def run(spark, sf_small):
    path = new_run_dir(spark, "test-models")
    models.run_models(spark, sf_small, path, "b", f"{path}/model_metrics")
    return path


@pytest.fixture(scope="module")
def metrics(spark, run):
    rows = spark.read.parquet(f"{run}/model_metrics").collect()
    assert {r.run_id for r in rows} == {"b"} and len({(r.model, r.metric) for r in rows}) == len(rows)
    return {(r.model, r.metric): r.value for r in rows}


def test_every_clean_event_is_in_one_part(spark, sf_small, run):
    keys = ["event_id", "user_id"]
    train, test = (spark.read.parquet(f"{run}/location_features_{p}").select(*keys) for p in ("training", "test"))
    both = train.union(test)
    assert both.distinct().count() == both.count() == clean_locations(spark, sf_small).count()
    assert 0.1 < test.count() / both.count() < 0.3


def test_metrics_of_both_models(spark, run, metrics):
    assert {m for model, m in metrics if model == "wifi_risk"} == {"train_auc", "test_auc", "test_samples"}
    assert {m for model, m in metrics if model == "location_anomaly"} == {
        "detected_anomalies", "anomaly_rate", "avg_anomaly_score", "precision", "recall", "f1_score",
        "test_anomaly_rate", "test_avg_score", "test_samples", "test_precision", "test_recall", "test_f1", "test_auc"}
    assert metrics["wifi_risk", "test_samples"] == spark.read.parquet(f"{run}/wifi_features_test").count()
    assert metrics["location_anomaly", "test_samples"] == spark.read.parquet(f"{run}/location_features_test").count()
    assert metrics["wifi_risk", "test_auc"] > 0.7 and metrics["wifi_risk", "train_auc"] > 0.8
    train = spark.read.parquet(f"{run}/location_features_training").count()
    assert metrics["location_anomaly", "detected_anomalies"] == round(metrics["location_anomaly", "anomaly_rate"] * train)
    assert abs(metrics["location_anomaly", "anomaly_rate"] - 0.05) < 1 / train
    assert -1 <= metrics["location_anomaly", "avg_anomaly_score"] < 0


def test_wifi_report_and_its_metric_rows(spark, run, metrics):
    report = models.evaluate_wifi_model(spark, run)
    rows = {r["class"]: r for r in report.collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg", "auc"}
    assert rows["0"].support + rows["1"].support == metrics["wifi_risk", "test_samples"]
    assert abs(rows["auc"].f1 - metrics["wifi_risk", "test_auc"]) < 1e-9
    named = {r.metric: r.value for r in models.report_metrics(report).collect()}
    assert len(named) == 14 and named["test_auc"] == rows["auc"].f1 and named["test_recall_1"] == rows["1"].recall
    assert named["test_f1_macro_avg"] == rows["macro avg"].f1


def test_scored_locations_follow_the_stored_threshold(spark, run):
    model = IsolationForestModel.load(spark, f"{run}/location_model")
    target = f"{run}/location_scores"
    written = models.score_table(spark, f"{run}/location_model", f"{run}/location_features_test", target)
    rows = spark.read.parquet(target).toPandas()
    assert written == len(rows) and model.features == list(MODEL_FEATURES)
    assert ((rows.anomaly_score < model.threshold) == (rows.prediction == -1)).all()
    assert ((rows.prediction == -1) == (rows.is_suspicious == 1)).all()


def test_connections_are_scored_from_table_to_table(spark, sf_small, run):
    from riskflow.operators.wifi import wifi_gold

    gold = wifi_gold(clean_connections(spark, sf_small)).limit(100)
    odd = gold.limit(1).withColumns({"signal_strength": F.lit(None).cast("int"), "location_lat": F.lit(float("nan")),
                                     "signal_quality": F.lit(None).cast("string")})
    source, target = f"{run}/some_features", f"{run}/some_scores"
    mixed = gold.unionByName(gold.limit(5)).unionByName(odd).withColumn("note", F.lit("x"))
    mixed.select(*reversed(mixed.columns)).write.parquet(source)
    assert models.score_connection_table(spark, f"{run}/wifi_model", source, target) == 106
    assert models.score_connection_table(spark, f"{run}/wifi_model", source, target) == 106
    scored = spark.read.parquet(target)
    assert scored.columns == [*reversed(mixed.columns), "risk_score", "is_high_risk", "risk_level", "inference_timestamp"]
    rows = scored.where("location_lat is null or not isnan(location_lat)").toPandas()
    assert rows.risk_score.between(0, 1).all() and (rows.is_high_risk == (rows.risk_score > 0.5)).all()
    assert (rows.groupby("connection_id").risk_score.nunique() == 1).all()
    direct = RiskClassifier.load(spark, f"{run}/wifi_model").probability(gold).toPandas().set_index("connection_id")
    assert (rows.set_index("connection_id").risk_score - direct.risk_score.reindex(rows.connection_id)).abs().max() < 1e-12


def test_any_further_column_stays_as_it_is(spark, sf_small, run):
    from riskflow.operators.wifi import wifi_gold

    gold = wifi_gold(clean_connections(spark, sf_small)).limit(30)
    more = {"prediction": F.lit("p"), "probability": F.lit(2), "_f_note": F.lit("n"), "_features": F.lit(1), "row": F.lit("r"),
            "risk_score": F.lit(7)}
    source, target = "some_wifi_features", "some_wifi_scores"
    for name in (source, target):
        spark.sql(f"drop table if exists {name}")
    gold.withColumns(more).write.option("path", f"{run}/{source}").saveAsTable(source)
    model = RiskClassifier.load(spark, f"{run}/wifi_model")
    spark.catalog.createTable(target, path=f"{run}/{target}", source="parquet", schema=model.score(spark.table(source)).schema)
    assert models.score_connection_table(spark, f"{run}/wifi_model", source, target) == 30
    rows = {r.connection_id: r for r in spark.table(target).collect()}
    for r in model.probability(gold).collect():
        got = rows[r.connection_id]
        assert (got.prediction, got.probability, got._f_note, got._features, got.row, got.input_risk_score) == ("p", 2, "n", 1, "r", 7)
        assert abs(got.risk_score - r.risk_score) < 1e-12


def test_top_risky_connections(spark, run, sf_small, monkeypatch):
    monkeypatch.setattr(models, "wifi_risk_scoring", lambda spark, folder: models.score_connections(spark, folder, run))
    top = models.top_risky_connections(spark, sf_small, 5).collect()
    scores = models.score_connections(spark, sf_small, run).toPandas().drop_duplicates("connection_id")
    best = scores.sort_values(["risk_score", "connection_id"], ascending=[False, True]).head(5)
    assert [r.connection_id for r in top] == best.connection_id.tolist() and [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r.risk_score for r in top] == best.risk_score.tolist()


def test_standardized_features(spark, sf_small):
    z = models.feature_standardization(spark, sf_small).toPandas()
    values = models.movement_features(clean_locations(spark, sf_small)).toPandas().set_index(["event_id", "user_id"])
    z = z.set_index(["event_id", "user_id"]).reindex(values.index)
    for c in MODEL_FEATURES:
        scale = values[c].std(ddof=0) or 1.0
        assert (z[f"z_{c}"] - (values[c] - values[c].mean()) / scale).abs().max() < 1e-6


def test_runs_are_compared_with_the_nearest_earlier_one(spark):
    rows = [("2024-01", "m", "auc", 0.5), ("2024-03", "m", "auc", 0.75), ("2024-02", "m", "f1", 1.0),
            ("2024-03", "n", "auc", 0.25)]
    found = models.compare_runs(spark.createDataFrame(rows, "run_id string, model string, metric string, value double"))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("2024-01", "m", "auc", 0.5, None, None), ("2024-02", "m", "f1", 1.0, None, None),
        ("2024-03", "m", "auc", 0.75, 0.5, 0.25), ("2024-03", "n", "auc", 0.25, None, None)]


def test_a_run_sees_only_what_was_known(spark, sf_small):
    early = clean_locations(spark, sf_small, "2024-03-11 00:00:00")
    assert 0 < early.count() < clean_locations(spark, sf_small).count()


def test_published_layers_are_listed(spark, sf_small):
    from riskflow.plans.layers import COMMENTS, publish_layer_tables
    from riskflow.sources.raw import read_table

    rows = {r.table_name: r for r in publish_layer_tables(spark, sf_small).collect()}
    assert {n: r.comment for n, r in rows.items()} == COMMENTS
    assert [r.quality for r in rows.values()].count("gold") == 3
    assert rows["location_events_bronze"].rows == read_table(spark, sf_small, "location_raw").count()
    assert (rows["location_events_silver"].rows == rows["location_features_gold"].rows
            == rows["location_geo_enriched"].rows == clean_locations(spark, sf_small).count())
    assert rows["wifi_connections_silver"].rows == rows["wifi_features_gold"].rows


def test_rows_keep_their_place_in_the_trees_between_levels(spark):
    forest = build_pipeline().getStages()[-1]
    assert forest.getCacheNodeIds() and forest.getNumTrees() == 100 and forest.getMaxDepth() == 10
