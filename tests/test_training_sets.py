"""Training sets: labels reach narrow events, copies are settled alike, and features are built once."""

from pyspark.sql import functions as F

from riskflow.operators import quality, training
from riskflow.operators.movement import movement_features
from riskflow.plans import models
from riskflow.plans.common import clean_locations, clean_positions
from riskflow.sources.raw import read_table


def test_positions_are_those_of_the_clean_events(spark, sf_odd):
    columns = list(quality.POSITION_COLUMNS)
    want, got = clean_locations(spark, sf_odd).select(columns), clean_positions(spark, sf_odd)
    assert read_table(spark, sf_odd, "location_raw").count() > got.count() == want.count() > 0
    assert want.exceptAll(got).isEmpty()


def test_deduplication_moves_only_what_positions_need(spark, sf_small):
    plan = clean_positions(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: ")[1]
    assert "longitude:string,source_fi" in read  # the plan's text ends there; other readings would come between


def test_labels_join_before_the_features(spark, sf_small):
    events = clean_positions(spark, sf_small).limit(200).localCheckpoint()
    ids = [r.event_id for r in events.select("event_id").distinct().orderBy("event_id").limit(3).collect()]
    # Made-up reviews: one event was reviewed twice, one label is missing, one event is unknown.
    labels = spark.createDataFrame([(ids[0], 1), (ids[0], 0), (ids[1], None), (-1, 1)], "event_id long, is_suspicious int")
    got = training.location_training_set(events, labels)
    want = movement_features(events).join(labels, "event_id", "left").select(*got.columns[:-1])
    assert got.count() == want.count()
    assert want.exceptAll(got.drop("split")).isEmpty()
    top = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in top.split("Window")[0]


def test_scoring_reuses_the_features_of_training(spark, sf_small, monkeypatch):
    calls = []
    build = models.connection_features
    monkeypatch.setattr(models, "connection_features", lambda *a: calls.append(a) or build(*a))
    assert models.wifi_risk_scoring(spark, sf_small).filter(F.col("risk_score").isNull()).isEmpty()
    assert len(calls) == 1
