"""Isolation forest: planted outliers, flagged share, determinism, save and load."""

import math

import numpy as np
import pytest

from riskflow.operators.isolation_forest import (Forest, IsolationForest, IsolationForestModel, average_path,
                                                 grow_tree)

FEATURES = [f"f{i}" for i in range(5)]


def matrix(spark, seed=42, normal=90, outliers=10):
    """Gaussian rows invented for the test, with planted outliers (mean 10, deviation 5)."""
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (normal, 5)), rng.normal(10, 5, (outliers, 5))])
    rows = [(i, "u", *map(float, r)) for i, r in enumerate(x)]
    schema = "event_id long, user_id string, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_average_path():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-9


def test_planted_outliers_score_lowest(spark):
    df = matrix(spark)
    model = IsolationForest(FEATURES, contamination=0.1).fit(df)
    scored = model.transform(df).toPandas()
    assert scored.anomaly_score.between(-1, 0).all()
    worst = set(scored.nsmallest(10, "anomaly_score").event_id)
    assert len(worst & set(range(90, 100))) >= 9
    share = scored.is_suspicious.mean()
    assert 0.05 <= share <= 0.1
    assert set(scored.prediction) <= {-1, 1}
    assert (scored.is_suspicious == (scored.prediction == -1)).all()


def test_training_rows_are_scored_once(spark, monkeypatch):
    df = matrix(spark, seed=3)
    passes, score = [], IsolationForestModel.score_column
    monkeypatch.setattr(IsolationForestModel, "score_column", lambda model, rows: passes.append(1) or score(model, rows))
    model, scored = IsolationForest(FEATURES, contamination=0.1).fit_transform(df, ["event_id"])
    found = scored.orderBy("event_id").toPandas()
    assert len(passes) == 1
    assert found.equals(model.transform(df).select(found.columns.tolist()).orderBy("event_id").toPandas())


def test_fit_is_repeatable_and_partitioning_free(spark):
    df = matrix(spark, seed=1)
    a = IsolationForest(FEATURES).fit(df)
    b = IsolationForest(FEATURES).fit(df.repartition(7))
    sa = a.transform(df).orderBy("event_id").toPandas().anomaly_score
    sb = b.transform(df).orderBy("event_id").toPandas().anomaly_score
    assert np.allclose(sa, sb) and a.threshold == b.threshold


def test_save_and_load_round_trip(spark, tmp_path):
    df = matrix(spark, seed=2)
    model = IsolationForest(FEATURES).fit(df)
    model.save(spark, str(tmp_path / "model"))
    loaded = IsolationForestModel.load(spark, str(tmp_path / "model"))
    a = model.transform(df).orderBy("event_id").toPandas()
    b = loaded.transform(df).orderBy("event_id").toPandas()
    assert np.allclose(a.anomaly_score, b.anomaly_score) and (a.prediction == b.prediction).all()
    assert loaded.features == FEATURES and loaded.threshold == model.threshold


def test_scores_match_a_hand_walked_tree():
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    nodes = grow_tree(x, np.random.default_rng(0), max_depth=2)
    import pandas as pd
    table = pd.DataFrame(nodes, columns=["node_id", "feature", "threshold", "left_child", "right_child",
                                         "size", "depth"])
    table.insert(0, "tree_id", 0)
    forest = Forest(table, psi=4)
    h = forest.path_lengths(x)
    for row, value in zip(x, h):
        node = 0
        while table.feature[node] >= 0:
            node = table.left_child[node] if row[0] < table.threshold[node] else table.right_child[node]
        assert value == table.depth[node] + average_path(table["size"][node])


def test_constant_feature_and_too_few_rows(spark):
    rows = [(i, "u", 1.0, float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "event_id long, user_id string, c double, v double")
    model = IsolationForest(["c", "v"]).fit(df)
    assert model.scales[0] == 1.0
    with pytest.raises(ValueError):
        IsolationForest(["c", "v"]).fit(df.limit(1))


def test_every_tree_draws_from_all_rows(spark):
    rows = spark.range(20_000).selectExpr("id as event_id", "'u' as user_id", "cast(id as double) as z_v")
    forest = IsolationForest(["v"], n_estimators=40)
    taken = forest.tree_samples(rows, 20_000).toPandas()
    sizes = taken.groupby("tree_id").size()
    assert len(sizes) == 40 and sizes.between(400, 630).all()  # 512 expected, deviation 22
    assert not taken.duplicated(["tree_id", "z_v"]).any()
    # Independent trees take 64% of all rows at least once; a shared pool would hold far fewer.
    assert abs(taken.z_v.nunique() / 20_000 - (1 - (1 - 512 / 20_000) ** 40)) < 0.02
    means = taken.groupby("tree_id").z_v.mean()
    assert means.between(8_500, 11_500).all()
