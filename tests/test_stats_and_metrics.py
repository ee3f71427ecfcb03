"""Distributed quantiles and evaluation metrics against NumPy and brute force."""

import random

import numpy as np
import pytest

from riskflow.operators import evaluation, stats


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = random.Random(n)
    values = [round(rng.gauss(0, 1), 3) for _ in range(n)]  # rounding makes ties
    df = spark.createDataFrame([(v,) for v in values], "s double").repartition(5)
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]
    got = stats.exact_quantiles(df, "s", qs)
    want = np.percentile(values, [q * 100 for q in qs])
    assert np.allclose(got, want, atol=1e-12)


def test_exact_quantiles_of_equal_values(spark):
    df = spark.createDataFrame([(0.5,)] * 100, "s double")
    assert stats.exact_quantiles(df, "s", [0.75, 0.9, 0.95]) == [0.5, 0.5, 0.5]


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_with_ties_matches_pair_count(spark):
    rng = random.Random(1)
    labels = [rng.random() < 0.3 for _ in range(300)]
    scores = [round(rng.random() + 0.3 * y, 1) for y in labels]
    df = spark.createDataFrame([(int(y), s) for y, s in zip(labels, scores)], "label int, score double")
    r = evaluation.roc_auc(df, "label", "score").first()
    assert abs(r.auc - brute_auc([int(y) for y in labels], scores)) < 1e-12
    assert r.positives == sum(labels) and r.negatives == 300 - sum(labels)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert evaluation.roc_auc(df, "label", "score").first().auc is None


def test_confusion_and_report(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(pairs, "label int, predicted int")
    cm = {(r.label, r.predicted): r["count"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 3, (0, 1): 1, (1, 0): 2, (0, 0): 4}
    b = evaluation.binary_metrics(df).first()
    assert (b.precision, b.recall, b.support, b.matched) == (0.75, 0.6, 5, 10)
    rep = {r.name: r for r in evaluation.classification_report(df).collect()}
    assert rep["accuracy"].precision == 0.7 and rep["0"].support == 5
    assert abs(rep["macro avg"].recall - (0.6 + 0.8) / 2) < 1e-12


def test_metrics_with_no_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, predicted int")
    b = evaluation.binary_metrics(df).first()
    assert (b.precision, b.recall, b.f1) == (0.0, 0.0, 0.0)
    empty = spark.createDataFrame([], "label int, predicted int")
    assert [r["count"] for r in evaluation.confusion_matrix(empty).collect()] == [0, 0, 0, 0]


def test_fill_numeric_and_select_features(spark):
    from riskflow.operators.quality import fill_numeric, select_features

    df = spark.createDataFrame([(1, None, float("nan"), None, "x")], "a int, b double, c double, d timestamp, e string")
    row = fill_numeric(df).first()
    assert row.b == 0.0 and row.c != row.c and row.d is None and row.e == "x"
    assert select_features(df, exclude=("a",)) == ["b", "c"]
    assert select_features(df, include=["c", "a"]) == ["c", "a"]


def test_grouped_roc_auc_equals_separate(spark):
    rng = random.Random(2)
    rows = [(g, int(rng.random() < 0.4), round(rng.random(), 2)) for g in ("a", "b", "c") for _ in range(150)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: (r.auc, r.positives, r.negatives) for r in evaluation.roc_auc_by(df, "g").collect()}
    for g in ("a", "b", "c"):
        one = evaluation.roc_auc(df.filter(df.g == g), "label", "score").first()
        assert abs(got[g][0] - one.auc) < 1e-12 and got[g][1:] == (one.positives, one.negatives)
