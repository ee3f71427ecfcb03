"""Feature drift equals a computation in plain Python."""

import math
import random

from riskflow.operators.drift import feature_drift


def expected(old, new):
    known = sorted(v for v in old if v is not None)
    cuts = sorted({next(v for i, v in enumerate(known, 1) if 10 * i >= k * len(known)) for k in range(1, 10)}) if known else []

    def shares(values):
        bins = [-1 if v is None else sum(c < v for c in cuts) for v in values]
        return [max(0.0001, bins.count(b) / len(values)) for b in range(-1, len(cuts) + 1)]

    # Bins that neither side uses have equal shares and add nothing.
    return sum((q - p) * math.log(q / p) for p, q in zip(shares(old), shares(new))) if old and new else None


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_drift_of_made_up_features(spark):
    rng = random.Random(4)
    rows = [(i % 3 == 0, rng.gauss(i % 3 == 0, 2), rng.choice([0, 0, 0, 1]), None if rng.random() < 0.3 else rng.randrange(5),
             None if i % 3 else 1.0, 7) for i in range(900)]
    names = ["smooth", "flag", "gaps", "only_now", "constant"]
    df = spark.createDataFrame(rows, "now boolean, smooth double, flag int, gaps int, only_now double, constant long")
    got = {r.feature: r for r in feature_drift(df, names, "now").collect()}
    assert set(got) == set(names)
    for i, name in enumerate(names, 1):
        old, new = ([r[i] for r in rows if r[0] is side] for side in (False, True))
        r = got[name]
        assert (r.baseline_rows, r.current_rows) == (600, 300)
        assert abs(r.drift - expected(old, new)) < 1e-9
        for a, b in ((r.baseline_mean, mean(old)), (r.current_mean, mean(new))):
            assert a is b is None or abs(a - b) < 1e-9


def test_one_side_without_rows(spark):
    df = spark.createDataFrame([(False, 1.0), (False, 2.0)], "now boolean, x double")
    row, = feature_drift(df, ["x"], "now").collect()
    assert (row.baseline_rows, row.current_rows, row.current_mean, row.drift) == (2, 0, None, None)


def test_no_task_gets_all_values_of_a_feature(spark):
    df = spark.createDataFrame([(False, 1.0), (True, 2.0)], "now boolean, x double")
    plan = feature_drift(df, ["x"], "now")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
