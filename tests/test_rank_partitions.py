"""Distributed ranks stay right when values fill many sort partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.functions.parsing import parse_double, parse_event_time
from riskflow.operators import evaluation, stats


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_roc_area_and_quantiles_over_many_partitions(spark, reuse):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.exchange.reuse",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 300_000, 1, 16).select(
            (F.xxhash64("id") / 2.0 ** 63).alias("score"), (F.col("id") % 2).alias("half"),
            (F.xxhash64("id") / 2.0 ** 63 + F.xxhash64(F.lit(1), "id") / 2.0 ** 62 > 0.4).cast("int").alias("label"))
        rows = df.toPandas()

        def area(part):
            rank = part["score"].rank().to_numpy()
            pos = part["label"].to_numpy() == 1
            return (rank[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())

        got = evaluation.roc_auc(df).first()
        assert got.auc == pytest.approx(area(rows), abs=1e-9)
        assert (got.positives, got.negatives) == (rows.label.sum(), len(rows) - rows.label.sum())
        for r in evaluation.roc_auc_by(df, "half").collect():
            assert r.auc == pytest.approx(area(rows[rows.half == r.half]), abs=1e-9)
        shares = [0.0, 0.05, 0.5, 0.951, 1.0]
        assert stats.exact_quantiles(df, "score", shares) == pytest.approx(np.quantile(rows.score, shares).tolist(), abs=1e-12)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_only_decimal_text_is_a_number(spark):
    texts = ["12.5", " -3 ", "1e3", ".5", "7.", "12.5d", "7f", "0x1p3", "Infinity", "", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == [12.5, -3.0, 1000.0, 0.5, 7.0] + [None] * 7
    times = spark.createDataFrame([("2024-03-05 14:22:31\n",), ("2024-03-05 14:22:31",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [True, False]
