"""Labelled training tables and run metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.movement import FEATURE_TABLE_COLUMNS, movement_features
from riskflow.operators.wifi import training_features


def split_column(key: str, test_percent: int = 20, seed: int = 7) -> Column:
    """'test' for about ``test_percent``% of keys, by a hash of the key alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return F.when(bucket < test_percent, "test").otherwise("train")


def location_training_set(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Movement features with the analyst label (NULL when unreviewed) and a split.

    The labels join the events before these get their features, which are
    several times as wide.  Until then an event's labels stay in one row.
    """
    reviews = labels.groupBy("event_id").agg(
        F.collect_list(F.struct(F.col("is_suspicious").cast("int").alias("is_suspicious"))).alias("reviews"))
    features = movement_features(silver.join(reviews, "event_id", "left"), keep=["reviews"])
    return (features.withColumn("review", F.explode_outer("reviews"))
            .select(*FEATURE_TABLE_COLUMNS, "review.is_suspicious", split_column("event_id").alias("split")))


def wifi_training_set(gold: DataFrame, labels: DataFrame) -> DataFrame:
    """Gold rows with a risk label (inner join) and a split."""
    lab = labels.select("connection_id", F.col("is_high_risk").cast("int").alias("is_high_risk"))
    return (gold.join(lab, "connection_id", "inner")
            .select("connection_id", *training_features(gold), "signal_quality", "is_high_risk",
                    split_column("connection_id").alias("split")))


def metric_rows(values: dict[str, float | None]) -> list[tuple[str, float]]:
    """(metric, value) pairs, leaving out metrics without a value."""
    return [(k, float(v)) for k, v in values.items() if v is not None]
