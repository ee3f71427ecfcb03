"""How far feature distributions have moved from a baseline (population stability index)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.stats import global_cumsum
from riskflow.sources.tables import stored

BINS = 10
LEAST_SHARE = 0.0001


def feature_drift(rows: DataFrame, features: Sequence[str], is_current: str) -> DataFrame:
    """Per feature: rows, means and drift between the rows where ``is_current`` is false and those where it is true.

    The baseline's deciles cut the values into bins, with one more for NULL;
    drift is the sum of (q - p) ln(q / p) over the bins' shares, and NULL if
    either side has no rows.  All features are reduced to distinct values with
    counts and ranked in one distributed sort.  Tables of one row per feature
    are broadcast, so that no task gets all values of a feature.
    """
    values = rows.select(F.col(is_current).alias("current"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    counts = stored(values.groupBy("feature", "value").agg(
        F.count_if(~F.col("current")).alias("old"), F.count_if("current").alias("new")), "value-counts")

    ranked = global_cumsum(counts.where("value is not null").withColumn("key", F.struct("feature", "value")), "key", "old")
    before = ranked.groupBy("feature").agg(F.min(F.col("_rank") - F.col("old")).alias("before"), F.sum("old").alias("known"))
    rank = F.col("_rank") - F.col("before")
    cuts = ranked.join(F.broadcast(before), "feature").groupBy("feature").agg(F.array_distinct(F.array_compact(F.array(*[
        F.min(F.when((F.col("known") > 0) & (rank * BINS >= F.col("known") * k), F.col("value"))) for k in range(1, BINS)]))).alias("cuts"))

    # The bin number is the count of cut points below the value; NULL values form bin -1.
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("value")))
    bins = counts.join(F.broadcast(cuts), "feature", "left").groupBy("feature", F.when(F.col("value").isNull(), -1).otherwise(below).alias("bin")) \
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.col("value") * F.col("old")).alias("old_sum"),
             F.sum(F.col("value") * F.col("new")).alias("new_sum"))
    known = F.col("bin") >= 0
    totals = bins.groupBy("feature").agg(
        F.sum("old").alias("baseline_rows"), F.sum("new").alias("current_rows"),
        F.try_divide(F.sum("old_sum"), F.sum(F.when(known, F.col("old")))).alias("baseline_mean"),
        F.try_divide(F.sum("new_sum"), F.sum(F.when(known, F.col("new")))).alias("current_mean"))
    p = F.greatest(F.try_divide("old", "baseline_rows"), F.lit(LEAST_SHARE))
    q = F.greatest(F.try_divide("new", "current_rows"), F.lit(LEAST_SHARE))
    both = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return bins.join(F.broadcast(totals), "feature").groupBy("feature", "baseline_rows", "current_rows", "baseline_mean", "current_mean").agg(
        F.sum(F.when(both, (q - p) * F.log(q / p))).alias("drift"))
