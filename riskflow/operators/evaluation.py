"""Binary classification metrics as Spark aggregates.

Each metric is one aggregation over (label, prediction) or (label, score)
pairs; nothing but the final handful of numbers is produced.  A ratio with a
zero denominator is 0, and ROC area is NULL when one class is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.stats import global_cumsum


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """One row with tp, fp, fn, tn and n."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """Exactly four rows (label, predicted, count) over {0, 1} x {0, 1}."""
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    entries = F.array(*[F.struct(F.lit(a).cast("int").alias("label"), F.lit(b).cast("int").alias("predicted"),
                                 F.col(c).cast("bigint").alias("count")) for a, b, c in cells])
    return confusion_counts(df, label, prediction).select(F.inline(entries))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """Precision, recall and F1 of class 1, with its support and the matched count."""
    c = confusion_counts(df, label, prediction)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"),
                    (F.col("tp") + F.col("fn")).cast("bigint").alias("support"),
                    F.col("n").cast("bigint").alias("matched"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "predicted",
                          name_col: str = "name") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg': precision, recall, f1, support."""
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias(name_col), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    entries = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1), row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n))
    return c.select(F.inline(entries))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve by the rank-sum formula, ties given their average rank.

    Scores are first reduced to distinct values with their row and positive
    counts (a partial aggregate), then ranked by a distributed running sum.
    Returns one row: auc, positives, negatives.
    """
    pairs = df.select(F.col(score).alias("_s"), F.col(label).cast("long").alias("_y"))
    distinct = pairs.groupBy("_s").agg(F.count(F.lit(1)).alias("_w"), F.sum("_y").alias("_pos"))
    cum = global_cumsum(distinct, "_s", "_w", out="_cum")
    avg_rank = F.col("_cum") - (F.col("_w") - 1) / 2.0
    totals = cum.agg(F.sum(F.col("_pos") * avg_rank).alias("_rank_sum"),
                     F.sum("_pos").alias("positives"), F.sum("_w").alias("_n"))
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    neg = (F.coalesce(F.col("_n"), F.lit(0)) - pos).cast("bigint")
    auc = F.when((pos > 0) & (neg > 0),
                 (F.col("_rank_sum") - pos * (pos + 1) / 2.0) / (pos.cast("double") * neg))
    return totals.select(auc.alias("auc"), pos.alias("positives"), neg.alias("negatives"))


def roc_auc_by(df: DataFrame, group: str, label: str = "label", score: str = "score") -> DataFrame:
    """ROC area per group in one ranking pass: group, auc, positives, negatives.

    Distinct (group, score) values are ranked together in (group, score)
    order; the rows of earlier groups come off again as the smallest rank of
    the group, so ranks restart in every group.
    """
    pairs = df.select(F.col(group).alias("_g"), F.col(score).alias("_s"), F.col(label).cast("long").alias("_y"))
    distinct = pairs.groupBy("_g", "_s").agg(F.count(F.lit(1)).alias("_w"), F.sum("_y").alias("_pos"))
    cum = global_cumsum(distinct.withColumn("_k", F.struct("_g", "_s")), "_k", "_w", out="_cum")
    avg_rank = F.col("_cum") - (F.col("_w") - 1) / 2.0
    sums = cum.groupBy("_g").agg(F.sum(F.col("_pos") * avg_rank).alias("_rank_sum"), F.sum("_pos").alias("positives"),
                                 F.sum("_w").alias("_rows"), F.min(F.col("_cum") - F.col("_w")).alias("_before"))
    pos = F.col("positives").cast("bigint")
    neg = (F.col("_rows") - pos).cast("bigint")
    own_ranks = F.col("_rank_sum") - pos.cast("double") * F.col("_before")
    auc = F.when((pos > 0) & (neg > 0), (own_ranks - pos * (pos + 1) / 2.0) / (pos.cast("double") * neg))
    return sums.select(F.col("_g").alias(group), auc.alias("auc"), pos.alias("positives"), neg.alias("negatives"))
