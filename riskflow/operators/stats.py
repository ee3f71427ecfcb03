"""Distributed order statistics.

Exact quantiles need every value's rank.  A global window (``row_number()``
with no partition) would put the whole table in one task, so ranks are built
from a range-partitioned sort instead: each task sorts one value range and the
rows are stored with the number of their range.  The totals of the ranges then
give each range its offset, and a value's rank is that offset plus its running
count inside the range.  Storing matters: a second sort may cut other ranges.
Values are first reduced to distinct values with counts, so ties cost one
row.  Nothing but one total per task leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.sources.tables import stored


def global_cumsum(df: DataFrame, col: str, weight: str | None = None,
                  descending: bool = False, out: str = "_rank") -> DataFrame:
    """Adds ``out``, the inclusive running sum of ``weight`` (default 1) in
    value order, and ``_n``, the total weight.

    With unit weights ``out`` is the 1-based rank (ties in arbitrary order).
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = F.col(weight) if weight else F.lit(1)
    ranged = stored(df.orderBy(order).withColumn("_part", F.spark_partition_id()), "value-ranges")
    w_local = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(w).over(w_local))
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    w_before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task: the windows over it are tiny.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(w_before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(0))).alias("_n"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def value_counts_ranked(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values with their count ``_w``, running count ``_cum`` and total ``_n``.

    Equal values collapse in a partial aggregate before any shuffle, so a
    value repeated a billion times is one row here, and the range sort never
    meets a tie it cannot split.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    return global_cumsum(counts, col, "_w", out="_cum")


def interpolated_quantile(ranked: DataFrame, col: str, q: float) -> Column:
    """Aggregate over :func:`value_counts_ranked`: linear interpolation at 1 + (n - 1)·q."""
    pos = F.lit(1.0) + (F.col("_n") - 1) * F.lit(q)
    lo, hi = F.floor(pos), F.ceil(pos)
    first = F.col("_cum") - F.col("_w") + 1  # rank of the first copy of this value

    def at(rank):
        return F.max(F.when((first <= rank) & (rank <= F.col("_cum")), F.col(col)))

    v_lo, v_hi = at(lo), at(hi)
    frac = F.max(pos - lo)
    return v_lo + (v_hi - v_lo) * frac


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of a column, as Python floats (NULL values ignored)."""
    ranked = value_counts_ranked(df.select(col), col)
    row = ranked.agg(*[interpolated_quantile(ranked, col, q).alias(f"q{i}") for i, q in enumerate(qs)]).first()
    if row is None:
        return [None] * len(qs)
    return [None if row[i] is None else float(row[i]) for i in range(len(qs))]


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000) -> list[float | None]:
    """Quantiles within rank error n / accuracy, from a bounded-memory sketch."""
    row = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return [None] * len(qs)
    return [float(v) for v in row["q"]]
