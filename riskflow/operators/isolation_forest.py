"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:

1. Features are standardized by the training mean and population standard
   deviation (a constant feature gets scale 1); the statistics are one
   aggregate.
2. Each tree draws ψ = min(256, n) rows of the whole table without
   replacement.  Every tree first takes each row with probability 2ψ/n,
   independently of the other trees, and then keeps the ψ taken rows with the
   smallest hash.  Only about 2ψ rows a tree are shuffled.  All choices come
   from hashes of (seed, tree, key), so a sample depends only on the keys,
   not on partitioning or row order.
3. Trees grow in parallel, one group of rows per tree (``applyInPandas``).  A node picks a random feature that is not constant in the
   node and a uniform cut between its minimum and maximum; growth stops at
   depth ⌈log2 ψ⌉ or one row.
4. The forest is a table of at most 2ψ - 1 nodes per tree.  It is saved as
   Parquet and broadcast to score rows in Arrow batches.

Scoring: the path length of a row in a tree is the depth of its leaf plus
c(leaf size), where c(m) = 2(ln(m - 1) + γ) - 2(m - 1)/m for m > 2, c(2) = 1,
c(1) = 0.  The anomaly score is -2^(-mean path / c(ψ)), in [-1, 0); lower is
more anomalous.  Rows scoring strictly below the ``contamination`` quantile
of the training scores are labelled -1 (anomaly), others +1.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskflow.operators import stats
from riskflow.session import ship_package
from riskflow.sources.tables import stored

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, left_child int, "
               "right_child int, size int, depth int")


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m items."""
    if m > 2:
        return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return 1.0 if m == 2 else 0.0


def _average_path_array(m: np.ndarray) -> np.ndarray:
    m = m.astype(float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        rows = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, len(idx), depth]
            continue
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, len(idx), depth]
            continue
        f = int(candidates[rng.integers(len(candidates))])
        cut = float(rng.uniform(lo[f], hi[f]))
        if cut <= lo[f]:  # uniform() may return the lower bound itself
            cut = float(np.nextafter(lo[f], hi[f]))
        go_left = rows[:, f] < cut
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, f, cut, left_id, right_id, len(idx), depth]
        stack.append((idx[~go_left], depth + 1, right_id))
        stack.append((idx[go_left], depth + 1, left_id))
    return [tuple(n) for n in nodes]


def _grow_from_sample(seed: int, psi: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        kept = pdf.sort_values(list(pdf.columns[1:]), kind="stable").iloc[:psi]
        rows = grow_tree(kept.iloc[:, 2:].to_numpy(dtype=float), np.random.default_rng([seed, tree_id]), max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left_child", "right_child",
                                          "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32",
                           "left_child": "int32", "right_child": "int32", "size": "int32", "depth": "int32"})
    return grow


class Forest:
    """Node arrays of a fitted forest, traversed with NumPy in the executors.

    A leaf is its own child on both sides, so every row simply takes as many
    steps as the deepest leaf needs.
    """

    def __init__(self, nodes: pd.DataFrame, psi: int):
        nodes = nodes.sort_values(["tree_id", "node_id"])
        self.psi = psi
        self.trees = []
        for _, t in nodes.groupby("tree_id", sort=True):
            leaf = t["feature"].to_numpy() < 0
            own = np.arange(len(t))
            # Children of node i: right at 2i, left at 2i + 1.
            children = np.column_stack([np.where(leaf, own, t[c]) for c in ("right_child", "left_child")]).ravel()
            self.trees.append((np.where(leaf, 0, t["feature"]).astype(np.int64), t["threshold"].to_numpy(float),
                               children.astype(np.int64), int(t["depth"].max()),
                               t["depth"].to_numpy() + _average_path_array(t["size"].to_numpy())))

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        n = len(x)
        total = np.zeros(n)
        values = np.ascontiguousarray(x.T).ravel()
        rows = np.arange(n)
        for feature, threshold, children, max_depth, length in self.trees:
            start = feature * n
            node = np.zeros(n, dtype=np.int64)
            for _ in range(max_depth):
                left = values.take(start.take(node) + rows) < threshold.take(node)
                node = children.take(2 * node + left)
            total += length.take(node)
        return total / max(len(self.trees), 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        c = average_path(self.psi)
        h = self.path_lengths(x)
        return -np.power(2.0, -h / c) if c > 0 else np.full(len(x), -1.0)


class IsolationForestModel:
    """Scaler, forest, threshold and ordered feature list, saved and loaded together."""

    def __init__(self, features, means, scales, nodes: pd.DataFrame, psi: int, threshold: float | None,
                 params: dict):
        self.features = list(features)
        self.means = [float(v) for v in means]
        self.scales = [float(v) for v in scales]
        self.nodes = nodes
        self.psi = int(psi)
        self.threshold = threshold
        self.params = dict(params)

    def standardized(self, df: DataFrame) -> list[Column]:
        return [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{c}")
                for c, m, s in zip(self.features, self.means, self.scales)]

    def score_column(self, df: DataFrame) -> Column:
        """Anomaly score of each row, from one Arrow-batched pass over the forest."""
        spark = df.sparkSession
        ship_package(spark)
        forest_bc = spark.sparkContext.broadcast((self.nodes, self.psi))
        z = self.standardized(df)

        @F.pandas_udf(DoubleType())
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            nodes, psi = forest_bc.value
            forest = Forest(nodes, psi)
            for pdf in batches:
                x = pdf.to_numpy(dtype=float)
                yield pd.Series(forest.scores(x))

        return score(F.struct(*z))

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds anomaly_score, prediction (-1 / +1) and is_suspicious (1 / 0)."""
        return self.flagged(df.withColumn("anomaly_score", self.score_column(df)))

    def flagged(self, scored: DataFrame) -> DataFrame:
        """Adds prediction and is_suspicious to rows that have their anomaly_score."""
        thr = F.lit(self.threshold if self.threshold is not None else -math.inf)
        anomaly = F.col("anomaly_score") < thr
        return scored.withColumns({
            "prediction": F.when(anomaly, -1).otherwise(1).cast("int"),
            "is_suspicious": F.when(anomaly, 1).otherwise(0).cast("long"),
        })

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{path}/forest")
        meta = {"features": self.features, "means": self.means, "scales": self.scales, "psi": self.psi,
                "threshold": self.threshold, "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        nodes = spark.read.parquet(f"{path}/forest").toPandas()  # at most 2ψ-1 nodes per tree
        return cls(meta["features"], meta["means"], meta["scales"], nodes, meta["psi"], meta["threshold"],
                   meta["params"])


def standardization_stats(df: DataFrame, features: Sequence[str],
                          with_count: bool = False) -> tuple[list[float], list[float]] | tuple:
    """Means and population deviations (scale 1 for a constant feature) from one aggregate.

    ``with_count`` also returns the row count from the same pass.
    """
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
                 F.count(F.lit(1)).alias("_n")).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    scales = []
    for i in range(len(features)):
        s = row[f"s{i}"]
        scales.append(1.0 if s is None or s == 0.0 or math.isnan(s) else float(s))
    if with_count:
        return means, scales, int(row["_n"])
    return means, scales


def standardize(df: DataFrame, features: Sequence[str], keys: Sequence[str],
                means: Sequence[float], scales: Sequence[float]) -> DataFrame:
    return df.select(*keys, *[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{c}")
                              for c, m, s in zip(features, means, scales)])


class IsolationForest:
    """Estimator: ``fit(df)`` returns an :class:`IsolationForestModel`."""

    def __init__(self, features: Sequence[str], keys: Sequence[str] = ("event_id", "user_id"),
                 n_estimators: int = 100, max_samples: int = 256, contamination: float = 0.05,
                 seed: int = 42):
        self.features = list(features)
        self.keys = list(keys)
        self.n_estimators = n_estimators
        self.max_samples = max_samples
        self.contamination = contamination
        self.seed = seed

    def params(self) -> dict:
        return {"n_estimators": self.n_estimators, "max_samples": self.max_samples,
                "contamination": self.contamination, "seed": self.seed}

    def _key_hash(self, *salt) -> Column:
        return F.xxhash64(F.lit(self.seed), *salt, *[F.col(k) for k in self.keys])

    def tree_samples(self, z: DataFrame, n: int) -> DataFrame:
        """Rows taken by each tree: tree_id, a hash to order them by, and the standardized features.

        The number of the first tree that takes a row follows a geometric law,
        so a row that no tree takes, as most rows of a large table, costs one
        hash.  Only taken rows are tested against the later trees.
        """
        share = min(1.0, 2 * min(self.max_samples, n) / n)

        def uniform(*salt) -> Column:
            return F.shiftrightunsigned(self._key_hash(*salt), 11) * F.lit(2.0 ** -53)

        log_missed = math.log1p(-share) if share < 1 else -math.inf
        taken = z.withColumn("_first", F.floor(F.log1p(-uniform()) / F.lit(log_missed))).where(
            F.col("_first") < self.n_estimators)
        trees = F.filter(F.sequence(F.lit(0), F.lit(self.n_estimators - 1)), lambda t: (t == F.col("_first")) | (
            (t > F.col("_first")) & (uniform(F.lit("take"), t) < share)))
        return taken.withColumn("tree_id", F.explode(trees)).select(
            "tree_id", self._key_hash(F.lit("keep"), F.col("tree_id")).alias("_order"), *[f"z_{c}" for c in self.features])

    def fit(self, df: DataFrame) -> IsolationForestModel:
        return self.fit_transform(df)[0]

    def fit_transform(self, df: DataFrame, keep: Sequence[str] = ()) -> tuple[IsolationForestModel, DataFrame]:
        """The model, and the columns ``keep`` of the training rows with what :meth:`IsolationForestModel.transform` adds.

        The threshold needs the scores of all training rows; they are stored, so that no row is scored twice.
        """
        ship_package(df.sparkSession)
        means, scales, n = standardization_stats(df, self.features, with_count=True)
        if n < 2:
            raise ValueError("an isolation forest needs at least two rows")
        z = standardize(df, self.features, self.keys, means, scales)
        psi = min(self.max_samples, n)
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        nodes = self.tree_samples(z, n).groupBy("tree_id").applyInPandas(
            _grow_from_sample(self.seed, psi, max_depth), NODE_SCHEMA)
        nodes_pd = nodes.toPandas()  # the model: at most n_estimators * (2ψ - 1) rows
        model = IsolationForestModel(self.features, means, scales, nodes_pd, psi, None, self.params())
        scored = stored(df.select(*keep, model.score_column(df).alias("anomaly_score")), "scored")
        (model.threshold,) = stats.exact_quantiles(scored, "anomaly_score", [self.contamination])
        return model, model.flagged(scored)
