"""Document quality scores learned from preference pairs (Bradley-Terry).

Every pair of a good and a poor document says that the good one wins.  The
probability of a win is the logistic function of the score difference, so the
weights come from logistic loss on feature differences.  A quantile of the
scores, at the share of poor documents, then separates the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, stored, text_bytes, trigram_counts
from riskflow.operators.stats import exact_quantiles
from riskflow.session import ship_package

CELLS = 1024


def features(text: str | None) -> np.ndarray:
    """Square roots of hashed byte-trigram shares, and shares of repeated neighbours, repeated lines and distinct words.

    Distinct words are counted per 200 words, so that the share does not fall with the length of a text.
    """
    data = text_bytes(text)
    out = np.zeros(CELLS + 4, np.float32)
    counts = trigram_counts(data, CELLS)
    out[:CELLS] = np.sqrt(counts / max(1, counts.sum()))
    words = data.split()
    if words:
        lines = data.split(b"\n")
        out[CELLS:] = (1.0, sum(map(eq, words, words[1:])) / len(words), 1 - len(set(lines)) / len(lines),
                       sum(len(set(words[at:at + 200])) for at in range(0, len(words), 200)) / len(words))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Linear scores: ``weights`` from the pairs, ``middle`` the score quantile between the classes."""

    weights: np.ndarray
    middle: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 lies at the threshold."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.middle, -30, 30)))


def fit_pairs(good: np.ndarray, poor: np.ndarray, steps: int = 400, batch: int = 2048, seed: int = 7) -> np.ndarray:
    """Weights fitted on random (good, poor) pairs with Adam steps; zeros without documents of one class."""
    weights = np.zeros(good.shape[1], np.float64)
    if not len(good) or not len(poor):
        return weights
    rng = np.random.default_rng(seed)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        diff = good[rng.integers(len(good), size=batch)] - poor[rng.integers(len(poor), size=batch)]
        lost = 1 / (1 + np.exp(np.clip(diff @ weights, -30, 30)))
        slope = -(lost @ diff) / batch + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train_quality(documents: DataFrame, labels: DataFrame, group_rows: int = 8000) -> QualityModel:
    """Fit a model on all labelled documents.

    Groups of about ``group_rows`` documents, by the hash of doc_id, are fitted
    in parallel and their weights averaged.  The threshold is an exact quantile
    of the scores of all labelled documents, at the share of poor ones.  Labels
    other than 0 and 1 are ignored, contradictory ones count as 0, and labels
    of missing documents are of no use.  Repeated rows and the order of rows
    make no difference.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    groups = max(1, -(-known.count() // group_rows))
    # The only step that moves texts.  A merge join moves them once at any size.
    rows = documents.select("doc_id", "text").join(known.hint("merge"), "doc_id").select(
        F.col("doc_id").cast("long"), "quality", "text", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        found = sorted({(d, q, features(t).tobytes()) for d, q, t in zip(frame["doc_id"], frame["quality"], frame["text"])})
        good, poor = (np.array([np.frombuffer(row, np.float32) for _, q, row in found if q == wanted],
                               np.float32).reshape(-1, CELLS + 4) for wanted in (1, 0))
        return pd.DataFrame({"part": [frame["part"].iloc[0]], "pairs": [min(len(good), len(poor))],
                             "weights": [fit_pairs(good, poor)]})

    ship_package(documents.sparkSession)
    fitted = sorted(rows.groupBy("part").applyInPandas(fit, "part long, pairs long, weights array<double>").where("pairs > 0").collect())
    if not fitted:
        return QualityModel(np.zeros(CELLS + 4), 0.0)
    weights = np.average([r.weights for r in fitted], axis=0, weights=[r.pairs for r in fitted])

    def margins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "margin": [float(features(t) @ weights) for t in frame["text"]]})

    # Texts are scored where they lie; only their margins meet the labels.
    every = map_frames(documents.select(F.col("doc_id").cast("long"), "text"), margins, "doc_id long, margin double")
    scored = stored(every.join(known, "doc_id").distinct(), "quality-margins")
    total, poor = scored.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0)).first()
    # Halfway between the last score of the poor share and the next one.
    (middle,) = exact_quantiles(scored, "margin", [(poor - 0.5) / (total - 1)])
    return QualityModel(weights, middle)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted class (1 at a score of 0.5 or more) of every whole text.

    Null texts score as empty ones.  Columns beyond doc_id and text are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [float(shared.value.score(features(t))) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores,
                                "predicted": [int(s >= 0.5) for s in scores]})

    return map_frames(documents.select(F.col("doc_id").cast("long"), "text"), score,
                      "doc_id long, score double, predicted int")
