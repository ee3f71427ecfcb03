"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

A document is rejected when one of its rates (symbols, capitals, repeated lines,
repeated words) reaches the cutoff of that rate.  The cutoffs of all rules form
one set, chosen per stratum (language) from labelled documents: a set is
admissible only when an exact binomial test shows that its rules together reject
at most the allowed share of good documents.  The sets are tested in one order
from mild to strict, which is settled without the good documents of the test and
so needs no correction; only the strata split the error probability (Bonferroni).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import WHITE_SPACE, map_frames, stored, text_bytes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Rates are cut into this many equal steps; a cutoff is a number of steps.
STEPS = 200
RULES = ("symbol_rate", "capital_rate", "dup_line_rate", "repeat_rate")
MEASURES = ("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_capitals long, n_lines long")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in ``words``."""
    n = len(words)
    last = dict(zip(words, range(n)))
    if n < 4 or len(last) == n:
        return 0
    code = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pair = code[:-2] * n + code[1:-1]
    if n >= 2_000_000:  # keep the three-word key within 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    key = pair * n + code[2:]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(n, bool)
    for at in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            hit[at + shift] = True
    return int(hit.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals and n_lines of a whole text."""
    data = text_bytes(text)
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(data) - len(data.translate(None, CAPITALS)),
            len(lines))


def _measure_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
    for frame in frames:
        rows = pd.DataFrame([measure(t) for t in frame["text"]], columns=names, dtype="int64")
        yield pd.concat([frame[["doc_id", "stratum"]].reset_index(drop=True), rows], axis=1)


def most_rejections(n: int, rate: float, error: float) -> int:
    """Largest k with P(Binomial(n, rate) <= k) <= error, or -1 when even k = 0 is too likely.

    With k or fewer rejections among ``n`` good documents, the exact upper
    confidence bound on the rejection rate is at most ``rate``.
    """
    def below(k: int) -> float:
        total, i = 0.0, k
        log_p = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                 + k * math.log(rate) + (n - k) * math.log1p(-rate))
        term = math.exp(log_p)
        while i >= 0 and term > 1e-18 * max(total, 1e-300):
            total += term
            term *= i * (1 - rate) / ((n - i + 1) * rate)
            i -= 1
        return total

    low, high = -1, int(n * rate)  # the probability at the mean is near one half, beyond any error used here
    while low < high:
        mid = (low + high + 1) // 2
        if below(mid) <= error:
            low = mid
        else:
            high = mid - 1
    return low


def rank_steps(poor: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Rank of every step (column) of every rule (row) in the order of cutoff sets, higher for milder sets.

    The order starts with all rules off.  It goes on with the rule and cutoff
    that catch most poor documents for each document of unknown quality, step by
    step, until no poor document is left; steps not reached have rank 0.  A tenth
    of all others is added to each count of them: they hold poor documents too, and
    a handful should not decide.  Without others, high rates come before low ones.
    """
    other = other + 0.5 ** np.arange(STEPS + 1)
    spare = other[0].sum() / 10
    cuts, order = [STEPS + 1] * len(RULES), []
    while True:
        best, rule, cut = 0.0, 0, 0
        for i, at in enumerate(cuts):
            if at > 1:  # a cutoff of zero would reject everything
                gain = np.cumsum(poor[i, at - 1:0:-1]) / (spare + np.cumsum(other[i, at - 1:0:-1]))
                if gain.max() > best:
                    best, rule, cut = gain.max(), i, at - 1 - int(np.argmax(gain))
        if not best:
            break
        order += [(rule, step) for step in range(cuts[rule] - 1, cut - 1, -1)]
        cuts[rule] = cut
    ranks = np.zeros(poor.shape, np.int32)
    for i, place in enumerate(order):
        ranks[place] = len(order) - i
    return ranks


def choose_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, error: float) -> int | None:
    """The lowest rejected rank from histograms of good and bad documents by rank.

    Among the admissible cutoffs it takes the one that rejects most bad beyond
    good documents, the mildest on ties; None when no cutoff is admissible or useful.
    """
    good_at, bad_at = (np.cumsum(x[::-1])[::-1] for x in (good, bad))
    allowed = most_rejections(int(good.sum()), rate, error)
    gain = np.where(good_at <= allowed, bad_at - good_at, -1)
    gain[0] = -1  # a cutoff of zero would reject everything
    best = len(gain) - 1 - int(np.argmax(gain[::-1]))
    return best if gain[best] > 0 else None


def document_rank():
    """Highest rank that a document's rates reach, by the columns ``ranks_*`` of its stratum."""
    return F.greatest(*[F.get(f"ranks_{r}", F.least(F.lit(STEPS), F.floor(F.col(r) * STEPS)).cast("int"))
                        for r in RULES])


def rule_cutoffs(measures: DataFrame, labels: DataFrame, max_rejected: float, error: float) -> DataFrame:
    """One row per stratum: the rank of every step of each rule, and the lowest rejected rank (null: rules are off)."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(measures.where("not base_failed").select("doc_id", "stratum", *RULES).join(known, "doc_id", "left"),
                  "rule-rates")
    steps = rows.where("quality is null or quality = 0").select("stratum", "quality", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule"), F.least(F.lit(STEPS), F.floor(F.col(r) * STEPS)).cast("int").alias("step"))
        for i, r in enumerate(RULES)])).alias("s")).select("stratum", "quality", "s.*")
    counts = steps.groupBy("stratum", "rule", "step").agg(
        F.count("quality").alias("poor"), F.count_if(F.col("quality").isNull()).alias("other"))

    def rank(frame: pd.DataFrame) -> pd.DataFrame:
        poor, other = np.zeros((2, len(RULES), STEPS + 1), np.int64)
        at = frame["rule"].to_numpy(), frame["step"].to_numpy()
        poor[at], other[at] = frame["poor"], frame["other"]
        return pd.DataFrame([[frame["stratum"].iloc[0], *rank_steps(poor, other)]],
                            columns=["stratum", *[f"ranks_{r}" for r in RULES]])

    ranks = stored(counts.groupBy("stratum").applyInPandas(
        rank, "stratum string, " + ", ".join(f"ranks_{r} array<int>" for r in RULES)), "rule-ranks")
    tested = stored(rows.where("quality is not null").join(ranks, "stratum").groupBy(
        "stratum", "quality", document_rank().alias("rank")).agg(F.count(F.lit(1)).alias("n")), "rank-counts")
    strata = max(1, tested.select(F.count_distinct("stratum")).first()[0])

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        bad, good = np.zeros((2, len(RULES) * STEPS + 1), np.int64)
        for hist, quality in ((good, 1), (bad, 0)):
            own = frame[frame["quality"] == quality]
            hist[own["rank"].to_numpy()] = own["n"]
        cut = choose_cutoff(good, bad, max_rejected, error / strata)
        return pd.DataFrame({"stratum": frame["stratum"].iloc[:1], "cut": pd.array([cut], "Int32")})

    return ranks.join(tested.groupBy("stratum").applyInPandas(choose, "stratum string, cut int"), "stratum")


def judge_quality(documents: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measures, base check and verdict of every document.

    With probability 1 - ``error``, the rules reject at most ``max_rejected``
    of the good documents of every stratum that pass the base check
    (under 50 words, or over half of the words in repeated windows, fails it).

    Null text has no words; a null language is a stratum of its own; labels
    other than 0 and 1 are ignored and contradictory ones count as 0.  Strata
    without enough labelled documents to prove a cutoff reject nothing.
    Columns of ``documents`` beyond doc_id, lang and text are not read.
    """
    rows = map_frames(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text"),
                      _measure_frames, MEASURES)
    chars, lines = F.greatest("word_chars", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = stored(rows, "quality-measures").select(
        "*", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
        (F.col("n_symbols") / chars).alias("symbol_rate"), (F.col("n_capitals") / chars).alias("capital_rate"),
        (F.col("n_dup_lines") / lines).alias("dup_line_rate"),
        (F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeat_rate"))
    cutoffs = stored(rule_cutoffs(measures, labels, max_rejected, error), "rule-cutoffs")
    rejected = F.coalesce(document_rank() >= F.col("cut"), F.lit(False))
    return measures.join(cutoffs, "stratum", "left").select(
        *measures.columns, (~F.col("base_failed") & ~rejected).alias("kept"))
