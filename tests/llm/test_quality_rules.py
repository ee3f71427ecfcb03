import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
from pyspark.sql import functions as F

from riskflow.llm import quality_rules as rules

from .conftest import frame, words


def by_hand(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    hit = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(hit))


def test_measures_match_a_plain_count(texts):
    for text in [*texts, "a b c a b c", "a a a a", "x\nx\n\n\nx", "# * | é\n# * | é"]:
        assert rules.measure(text)[:5] == by_hand(text)


def test_binomial_bound_is_exact():
    for n, rate, error in ((50, 0.1, 0.05), (400, 0.02, 0.01), (30, 0.05, 0.01), (1000, 0.01, 0.001)):
        share = Fraction(rate)
        total, k = Fraction(0), -1
        while True:
            total += comb(n, k + 1) * share ** (k + 1) * (1 - share) ** (n - k - 1)
            if total > error:
                break
            k += 1
        assert rules.most_rejections(n, rate, error) == k


def test_cutoff_rejects_bad_and_respects_the_bound():
    good, bad = np.zeros(rules.STEPS + 1, int), np.zeros(rules.STEPS + 1, int)
    good[0], good[4], bad[50], bad[2] = 5000, 3, 300, 2
    assert rules.choose_cutoff(good, bad, 0.01, 0.01) == 50
    assert rules.choose_cutoff(good // 1000, bad, 0.01, 0.01) is None  # too few labels to prove anything


def test_verdicts(spark, odd_documents, no_documents):
    import random
    rng = random.Random(1)
    clean = [words(rng, 60) + "." for _ in range(900)]
    junk = [" | ".join(words(rng, 60).split()) for _ in range(100)]  # made-up junk
    docs = frame(spark, clean + junk)
    labels = spark.createDataFrame([(i, int(i < 900), 0) for i in range(0, 1000)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in rules.judge_quality(docs, labels, max_rejected=0.05).collect()}
    assert all(got[i].kept for i in range(900)) and not any(got[i].kept for i in range(900, 1000))
    odd = rules.judge_quality(odd_documents, labels).collect()
    assert len(odd) == odd_documents.count()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in odd)
    assert rules.judge_quality(no_documents, labels).count() == 0
    assert rules.judge_quality(docs, labels.limit(0)).where("kept").count() == 1000


def test_small_strata_get_cutoffs(spark):
    import random
    rng = random.Random(2)
    clean = [words(rng, 60) + "." for _ in range(1200)]
    junk = [" | ".join(words(rng, 60).split()) for _ in range(120)]  # made-up junk
    docs = frame(spark, clean + junk).selectExpr(
        "doc_id", "text", "if(doc_id % 4 = 3, null, concat('l', doc_id % 4)) AS lang")
    labels = spark.range(1320).selectExpr("id AS doc_id", "int(id < 1200) AS quality")
    got = {r.doc_id: r.kept for r in rules.judge_quality(docs, labels).collect()}
    assert all(got[i] for i in range(1200)) and not any(got[i] for i in range(1200, 1320))


def test_rules_together_respect_the_limit(spark):
    # 500 good documents, of which 1% have symbols and another 1% repeated lines, as the poor ones do
    rates = [(i, "x", False, 0.2 * (i % 100 == 0 or 500 <= i < 550), 0.0, 0.2 * (i % 100 == 1 or i >= 550), 0.0)
             for i in range(600)]
    measures = spark.createDataFrame(rates, "doc_id long, stratum string, base_failed boolean, "
                                     + ", ".join(f"{r} double" for r in rules.RULES))
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id < 500) AS quality")
    cutoffs = rules.rule_cutoffs(measures, labels, 0.02, 0.05)
    rejected = measures.join(cutoffs, "stratum").where(rules.document_rank() >= F.col("cut")).where("doc_id < 500")
    assert rules.most_rejections(500, 0.02, 0.05) == 4 and rejected.count() == 0
