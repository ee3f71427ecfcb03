import re
from collections import Counter

import pytest

from riskflow.llm import phrases


def brute_force(rows, min_count, top):
    """All phrase counts in one dictionary per language."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common phrases, odd white space, ties, copies and nulls."""
    shared = "New York City is far away. new york city, York city! a a a a a\tb  c\nA B C \x0b x\x1cy z"
    out = [("en", shared)] * 4 + [("de", f"eins zwei drei vier {i % 3} fünf sechs. Ä ä 🙂 ok") for i in range(9)]
    out += [(None, shared), ("", "x y x y x y"), ("en", None), ("en", ""), ("fr", " \n "), ("en", "A" * 5000 + " b"),
            ("en", "one two three " * 3000)]
    return out + [("en", f"w{i} w{i + 1} the end of w{i}") for i in range(40)]


@pytest.mark.parametrize("bits", [24, 18])
def test_equals_brute_force(spark, rows, bits, monkeypatch):
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)],
                                 "doc_id long, lang string, text string, n int, phrase string").repartition(5)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 500)
    for min_count, top, shards in ((2, 2000, 3), (4, 5, 2), (30, 3, 8)):
        got = phrases.mine_phrases(docs, min_count, top, shards).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, min_count, top)


def test_small_hashes_lose_nothing():
    chunk = phrases.Chunk("en", b"a b c", phrases.np.array([1, 2, 0, 1, 3, 0, 1, 2], "<u4").tobytes())
    chunk.lengthen()
    chunk.hashes[:] = 7  # as if all phrases had one hash
    found, counts = chunk.phrases()
    totals = Counter()
    for phrase, n in zip(found, counts.tolist()):
        totals[phrase] += n
    assert totals == {b"a b": 2, b"a c": 1}


def test_no_documents(spark, no_documents):
    assert phrases.mine_phrases(no_documents).count() == 0
