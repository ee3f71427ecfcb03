import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm import repeated_passages
from riskflow.llm.suffix_array import suffix_array

from .conftest import frame


@given(st.lists(st.integers(0, 3), max_size=40))
@settings(max_examples=300, deadline=None)
def test_suffix_array(symbols):
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def gone_by_hand(texts, size):
    """Bytes of every text, and which of them a window that occurs twice covers, by looking up every window."""
    data, seen = [(t or "").encode() for t in texts], {}
    for d, b in enumerate(data):
        for i in range(len(b) - size + 1):
            seen.setdefault(b[i:i + size], []).append((d, i))
    gone = [bytearray(len(b)) for b in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i:i + size] = b"\1" * size
    return data, gone


def by_hand(texts):
    """n_bytes, n_removed, n_spans and digest of the bytes that stay."""
    data, gone = gone_by_hand(texts, 400)
    return [(len(b), sum(g), sum(1 for i in range(len(g)) if g[i] and (i == 0 or not g[i - 1])),
             hashlib.sha256(bytes(x for x, y in zip(b, g) if not y)).hexdigest()) for b, g in zip(data, gone)]


@pytest.fixture(scope="module")
def passages():
    """Passages of about the window's length, cut anywhere and set between other bytes (made up)."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [letters(n) for n in (399, 400, 403, 407, 420, 560, 900)]
    out = [letters(rng.randrange(60)) + s + letters(rng.randrange(300)) for s in shared for _ in range(3)]
    long = letters(1500)
    out += [long[rng.randrange(300):][:rng.randrange(380, 1100)] + letters(rng.randrange(9)) for _ in range(25)]
    out += [long[:700] + "X" + long[701:], long[:300] + "Y" + long[300:], long[600:] + long[:600]]
    return out


@pytest.mark.parametrize("group_rows", [10_000, 4])  # 4 splits nearly every group
def test_matches_brute_force(spark, passages, texts, group_rows):
    docs = passages + [t for t in texts if len(t or "") < 50_000]
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.removal_digest(frame(spark, docs), group_rows).collect()}
    assert [got[i] for i in range(len(docs))] == by_hand(docs)


def test_shorter_window(spark, passages, texts):
    docs = passages + [t for t in texts if len(t or "") < 50_000]
    window = repeated_passages.Window(248, 152)
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(frame(spark, docs), window=window).collect()}
    kept = [bytes(x for x, y in zip(b, g) if not y).decode("utf-8", "ignore") for b, g in zip(*gone_by_hand(docs, 248))]
    assert [got[i] or "" for i in range(len(docs))] == kept


def test_short_passages_stay(spark):
    few, many = ("x" * 9 + " ") * 40, " ".join(f"made up {i}" for i in range(60))
    docs = [f"{n} {few} {n}, {many} {n}" for n in ("one", "two", "three")]
    got = repeated_passages.remove_repeats(frame(spark, docs), min_words=51).collect()
    assert all(few.strip() in r.text and "made up 30" not in r.text for r in got)


def test_removal_keeps_columns(spark, odd_documents, no_documents, texts):
    got = repeated_passages.remove_repeats(odd_documents)
    assert got.columns == odd_documents.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    assert len(texts[0]) >= 400 and rows[0].text == rows[25].text == ""  # copies of one text
    assert rows[texts.index(None)].text is None and rows[texts.index("a")].text == "a"
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)
    assert repeated_passages.remove_repeats(no_documents).count() == 0
    assert repeated_passages.removal_digest(no_documents).count() == 0
