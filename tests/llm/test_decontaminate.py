import hashlib
import random
import re

from riskflow.llm import decontaminate

from .conftest import frame, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(text, items):
    found, hit, ids = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        w = WORD.findall(lower(item))
        size = min(10, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(str(item_id))
    return len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_matches_brute_force(spark, odd_documents, texts, no_documents, monkeypatch):
    rng = random.Random(9)
    few = [words(rng, 40, 3) for _ in range(10)]  # few words, so windows overlap and repeat
    items = [(1, texts[0][:200]), (2, "One, TWO!"), (3, None), (4, ""), (5, texts[4]), (5, texts[4]), (10, texts[5][50:300].upper()),
             (11, few[0]), (12, few[1][:90]), (13, "one"), (14, "äöü ß äöü")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    docs = frame(spark, [*texts, *few, texts[0][:200] + "x"])
    want = {i: by_hand(t, items) for i, t in enumerate([*texts, *few, texts[0][:200] + "x"])}
    for block in (decontaminate.BLOCK_BYTES, 300):  # in one block and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        got = decontaminate.contamination_digest(decontaminate.find_contamination(docs, bench)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert decontaminate.find_contamination(odd_documents, bench.limit(0)).where("size(spans) > 0").count() == 0
    assert decontaminate.find_contamination(no_documents, bench).count() == 0
