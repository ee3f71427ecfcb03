import random
import re

import numpy as np
import xxhash

from riskflow.llm import golay, near_duplicates
from riskflow.llm.components import connected_components

from .conftest import frame


def by_hand(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_golay_keys_of_neighbours_meet():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000).astype(np.uint32)
    nearest = golay.index(words)
    assert all(golay.remainder(int(w) ^ int(golay.tables()[2][golay.remainder(int(w))])) == 0 for w in words[:200])
    for bit in range(23):
        assert all(i in near for i, near in zip(nearest, golay.neighbour_indices(words ^ np.uint32(1 << bit))))


def test_keys_find_every_pair_within_three_bits():
    rng = random.Random(7)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        row, key = near_duplicates.segment_keys(np.array([a, b], np.uint64))
        assert set(key[row == 0]) & set(key[row == 1])


def test_groups_match_brute_force(spark, texts, odd_documents, no_documents):
    rng = random.Random(8)
    long = texts[7].split() * 3
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in long) for _ in range(40)]
    docs = [*texts, *near, "   ", ""]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(frame(spark, docs)).collect()}
    prints = [by_hand(t) for t in docs]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(docs))] == prints
    assert [got[i].component_id for i in range(len(docs))] == groups_by_hand(prints)
    assert near_duplicates.near_duplicate_groups(odd_documents).count() == len(texts)
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 499) for i in range(1, 50)] + [(7, 7), (8, 9), (9, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 499 for i in [499, *range(501, 550)]}, 8: 8, 9: 8}
