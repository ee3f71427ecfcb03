"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments.  Three differing bits leave at
least two segments with at most one error each, so two near fingerprints share
a Golay key pair in one of the three segment pairs.  Fingerprints with equal
keys meet, are compared bit by bit, and links become groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm import golay
from riskflow.llm.common import map_frames, stored, text_bytes, whole_groups
from riskflow.llm.components import connected_components

#: (lowest bit, width) of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Most differing bits that the keys can find.
MAX_BITS = 3


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of the word shingles of a text: each bit that is set in over half of their XXH64 hashes.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    stops = (ends - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([simhash(t, shingle) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": prints.view(np.int64)})

    return map_frames(documents.select(F.col("doc_id").cast("long"), "text"), hashed,
                      "doc_id long, fingerprint long")


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every distinct key of the fingerprints (unsigned)."""
    near = [golay.neighbour_indices((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32))
            for low, width in SEGMENTS]
    rows, keys = [], []
    for table, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        key = np.concatenate([near[a][:, :1] << 12 | near[b], near[a] << 12 | near[b][:, :1]], axis=1)
        key = np.sort(key | np.uint32(table << 24), axis=1)
        new = np.ones(key.shape, bool)
        new[:, 1:] = key[:, 1:] != key[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(key[new])
    return np.concatenate(rows), np.concatenate(keys).astype(np.int32)


def spanning_links(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, bits: int) -> np.ndarray:
    """Links (larger, smaller doc) that join all fingerprints with equal keys and at most ``bits`` differing bits.

    Rows are sorted by key.  Links within what is already joined are left out,
    so a group of n fingerprints gives at most n - 1 links.
    """
    names, node = np.unique(docs, return_inverse=True)
    root = np.arange(len(names))
    links, at, step = [], np.arange(len(keys) - 1), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        a, b = node[near], node[near + step]
        for x, y in zip(a[root[a] != root[b]].tolist(), b[root[a] != root[b]].tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((max(x, y), min(x, y)))
        if len(near):
            while (root[root] != root).any():
                root = root[root]
        step += 1
    return names[np.array(links, np.int64).reshape(-1, 2)]


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links) of every document.

    Documents link when their fingerprints differ in at most ``bits`` (0 to 3)
    bits; null and empty texts have fingerprint zero and link like any other.
    Equal fingerprints enter the search once, by their smallest doc_id, so
    copies add no work.  Rows that repeat a doc_id count as one document.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be 0 to {MAX_BITS}")
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 4096):
                part = frame.iloc[start:start + 4096]
                row, key = segment_keys(part["fingerprint"].to_numpy(np.int64).view(np.uint64))
                yield part.iloc[row].assign(key=key)

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "key", 100_000):
            prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            yield pd.DataFrame(spanning_links(frame["key"].to_numpy(), prints, frame["first_id"].to_numpy(np.int64), bits),
                               columns=["u", "v"])

    keyed = map_frames(groups, spread, "fingerprint long, first_id long, key int")
    links = map_frames(keyed.repartition("key").sortWithinPartitions("key"), link, "u long, v long")
    components = connected_components(links)
    named = groups.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
