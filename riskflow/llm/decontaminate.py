"""Search of benchmark passages in documents with the Wu-Manber multi-pattern method.

Patterns are word windows of benchmark items.  The search runs over words
instead of characters: a shift table over pairs of adjacent words tells how far
the search may jump, a zero shift leads to the bucket of patterns that end in
that pair, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, text_bytes

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Benchmark text searched, and broadcast, at a time.
BLOCK_BYTES = 32 << 20


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text_bytes(text).translate(NORMAL).split()


class Patterns:
    """Shift table and buckets for word patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.far = self.length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict = {}
        for words, items in patterns.items():
            for end in range(self.block, self.length + 1):
                key, jump = words[end - self.block:end], self.length - end
                if self.shift.get(key, self.far) > jump:
                    self.shift[key] = jump
            self.buckets.setdefault(words[-self.block:], []).append((list(words), items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(end, items) of every occurrence, by ascending end (exclusive)."""
        at, n, shift, far, size = self.length - 1, len(words), self.shift.get, self.far, self.length
        pairs = self.block == 2
        while at < n:
            key = (words[at - 1], words[at]) if pairs else (words[at],)
            jump = shift(key, far)
            if jump:
                at += jump
                continue
            for pattern, items in self.buckets[key]:
                if words[at - size + 1:at + 1] == pattern:
                    yield at + 1, items
            at += 1


def item_patterns(items: list[tuple[object, str | None]], window: int) -> list[Patterns]:
    """Pattern tables, one per length: every ``window`` consecutive words, or all words of a shorter item."""
    by_length: dict[int, dict] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[start:start + size]), set()).add(str(item_id))
    return [Patterns(p) for p in by_length.values()]


def find_items(words: list[bytes], tables: list[Patterns]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged word spans covered by occurrences, and the items that occur."""
    spans, items = [], set()
    for table in tables:
        for end, found in table.search(words):
            items |= found
            spans.append((end - table.length, end))
    return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Benchmark items in lists of bounded size; at least one list, which may be empty."""
    block: list[tuple[object, str]] = []
    size, sent = 0, False
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size, sent = [], 0, True
    if block or not sent:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, spans of words found in the benchmark, and ids of the items found.

    Items are searched in blocks of bounded size, each against all documents
    in one scan without a shuffle.  Null or empty texts, of documents or
    items, have no words and match nothing; repeated items count once; an item
    without an id is reported as 'None'.  Other columns are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
                            F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                            F.expr("cast(array() as array<string>)").alias("items"))
    blocks = _blocks(benchmark)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        names = ["doc_id", "text", "n_words", "spans", "items"]
        if following is None:  # nothing reads the texts after the last block
            names.remove("text")
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(frames: Iterator[pd.DataFrame], shared=shared, names=tuple(names)) -> Iterator[pd.DataFrame]:
            tables = item_patterns(shared.value, window)
            for frame in frames:
                out = []
                for row in frame.itertuples(index=False):
                    words = words_of(row.text)
                    spans, items = find_items(words, tables)
                    if len(row.spans):
                        spans = merge_spans(spans + [(s["start"], s["end"]) for s in row.spans])
                    out.append((row.doc_id, row.text, len(words), [{"start": a, "end": b} for a, b in spans],
                                sorted(items | set(row.items))))
                yield pd.DataFrame(out, columns=frame.columns)[list(names)]

        rows = map_frames(rows, search, ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names))
        block = following
    return rows


def contamination_digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the item ids for each row of :func:`find_contamination`."""
    return found.select(
        "doc_id", "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
