"""Exact removal of repeated passages: every byte inside a string of a given length that occurs twice.

No task sees the whole corpus, so equal strings must first meet.  Of the
240-byte cores inside each 400-byte window (the default), the one with the
smallest hash is its anchor; equal windows have the same anchor at the same
place.  Anchors with equal cores meet with the 160 bytes on either side.  Where all of that is equal
the answer is known; otherwise a suffix array over these surroundings, in
symbols of eight bytes, finds the windows that occur more than once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import join_lists, map_frames, stored, text_bytes, whole_groups
from riskflow.llm.decontaminate import merge_spans
from riskflow.llm.suffix_array import suffix_array

SYMBOL = 8
#: Surroundings of one core that a task compares at once; larger groups are split by more shared bytes.
GROUP_ROWS = 25_000
FACTOR = 0x9E3779B97F4A7C15


class Window(NamedTuple):
    """Bytes of the strings looked for, and of the core inside; they differ by a multiple of eight."""

    size: int = 400
    core: int = 240

    @property
    def side(self) -> int:
        return self.size - self.core

    @property
    def symbols(self) -> int:
        """Symbols on each side of a core."""
        return self.side // SYMBOL


PASSAGE = Window()


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2^64."""
    both = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: bytes, window: Window = PASSAGE) -> list[int]:
    """Starts of the cores with the smallest hash in any window of ``data``."""
    n = len(data)
    if n < window.size:
        return []
    up, down = (p[:n] for p in _powers(1 << max(16, n.bit_length())))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[np.frombuffer(data, np.uint8)] * up, out=sums[1:])
    hashes = (sums[window.core:] - sums[:-window.core]) * down[:n - window.core + 1]
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    edge = np.zeros(window.side, np.uint64)
    least = np.concatenate([edge, _slide(hashes, window.side + 1, np.minimum), edge])
    return np.flatnonzero(_slide(least, window.side + 1, np.maximum) == hashes).tolist()


def _signed(digests: list[int]) -> np.ndarray:
    return np.array(digests, np.uint64).view(np.int64)


def anchor_digests(data: bytes, at: int, window: Window) -> tuple[int, int]:
    """Hashes of the core that starts at ``at``, and of the core with both sides."""
    digest = xxhash.xxh3_64_intdigest
    return digest(data[at:at + window.core]), digest(data[max(0, at - window.side):at + window.core + window.side], min(at, window.side))


def find_anchors(documents: DataFrame, window: Window) -> DataFrame:
    """One row per anchor: doc_id, start, hashes of its core and of the core with both sides."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            docs, starts, cores, wholes = [], [], [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                data = text_bytes(text)
                own = anchors(data, window)
                docs += [doc_id] * len(own)
                starts += own
                for core, whole in (anchor_digests(data, at, window) for at in own):
                    cores.append(core)
                    wholes.append(whole)
            yield pd.DataFrame({"doc_id": docs, "start": starts, "core": _signed(cores), "whole": _signed(wholes)})

    return map_frames(documents, find, "doc_id long, start long, core long, whole long")


def _blocks(sides: pd.Series, left: bool, window: Window) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each side, nearest to the core first, and the number of bytes that exist."""
    raw = b"".join(s.rjust(window.side, b"\0") if left else s.ljust(window.side, b"\0") for s in sides)
    blocks = np.frombuffer(raw, ">u8").astype(np.uint64).reshape(len(sides), window.symbols)
    return blocks[:, ::-1] if left else blocks, np.fromiter(map(len, sides), np.int64, len(sides))


def window_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For 0 to 8 bytes from the left symbol, that end joined to the first bytes of the right symbol (8 in all)."""
    keys = [right]
    for taken in range(1, SYMBOL):
        bits = np.uint64(8 * taken)
        keys.append(left << np.uint64(64) - bits | right >> bits)
    return np.stack([*keys, left], axis=1)


def repeated_windows(groups: np.ndarray, lefts: pd.Series, rights: pd.Series, low: np.ndarray,
                     high: np.ndarray, window: Window = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Least and most bytes left of the core over the windows that another row of the same group has too.

    A window with ``a`` whole symbols left of the core holds ``window.symbols - 1 - a``
    right of it, and eight more bytes from the two next symbols.  The suffix
    array brings rows together that share the whole symbols.  Only windows with
    ``low <= a <= high`` are looked at; rows without a repeated window get a
    least value beyond the most.
    """
    n = len(groups)
    left, left_bytes = _blocks(lefts, True, window)
    right, right_bytes = _blocks(rights, False, window)
    names = np.unique(np.concatenate([left[:, ::-1], right], axis=1), return_inverse=True)[1].reshape(n, 2 * window.symbols)
    cores = names.max() + 1 + np.unique(groups, return_inverse=True)[1]
    text = np.concatenate([names[:, :window.symbols], cores[:, None], names[:, window.symbols:]], axis=1)
    width = text.shape[1]
    order = suffix_array(text.ravel())
    row, column = np.divmod(order, width)
    whole = window.symbols - column  # symbols left of the core that the suffix starts with
    usable = (whole >= low[row]) & (whole <= high[row]) & (whole >= 0) & (whole < window.symbols)
    row, column, whole = row[usable], column[usable], whole[usable]
    same = np.ones(max(0, len(row) - 1), bool)
    for step in range(window.symbols):
        symbol = text[row, column + step]
        same &= symbol[1:] == symbol[:-1]
    run = np.concatenate([[0], np.cumsum(~same)]) if len(row) else np.zeros(0, np.int64)
    shared = np.bincount(run)[run] > 1 if len(row) else np.zeros(0, bool)
    row, whole, run = row[shared], whole[shared], run[shared]
    least, most = np.full(n, window.size, np.int64), np.full(n, -1, np.int64)
    keys = window_keys(left[row, whole], right[row, window.symbols - 1 - whole])
    for taken in range(SYMBOL + 1):
        before = SYMBOL * whole + taken
        exists = np.flatnonzero((before <= left_bytes[row]) & (window.side - before <= right_bytes[row]))
        at = exists[np.lexsort((keys[exists, taken], run[exists]))]
        equal = (run[at[1:]] == run[at[:-1]]) & (keys[at[1:], taken] == keys[at[:-1], taken])
        for hit in (at[1:][equal], at[:-1][equal]):
            np.minimum.at(least, row[hit], before[hit])
            np.maximum.at(most, row[hit], before[hit])
    return least, most


SIDES = "part long, low int, high int, core long, whole long, left binary, right binary"


def _halves(rows: DataFrame, window: Window) -> DataFrame:
    """Each row twice, for the windows with fewer and with more bytes on its left; groups share more bytes."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples(index=False):
                middle = (r.low + r.high) // 2
                for low, high in ((r.low, middle), (middle + 1, r.high)):
                    near, far = SYMBOL * low, SYMBOL * (window.symbols - 1 - high)
                    if len(r.left) >= near and len(r.right) >= far:
                        part = xxhash.xxh3_64_intdigest(b"%d %d %d " % (r.core, low, high)
                                                        + r.left[len(r.left) - near:] + r.right[:far])
                        out.append((part - (1 << 63), low, high, r.core, r.whole, r.left, r.right))
            yield pd.DataFrame(out, columns=frame.columns)

    return map_frames(rows, split, SIDES)


def _count_windows(rows: DataFrame, window: Window) -> DataFrame:
    """Repeated windows of groups whose rows share all but eight bytes of them, by counting those bytes."""
    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left, left_bytes = _blocks(frame["left"], True, window)
            right, right_bytes = _blocks(frame["right"], False, window)
            at, whole = np.arange(len(frame)), frame["low"].to_numpy(np.int64)
            key = window_keys(left[at, whole], right[at, window.symbols - 1 - whole]).view(np.int64)
            for taken in range(SYMBOL + 1):
                before = SYMBOL * whole + taken
                exists = (before <= left_bytes) & (window.side - before <= right_bytes)
                yield frame.loc[exists, ["part", "core", "whole"]].assign(before=before[exists],
                                                                          bytes=key[exists, taken])

    windows = map_frames(rows, keys, "part long, core long, whole long, before long, bytes long")
    same = ["part", "before", "bytes"]
    often = windows.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (windows.join(often, same).groupBy("core", "whole")
            .agg(F.min("before").alias("least"), F.max("before").alias("most")))


def compare_sides(rows: DataFrame, group_rows: int = GROUP_ROWS, window: Window = PASSAGE) -> DataFrame:
    """(core, whole, least, most) of every row with a repeated window; see :func:`repeated_windows`.

    A group of more than ``group_rows`` rows is split until its parts are small
    or share all but eight bytes of their windows; those are counted instead.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "part", 5000):
            least, most = repeated_windows(frame["part"].to_numpy(), frame["left"], frame["right"],
                                           frame["low"].to_numpy(), frame["high"].to_numpy(), window)
            yield frame[["core", "whole"]].assign(least=least, most=most)[most >= 0]

    found = []
    while True:
        sizes = stored(rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("high") - F.col("low")).alias("span"))
                       .where("n > 1"), "group-sizes")
        small = rows.join(sizes.where(F.col("n") <= group_rows), "part", "left_semi")
        found.append(map_frames(small.repartition("part").sortWithinPartitions("part"), compare,
                                "core long, whole long, least long, most long"))
        large = sizes.where(F.col("n") > group_rows)
        if large.isEmpty():
            break
        found.append(_count_windows(rows.join(large.where("span = 0"), "part", "left_semi"), window))
        rows = stored(_halves(rows.join(large.where("span > 0"), "part", "left_semi"), window), "split-groups")
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return together.groupBy("core", "whole").agg(F.min("least").alias("least"), F.max("most").alias("most"))


def repeated_spans(documents: DataFrame, group_rows: int = GROUP_ROWS, window: Window = PASSAGE) -> DataFrame:
    """doc_id and spans (sorted, disjoint byte ranges to remove) of every document that has any."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    places = stored(find_anchors(rows, window), "anchors")
    wholes = places.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"),
                                                 F.min(F.struct("doc_id", "start")).alias("at"))
    wholes = stored(wholes, "surroundings")
    shared = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = stored(wholes.join(shared, "core", "left_semi").groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list("at.start").alias("starts")), "compared")

    def sides(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cores, wholes, lefts, rights = [], [], [], []
            for text, starts in zip(frame["text"], frame["starts"]):
                data = text_bytes(text)
                for at in starts.tolist():
                    core, whole = anchor_digests(data, at, window)
                    cores.append(core)
                    wholes.append(whole)
                    lefts.append(data[max(0, at - window.side):at])
                    rights.append(data[at + window.core:at + window.core + window.side])
            yield pd.DataFrame({"part": _signed(cores), "low": 0, "high": window.symbols - 1, "core": _signed(cores),
                                "whole": _signed(wholes), "left": lefts, "right": rights})

    around = stored(map_frames(join_lists(rows, wanted, "doc_id", "starts", "inner").select("text", "starts"), sides,
                               SIDES), "sides")
    partial = compare_sides(around, group_rows, window)
    copies = wholes.where("n > 1").select("core", "whole", F.lit(0).cast("long").alias("least"),
                                          F.lit(window.side).cast("long").alias("most"))
    known = stored(copies.union(partial).groupBy("core", "whole")
                   .agg(F.min("least").alias("least"), F.max("most").alias("most")), "repeated-windows")
    spans = places.join(known, ["core", "whole"]).select(
        "doc_id", F.struct(F.greatest(F.lit(0), F.col("start") - F.col("most")).alias("start"),
                           (F.col("start") + window.size - F.col("least")).alias("end")).alias("span"))

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def merged(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in merge_spans([(s["start"], s["end"]) for s in own])]
                          for own in lists], dtype=object)

    return stored(spans.groupBy("doc_id").agg(merged(F.collect_list("span")).alias("spans")), "repeated-spans")


def _cut(data: bytes, spans) -> tuple[bytes, int]:
    """``data`` without the spans, and their number."""
    kept, at = [], 0
    for span in spans if spans is not None else ():
        kept.append(data[at:span["start"]])
        at = span["end"]  # may lie beyond the end of the text
    kept.append(data[at:])
    return b"".join(kept), len(kept) - 1


def removal_digest(documents: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay.

    Null texts are empty.  Documents must have distinct doc_ids.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                data = text_bytes(text)
                kept, runs = _cut(data, spans)
                out.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return map_frames(join_lists(rows, repeated_spans(documents, group_rows), "doc_id", "spans"), digest,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, group_rows: int = GROUP_ROWS, window: Window = PASSAGE,
                   min_words: int = 0) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text`` and ``n_chars`` counted again.

    Passages of fewer than ``min_words`` words stay.
    Where a cut leaves part of a character, that part goes too.  Texts without
    a repeated passage, null ones included, stay as they are; documents of
    which nothing is left stay with an empty text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if own is not None:
                data = text_bytes(text)
                long = [s for s in own if len(data[s["start"]:s["end"]].split()) >= min_words]
                text = _cut(data, long)[0].decode("utf-8", "ignore") if long else text
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = repeated_spans(documents, group_rows, window).select("doc_id", F.col("spans").alias("_repeated_spans"))
    joined = join_lists(documents, spans, "doc_id", "_repeated_spans")
    changed = F.col("_repeated_spans").isNotNull()
    joined = joined.withColumn("text", F.when(changed, cut("text", "_repeated_spans")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast(documents.schema["n_chars"].dataType))
                                   .otherwise(F.col("n_chars")))
    return joined.select(*documents.columns)
