"""Collocations: phrases of two to four words that occur far more often than their parts suggest.

Frequent phrases are mined in two passes.  The documents are dealt to a few
shards, and each shard is mined completely, by growing length, with the minimum
count lowered to its share of the words.  A phrase that is frequent overall is
frequent in some shard, so the union of the shards' phrases misses none; a
second pass counts that union exactly over all documents, but for phrases that
cannot reach the minimum count whatever the shards without them add.

Between the lengths, a bitmap of fixed size per shard tells which shorter
phrases are frequent there.  Phrases that share a bit only add candidates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, stored, text_bytes

LONGEST = 4
#: Marks the end of a piece between words; no lower-cased word holds it.
BREAK = b"A"
#: Lower-cases A-Z, ends pieces at punctuation and line ends, and turns tabs into spaces.
NORMAL = bytes(65 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))
#: Words that a task holds before it stores them.
CHUNK_WORDS = 2_000_000
#: Bits of a shard's bitmap, as a power of two.
BITMAP = 24
SEGMENT = 17


class Numbers(dict):
    """Numbers words from 1 in the order they come; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered_words(documents: DataFrame, shards: int) -> DataFrame:
    """Chunks of the documents' words: shard, lang, number of words, the distinct words, and the text as their numbers."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % shards
        words: dict[str, Numbers] = defaultdict(Numbers)
        texts: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def chunks() -> Iterator[pd.DataFrame]:
            for lang, parts in texts.items():
                ids = np.concatenate(parts)
                yield pd.DataFrame([(shard, lang, int(np.count_nonzero(ids)), b" ".join(list(words[lang])[1:]), ids.tobytes())],
                                   columns=["shard", "lang", "n", "words", "ids"])

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                tokens = text_bytes(text).translate(NORMAL).replace(BREAK, b" A ").split()
                tokens.append(BREAK)
                texts[lang].append(np.fromiter(map(words[lang].__getitem__, tokens), np.uint32, len(tokens)))
                held += len(tokens)
                if held >= CHUNK_WORDS:
                    yield from chunks()
                    words.clear()
                    texts.clear()
                    held = 0
        yield from chunks()

    rows = documents.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    return map_frames(rows, encode, "shard int, lang string, n long, words binary, ids binary")


class Chunk:
    """Hashes of the phrases of one chunk; ``at`` holds where phrases of the present length start."""

    def __init__(self, lang: str, words: bytes, ids: bytes):
        self.ids = np.frombuffer(ids, np.uint32)
        self.words = words.split(b" ") if words else []
        digest, seed = xxhash.xxh3_64_intdigest, xxhash.xxh3_64_intdigest(lang)
        self.codes = np.fromiter((digest(w, seed) for w in self.words), np.uint64, len(self.words))
        self.at = np.flatnonzero(self.ids)
        self.hashes = self.codes[self.ids[self.at] - 1]
        self.length = 1

    def keep(self, bitmap: np.ndarray) -> None:
        """Forget the phrases whose bit is not set."""
        place = (self.hashes >> np.uint64(64 - BITMAP)).astype(np.int64)
        hit = bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
        self.at, self.hashes = self.at[hit], self.hashes[hit]

    def lengthen(self) -> None:
        """Go on to the phrases that are one word longer and hold two of the present ones."""
        both = np.flatnonzero(self.at[1:] == self.at[:-1] + 1)
        last = self.codes[self.ids[self.at[both] + self.length] - 1]
        mixed = (self.hashes[both] ^ self.hashes[both] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + last
        self.at, self.hashes = self.at[both], (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        self.length += 1

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes, cut to their upper 40 bits, which are fewer bytes to shuffle, and their counts."""
        return np.unique(self.hashes & np.uint64(0xFFFFFFFFFF << 24), return_counts=True)

    def phrases(self) -> tuple[list[bytes], np.ndarray]:
        """The present phrases as text, and how often each occurs."""
        if not len(self.at):
            return [], np.zeros(0, np.int64)
        _, first, which, counts = np.unique(self.hashes, return_index=True, return_inverse=True, return_counts=True)
        steps = np.arange(self.length)
        own, shown = self.ids[self.at[:, None] + steps], self.ids[self.at[first][:, None] + steps]
        other = np.flatnonzero((own != shown[which]).any(axis=1))  # other words with the same hash
        np.subtract.at(counts, which[other], 1)
        lines = np.concatenate([shown, own[other]]).tolist()
        return ([b" ".join([self.words[i - 1] for i in line]) for line in lines],
                np.concatenate([counts, np.ones(len(other), np.int64)]))


def bitmaps(frequent: DataFrame, shards: int) -> np.ndarray:
    """One bitmap per shard of the hashes in ``frequent`` (shard, hash); its size does not depend on their number."""
    def segment(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << SEGMENT, np.uint8)
        bits[frame["place"] & (1 << SEGMENT) - 1] = 1
        return pd.DataFrame([(*key, np.packbits(bits, bitorder="little").tobytes())], columns=["shard", "segment", "bits"])

    places = frequent.select("shard", F.shiftrightunsigned("hash", 64 - BITMAP).cast("int").alias("place")).distinct()
    parts = places.withColumn("segment", F.shiftright("place", SEGMENT)).groupBy("shard", "segment").applyInPandas(
        segment, "shard int, segment int, bits binary")
    out = np.zeros((shards, 1 << BITMAP - SEGMENT, 1 << SEGMENT - 3), np.uint8)
    for row in parts.collect():
        out[row.shard, row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(shards, -1)


def local_supports(chunks: DataFrame, min_count: int) -> DataFrame:
    """Minimum count ``need`` of each language in each shard, under a number ``part``.

    ``slack`` is what a phrase can at most reach in all shards of its language
    together without being frequent in any.
    """
    sizes = chunks.where("n > 0").groupBy("lang", "shard").agg(F.sum("n").alias("own"))
    totals = sizes.groupBy("lang").agg(F.sum("own").alias("total"))
    # The share is rounded down a little, so that no rounding error hides a phrase.
    share = F.greatest(F.lit(1), F.ceil(F.col("own") / F.col("total") * min_count - 1e-6)).cast("long")
    needs = stored(sizes.join(totals, "lang").select("lang", "shard", share.alias("need")), "local-support")
    slack = needs.groupBy("lang").agg(F.sum(F.col("need") - 1).alias("slack"))
    return stored(needs.join(slack, "lang").coalesce(1).withColumn("part", F.monotonically_increasing_id()), "supports")


def frequent_phrases(chunks: DataFrame, min_count: int, shards: int) -> DataFrame:
    """lang, phrase, its number of words and count f of every phrase of one to four words that occurs ``min_count`` times.

    ``chunks`` is a stored table of :func:`numbered_words`.
    """
    spark = chunks.sparkSession
    supports = local_supports(chunks, min_count)
    parts = chunks.join(supports.select("lang", "shard", "part"), ["lang", "shard"])
    in_shard: list[np.ndarray] = []
    anywhere: list[np.ndarray] = []
    for _ in range(LONGEST):
        shared = spark.sparkContext.broadcast(in_shard)

        def local(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    chunk = Chunk(row.lang, row.words, row.ids)
                    for level in shared.value:
                        chunk.keep(level[row.shard])
                        chunk.lengthen()
                    hashes, counts = chunk.counted()
                    yield pd.DataFrame({"part": row.part, "hash": hashes.view(np.int64), "n": counts})

        counts = map_frames(parts, local, "part long, hash long, n long").groupBy("part", "hash").agg(F.sum("n").alias("n"))
        frequent = stored(counts.join(supports, "part").where("n >= need").select("shard", "hash", "n", "need", "slack"),
                          "shard-phrases")
        in_shard.append(bitmaps(frequent, shards))
        # Shards where a phrase is not frequent add less than their minimum count each.
        most = F.sum(F.col("n") - F.col("need") + 1) + F.max("slack")
        union = frequent.groupBy("hash").agg(most.alias("most")).where(F.col("most") >= min_count)
        anywhere.append(bitmaps(union.withColumn("shard", F.lit(0)), 1)[0])
    candidates = spark.sparkContext.broadcast(anywhere)

    def overall(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                chunk = Chunk(row.lang, row.words, row.ids)
                for length, level in enumerate(candidates.value, 1):
                    if length > 1:
                        chunk.lengthen()
                    chunk.keep(level)
                    phrases, counts = chunk.phrases()
                    texts = pd.Series([p.decode("utf-8", "replace") for p in phrases], dtype=object)
                    yield pd.DataFrame({"lang": pd.Series([row.lang] * len(texts), dtype=object), "phrase": texts,
                                        "size": length, "f": counts})

    counts = map_frames(chunks, overall, "lang string, phrase string, size int, f long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _words(start, length):
    """``length`` words of the column ``words`` from number ``start`` (1 is the first), as text."""
    return F.array_join(F.slice("words", start, length), " ")


def mine_phrases(documents: DataFrame, min_count: int = 30, top: int = 2000, shards: int = 8) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    Words are lower-cased (A-Z) and parted by spaces and tabs; phrases never
    cross punctuation, line ends or documents.  ``a`` is the phrase's count,
    ``l`` and ``r`` are those of its two parts, and the score is 2,000,000 a /
    (l + r), rounded down, at the cut where it is lowest.  A phrase inside a
    longer one that is at least 80% as frequent is left out.  ``n`` is the
    number of words of the language.

    A null language counts as 'und'; null and empty texts have no words;
    repeated rows count each time; other columns are not read.  More
    ``shards`` make each one smaller but its minimum count lower: stay well
    below ``min_count``.
    """
    chunks = stored(numbered_words(documents, shards), "numbered-words")
    counts = stored(frequent_phrases(chunks, min_count, shards), "frequent-phrases")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"),
                                                 F.split("phrase", " ").alias("words"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("left"),
        _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = counts.select("lang", F.col("phrase").alias("part"), "f")
    scored = (cuts.join(part.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"])
              .join(part.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
              .withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = inner.groupBy("lang", _words(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        "longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")

    rank = F.expr("row_number() over (partition by lang order by cut.score desc, a desc, phrase)")
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                              F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
                                              F.col("cut.score").cast("long").alias("score"))
