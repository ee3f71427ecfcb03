"""Packs documents into fixed-length training sequences, neighbours in content side by side.

Hashed document vectors are projected to a few dimensions, and the position on
a Hilbert curve through that space becomes the sort key.  Range-sorted
documents are laid end to end and cut at the sequence length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, text_bytes, trigram_counts
from riskflow.llm.token_ids import word_encoder

CELLS = 256
DIMENSIONS = 3
DEPTH = 10


def hilbert_index(points: np.ndarray, depth: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one per row, ``depth`` bits a coordinate)."""
    x = points.astype(np.int64).T.copy()
    for bit in range(depth - 1, 0, -1):  # undo the rotations and reflections of each subcube
        low = (1 << bit) - 1
        for i in range(len(x)):
            is_set = (x[i] >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[i] ^= swap if i else 0
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(depth - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(depth - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def curve_keys(texts: list[str | None], doc_ids: np.ndarray) -> np.ndarray:
    """Sort keys: the place on the curve, then 32 hash bits of doc_id that spread equal texts."""
    vectors = np.array([trigram_counts(text_bytes(t), CELLS) for t in texts], np.float64).reshape(-1, CELLS)
    vectors = np.sqrt(vectors / np.maximum(1, vectors.sum(axis=1, keepdims=True)))
    directions = np.random.default_rng(11).standard_normal((CELLS, DIMENSIONS))
    directions -= directions.mean(axis=0)
    cells = (1 << DEPTH) / (1 + np.exp(-4 * (vectors @ directions)))
    place = hilbert_index(np.minimum(cells.astype(np.int64), (1 << DEPTH) - 1), DEPTH)
    spread = doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return place << 32 | spread.astype(np.int64)


def cut_sequences(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill sequences of ``size`` in order.

    What is left at the end is cut into sequences of power-of-two lengths,
    which need no padding.
    """
    left = int(lengths.sum())
    sequence, room, offset = 0, 0, 0
    for doc, total in enumerate(lengths.tolist()):
        start = 0
        while start < total:
            if not room:
                room = size if left >= size else 1 << left.bit_length() - 1
                sequence, offset = sequence + 1, 0
            length = min(room, total - start)
            yield doc, start, length, sequence, offset
            start, offset, room, left = start + length, offset + length, room - length, left - length


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's ids.

    Columns: doc_id, start (in the document), doc_tokens (with the end id that
    closes every document), sequence_id, offset (in the sequence) and ids
    (little-endian binary, 2 bytes an id for vocabularies up to 65,536, else
    4).  Null and empty texts hold only the end id.  Other columns are not
    read.

    One pass computes all keys for the cut points of the ranges; the second
    encodes each text and sends its ids once to its range.  Each range fills
    its own sequences.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": curve_keys(list(frame["text"]), frame["doc_id"].to_numpy(np.int64))})

    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = map_frames(rows, keys, "key long").agg(F.percentile_approx("key", shares, 20 * ranges)).first()[0]
    bounds = np.array(cuts if cuts is not None and ranges > 1 else [], np.int64)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                key = curve_keys(list(part["text"]), part["doc_id"].to_numpy(np.int64))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "key": key,
                                    "range": np.searchsorted(bounds, key, side="right"),
                                    "ids": [encoder.encode(t).tobytes() + end for t in part["text"]]})

    width = 2 if word_encoder(tokenizer_file).dtype.itemsize == 2 else 4

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = 0
        for frame in frames:
            lengths = np.array([len(x) // width for x in frame["ids"]], np.int64)
            pieces = pd.DataFrame(cut_sequences(lengths, size), columns=["doc", "start", "length", "sequence", "offset"])
            whole = frame.iloc[pieces["doc"]]
            ids = [x[a * width:(a + n) * width] for x, a, n in zip(whole["ids"], pieces["start"], pieces["length"])]
            yield pd.DataFrame({
                "doc_id": whole["doc_id"].to_numpy(), "start": pieces["start"], "doc_tokens": lengths[pieces["doc"]],
                "sequence_id": (whole["range"].to_numpy(np.int64) << 40) + sequences + pieces["sequence"],
                "offset": pieces["offset"], "ids": ids})
            sequences += int(pieces["sequence"].max()) if len(pieces) else 0

    ordered = (map_frames(rows, encode, "doc_id long, key long, range int, ids binary")
               .repartitionById(ranges, F.col("range")).sortWithinPartitions("key", "doc_id"))
    return map_frames(ordered, pack, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary")


def piece_digest(pieces: DataFrame, width: int = 2) -> DataFrame:
    """Pieces with their length and the CRC-32 of their ids as 32-bit integers, instead of the ids."""
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in frame["ids"]]
            yield frame.drop(columns="ids").assign(length=[len(x) for x in ids],
                                                   ids_crc32=[zlib.crc32(x.tobytes()) for x in ids])

    kept = ["doc_id", "start", "doc_tokens", "sequence_id", "offset"]
    return map_frames(pieces.select(*kept, "ids"), digest,
                      ", ".join(f"{c} long" for c in (*kept, "length", "ids_crc32")))
