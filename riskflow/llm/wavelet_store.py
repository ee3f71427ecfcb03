"""Token ids in wavelet matrices: compressed shards that are searched without unpacking.

A shard holds the ids of consecutive documents as one bit-plane per bit, most
significant first; before each next plane the ids are reordered, zeros before
ones.  Counts of set bits make every token, count and occurrence reachable.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames
from riskflow.llm.token_ids import word_encoder

MAGIC = b"WVM1"
#: A shard is closed before the document that would take it over this many ids.
SHARD_IDS = 1 << 22


class WaveletMatrix:
    """Bit-planes of a sequence of ids with rank and select."""

    def __init__(self, length: int, planes: np.ndarray):
        self.length = length
        self.planes = planes
        counts = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Planes of unsigned ids, as many as the largest id has bits."""
        bits = int(ids.max()).bit_length() if len(ids) else 0
        planes = np.zeros((bits, len(ids) + 7 >> 3), np.uint8)
        for plane, shift in enumerate(range(bits - 1, -1, -1)):
            ones = (ids >> ids.dtype.type(shift)).astype(np.uint8) & 1
            planes[plane] = np.packbits(ones)
            mask, values = np.packbits(ones, bitorder="little"), pa.array(ids)
            ids = np.concatenate([values.filter(pa.Array.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(m)]))
                                  for m in (~mask, mask)])
        return cls(planes=planes, length=planes.shape[1] and len(ids))

    def to_bytes(self) -> bytes:
        """Header (magic, planes, length), then the planes."""
        return MAGIC + struct.pack("<IQ", len(self.planes), self.length) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        bits, length = struct.unpack_from("<IQ", data, 4)
        return cls(length, np.frombuffer(data, np.uint8, offset=16).reshape(bits, length + 7 >> 3))

    def _ones(self, plane: int, end: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position."""
        byte, bit = end >> 3, end & 7
        part = self.planes[plane][np.minimum(byte, self.planes.shape[1] - 1)] >> (8 - bit) & 0xFF
        return self.before[plane][byte] + np.where(bit > 0, np.bitwise_count(part), 0)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Ids at the positions."""
        at, out = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for plane in range(len(self.planes)):
            ones = self._ones(plane, at)
            is_set = self.planes[plane][at >> 3] >> (7 - (at & 7)) & 1
            out = out << 1 | is_set
            at = np.where(is_set, self.zeros[plane] + ones, at - ones)
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        bounds = np.array([0, end], np.int64)
        for plane in range(len(self.planes)):
            ones = self._ones(plane, bounds)
            is_set = token >> (len(self.planes) - 1 - plane) & 1
            bounds = self.zeros[plane] + ones if is_set else bounds - ones
        return int(bounds[0]), int(bounds[1])

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: all)."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """Position of the token's occurrence number ``nth``, from 0; IndexError if there are fewer."""
        first, last = self._range(token, self.length)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        at = first + nth
        for plane in range(len(self.planes) - 1, -1, -1):
            is_set = at >= self.zeros[plane]
            rank = at - int(self.zeros[plane]) if is_set else at
            before = self.before[plane] if is_set else 8 * np.arange(self.before.shape[1]) - self.before[plane]
            byte = int(np.searchsorted(before, rank, side="right")) - 1
            bits = np.unpackbits(self.planes[plane][byte:byte + 1]) == is_set
            at = 8 * byte + int(np.flatnonzero(bits)[rank - before[byte]])
        return at

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.length).view(bool)
            zeros, upper = self.zeros[plane], np.empty_like(out)
            if zeros:
                np.place(upper, ~ones, out[:zeros])
            if zeros < self.length:
                np.place(upper, ones, out[zeros:] | out.dtype.type(1 << len(self.planes) - 1 - plane))
            out = upper
        return out


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text and store the ids, with ``end_id`` after each document, by ascending doc_id.

    The store is a folder of Parquet files with one shard each: the matrix,
    the doc_ids and their numbers of ids, and the shard's place.  Null and
    empty texts hold only the end id; rows that repeat a doc_id stay side by
    side.  A document longer than ``shard_ids`` gets a shard of its own.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
            .sortWithinPartitions("doc_id"))

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        end, start = np.array([end_id], encoder.dtype), 0
        docs: list[int] = []
        parts: list[np.ndarray] = []
        total = 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            lengths = np.array([len(x) for x in parts], "<i8")
            return pd.DataFrame([(part, start, total, np.array(docs, "<i8").tobytes(), lengths.tobytes(),
                                  matrix.to_bytes())], columns=["part", "start", "n_ids", "doc_ids", "lengths", "matrix"])

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.concatenate([encoder.encode(text), end])
                if docs and total + len(ids) > shard_ids:
                    yield shard()
                    start, total = start + total, 0
                    docs.clear()
                    parts.clear()
                docs.append(doc_id)
                parts.append(ids)
                total += len(ids)
        if docs:
            yield shard()

    schema = "part int, start long, n_ids long, doc_ids binary, lengths binary, matrix binary"
    (map_frames(rows, shards, schema).write.option("maxRecordsPerFile", 1).option("compression", "zstd")
     .parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every stored document.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    Only the total of each part, of which there are as many as partitions were
    written, passes through the driver.
    """
    stored = spark.read.parquet(path)
    totals = sorted((r[0], r[1]) for r in stored.groupBy("part").agg(F.sum("n_ids")).collect())
    before, base = {}, 0
    for part, total in totals:
        before[part], base = base, base + total

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = WaveletMatrix.from_bytes(row.matrix).ids()
                lengths = np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end].astype("<u4").tobytes()) for n, end in zip(lengths, ends)]
                yield pd.DataFrame({"doc_id": np.frombuffer(row.doc_ids, "<i8"), "n_tokens": lengths,
                                    "start": before[row.part] + row.start + ends - lengths, "ids_crc32": sums})

    return map_frames(stored, documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
