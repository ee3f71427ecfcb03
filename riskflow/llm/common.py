"""Shared pieces of the corpus operators: stored intermediate tables, word splitting and text hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import new_run_dir, ship_package

WHITE_SPACE = b" \t\n\r\x0b\x0c"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read again.

    The table cuts the lineage: lost executors never force the work before it
    to be repeated, and later steps read only the columns they need.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_frames(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``df.mapInPandas`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def trigram_counts(data: bytes, size: int) -> np.ndarray:
    """Counts of the hashed byte trigrams of ``data`` in ``size`` (a power of two) cells."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(size, np.int64)
    mixed = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) & np.uint32(size - 1), minlength=size)


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Frames of at least ``rows`` rows (but for the last) that never split the rows of one key.

    ``frames`` must be sorted by ``key``.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) > rows:
            frame = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(frame[key].to_numpy(), frame[key].iloc[-1]))  # the last key may go on
            if whole:
                yield frame.iloc[:whole].reset_index(drop=True)
            held = [frame.iloc[whole:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def join_lists(rows: DataFrame, side: DataFrame, key: str, items: str, how: str = "left",
               broadcast_items: int = 1_500_000) -> DataFrame:
    """Join a stored table ``side`` with a list column ``items`` by ``key``.

    The list items are counted first.  Up to ``broadcast_items`` of them are
    broadcast, which spares a shuffle of the texts in ``rows``; more are
    joined with a shuffle.
    """
    total = side.agg(F.sum(F.size(items) + 1)).first()[0] or 0
    return rows.join(F.broadcast(side) if total <= broadcast_items else side, key, how)
