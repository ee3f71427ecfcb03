"""Fill-in-the-middle examples: each text cut in three, with the middle moved to the end.

The cuts are ranks in units, such as characters or words.  An indexable skip
list over the units finds them: every link of its lanes carries its width in
units and in code points, and descending from the sparsest lane by the widths
passed so far ends exactly at the rank, with its place in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: A unit also stands in the next sparser lane with a chance of one in so many.
SPREAD = 8


@cache
def lane_nodes(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Units in each lane above the lowest, for lists of up to ``size`` units, and their places one lane below."""
    lanes, below, rng = [], np.arange(size), np.random.default_rng(7)
    while len(below) > SPREAD:
        chosen = np.flatnonzero(rng.integers(0, SPREAD, len(below)) == 0)
        chosen = np.union1d(chosen, [0])  # every lane starts at the first unit
        lanes.append((below[chosen], chosen))
        below = below[chosen]
    return lanes


class SkipList:
    """Units of a text in lanes of links, each with its width in units and in code points."""

    def __init__(self, widths: np.ndarray):
        """``widths`` are the code points of every unit."""
        n = len(widths)
        self.lanes = [(np.ones(n, np.int64), widths, np.arange(n))]
        below = widths
        for nodes, places in lane_nodes(1 << max(10, n.bit_length())):
            held = int(np.searchsorted(nodes, n))
            if held < 2:
                break
            self.lanes.append((np.diff(nodes[:held], append=n), np.add.reduceat(below, places[:held]), places[:held]))
            below = self.lanes[-1][1]

    def offset(self, rank: int) -> int:
        """Code points before unit number ``rank``, which may be the end."""
        units = points = node = 0
        for lane in range(len(self.lanes) - 1, -1, -1):
            unit_widths, point_widths, places = self.lanes[lane]
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
            if units == rank:
                return points
            node = int(places[node])
        raise IndexError(rank)


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit: every match of ``unit``, and every character between; one each without ``unit``."""
    if unit is None:
        return np.ones(len(text), np.int64)
    return np.array([len(m[0]) for m in re.finditer(f"(?:{unit})|.", text, re.DOTALL) if m[0]], np.int64)


def rearrange(text: str, key: str, unit: str | None, plain_percent: int, spm_percent: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text; ``key`` fixes its cuts and form."""
    widths = unit_widths(text, unit)
    n = len(widths)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or form % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return n, "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(documents: DataFrame, seed: int = 1, unit: str | None = None, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """Per document: doc_id, n (units), form, prefix_chars, middle_chars and the output text.

    The form is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or
    'plain', the text as it is.  ``unit`` is a pattern of what is never cut,
    such as ``\\w+``; by default every code point is a unit.  Seed and doc_id
    fix the cuts, so rows that repeat a doc_id and text give the same output.
    Null texts are empty; empty texts and those that hold a mark stay plain.  A
    null doc_id counts as an empty one.  Other columns are not read.
    """
    def example(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [rearrange(text if isinstance(text, str) else "", key, unit, plain_percent, spm_percent)
                    for text, key in zip(frame["text"], frame["key"])]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"], dtype=object)
            yield out.assign(doc_id=frame["doc_id"].array)[["doc_id", *out.columns]]

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return map_frames(documents.select(F.col("doc_id").cast("long"), "text", key.alias("key")), example,
                      "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from an output and its form alone."""
    text, marks = F.col(output), {"psm": (PREFIX, SUFFIX), "spm": (SUFFIX, PREFIX)}
    result = text
    for name, (first, second) in marks.items():
        at, last = F.instr(text, second), F.instr(text, MIDDLE)  # positions from 1
        one = F.substring(text, F.lit(len(first) + 1), at - len(first) - 1)
        two = F.substring(text, at + len(second), last - at - len(second))
        middle = F.substring(text, last + len(MIDDLE), F.length(text))
        whole = F.concat(one, middle, two) if name == "psm" else F.concat(two, middle, one)
        result = F.when(F.col(form) == name, whole).otherwise(result)
    return result
