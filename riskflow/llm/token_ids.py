"""Token ids of whole texts, each distinct word encoded once per task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskflow.llm.common import map_frames

#: A task forgets its words beyond this number, at about 200 bytes each.
CACHE_WORDS = 450_000
#: White space, a space, then white space or the end: the only places where a break before the space may be wrong.
RUN = re.compile(r" (?<=\s )(?:\s|\Z)")


#: Words of these characters belong to the same classes in every Unicode version.
LATIN = re.compile(r"[\n!-~\u00a1-\u024f]*\Z")
#: Most words: letters, which stay in one piece with the space before them, then at most one mark.
PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,]?)\Z")
#: The last word of a line and the first of the next: a single line end between words is a piece of its own.
LINES = re.compile(r"(\S+)\n(\S+)\Z")
#: How byte-level tokenizers split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer file; as a dict it keeps the ids of words seen after a space.

    Byte-level tokenizers never merge across a break before a single space, so
    words can be encoded apart with the same result as the whole text.  New
    words go straight to the tokenizer's merge model; words with rare
    characters, and texts with longer runs of white space around a space or
    with marks of special tokens, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.coded = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks = {mark: self.encode_whole(mark) for mark in ("", ".", ",")}
        self.line_end = self.encode_whole("\n")

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        coded = self.coded
        return b"".join([coded[token.id] for token in
                         self.merge(piece.encode().decode("latin-1").translate(self.letters))])

    def __missing__(self, word: str) -> bytes:
        """Ids of a new word after a space."""
        if plain := PLAIN.match(word):
            ids = self.encode_piece(" " + plain[1]) + self.marks[plain[2]]
        elif (lines := LINES.match(word)) and (next_word := PLAIN.match(lines[2])):
            # such pairs seldom come again, so they are not kept
            return self[lines[1]] + self.line_end + self.encode_piece(next_word[1]) + self.marks[next_word[2]]
        elif word and LATIN.match(word):
            ids = b"".join(map(self.encode_piece, PIECES.findall(" " + word)))
        else:
            ids = self.encode_whole(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null."""
        if not isinstance(text, str) or not text:
            return np.zeros(0, self.dtype)
        if "<|" in text or RUN.search(text):
            return np.frombuffer(self.encode_whole(text), self.dtype)
        if len(self) > CACHE_WORDS:
            self.clear()
        first, *words = text.split(" ")
        return np.frombuffer(self.encode_whole(first) + b"".join(map(self.__getitem__, words)), self.dtype)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


def count_token_ids(documents: DataFrame, path: str) -> DataFrame:
    """doc_id and n_tokens: how many ids the tokenizer file at ``path`` gives each whole text.

    One row per input row, repeated rows included, in one scan without a
    shuffle.  Null and empty texts have no tokens; a null doc_id stays null.
    Other columns are not read.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_tokens": [len(encoder.encode(t)) for t in frame["text"]]})

    return map_frames(documents.select(F.col("doc_id").cast("long"), "text"), count, "doc_id long, n_tokens long")
