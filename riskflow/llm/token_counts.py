"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces ending at each
character; dynamic programming carries only the best score and its number of
pieces.  Ties follow the unigram tokenizers: a later candidate replaces the
best one only when it is strictly better, and candidates arrive by ascending
start, so the longest last piece wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 300_000


class PieceCounter(dict):
    """Counts pieces of texts; as a dict it keeps the counts of word-sized chunks already seen.

    A vocabulary whose pieces hold the space mark only at their start lets
    every word be counted on its own, because each segmentation then breaks
    before a word.  Other vocabularies are run over whole texts.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        lowest, self.by_word = 0.0, True
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), float(score)))
                lowest = min(lowest, score)
                self.by_word &= SPACE not in piece.lstrip(SPACE)
        if len(self.automaton):
            self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[chunk] = count = self.count_chunk(chunk)
        return count

    def count_chunk(self, chunk: str) -> int:
        """Pieces of the best segmentation of ``chunk``; an unknown character counts as its UTF-8 bytes."""
        score, count, done = [0.0], [0], 0
        found = self.automaton.iter(chunk) if len(self.automaton) else ()

        def close(end: int, best: float, pieces: int, single: bool) -> None:
            if not single and score[end - 1] + self.unknown > best:
                best = score[end - 1] + self.unknown
                pieces = count[end - 1] + len(chunk[end - 1].encode("utf-8", "surrogatepass"))
            score.append(best)
            count.append(pieces)

        best, pieces, single = float("-inf"), 0, False
        for last, (length, value) in found:  # by ascending end, longest piece first
            while done < last:
                close(done + 1, best, pieces, single)
                best, pieces, single, done = float("-inf"), 0, False, done + 1
            start = last + 1 - length
            if score[start] + value > best:
                best, pieces = score[start] + value, count[start] + 1
            single |= length == 1
        while done < len(chunk):
            close(done + 1, best, pieces, single)
            best, pieces, single, done = float("-inf"), 0, False, done + 1
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text, which starts with a space mark as if it followed a space; none for null or empty text."""
        if not isinstance(text, str) or not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return self.count_chunk(SPACE + text.replace(" ", SPACE))
        if "  " not in text and text[0] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self.count_chunk(x.replace(" ", SPACE)) for x in re.findall(r" +[^ ]*", " " + text))


class WordCounter(PieceCounter):
    """A :class:`PieceCounter` whose chunks are words without their leading space mark."""

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[chunk] = count = self.count_chunk(SPACE + chunk)
        return count


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a SentencePiece model file (control, unknown and byte pieces left out)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id, n_chars (code points) and n_tokens of every whole text.

    Null and empty texts have no tokens.  The vocabulary, of fixed size, is
    broadcast; columns beyond doc_id and text are not read.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(pieces)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = WordCounter(vocabulary.value)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_chars": [len(t or "") for t in frame["text"]],
                                "n_tokens": [counter.count(t) for t in frame["text"]]})

    return map_frames(documents.select(F.col("doc_id").cast("long"), "text"), count,
                      "doc_id long, n_chars long, n_tokens long")
