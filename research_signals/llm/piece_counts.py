"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a word; dynamic
programming over the word's characters carries the best score and its number of pieces.
Ties go to the piece that begins first, characters outside the vocabulary cost ten more
than the worst piece, and a run of them is one piece, as unigram tokenizers have it. No
piece holds a space other than at its start, so words are counted one by one and the
counts of frequent words are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

SPACE = "▁"
REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of pieces and score by word, found when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - 10.0

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self._best(word)
        return found

    def _best(self, word: str) -> tuple[int, float]:
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        score, pieces, strange = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(size):
            best, start, single = None, end, False
            for length, value in sorted(ending[end], reverse=True):
                single |= length == 1
                total = score[end + 1 - length] + value
                if best is None or total > best:
                    best, start = total, end + 1 - length
            unknown = False
            if not single and (best is None or score[end] + self.unknown > best):
                best, start, unknown = score[end] + self.unknown, end, True
            score[end + 1], strange[end + 1] = best, unknown
            pieces[end + 1] = pieces[start] + (not (unknown and strange[start]))
        return pieces[size], score[size]

    def count(self, text: str | None) -> tuple[int, float]:
        """Pieces and score of a text; every space begins a word, and so does the text."""
        if not text:
            return 0, 0.0
        words = text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)
        found = [self[SPACE + word] for word in words]
        return sum(n for n, _ in found), sum(score for _, score in found)


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without its special tokens and its
    runs of spaces, which no word holds."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]
    return [(piece, score) for piece, score in pieces if SPACE not in piece[1:]]


def count_pieces(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_pieces, score) for every row of `documents` (doc_id, text); a null or
    empty text has no pieces. The vocabulary is sent to the executors once."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            found = [counter.count(text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["n_pieces", "score"]).assign(doc_id=batch["doc_id"].to_numpy())

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id long, n_pieces long, score double")
