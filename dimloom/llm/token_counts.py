"""Counting unigram tokens without building them.

The best split of a text into vocabulary pieces has the highest sum of scores. An
Aho-Corasick automaton lists every piece that ends at each character; dynamic programming
carries only the best sum and its number of pieces from character to character. Of equal
sums the one whose last piece is longest wins, as in the tokenizer.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# A character outside the vocabulary scores this much less than the worst piece.
_UNKNOWN_PENALTY = 10.0
_SEGMENTS_KEPT = 500_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class _Counter:
    """Counts tokens and remembers the parts of texts that it has seen.

    Where no piece holds a space after another character, the best split never crosses such a
    place, and a text's parts between them can be counted one by one."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - _UNKNOWN_PENALTY
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.parts = (lambda text: [text]) if crossing else regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, tuple[int, float]] = {}

    def _best(self, part: str) -> tuple[int, float]:
        """Tokens and score of the best split. A character that is no piece of its own may also
        stand for itself, as one token for each of its bytes."""
        sums, counts = [0.0], [0]
        matches = self.automaton.iter(part)
        match = next(matches, None)
        for end, character in enumerate(part, 1):
            best, count, length = float("-inf"), 0, 0
            while match and match[0] == end - 1:  # longest first
                length, score = match[1]
                total = sums[end - length] + score
                if total > best:
                    best, count = total, counts[end - length] + 1
                match = next(matches, None)
            if length != 1 and (total := sums[end - 1] + self.unknown) > best:
                best, count = total, counts[end - 1] + len(character.encode())
            sums.append(best)
            counts.append(count)
        return counts[-1], sums[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Tokens and score of a whole text."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self.known) > _SEGMENTS_KEPT:
            self.known.clear()
        for part in set(parts).difference(self.known):
            self.known[part] = self._best(part)
        found = [self.known[part] for part in parts]
        return sum(n for n, _ in found), sum(score for _, score in found)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    ``pieces`` are a unigram vocabulary with its scores (:func:`read_pieces`). The text counts as
    written: no normalisation but a leading space and spaces shown as ``▁``. A null or empty text
    has no tokens and scores 0.
    """
    def count(batches):
        counter = _Counter(pieces)
        for batch in batches:
            found = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                                   "score": pa.array([score for _, score in found], pa.float64())})

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long, score double")
