"""Scoring texts by stupid backoff over the n-gram counts of the whole corpus.

A word's score is the relative frequency of the longest n-gram, up to three words, that ends
with it and occurs in another document; each shorter n-gram that has to stand in costs a
factor of 0.4. A document's own n-grams don't count for it, so a text is measured by all
others, and one that resembles nothing scores low.

Counts are gathered length by length. An n-gram can only occur elsewhere if both n-grams of
one word less within it do, so only those are asked about.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimloom.llm.corpus_counts import ask, in_chunks, with_answers
from dimloom.llm.textarrays import Texts, Words, distinct

ORDER = 3
BACKOFF = 0.4

# The key under which all words of the corpus are counted.
_TOTAL = np.uint64(2**64 - 1)
SCHEMA = "doc_id long, n_words long, log_score double, mean_log_score double, n_by_order array<long>"


def score_texts(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Stupid-backoff scores of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``n_words``, the summed natural logarithm of the words' scores, its mean per word, and how
    many words were scored by n-grams of 1, 2, ... words. A word that no other document holds
    counts as found once. A null or blank text has no words, the sum 0 and a null mean.
    Repeated rows count as documents of their own.
    """
    chunked, parts = in_chunks(docs)
    answers = None
    for n in range(1, order + 1):
        found = ask(chunked, parts, partial(_questions, n), np.add.reduceat, n, earlier=answers)
        answers = found if answers is None else answers.unionByName(found)

    def finish(_: int, table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        words = Words.of(Texts.of(table["text"]))
        n, owners = len(words.starts), words.owners()
        counts = _elsewhere(words, order, answers)
        others = np.maximum(int(answers[1][-1]) - words.counts, 1)[owners]
        place = np.arange(n) - words.first[owners]
        scores, used = np.maximum(counts[0], 1) / others, np.zeros(n, np.int64)
        for k in range(1, order):
            seen = counts[k] > 0
            scores = np.where(seen, counts[k] / np.maximum(counts[k - 1][np.arange(n) - 1], 1),
                              np.where(place >= k, backoff, 1) * scores)
            used[seen] = k
        sums = np.bincount(owners, np.log(scores), len(table))
        by_order = np.bincount(owners * order + used, minlength=len(table) * order).reshape(-1, order)
        means = pa.array(sums / np.maximum(words.counts, 1), mask=words.counts == 0)
        return pa.table({"doc_id": table["doc_id"], "n_words": words.counts, "log_score": sums, "mean_log_score": means,
                         "n_by_order": pa.array(list(by_order), pa.list_(pa.int64()))})

    return with_answers(chunked, answers, finish, SCHEMA)


def _asked(words: Words, n: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The last word and the hash of every n-gram that may occur elsewhere, by what is known of the ``shorter`` ones."""
    at, hashes = words.windows(n)
    last = at + n - 1
    if shorter is not None:
        known = (shorter[last] > 0) & (shorter[last - 1] > 0)
        last, hashes = last[known], hashes[known]
    return last, np.minimum(hashes, _TOTAL - np.uint64(1))


def _elsewhere(words: Words, order: int, answers: dict[int, np.ndarray]) -> list[np.ndarray]:
    """For each length up to ``order`` and each word, how often the n-gram that ends with it occurs in other documents."""
    counts: list[np.ndarray] = []
    owners = words.owners()
    for n in range(1, order + 1):
        last, hashes = _asked(words, n, counts[-1] if counts else None)
        found = np.zeros(len(words.starts), np.int64)
        if len(hashes):
            _, ranks, begins = distinct(hashes)
            texts = owners[last[ranks]]
            # Equal n-grams stand in the order of their texts, so those of one text are neighbours.
            first = np.concatenate([[True], texts[1:] != texts[:-1]])
            first[begins] = True
            own = np.diff(np.append(np.flatnonzero(first), len(ranks)))
            every = np.repeat(answers[n][:len(begins)].astype(np.int64), np.diff(np.append(begins, len(ranks))))
            found[last[ranks]] = every - np.repeat(own, own)
        counts.append(found)
    return counts


def _questions(n: int, table: pa.Table, answers: dict[int, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's distinct n-grams that may occur elsewhere, and how often it holds each."""
    words = Words.of(Texts.of(table["text"]))
    _, hashes = _asked(words, n, _elsewhere(words, n - 1, answers)[-1] if n > 1 else None)
    keys, order, begins = distinct(hashes)
    counts = np.diff(np.append(begins, len(order)))
    return (np.append(keys, _TOTAL), np.append(counts, len(words.starts))) if n == 1 else (keys, counts)
