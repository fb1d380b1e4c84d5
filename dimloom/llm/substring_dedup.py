"""Removing passages that an earlier document already holds, word for word.

Every document is cut into blocks of 7 words that do not overlap. A passage of 13 or more
words that two documents share holds a whole block of the one, wherever it lies in the
other, so looking up every rolling 7-word window among the blocks finds all such passages.
Only windows around a block that was hit are then extended to 13 words and compared, and
neighbouring matches join into the longest exact repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimloom.llm.corpus_counts import ask, in_chunks, with_answers
from dimloom.llm.textarrays import Texts, Words, covered, distinct

MIN_WORDS = 13

_ANCHORS, _REPEATS = 0, 1
_ALIGNED, _SEVERAL = np.uint64(1), np.uint64(2)
_SIGN = np.uint64(1 << 63)

SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Take out every word that lies in ``min_words`` consecutive words found in a document of
    smaller id too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row per row of ``docs``:
    the kept words joined by one space, and the removed runs as word positions, end exclusive.
    Windows are judged on the input, so the first document that holds a passage keeps it whole.
    Rows of equal id don't remove each other's words; a row without an id counts as the last.
    A null or blank text has no words and gives an empty text.

    Windows compare by 64-bit hash: among n distinct windows of the corpus, a window is taken
    for another with a chance of n / 2**64.
    """
    block = (min_words + 1) // 2
    chunked, parts = in_chunks(docs)

    def blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(Texts.of(table["text"]))
        at, hashes = words.windows(block)
        keys, order, begins = distinct(hashes)
        if not len(keys):
            return keys, keys
        owners = words.owners()[at]
        aligned = ((at - words.first[owners]) % block == 0).astype(np.uint64)
        ranked = owners[order]
        several = ranked[begins] != ranked[np.append(begins[1:], len(ranked)) - 1]
        return keys, np.maximum.reduceat(aligned[order], begins) | several * _SEVERAL

    def hit(notes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A block is hit when two documents hold its words, one of them as a block."""
        holders = np.add.reduceat(np.where(notes & _SEVERAL, 2, 1), begins)
        return np.maximum.reduceat(notes & _ALIGNED, begins) * (holders > 1)

    def extended(table: pa.Table, answers: dict[int, np.ndarray]) -> tuple:
        """The windows of ``min_words`` words that hold a hit block: their words, starts, documents
        and hashes."""
        texts = Texts.of(table["text"])
        words = Words.of(texts)
        at, hashes = words.windows(block)
        hits = np.zeros(len(words.starts) + 1, np.int64)
        if len(at):
            _, order, begins = distinct(hashes)
            found = np.repeat(answers[_ANCHORS], np.diff(np.append(begins, len(order)))) > 0
            hits[at[order[found]] + 1] = 1
        before = np.cumsum(hits)
        starts, hashes = words.windows(min_words)
        near = before[starts + min_words - block + 1] > before[starts]
        starts, hashes = starts[near], hashes[near]
        ids = table["doc_id"].fill_null(2**63 - 1).to_numpy().view(np.uint64) ^ _SIGN
        return texts, words, starts, ids[words.owners()[starts]], hashes

    def holders(table: pa.Table, answers: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        *_, ids, hashes = extended(table, answers)
        keys, order, begins = distinct(hashes)
        return keys, np.minimum.reduceat(ids[order], begins) if len(keys) else keys

    def finish(_: int, table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        texts, words, starts, ids, hashes = extended(table, answers)
        repeated = np.empty(0, np.int64)
        if len(starts):
            _, order, begins = distinct(hashes)
            first = np.repeat(answers[_REPEATS], np.diff(np.append(begins, len(order))))
            repeated = starts[order[first < ids[order]]]
        gone = covered(repeated, min_words, len(words.starts))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        kept, runs = [], []
        for i, n in enumerate(removed.tolist()):
            own = texts.text(i).split()
            if n:
                mask = gone[words.first[i]:words.first[i + 1]]
                own = compress(own, (~mask).tolist())
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]))).tolist()
                runs.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
            else:
                runs.append([])
            kept.append(b" ".join(own))
        return pa.table({
            "doc_id": table["doc_id"], "n_words": words.counts, "n_removed": removed,
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    anchors = ask(chunked, parts, blocks, hit, _ANCHORS)
    repeats = ask(chunked, parts, holders, np.minimum.reduceat, _REPEATS, earlier=anchors)
    return with_answers(chunked, anchors.unionByName(repeats), finish, SCHEMA)
