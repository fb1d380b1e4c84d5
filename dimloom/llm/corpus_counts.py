"""Asking the whole corpus about word windows, with one question per window and chunk.

Documents are dealt into chunks of bounded size by their id. A chunk asks about each of its
distinct 64-bit keys once, so a line that a third of all documents share costs one question
per chunk, not one per document. Questions are dealt out by ranges of the key, which are
even because keys are hashes. The answers go back to the chunk that asked, in the order of
its sorted keys. Keys travel as differences between neighbours in byte planes, which
compress well; no text leaves its chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.textarrays import free_unused_memory, sorting_order

# UTF-8 bytes of text in one chunk, which one task holds in memory at a time. One document
# is never split, so a longer one makes a longer chunk.
CHUNK_BYTES = 8 << 20
# UTF-8 bytes of text whose questions one task answers.
PART_BYTES = 4 << 20

QUESTIONS = "chunk int, part int, keys binary, notes binary"
ANSWERS = "chunk int, part int, kind int, answers binary"


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values as eight byte planes; planes of zeros compress to nothing."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1)


def in_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the ``chunk`` of every row of ``docs``, dealt out by chunk, and the
    number of parts that answer questions.

    The numbers of chunks and parts grow with the measured size of all texts. Rows without an
    id are spread by their text."""
    session = docs.sparkSession
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(partitions, -(-size // CHUNK_BYTES))
    key = F.coalesce(F.xxhash64("doc_id"), F.lit(0)) + F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    dealt = slim.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int"))
    return dealt.repartition(partitions, "chunk"), max(1, -(-size // PART_BYTES))


def ask(chunked: DataFrame, parts: int, questions: Callable[..., tuple[np.ndarray, np.ndarray]],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: int = 0,
        earlier: DataFrame | None = None) -> DataFrame:
    """Answer each chunk's questions from all chunks.

    ``questions(table[, answers])`` gives a chunk's distinct keys in ascending order, and a
    number for each. ``combine(notes, begins)`` gets the numbers of all chunks, ordered by key,
    with the place where each key begins, and gives the answer for each key. ``earlier`` holds
    the answers of an earlier question, handed to ``questions``. Returns rows of ``ANSWERS``;
    :func:`gathered` puts those of one chunk together."""

    def batches(chunk: int, keys: np.ndarray, notes: np.ndarray) -> pa.Table:
        limits = (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
        edges = np.concatenate([[0], np.searchsorted(keys >> np.uint64(32), limits), [len(keys)]])
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "chunk": pa.array(np.full(len(used), chunk, np.int32)), "part": pa.array(used.astype(np.int32)),
            "keys": pa.array([pack(np.diff(keys[edges[p]:edges[p + 1]], prepend=np.uint64(0))) for p in used], pa.binary()),
            "notes": pa.array([pack(notes[edges[p]:edges[p + 1]]) for p in used], pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        columns = table.select(["keys", "notes"]).to_pydict()
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in columns["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        every = np.concatenate(keys)
        order = sorting_order(every)
        ranked = every[order]
        fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        result = combine(np.concatenate([unpack(x) for x in columns["notes"]])[order], np.flatnonzero(fresh))
        back = np.empty(len(every), np.uint64)
        back[order] = result[np.cumsum(fresh) - 1]
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "kind": pa.array(np.full(len(keys), kind, np.int32)),
                         "answers": pa.array([pack(x) for x in np.split(back, ends[:-1])], pa.binary())})

    if earlier is None:
        asked = chunked.groupBy("chunk").applyInArrow(
            lambda key, table: _freeing(lambda: batches(key[0].as_py(), *questions(table))), QUESTIONS)
    else:
        asked = with_answers(chunked, earlier,
                             lambda chunk, table, answers: batches(chunk, *questions(table, answers)), QUESTIONS)
    back = asked.groupBy("part").applyInArrow(lambda table: _freeing(lambda: answered(table)), ANSWERS)
    # Sent back once, however many later steps read them.
    return back.repartition(int(chunked.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk")


def _freeing(step: Callable[[], pa.Table]) -> pa.Table:
    try:
        return step()
    finally:
        free_unused_memory()


def gathered(answers: pa.Table) -> dict[int, np.ndarray]:
    """A chunk's answers by kind, in the order of the keys it asked about."""
    rows = sorted(zip(answers["kind"].to_pylist(), answers["part"].to_pylist(), answers["answers"].to_pylist(), strict=True))
    return {kind: np.concatenate([unpack(x) for k, _, x in rows if k == kind]) for kind in {r[0] for r in rows}}


def with_answers(chunked: DataFrame, answers: DataFrame,
                 finish: Callable[[int, pa.Table, dict[int, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Hand each chunk's documents and answers to ``finish``; a chunk without documents has none."""
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda key, docs, own: _freeing(lambda: finish(key[0].as_py(), docs, gathered(own))), schema)
