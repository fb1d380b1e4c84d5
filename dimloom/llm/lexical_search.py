"""Ranking all documents for each of a set of short texts by the terms that they share.

Only terms that occur in the items can add to a score, so each document shrinks to a bag: how
often it holds each of those terms. Documents with the same bag and the same length factor
have the same score for every item. Such classes are found by hash, verified by comparing
the bags themselves, and scored once. Of a class, only the members of smallest id can be among
an item's best, so no more are kept.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.textarrays import Texts, Words, slices
from dimloom.operators.materialize import materialize

TOP = 10
# Items searched for at once; their terms go to every task.
BLOCK_ITEMS, BLOCK_BYTES = 10_000, 8 << 20
# Scores that a task holds at once, one for each item and class.
_CELLS = 1 << 20
_NO_DOCUMENT = 2**63 - 1

# A term is a run of ASCII letters, digits and all that is not ASCII.
_BREAKS = np.ones(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _BREAKS[ord(_first):ord(_last) + 1] = False
_BREAKS[128:] = False


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of highest score for each item, fewer where fewer score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by ascending
    ``doc_id``. With N documents that hold a term, L terms in all of them, n terms in the document and df
    documents that hold a term, an item's term found tf times adds w * (10^9 tf div (1000 tf + 8 m)), where
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 25 + 75 n N div L.

    A null or blank text has no terms. Documents without an id count in the statistics but aren't
    ranked; repeated rows are ranked as documents of their own. Repeated rows of ``items`` count
    once, and rows of one ``item_id`` with different texts are items of their own.
    """
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-size["n"] // BLOCK_ITEMS), -(-(size["bytes"] or 0) // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (_rank_block(docs, asked.where(block == b), top) for b in range(blocks)))


def _rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    rows = items.sort("item_id", "text").collect()
    words = _terms(pa.array([r["text"] for r in rows], pa.string()))
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    bags = materialize(_bags(docs, vocabulary), "term_bags")
    total = bags.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    weights = _weights(bags, len(vocabulary), total["documents"])
    # By term, the items that hold it and how often.
    keys, repeats = np.unique(terms * len(rows) + words.owners(), return_counts=True)
    holders = (np.searchsorted(keys, np.arange(len(vocabulary) + 1) * len(rows)), keys % max(len(rows), 1), repeats)
    length = F.expr(f"25 + (75 * n_terms * {total['documents']}L) div {total['terms'] or 1}L")
    scored = _classes(bags.withColumn("m", length), top).mapInArrow(
        lambda batches: _best_classes(batches, weights, holders, len(rows), top), "item int, score long, doc_id array<long>")
    names = materialize(items.sparkSession.createDataFrame(
        [(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"), "asked_items")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (scored.withColumn("doc_id", F.explode("doc_id")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def _terms(text: pa.Array) -> Words:
    return Words.of(Texts.of(text), lower=True, breaks=_BREAKS)


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and its bag: pairs of a term's place in ``vocabulary`` and its
    count, as 32-bit numbers in the order of the terms. Terms compare by 64-bit hash."""
    def read(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = _terms(part.column("text"))
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
                keys, counts = np.unique(words.owners()[known] * len(vocabulary) + at[known], return_counts=True)
                begins = np.searchsorted(keys, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32) * 8
                pairs = np.stack([keys % max(len(vocabulary), 1), counts], axis=1).astype("<u4")
                bag = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(pairs.tobytes())])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_terms": words.counts.astype(np.int64), "bag": bag})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, n_terms long, bag binary")


def _weights(bags: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term, from how many documents hold it."""
    def count(batches):
        held = np.zeros(terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<u4").reshape(-1, 2)
            held += np.bincount(pairs[:, 0], minlength=terms)
        found = np.flatnonzero(held)
        yield pa.record_batch({"term": found.astype(np.int64), "documents": held[found]})

    held = np.zeros(terms, np.int64)
    # One row for each term of the items.
    for term, n in bags.select("bag").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        held[term] = n
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


def _classes(bags: DataFrame, top: int) -> DataFrame:
    """Distinct pairs of bag and length factor, each with its ``top`` smallest document ids."""
    keys = ["digest", "bag", "m"]
    # The hash comes first, so that bags are compared only where it is equal. Each task keeps no
    # more than ``top`` rows of a class before the shuffle.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    return (bags.where("doc_id is not null and octet_length(bag) > 0").select(F.xxhash64("bag", "m").alias("digest"), "bag", "m", "doc_id")
            .withColumn("place", place).where(F.col("place") <= top)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")).select("bag", "m", "doc_ids"))


def _best_classes(batches, weights: np.ndarray, holders: tuple[np.ndarray, ...], items: int, top: int):
    """Each item's ``top`` classes of a task by score, then smallest id."""
    scores = np.zeros((items, 0), np.int64)
    members = np.empty((items, 0, top), np.int64)
    step = max(64, _CELLS // max(items, 1))
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            ids = np.full((len(part), top), _NO_DOCUMENT)
            for i, own in enumerate(part.column("doc_ids").to_pylist()):
                ids[i, :len(own)] = own
            found = _scores(part, weights, holders, items)
            # Candidates in the order of their smallest id, so that a stable sort keeps it among equal scores.
            by_id = np.argsort(ids[:, 0], kind="stable")
            best = by_id[np.argsort(-found[:, by_id], axis=1, kind="stable")[:, :top]]
            scores = np.concatenate([scores, np.take_along_axis(found, best, axis=1)], axis=1)
            members = np.concatenate([members, ids[best]], axis=1)
            kept = np.lexsort((members[:, :, 0], -scores), axis=1)[:, :top]
            scores, members = np.take_along_axis(scores, kept, axis=1), np.take_along_axis(members, kept[:, :, None], axis=1)
    item, place = np.nonzero(scores > 0)
    yield pa.record_batch({"item": item.astype(np.int32), "score": scores[item, place],
                           "doc_id": pa.array([x[x < _NO_DOCUMENT] for x in members[item, place]], pa.list_(pa.int64()))})


def _scores(classes: pa.RecordBatch, weights: np.ndarray, holders: tuple[np.ndarray, ...], items: int) -> np.ndarray:
    """The score of every class (column) for every item (row)."""
    bags = classes.column("bag").to_pylist()
    term, tf = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64).T
    owner = np.repeat(np.arange(len(bags)), [len(x) // 8 for x in bags])
    added = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * classes.column("m").to_numpy()[owner]))
    order = np.argsort(term, kind="stable")
    used, begins = np.unique(term[order], return_index=True)
    scores = np.zeros((items, len(bags)), np.int64)
    first, item, repeats = holders
    for t, own in zip(used.tolist(), np.split(order, begins[1:]), strict=True):
        held = slice(first[t], first[t + 1])
        scores[item[held][:, None], owner[own]] += repeats[held][:, None] * added[own]
    return scores
