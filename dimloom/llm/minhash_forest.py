"""Near duplicates by a forest of sorted MinHash signatures.

A document's signature holds, for each of a family of hash functions, the smallest hash of its
word shingles. Two documents agree at a place with a chance equal to their similarity. The signature
is read in several orders, each beginning at another place. Documents that stand together
in one order, because they share a prefix, form a region and are candidates. A region that is too large for a task
is split by a longer prefix, so the depth follows how crowded a part of the order is. Its documents are also
compared in blocks with some that all blocks share, which joins near copies that a longer prefix tears apart.

Links are confirmed on whole shingle sets. Within a region, only documents outside its largest
group are compared further, so thousands of near copies need few comparisons.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.textarrays import Texts, Words, mix, slices
from dimloom.operators.graph import connected_components
from dimloom.operators.joins import broadcast_if_small
from dimloom.operators.materialize import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# Orders of the signature, and the places that candidates share at least. Two documents as similar
# as the limit share that many in none of the orders with a chance of (1 - 0.85**3)**16, or 1 in 4 million.
ORDERS, SHALLOWEST = 16, 3
# The longest prefix that splits a region.
DEEPEST = 8
# Shingles that one task compares at once.
TASK_SHINGLES = 2_000_000
# Sets of a region without a longer prefix that meet all others first.
HEADS = 8

_FACTORS = np.random.Generator(np.random.PCG64(85)).integers(1, 2**63, ORDERS * SHALLOWEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SETS = "doc_id long, n_shingles long, key binary"


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT,
                    task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Group documents through links between near duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link when the Jaccard
    similarity of their sets of ``shingle_words``-word shingles, with A-Z lower-cased, is at least
    ``similarity_percent``. A shorter text is one shingle. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (distinct), ``component_id``, the smallest ``doc_id`` reachable through links, and ``kept``, whether
    that is the document itself. A null or blank text has no shingles and links with nothing, as does a row
    without an id, whose ``component_id`` is null and which is kept. Repeated rows keep their count. An id should
    name one text; where it names several, their groups may join.
    """
    signed = materialize(_with_sets(docs, shingle_words, signature=True), "signatures")
    held = signed.where("doc_id is not null and n_shingles > 0")
    classes = materialize(held.groupBy("key", "n_shingles").agg(F.min("doc_id").alias("set_id"), F.first("signature").alias("signature")), "signature_classes")
    regions = materialize(_regions(classes, task_shingles), "signature_regions")
    wanted, _ = broadcast_if_small(materialize(regions.select(F.col("set_id").alias("doc_id")).distinct(), "signature_candidates"))
    sets = _with_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words, signature=False)
    # Another row of the same id may have another text.
    sets = materialize(sets.join(classes.select("key", F.col("set_id").alias("doc_id")), ["key", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
                       .select(F.col("doc_id").alias("set_id"), "shingles"), "shingle_sets")
    links = materialize(_links(regions, sets, similarity_percent, task_shingles), "signature_links")
    crowded = regions.where("deepest")
    if not crowded.isEmpty():
        links = links.unionByName(materialize(_links(_second_visits(crowded, links), sets, similarity_percent, task_shingles), "signature_links"))
    groups = _groups(links, classes.select(F.col("set_id").alias("node")))
    named = classes.join(groups, F.col("set_id") == F.col("node")).select("key", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.join(named, "key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    edges = links.select(F.col("one").alias("node"), F.col("one").alias("key")).unionByName(links.select(F.col("other").alias("node"), F.col("one").alias("key")))
    return connected_components(edges, nodes)


def shingle_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes."""
    words = Words.of(Texts.of(text), lower=True)
    at, hashes = words.windows(size)
    ends = np.searchsorted(at, words.first)
    found = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        found[i] = np.array([words.sequence(i)], np.uint64)
    return found


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096, None] * _FACTORS >> np.uint64(32)).min(axis=0))
    return least.astype("<u4").tobytes()


def _with_sets(docs: DataFrame, size: int, signature: bool) -> DataFrame:
    """Every document's number of shingles, a 128-bit hash of their set, and either their signature or the set."""
    made = "signature" if signature else "shingles"

    def read(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                keys = [b"".join(mix(own ^ np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (1, 2)) for own in sets]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": np.array([len(x) for x in sets], np.int64), "key": pa.array(keys, pa.binary()),
                                       made: pa.array([_signature(x) if signature else x.tobytes() for x in sets], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, f"{_SETS}, {made} binary")


def _regions(classes: DataFrame, task_shingles: int) -> DataFrame:
    """The members of every region, as ``region, set_id, n_shingles, block, blocks, deepest``.

    Regions begin with the shallowest prefix. Those of more than ``task_shingles`` are cut into blocks, each with the
    region's first sets in it, and also go on with a longer prefix, up to the deepest. Regions of
    equal members in several orders count once. There are at most as many large regions as
    the orders hold times ``task_shingles``, so their names can go to every task."""
    # Every order begins SHALLOWEST places after the one before and goes on from the start.
    prefix = F.expr(f"substring(concat(signature, signature), 1 + {4 * SHALLOWEST} * order, {4 * DEEPEST})")
    left = (classes.select("set_id", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
            .select("set_id", "n_shingles", "order", prefix.alias("prefix")))
    small, members, crowded = [], [], []
    for depth in range(SHALLOWEST, DEEPEST + 1):
        left = left.withColumn("region", F.xxhash64("order", F.substring("prefix", 1, 4 * depth)))
        sizes = materialize(left.groupBy("region").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"), F.min("set_id").alias("first"),
            F.sum(F.shiftright(F.xxhash64("set_id"), 24)).alias("members")).where("n > 1"), "region_sizes")
        large = F.col("shingles") > task_shingles
        small.append(sizes.where(~large))
        members.append(left.select("region", "set_id", "n_shingles"))
        if sizes.where(large).isEmpty():
            break
        blocks = F.ceil(2 * F.col("shingles") / task_shingles).cast("int").alias("blocks")
        left = left.join(F.broadcast(sizes.where(large).select("region", blocks)), "region")
        crowded.append(_with_heads(left.select("region", "set_id", "n_shingles", "blocks", F.lit(depth == DEEPEST).alias("deepest"))))
        left = left.drop("blocks")
    once = reduce(DataFrame.unionByName, small).groupBy("n", "shingles", "first", "members").agg(F.min("region").alias("region")).select("region")
    found = reduce(DataFrame.unionByName, members).join(once, "region").select(
        "*", F.lit(1).alias("blocks"), F.lit(False).alias("deepest"), F.lit(0).alias("block"))
    return reduce(DataFrame.unionByName, crowded, found)


def _with_heads(members: DataFrame) -> DataFrame:
    """The members of large regions in their blocks, and some of each region in all of its blocks."""
    salt = F.pmod(F.xxhash64("set_id"), F.lit(HEADS))
    heads = members.groupBy("region", "blocks", "deepest", salt).agg(F.min(F.struct("set_id", "n_shingles")).alias("head"))
    return _own_blocks(members).unionByName(_all_blocks(heads.select("region", "head.*", "blocks", "deepest"))).distinct()


def _own_blocks(members: DataFrame) -> DataFrame:
    return members.withColumn("block", F.pmod(F.xxhash64("set_id", "region"), F.col("blocks")).cast("int"))


def _all_blocks(members: DataFrame) -> DataFrame:
    return members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))


def _second_visits(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """The blocks of the ``crowded`` regions, with all sets in each that are outside the region's largest group.

    Two sets that were never in one block are then either compared or in that group."""
    members = crowded.drop("block").distinct()
    grouped = materialize(members.join(_groups(links, members.select(F.col("set_id").alias("node")).distinct()), F.col("set_id") == F.col("node")).drop("node"), "region_groups")
    sizes = grouped.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("region").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    rest = grouped.join(F.broadcast(largest), "region").where("component != largest").select(*members.columns)
    return _own_blocks(members).unionByName(_all_blocks(rest)).distinct()


def _links(regions: DataFrame, sets: DataFrame, percent: int, task_shingles: int) -> DataFrame:
    """Links ``one, other`` that connect what all links within the blocks of ``regions`` connect."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("region", "ascending"), ("block", "ascending"), ("set_id", "ascending")])
        ids, data = table["set_id"].to_numpy(), table["shingles"].to_pylist()
        keys = np.stack([table["region"].to_numpy(), table["block"].to_numpy()])
        begins = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        found = [ids[a + connecting_links([np.frombuffer(x, np.uint64) for x in data[a:b]], percent)]
                 for a, b in zip(begins, np.append(begins[1:], len(ids)), strict=True)]
        one, other = np.concatenate(found).T
        return pa.table({"one": one, "other": other})

    total = regions.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // task_shingles)
    return (regions.join(sets, "set_id").groupBy(F.pmod(F.xxhash64("region", "block"), F.lit(tasks)).alias("task"))
            .applyInArrow(lambda _, table: compare(table), "one long, other long").distinct())


def connecting_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of places in ``sets`` whose similarity reaches ``percent``, enough to connect what all such pairs connect.

    One set after the other is compared with all, until the sets not yet compared are all in one group.
    Those most like the sets before them come first, as they are likely to link most."""
    sizes = np.array([len(x) for x in sets], np.int64)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    ranked, owners = tokens[order], np.repeat(np.arange(len(sets)), sizes)[order]
    group, done, near = np.arange(len(sets)), np.zeros(len(sets), bool), np.zeros(len(sets))
    found = []
    while True:
        waiting = np.flatnonzero(~done & (group != np.bincount(group).argmax()))
        if not len(waiting):
            return np.array(found, np.int64).reshape(-1, 2)
        one = waiting[near[waiting].argmax()]
        low, high = np.searchsorted(ranked, sets[one], "left"), np.searchsorted(ranked, sets[one], "right")
        width = high - low
        shared = np.bincount(owners[np.arange(width.sum()) + np.repeat(low - (np.cumsum(width) - width), width)], minlength=len(sets))
        union = sizes + sizes[one] - shared
        near += shared / union
        done[one] = True
        linked = np.flatnonzero(100 * shared >= percent * union)
        joined, first = np.unique(group[linked], return_index=True)
        found += [(one, linked[i]) for g, i in zip(joined, first, strict=True) if g != group[one]]
        group[np.isin(group, joined)] = group[one]
