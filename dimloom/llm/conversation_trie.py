"""The trie of conversations that begin with the same turns, with totals of every subtree.

A node stands for a distinct sequence of first turns. It is named by a polynomial hash of the
sequence, so the nodes of a conversation are the running sums of one scan over its turns, and
equal beginnings meet in one grouping, however many conversations share them.

Totals are summed by centroid decomposition. The centroid of a component is the deepest node
that still holds half of it. Taking it out leaves the part above and one part below each child,
none larger than half. What the centroid's subtree holds in the component is added to every
node on the way from it to the top, and the parts are split in turn, so a chain of any length takes as
many rounds as its logarithm. Components that fit one task are split further there.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.materialize import materialize

# Turns below a node, repeats counted, that one task sums at once.
TASK_TURNS = 20_000
_BASES = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)
_MASK = 2**64 - 1
_ROOT = bytes(16)
_NO_ENDS = hashlib.sha256().hexdigest()
_TURNS = "conv_id long, part int, place long, sums binary, before binary, chars long"
_PATHS = "conv_id long, depth long, node binary, parent binary, chars long"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (``role``, ``text``), the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name more of them in ``conv_id``, which then have no turns. Turns are ordered by ``turn``, null
    first; where it repeats, by a hash of the content, so repeated rows are turns of their own. A null role or text counts as
    empty, and rows without ``conv_id`` are left out. No conversation gives no rows.

    Returns ``conv_id``, the smallest that begins with the sequence, ``depth``, the number of turns,
    ``parent_conv_id``, the ``conv_id`` of the sequence without its last turn, ``n_convs``, the conversations that
    begin with it, and ``n_children``. Summed over the node and all below it: ``n_leaves``, nodes without children, and ``saved_chars``,
    the characters of a node's last text times the conversations beyond the first. ``ends_sha256`` digests the ids of the
    conversations that end there, ascending and joined by commas.
    """
    paths = _paths(turns)
    ends = paths.select("conv_id", "depth", "node")
    if conversations is not None:
        ends = ends.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("node")))
    ends = materialize(ends.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.*"), "trie_ends")
    roots = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("node"),
                        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"))
    paths = materialize(paths.unionByName(roots), "trie_paths")
    nodes = materialize(_nodes(paths, ends), "trie_nodes")
    summed = _in_tasks(_split_large(nodes, paths, task_turns), task_turns)
    return summed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                         F.col("saved").alias("saved_chars"), "ends_sha256")


def _powers(length: int) -> np.ndarray:
    """Powers 0 to ``length`` - 1 of both bases, modulo 2**64."""
    steps = np.tile(_BASES, (max(length, 1), 1))
    steps[0] = 1
    return np.cumprod(steps, axis=0)


def _packed(values: np.ndarray) -> pa.Array:
    """Rows of two 64-bit numbers as 16 bytes each."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(values), [None, pa.py_buffer(np.ascontiguousarray(values).tobytes())]).cast(pa.binary())


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _paths(turns: DataFrame) -> DataFrame:
    """The node that each turn of each conversation leads to, and the node before it.

    Turns are sorted over all tasks, so a very long conversation spreads over several. Each task sums its
    own turns; a conversation that began in an earlier task then gets what came before."""
    def scan(batches):
        part, last, count, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if not len(ids):
                continue
            fresh = np.concatenate([[ids[0] != last], ids[1:] != ids[:-1]])
            begins = np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))
            goes_on = np.cumsum(fresh) == 0
            place = np.arange(len(ids)) - begins + np.where(goes_on, count, 0)
            terms = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("one", "two")], axis=1) * _powers(int(place.max()) + 1)[place]
            running = np.cumsum(terms, axis=0)
            sums = running - (running - terms)[begins] + np.where(goes_on[:, None], total, np.uint64(0))
            last, count, total = ids[-1], int(place[-1]) + 1, sums[-1]
            yield pa.record_batch({"conv_id": ids, "part": np.full(len(ids), part, np.int32), "place": place + 1, "sums": _packed(sums),
                                   "before": _packed(sums - terms), "chars": batch.column("chars")})

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "one", "two"]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
        F.length(text).cast("long").alias("chars"))
    scanned = materialize(hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "one", "two", "chars")
                          .mapInArrow(scan, _TURNS), "trie_turns")
    carried = _carried(scanned)

    def finish(batches):
        for batch in batches:
            ids, parts, depth = (batch.column(c).to_numpy() for c in ("conv_id", "part", "place"))
            depth, ends = depth.copy(), [_unpacked(batch.column(c)).copy() for c in ("sums", "before")]
            for part in set(np.unique(parts).tolist()) & set(carried):
                conv_id, count, before = carried[part]
                mine = (parts == part) & (ids == conv_id)
                depth[mine] += count
                factors = np.array([pow(int(b), count, 2**64) for b in _BASES], np.uint64)
                for sums in ends:
                    sums[mine] = sums[mine] * factors + np.array(before, np.uint64)
            yield pa.record_batch({"conv_id": ids, "depth": depth, "node": _packed(ends[0]), "parent": _packed(ends[1]), "chars": batch.column("chars")})

    return scanned.mapInArrow(finish, _PATHS)


def _carried(scanned: DataFrame) -> dict[int, tuple[int, int, tuple[int, int]]]:
    """For each task that begins within a conversation: its id, and the number and sums of the turns before.

    Reads one row per task."""
    last = F.max(F.struct("conv_id", "place", "sums")).alias("last")
    found, running = {}, None
    for part, first, end in scanned.groupBy("part").agg(F.min("conv_id"), last).sort("part").collect():
        sums = tuple(np.frombuffer(bytes(end["sums"]), np.uint64).tolist())
        now = (end["conv_id"], end["place"], sums)
        if running and running[0] == first:
            found[part] = running
            if end["conv_id"] == first:
                _, count, before = running
                now = (first, count + end["place"], tuple((b + s * pow(int(x), count, 2**64)) & _MASK for b, s, x in zip(before, sums, _BASES, strict=True)))
        running = now
    return found


def _nodes(paths: DataFrame, ends: DataFrame) -> DataFrame:
    """Every node with what it holds itself, and the turns of its members from it on as ``weight``."""
    length = ends.select("conv_id", F.col("depth").alias("length"))
    nodes = paths.join(length, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = materialize(nodes, "trie_own")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "node", "left").join(_end_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"), "weight",
                    F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("own")))


def _end_digests(ends: DataFrame) -> DataFrame:
    """The digest of the ids that end at each node. Tasks first join runs of ids to one text each; a digest
    then reads the texts of its node in order and holds one at a time."""
    def join_runs(batches):
        for batch in batches:
            rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            runs = [(node, [i for _, i in own]) for node, own in groupby(rows, itemgetter(0))]
            yield pa.record_batch({"node": pa.array([n for n, _ in runs], pa.binary()), "first": pa.array([x[0] for _, x in runs], pa.int64()),
                                   "ids": pa.array([",".join(map(str, x)) for _, x in runs], pa.string())})

    def digest(batches):
        rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True))
        for node, own in groupby(rows, itemgetter(0)):
            state = hashlib.sha256(next(own)[1].encode())
            for _, ids in own:
                state.update(b"," + ids.encode())
            yield node, state.hexdigest()

    def digests(batches):
        found = digest(batches)
        while rows := [row for _, row in zip(range(10_000), found, strict=False)]:
            nodes, values = zip(*rows, strict=True)
            yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(values, pa.string())})

    runs = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(join_runs, "node binary, first long, ids string"))
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")


def _split_large(nodes: DataFrame, paths: DataFrame, task_turns: int) -> DataFrame:
    """Take centroids out of every component of more than ``task_turns`` turns, until none is left.

    Adds ``top``, the topmost node of a node's component, which is null for centroids, and
    ``leaves`` and ``saved``, the sums so far of what was taken out below the node. There are at most as many large
    components as the whole table has times ``task_turns``, so their centroids can go to every task."""
    state = nodes.withColumns({"top": F.lit(_ROOT), "leaves": F.lit(0).cast("long"), "saved": F.lit(0).cast("long")})
    settled = None
    while True:
        large = materialize(state.groupBy("top").agg(F.max("weight").alias("total")).where(F.col("total") > task_turns), "trie_large")
        if large.isEmpty():
            return state if settled is None else state.unionByName(settled)
        done, state = _take_centroids(state, paths, large)
        settled = done if settled is None else settled.unionByName(done)


def _take_centroids(state: DataFrame, paths: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The centroids of the ``large`` components with their final sums, and all other nodes in their new components."""
    columns = state.columns
    centroids = materialize(
        state.join(F.broadcast(large), "top").where(2 * F.col("weight") >= F.col("total")).groupBy("top")
        .agg(F.max(F.struct("depth", "node", "conv_id", "weight")).alias("c")).select("top", "c"), "trie_centroids")
    # A node lies below the centroid if its conversations pass through a child of it.
    children = (paths.join(F.broadcast(centroids.select((F.col("c.depth") + 1).alias("depth")).distinct()), "depth", "left_semi")
                .select(F.col("conv_id"), F.col("depth").alias("at"), F.col("node").alias("child"), F.col("parent").alias("via")))
    here = state.join(F.broadcast(centroids), "top", "left").withColumn("at", F.when(F.col("depth") > F.col("c.depth"), F.col("c.depth") + 1))
    below = F.col("via") == F.col("c.node")
    placed = materialize(here.join(children, ["conv_id", "at"], "left").withColumn("child", F.when(below, F.col("child"))).select(*columns, "c", "child"),
                         "trie_placed")
    within = F.col("child").isNotNull() | (F.col("node") == F.col("c.node"))
    taken = placed.where(within).groupBy("top").agg(F.sum("leaf").alias("add_leaves"), F.sum("own").alias("add_saved"))
    above = (paths.join(F.broadcast(centroids.select("top", "c", F.col("c.conv_id").alias("conv_id"))), "conv_id")
             .where(F.col("depth") <= F.col("c.depth")).select("node", "top", F.col("c.weight").alias("less")).join(F.broadcast(taken), "top"))
    added = placed.join(above, ["node", "top"], "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("add_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("add_saved", F.lit(0)),
        "weight": F.col("weight") - F.coalesce("less", F.lit(0)), "top": F.coalesce("child", "top")})
    moved = materialize(added, "trie_split")
    centre = F.coalesce(F.col("node") == F.col("c.node"), F.lit(False))
    return moved.where(centre).withColumn("top", F.lit(None).cast("binary")).select(*columns), moved.where(~centre).select(*columns)


def _in_tasks(state: DataFrame, task_turns: int) -> DataFrame:
    """Finish the sums of all components, several in one task."""
    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("depth")
        tops, nodes = table["top"].to_pylist(), table["node"].to_pylist()
        places = {node: i for i, node in enumerate(nodes)}
        parents = [places.get(p, -1) for p in table["parent"].to_pylist()]
        parents = [p if p >= 0 and tops[p] == top else -1 for p, top in zip(parents, tops, strict=True)]
        for name, own in (("leaves", "leaf"), ("saved", "own")):
            sums = np.array(subtree_sums(parents, table[own].to_pylist()), np.int64) + table[name].to_numpy()
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(sums))
        return table

    open_nodes = state.where("top is not null")
    tasks = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, (open_nodes.count()) // task_turns)
    return (open_nodes.groupBy(F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task")).applyInArrow(lambda _, table: finish(table), state.schema)
            .unionByName(state.where("top is null")))


def subtree_sums(parents: list[int], values: list[int]) -> list[int]:
    """The sum of ``values`` over each node and all below it, by centroid decomposition.

    ``parents`` holds the place of each node's parent, which comes before it, or -1."""
    sums = [0] * len(parents)
    piece_of = list(range(len(parents)))
    by_top: dict[int, list[int]] = {}
    for v, parent in enumerate(parents):
        if parent >= 0:
            piece_of[v] = piece_of[parent]
        by_top.setdefault(piece_of[v], []).append(v)
    pieces, pending = len(parents), list(by_top.values())
    while pending:
        piece = pending.pop()
        own = piece_of[piece[0]]
        size = dict.fromkeys(piece, 1)
        for centre in reversed(piece):
            if 2 * size[centre] >= len(piece):
                break
            size[parents[centre]] += size[centre]
        total, above, below = values[centre], [], {}
        for v in piece:
            parent = parents[v]
            if v == centre:
                continue
            if parent == centre:
                piece_of[v], below[pieces] = pieces, [v]
                pieces += 1
            elif parent >= 0 and piece_of[parent] in below:
                piece_of[v] = piece_of[parent]
                below[piece_of[v]].append(v)
            else:
                above.append(v)
                continue
            total += values[v]
        piece_of[centre] = -1
        v = centre
        while v >= 0 and (v == centre or piece_of[v] == own):
            sums[v] += total
            v = parents[v]
        pending += [x for x in (above, *below.values()) if x]
    return sums
