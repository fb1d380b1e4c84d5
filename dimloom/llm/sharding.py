"""Cutting a corpus into shards of nearly equal bytes without parting equal texts.

Texts are ordered by hash, which cuts the corpus into small groups that hold all copies of a
text. The smallest shard capacity that suffices for the groups in order is found by binary
search, each candidate checked by filling shards greedily, and the cuts are made there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
# Bytes that a stored row takes besides its text.
ROW_BYTES = 8
# Texts fall into 2**16 groups, whose sizes the driver holds.
GROUP_BITS = 16
# Rows of a shard are numbered in 2**12 ranges.
_RANGE_BITS = 12


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each of at most ``shards`` runs of ``sizes`` ends, so that the largest run is smallest.

    >>> minimax_cuts([4, 1, 1, 4, 2], 3)
    [2, 4, 5]
    """
    def fill(capacity: int) -> list[int]:
        ends, held = [], 0
        for i, size in enumerate(sizes):
            if held and held + size > capacity:
                ends.append(i)
                held = 0
            held += size
        return [*ends, len(sizes)]

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(fill(middle)) <= shards else (middle + 1, high)
    return fill(low)


def plan_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each group. A group as large as an even share of what is left gets a shard
    of its own; the others are cut in order."""
    rest, plan, left = dict(sorted(sizes.items())), {}, sum(sizes.values())
    for group, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if len(plan) == shards - 1 or size * (shards - len(plan)) < left:
            break
        plan[group] = len(plan)
        left -= rest.pop(group)
    begin, first = 0, len(plan)
    groups = list(rest)
    for shard, end in enumerate(minimax_cuts(list(rest.values()), shards - first), first):
        plan |= dict.fromkeys(groups[begin:end], shard)
        begin = end
    return plan


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) with their ``size`` in bytes, ``shard`` and ``slot``.

    Shards hold nearly equal bytes. Equal texts share a shard, so where one text's copies hold more than
    a shard's share, their shard is larger and the others share the rest. Slots number the
    rows of a shard from 0 without gaps. A null text has no bytes; all null texts are equal. Columns of
    ``docs`` named ``size``, ``shard`` or ``slot`` are replaced.
    """
    group = F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS).cast("int")
    sized = docs.drop("size", "shard", "slot").withColumn("size", text_size(F.col("text"))).withColumn("_group", group)
    sizes = {r["_group"]: r["n"] for r in sized.groupBy("_group").agg(F.sum("size").alias("n")).collect()}
    plan = plan_shards(sizes, shards)
    # At most 2**16 pairs of numbers, whatever the size of the corpus.
    places = F.broadcast(docs.sparkSession.createDataFrame(list(plan.items()), "_group int, shard int"))
    return number_rows(sized.join(places, "_group").drop("_group"))


def number_rows(placed: DataFrame) -> DataFrame:
    """Add ``slot``: rows are counted by shard and range of ``doc_id`` hashes first, then numbered
    within each range, so no task gets a whole shard."""
    ranged = placed.withColumn("_part", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _RANGE_BITS))
    counts = ranged.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("shard", "_part", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")).alias("_before"))
    own = Window.partitionBy("shard", "_part").orderBy("doc_id")
    return (ranged.withColumn("_own", F.row_number().over(own) - 1).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_own")).drop("_part", "_own", "_before"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard below ``path``, which must not exist yet."""
    sharded.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)
