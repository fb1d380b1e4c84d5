"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Golden-ratio points, which fill the unit interval evenly at
every length, are looked up in the cumulative weights of the sources, so any stretch of slots
holds the sources in nearly their target shares. Each source's documents, in shuffled order,
are cut into blocks of equal size; its first slot takes its first block, and so on, beginning
again after the last.

Sources with small targets have a schedule of their own, word by word, in which whole blocks would be too coarse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.operators.joins import broadcast_if_small
from dimloom.operators.materialize import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 100
# Blocks in the target of a source from which it is scheduled by blocks, not by words.
MIN_BLOCKS = 100
# A source's shuffled order is numbered in 2**12 ranges, the schedule in ranges of 2**16 slots.
_RANGE_BITS, _SLOT_BITS = 12, 16

# The golden ratio's fraction as a multiple of 2**-31, so that points are exact integers.
_GOLDEN, _UNIT_BITS = 1327217885, 31
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; none for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> list[float]:
    """How much of each source the mix takes: shares of the total by repeating ``weights``, where
    no source gives more than ``most`` times its size and others take over the excess by weight."""
    parts = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = left / sum(parts[i] for i in free)
        full = {i for i in free if share * parts[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share * parts[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def source_targets(sized: DataFrame) -> list[tuple[str | None, int, float]]:
    """Name, size and target of each source of ``sized`` (``source``, ``size``), by code point, null
    last. The driver holds one such row per source."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    return [(r["source"], r["size"], target) for r, target in zip(rows, target_sizes([r["size"] for r in rows]), strict=True)]


def _running_total(rows: DataFrame, key: str, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over the rows of equal ``key`` that come earlier.

    ``rows`` has a column ``part`` that cuts each key's order into many ranges. Ranges are summed
    up first and numbered within, so no task gets all rows of a large key."""
    sums = rows.groupBy(key, "part").agg(F.sum(amount).alias("_n"))
    ranges = Window.partitionBy(key).orderBy("part")
    sums = sums.select(key, "part", (F.sum("_n").over(ranges) - F.col("_n")).alias("_earlier"))
    own = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_own", F.sum(amount).over(own) - F.col(amount)).join(sums, [key, "part"])
            .withColumn("before", F.col("_earlier") + F.col("_own")).drop("_own", "_earlier", "part"))


def block_uses(spark: SparkSession, sources: dict[int, tuple[str | None, int, float]], block_words: int) -> DataFrame:
    """How often one schedule of the numbered ``sources`` takes each block: ``source_no``, ``block``, ``times``."""
    slots = round(sum(target for *_, target in sources.values()) / block_words)
    total, upto, ends = sum(target for *_, target in sources.values()) or 1, 0.0, []
    for *_, target in sources.values():
        upto += target
        ends.append(round(upto / total * 2**_UNIT_BITS))
    blocks = [-(-size // block_words) for _, size, _ in sources.values()]
    point = F.pmod(F.pmod(F.col("slot"), F.lit(2**_UNIT_BITS)) * _GOLDEN, F.lit(2**_UNIT_BITS))
    numbers, held = F.array(*map(F.lit, sources)), F.array(*(F.lit(n).cast("long") for n in blocks))
    schedule = spark.range(slots).select(
        F.col("id").alias("slot"), F.lit(1).alias("one"), F.shiftright("id", _SLOT_BITS).alias("part")).withColumn(
        "place", F.size(F.filter(F.array(*(F.lit(x).cast("long") for x in ends)), lambda end: end <= point)))
    ranked = (_running_total(schedule, "place", ["slot"], "one")
              .select("before", F.get(numbers, F.col("place")).alias("source_no"), F.get(held, F.col("place")).alias("blocks")))
    # Rounding may give a full source a slot too many.
    return (ranked.where(F.col("before") < MAX_REPEATS * F.col("blocks"))
            .groupBy("source_no", F.pmod("before", "blocks").alias("block")).agg(F.count(F.lit(1)).alias("times")))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, ``target`` (its source's) and
    ``taken``, the words that the mix takes from it, repeats counted, at most three times its
    size. A null source is one of its own. A null or blank text has size 0 and gives nothing.
    Runs with the same ``seed`` agree.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")).alias("place")), "mix_sizes")
    sources = source_targets(sized)
    if not sources:
        return sized.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.lit(0).cast("long").alias("taken"))
    units = [block_words if target >= MIN_BLOCKS * block_words else 1 for *_, target in sources]
    uses = reduce(DataFrame.unionByName, (
        block_uses(spark, {i: row for i, row in enumerate(sources) if units[i] == unit}, unit) for unit in sorted(set(units))))
    numbers = spark.createDataFrame([(i, *row, unit) for i, (row, unit) in enumerate(zip(sources, units, strict=True))],
                                    "source_no int, name string, source_size long, target double, unit long")
    numbers, _ = broadcast_if_small(numbers)
    numbered = sized.join(numbers, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    columns = ["doc_id", "size", "source_size", "target"]
    empty = numbered.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    placed = _running_total(numbered.where("size > 0").withColumn("part", F.shiftright("place", 64 - _RANGE_BITS)),
                            "source_no", ["place", "doc_id"], "size")
    first, last, unit = F.col("before"), F.col("before") + F.col("size"), F.col("unit")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(first / unit), F.floor((last - 1) / unit))))
    words = F.least(last, (F.col("block") + 1) * unit) - F.greatest(first, F.col("block") * unit)
    taken = (pieces.withColumn("words", words).join(uses, ["source_no", "block"], "left")
             .groupBy("source_no", "before", *columns).agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken")))
    return taken.select(*columns, "taken").unionByName(empty)
