"""Consecutive row numbers over a global order, without gathering any group in one task.

A window ordered within one key sends every row of that key to one task. Here the rows
are sorted globally instead: the sort range-partitions on the whole ordering, so the rows
of one hot key spread over many tasks. Each row then gets its position in the global
order from its partition's offset (a running total over one small row per partition)
and its place within the partition. Neighbours are found by equi-joins on positions,
which are unique, so no join meets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.materialize import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits and the
# record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def with_position(df: DataFrame, order: list[str], purpose: str, column: str = "_pos") -> DataFrame:
    """``df`` sorted by ``order`` with a consecutive 0-based position column.

    The sorted rows are stored in the shared folder before positions are taken, because
    the sort's partition bounds come from a sample: every later use must see the same
    layout. Positions are then a deterministic function of the stored rows.
    """
    sorted_rows = df.sort(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    stored = materialize(sorted_rows, f"{purpose}_sorted")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    # One row per partition: a running total over a table as small as the partition count.
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    positioned = stored.join(F.broadcast(offsets), "_part").withColumn(column, F.col("_offset") + within)
    return positioned.drop("_part", "_mono", "_offset")
