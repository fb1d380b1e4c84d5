"""Stored snapshots of a keyed dimension, and what changed from one to the next.

A snapshot is stored in buckets of its key, with a tree of checksums beside it: one for every leaf,
a share of a bucket, and from those one for the bucket. Two snapshots are compared from the top, and
only buckets with different checksums are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans.keyed import KEY

BUCKETS = 64
# Leaves in each bucket.
LEAVES = 256


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of a row that tells null from every value."""
    return F.xxhash64(F.lit(seed), *(part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))))


def write_snapshot(dimension: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store ``dimension``, one row per document, at ``path``, which must not exist yet.

    Snapshots to be compared need the same number of ``buckets``."""
    columns = sorted(dimension.columns)
    leaf = F.pmod(F.xxhash64(KEY), F.lit(buckets * LEAVES)).cast("int")
    placed = dimension.withColumn("leaf", leaf).withColumn("bucket", F.floor(F.col("leaf") / LEAVES).cast("int"))
    placed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/rows")
    stored = dimension.sparkSession.read.schema(placed.schema).parquet(f"{path}/rows")
    sums = [F.bit_xor(_row_hash(columns, seed)).alias(f"sum_{seed}") for seed in (1, 2)]
    stored.groupBy("bucket", "leaf").agg(F.count(F.lit(1)).alias("rows"), *sums).write.parquet(f"{path}/checksums")


def _different(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` whose checksums are not the same in both snapshots."""
    def summed(sums: DataFrame, name: str) -> DataFrame:
        return sums.groupBy(*keys).agg(F.struct(F.sum("rows"), F.bit_xor("sum_1"), F.bit_xor("sum_2")).alias(name))

    return summed(old, "a").join(summed(new, "b"), keys, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(*keys)


def snapshot_diff(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """The documents that differ between two stored snapshots.

    ``change`` is ``added``, ``removed`` or ``changed``; for the last, ``changed_columns`` lists the columns whose values differ,
    in the order of their names. Null equals null only.
    """
    sums = [spark.read.parquet(f"{path}/checksums") for path in (old_path, new_path)]
    # At most one small number per bucket: the folders to read.
    buckets = sorted(row[0] for row in _different(*sums, ["bucket"]).collect())
    leaves = F.broadcast(_different(*(s.where(F.col("bucket").isin(buckets)) for s in sums), ["bucket", "leaf"]).select("leaf"))
    old, new = (spark.read.parquet(f"{path}/rows").where(F.col("bucket").isin(buckets)).join(leaves, "leaf", "left_semi").drop("leaf", "bucket")
                for path in (old_path, new_path))
    columns = sorted(c for c in old.columns if c != KEY)
    rows = (side.select(KEY, F.struct(*columns).alias(name)) for side, name in ((old, "a"), (new, "b")))
    both = next(rows).join(next(rows), KEY, "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    return (both.select(KEY, change.alias("change"), F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
