"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes of its columns, that is copied to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class SideSize:
    rows: int
    bytes: int

    def fits(self, max_rows: int, max_bytes: int) -> bool:
        return self.rows <= max_rows and self.bytes <= max_bytes


def size_metrics(df: DataFrame) -> list[Column]:
    """Aggregates giving the row count (``rows``) and the summed size of every value
    (``bytes``) of ``df``."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    total = sizes[0] if len(sizes) == 1 else sum(sizes[1:], sizes[0])
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(total), F.lit(0)).alias("bytes")]


def measure(df: DataFrame) -> SideSize:
    """Exact row count and the summed size of every value, in one aggregation.

    The aggregation runs map-side first, so only one small row per task is shuffled.
    """
    row = df.agg(*size_metrics(df)).first()
    return SideSize(int(row["rows"]), int(row["bytes"]))


def broadcast_if_fits(df: DataFrame, size: SideSize, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Like :func:`broadcast_if_small`, for a side whose size is already known."""
    if size.fits(max_rows, max_bytes):
        return F.broadcast(df), True
    return df, False


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its measured size is within the bounds.

    Returns the DataFrame to join with and whether it is broadcast. A side that is too
    large is returned unmarked: the join then shuffles both sides on the key, and adaptive
    execution splits partitions of hot keys.
    """
    return broadcast_if_fits(df, measure(df), max_rows, max_bytes)


# A key is hot when it holds more than this share of a side's rows; there are then at
# most 1 / share hot keys, which bounds what is broadcast for them.
HOT_KEY_SHARE = 1e-4


def hot_keys_from_counts(counts: DataFrame, key: str, count: str, share: float | None = None,
                         total: int | None = None) -> DataFrame:
    """Keys whose row count exceeds ``share`` of all rows, from a table of per-key counts.

    At most ``1 / share`` keys qualify, so the result is safe to broadcast. The share
    defaults to :data:`HOT_KEY_SHARE`; ``total``, the number of rows, is summed from the
    counts unless given.
    """
    share = HOT_KEY_SHARE if share is None else share
    if total is None:
        total = counts.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    return counts.where(F.col(count) > F.lit(total * share)).select(key)


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str,
                            hot: DataFrame) -> DataFrame:
    """Join ``big`` to ``small`` (unique keys) on ``key``, with hot keys taken apart.

    Rows of ``big`` whose key is in ``hot`` (a bounded set of keys) meet a broadcast copy
    of the matching ``small`` rows, so no task receives all rows of a hot key. The other
    rows join by shuffle as usual. ``how`` is ``inner`` or ``left``.
    """
    hot_b = F.broadcast(hot.select(key).distinct())
    small_hot = F.broadcast(small.join(hot_b, key, "left_semi"))
    big_hot = big.join(hot_b, key, "left_semi").join(small_hot, key, how)
    big_cold = big.join(hot_b, key, "left_anti").join(small.join(hot_b, key, "left_anti"), key, how)
    return big_hot.unionByName(big_cold)
