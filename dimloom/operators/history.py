"""Dated version histories (type-2 slowly changing dimensions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.parsing import integer_code_sort_key
from dimloom.operators.materialize import materialize
from dimloom.operators.sequence import with_position


# Times of one key from which its history is spread over many tasks.
LONG_HISTORY = 100_000


def version_history(records: DataFrame, key: list[str], at: str, values: list[str], purpose: str,
                    long_history: int = LONG_HISTORY, prefer: tuple[str, ...] = ()) -> DataFrame:
    """One row per version of each ``key``.

    ``records`` has one row per key and time ``at``, or several if ``prefer`` is given: then the row
    with the greatest ``prefer`` columns counts, and of equals the one with the greatest ``values``.
    Rows that follow each other in time and agree in all ``values`` make one version; null agrees only
    with null. Returns the key, the values, ``valid_from``, ``valid_to`` (the next version's start, null
    for the last) and ``is_current``.

    Each key's rows are ordered in one task, which takes one shuffle. Keys with more than
    ``long_history`` rows, such as a placeholder document, go another way (:func:`_spread_history`).
    ``records`` is read once to count its keys and once for the history, and once more if there are long keys.
    """
    def one_per_time(rows: DataFrame) -> DataFrame:
        if not prefer:
            return rows
        best = F.max(F.struct(*prefer, *values)).alias("_best")
        return rows.groupBy(*key, at).agg(best).select(*key, at, *(F.col(f"_best.{c}").alias(c) for c in values))

    counts = records.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > long_history)
    long_keys = materialize(counts.select(F.xxhash64(*key).alias("_long")), f"{purpose}_long_keys")
    rows = records.select(*key, at, *prefer, *values)
    if long_keys.isEmpty():
        return _grouped_history(one_per_time(rows.repartition(*key)), key, at, values)
    # So few keys can be this long that they fit every task. Hashes take less memory there than the keys;
    # a short key with the hash of a long one goes the other way too, to the same result.
    is_long = F.xxhash64(*key) == F.col("_long")
    short, long = (rows.join(F.broadcast(long_keys), is_long, how) for how in ("left_anti", "left_semi"))
    return _grouped_history(one_per_time(short.repartition(*key)), key, at, values).unionByName(
        _spread_history(one_per_time(long), key, at, values, purpose))


def _grouped_history(records: DataFrame, key: list[str], at: str, values: list[str]) -> DataFrame:
    """:func:`version_history` with all times of a key in one task."""
    order = Window.partitionBy(*key).orderBy(at)
    state = F.struct(F.lit(1), *values)
    starts = records.withColumn("_before", F.lag(state).over(order)).where(~state.eqNullSafe(F.col("_before")))
    return (starts.withColumn("valid_to", F.lead(at).over(order))
            .select(*key, *values, F.col(at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


def _spread_history(records: DataFrame, key: list[str], at: str, values: list[str], purpose: str) -> DataFrame:
    """:func:`version_history` with the times of a key spread over many tasks.

    The times are put in one global order with consecutive positions, and each row meets
    its predecessor, and each version start its successor, by joining on positions.
    """
    rows = with_position(records.select(*key, at, *values), [*key, at], f"{purpose}_times")
    state = F.struct(*key, *values)
    previous = rows.select((F.col("_pos") + 1).alias("_pos"), state.alias("_before"))
    starts = rows.join(previous, "_pos", "left").where(~state.eqNullSafe(F.col("_before"))).select(*key, at, *values)
    versions = with_position(starts, [*key, at], f"{purpose}_versions")
    following = versions.select((F.col("_pos") - 1).alias("_pos"), F.struct(*key).alias("_next"), F.col(at).alias("_next_at"))
    valid_to = F.when(F.struct(*key).eqNullSafe(F.col("_next")), F.col("_next_at"))
    return (versions.join(following, "_pos", "left")
            .select(*key, *values, F.col(at).alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")))


def catalog_history(conformed: DataFrame) -> DataFrame:
    """One row per version of each (group, label)'s code.

    Rows are first reduced to one code per (group, label, time), chosen as the lookup
    chooses; this map-side-combined step leaves one row per distinct time, so repeated
    lines cost nothing downstream. Consecutive times with the same code merge into one
    version.
    """
    per_time = (
        conformed.where(F.col(S.DESC).isNotNull() & F.col(S.CODE).isNotNull() & F.col(S.CREATED).isNotNull())
        .groupBy(F.col(S.GROUP).alias("group_id"), F.col(S.DESC).alias("label"), F.col(S.CREATED).alias("at"))
        .agg(F.max(integer_code_sort_key(S.CODE)).alias("_key"))
        .select("group_id", "label", "at", F.col("_key.text").alias("code"))
    )
    stored = materialize(per_time, "code_history_records")
    return version_history(stored, ["group_id", "label"], "at", ["code"], "code_history")
