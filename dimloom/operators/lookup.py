"""Catalog lookups: one code per label, and swapping labels for codes in user columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import schemas as S
from dimloom.functions.parsing import integer_code_sort_key
from dimloom.operators.joins import HOT_KEY_SHARE, broadcast_if_fits
from dimloom.operators.materialize import materialize, materialize_measured

LABEL = "label"
CODE = "code"


def _usable(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col(S.DESC).isNotNull() & F.col(S.CODE).isNotNull())


def _winner() -> F.Column:
    """Preference among rows of one label: latest time, then integer over non-integer
    codes and the larger integer, then the greatest code text."""
    return F.max(F.struct(F.col(S.CREATED).alias("at"), integer_code_sort_key(S.CODE).alias("key")))


def lookup_build_all_groups(conformed: DataFrame) -> DataFrame:
    """One code per (group, label) over conformed catalog rows.

    Labels are exact text. Rows with a null label or code are ignored, and repeated lines
    do not change the choice. The reduction is a grouped maximum, combined map-side
    before the shuffle, so a label with many rows costs one row per task.
    """
    return (
        _usable(conformed)
        .groupBy(S.GROUP, S.DESC)
        .agg(_winner().alias("best"))
        .select(
            F.col(S.GROUP).alias("group_id"),
            F.col(S.DESC).alias(LABEL),
            F.col("best.key.text").alias(CODE),
        )
    )


def lookup_build(conformed: DataFrame, group_id: int = S.RATING_GROUP) -> DataFrame:
    """One code per label of one catalog group; the group is restricted first."""
    one_group = conformed.where(F.col(S.GROUP) == F.lit(group_id))
    return lookup_build_all_groups(one_group).select(LABEL, CODE)


def lookup_by_day(conformed: DataFrame, asked: DataFrame, group_id: int = S.RATING_GROUP) -> DataFrame:
    """The code that each day's lookup gives a label: ``label``, ``day``, ``code``, null for none.

    ``asked`` names the labels and days. A day's lookup covers the rows up to its end. Rows and
    questions are reduced to one per label and day first, so a label's window holds as many rows as there are days.
    """
    known = (_usable(conformed).where(F.col(S.GROUP) == F.lit(group_id))
             .groupBy(F.col(S.DESC).alias(LABEL), F.to_date(S.CREATED).alias("day")).agg(_winner().alias("best")))
    days = asked.select(LABEL, "day").distinct().withColumn("asked", F.lit(True)).join(known, [LABEL, "day"], "full")
    up_to_day = Window.partitionBy(LABEL).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("best", F.max("best").over(up_to_day)).where("asked")
            .select(LABEL, "day", F.col("best.key.text").alias(CODE)))


def recode_columns(df: DataFrame, lookup: DataFrame, columns: Iterable[str],
                   label: str = LABEL, code: str = CODE) -> DataFrame:
    """Swap values equal to a lookup label, byte for byte, for that label's code.

    ``lookup`` must hold unique labels (see :func:`lookup_build`), so each join is
    many-to-one and the row count never changes. Other values and nulls stay. Each
    column is swapped once. The lookup is stored once in the shared folder; a lookup of
    checked small size is then broadcast, so the recoded table is not shuffled, and a
    larger one is joined by shuffle with its hot labels taken apart.
    """
    columns = list(columns)
    original = df.columns
    # Stored once, and measured while stored: every column's join reads the stored pairs
    # instead of recomputing the lookup from the catalogs.
    pairs, size = materialize_measured(
        lookup.select(F.col(label).alias("_label"), F.col(code).alias("_code")), "recode_lookup")
    pairs, small = broadcast_if_fits(pairs, size)
    if not small:
        return _recode_by_shuffle(df, pairs, columns)
    out = df
    for i, name in enumerate(columns):
        side = pairs.select(F.col("_label").alias(f"_label_{i}"), F.col("_code").alias(f"_code_{i}"))
        out = out.join(side, F.col(name) == F.col(f"_label_{i}"), "left").withColumn(
            name, F.coalesce(f"_code_{i}", name)).drop(f"_label_{i}", f"_code_{i}")
    return out.select(*original)


def _recode_by_shuffle(df: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """Recode through a lookup too large to broadcast.

    Values held by a large share of the rows are found for all columns in one pass and
    stored with their codes, a bounded table. The rows then meet each column's hot pairs
    through a broadcast copy and all other pairs by shuffle. There, rows whose value is hot
    or null are spread over many partitions and match nothing, so no task receives all rows of one
    value, and the table is read twice however many columns there are.
    """
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("_at"), F.col(name).alias("_label"))
                                 for i, name in enumerate(columns))))
    counts = df.select(values.alias("_v")).select("_v.*").groupBy("_at", "_label").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts, "recode_values")
    rows = (counts.agg(F.sum("_n")).first()[0] or 0) // max(len(columns), 1)
    hot = counts.where(F.col("_label").isNotNull() & (F.col("_n") > HOT_KEY_SHARE * rows)).select("_at", "_label")
    hot = materialize(hot.join(pairs, "_label", "left"), "recode_hot_pairs")
    original, out = df.columns, df.withColumn("_spread", F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) + 1)
    for i, name in enumerate(columns):
        mine = hot.where(F.col("_at") == i).select(F.col("_label").alias("_hot"), F.col("_code").alias("_hot_code"))
        rest = pairs.select(F.col("_label").alias("_cold"), F.col("_code").alias("_cold_code"), F.lit(0).cast("long").alias("_zero"))
        out = out.join(F.broadcast(mine), F.col(name) == F.col("_hot"), "left")
        apart = F.col("_hot").isNotNull() | F.col(name).isNull()
        out = out.withColumn("_key", F.when(apart, "").otherwise(F.col(name))).withColumn(
            "_salt", F.when(apart, F.col("_spread")).otherwise(0))
        out = out.join(rest, (F.col("_key") == F.col("_cold")) & (F.col("_salt") == F.col("_zero")), "left").withColumn(
            name, F.coalesce("_hot_code", "_cold_code", name)).drop(
            "_hot", "_hot_code", "_key", "_salt", "_cold", "_cold_code", "_zero")
    return out.select(*original)


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns of ``df``, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def recode_all_strings(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """:func:`recode_columns` over every text column of ``df``."""
    return recode_columns(df, lookup, string_columns(df))
