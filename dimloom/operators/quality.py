"""Data-quality checks and profiles of the user table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import schemas as S

# E-mail shape: exactly one '@', a non-empty local part, and a dot inside the domain
# with characters on both sides.
_EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+\z"
# Oldest age accepted as real.
MAX_AGE = 120


def user_validation_reasons(users: DataFrame) -> DataFrame:
    """Every user id with the sorted list of checks its row fails (empty when it passes)."""
    document = F.col(S.USER_DOCUMENT)
    email = F.trim(F.col("email"))
    failures = F.array(
        F.when(document.isNull(), F.lit("missing_document")),
        F.when(document.rlike(r"^ *\z"), F.lit("blank_document")),
        F.when(document.rlike(r"^0+\z"), F.lit("placeholder_document")),
        F.when((document != F.trim(document)) & (F.trim(document) != ""), F.lit("padded_document")),
        F.when(F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > MAX_AGE), F.lit("bad_age")),
        F.when(F.col("updated_at") < F.col("created_at"), F.lit("updated_before_created")),
        F.when(email.isNotNull() & ~email.rlike(_EMAIL_SHAPE), F.lit("bad_email")),
    )
    return users.select(S.USER_ID, F.array_sort(F.array_compact(failures)).alias("reasons"))


def user_validation_quarantine(users: DataFrame) -> DataFrame:
    """User ids failing at least one check, with their reasons."""
    return user_validation_reasons(users).where(F.size("reasons") > 0)


def user_document_duplicates(users: DataFrame) -> DataFrame:
    """Documents (exact text) held by two or more user rows, with the first and last id.

    A grouped count, combined map-side, so a placeholder held by a large share of the
    rows moves one row per task.
    """
    return (users.where(F.col(S.USER_DOCUMENT).isNotNull())
            .groupBy(S.USER_DOCUMENT)
            .agg(F.count(F.lit(1)).alias("n_users"), F.min(S.USER_ID).alias("first_user_id"),
                 F.max(S.USER_ID).alias("last_user_id"))
            .where(F.col("n_users") >= 2))


def column_profile(df: DataFrame) -> DataFrame:
    """Nulls, blanks (text empty after removing spaces) and exact distinct values per column.

    Null and blank counts come from one plain aggregation. Each column's distinct values are
    counted apart, so a task reads and holds values of one column only. Repeats are removed
    within each task before the shuffle, so a column with few values moves few rows. Whole
    numbers and times keep their short form; other values are compared as text.
    """
    fields = df.schema.fields
    counts = []
    for i, field in enumerate(fields):
        c = F.col(f"`{field.name}`")
        blank = (F.count(F.when(F.trim(c) == "", F.lit(1))) if isinstance(field.dataType, T.StringType)
                 else F.lit(0).cast("bigint"))
        counts += [F.count(F.when(c.isNull(), F.lit(1))).alias(f"n{i}"), blank.alias(f"b{i}")]
    rows = ", ".join(f"{i}, '{f.name}', n{i}, b{i}" for i, f in enumerate(fields))
    nulls = df.agg(*counts).selectExpr(
        f"stack({len(fields)}, {rows}) as (_i, column_name, null_count, blank_count)")

    def distinct_values(i: int, field: T.StructField) -> DataFrame:
        value = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, (T.IntegralType, T.TimestampNTZType)):
            value = value.cast("string")
        values = df.select(value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
        return values.agg(F.count(F.lit(1)).alias("distinct_count")).select(F.lit(i).alias("_i"), "distinct_count")

    distinct = reduce(DataFrame.unionByName, (distinct_values(i, field) for i, field in enumerate(fields)))
    return (nulls.join(distinct, "_i", "left")
            .select("column_name", "null_count", "blank_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))


def approx_distinct_per_group(df: DataFrame, group: str, value: str, alias: str = "distinct_count",
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per group, with a HyperLogLog++ sketch.

    Each task builds a fixed-size sketch per group and only the sketches are shuffled.
    The default relative standard deviation of 1% keeps estimates well within 5%.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd=rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, quantiles: tuple[float, ...],
                     accuracy: int = 10_000) -> DataFrame:
    """Values of ``column`` at the given ranks, from mergeable per-task summaries.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the rows. Returns
    one row per quantile: ``q, <column>_value``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("_values"))
    return summary.select(F.posexplode("_values").alias("_i", f"{column}_value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), f"{column}_value")
