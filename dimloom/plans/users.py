"""User jobs: the user dimension and the reports and keyed tables built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.text import change_time, fill_null_sentinel, lowercase_columns
from dimloom.functions.windows import LoadWindow, as_date, delta_window, ntz_literal
from dimloom.operators.filters import user_extract
from dimloom.operators.history import version_history
from dimloom.operators.joins import broadcast_if_small
from dimloom.operators.lookup import CODE, LABEL, lookup_build, lookup_by_day, recode_columns
from dimloom.operators.materialize import materialize
from dimloom.operators.projections import user_rename

RECODE_SCOPES = ("ratings", "all_strings")


def user_dimension(users: DataFrame, rating_lookup: DataFrame, scope: str = "ratings",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Build the user dimension.

    Users without a document are dropped; empty, padded and repeated documents stay. The
    columns are renamed, the two ratings are lower-cased (no trimming or accent folding),
    values equal to a rating-lookup label are swapped for the label's code, and missing
    ratings become ``-1``. ``scope="ratings"`` swaps only the two ratings;
    ``scope="all_strings"`` swaps every text column, as the original load did. The lookup
    is broadcast after its size is checked, so users are never shuffled. ``keep`` names
    source columns to carry in front, such as the user id.
    """
    if scope not in RECODE_SCOPES:
        raise ValueError(f"scope must be one of {RECODE_SCOPES}, got {scope!r}")
    return conform_users(user_extract(users, keep=keep), rating_lookup, scope, keep)


def conform_users(extracted: DataFrame, rating_lookup: DataFrame, scope: str = "ratings",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, lower-case, recode and default the source columns as :func:`user_dimension` does,
    for every row."""
    renamed = user_rename(extracted, keep=keep)
    lowered = lowercase_columns(renamed, S.RATING_COLUMNS)
    if scope == "ratings":
        targets = list(S.RATING_COLUMNS)
    else:
        targets = [f.name for f in S.USER_DIMENSION_SCHEMA.fields if f.dataType.typeName() == "string"]
    recoded = recode_columns(lowered, rating_lookup, targets)
    return fill_null_sentinel(recoded, S.RATING_COLUMNS, S.MISSING_RATING)


def dimension_change_time():
    """A dimension row's change time: modification time, else creation time."""
    return change_time(updated="Fecha_Modificacion", created="Fecha_Creacion")


def changed_in_window(window: LoadWindow) -> F.Column:
    """Source users whose change time (update time, else creation time) lies in ``window``.

    Written as plain comparisons on the two stored columns so that the filter reaches
    the Parquet scan.
    """
    return (
        (F.col("updated_at").isNotNull() & window.contains("updated_at"))
        | (F.col("updated_at").isNull() & window.contains("created_at"))
    )


def user_incremental_extract(users: DataFrame, rating_lookup: DataFrame,
                             as_of: dt.date | str | None = None,
                             keep: tuple[str, ...] = ()) -> DataFrame:
    """Dimension rows of users changed on the whole day before ``as_of``."""
    changed = users.where(changed_in_window(delta_window(as_of)))
    return user_dimension(changed, rating_lookup, keep=keep)


def user_rating_refresh(users: DataFrame, conformed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Dimension rows of users whose exported rating codes went stale.

    A user was last exported by the load of the day after its change time, with that day's
    rating lookup. Returned are the users for whom the lookup of ``as_of`` gives another code for either
    rating: ``user_id``, the dimension's columns with current codes, and both issued codes.
    ``conformed`` holds the catalogs over the full window of ``as_of``.

    Issued codes are found once per distinct rating and day, not per user.
    """
    issued = {f"issued_{name.removeprefix('vpc_')}": name for name in S.RATING_SOURCE_COLUMNS}
    day = F.date_add(F.to_date(change_time()), 1)

    def dated(name: str) -> F.Column:
        return F.concat(day.cast("string"), F.lit("|"), F.lower(F.col(name)))

    exported = users.where(F.col(S.USER_DOCUMENT).isNotNull() & (change_time() < ntz_literal(as_date(as_of))))
    asked = exported.select(day.alias("day"), F.explode(F.array(*map(F.lower, S.RATING_SOURCE_COLUMNS))).alias(LABEL)).where(
        F.col(LABEL).isNotNull())
    codes = lookup_by_day(conformed, asked).select(
        F.concat(F.col("day").cast("string"), F.lit("|"), F.col(LABEL)).alias(LABEL), F.coalesce(CODE, LABEL).alias(CODE))
    keep = (S.USER_ID, *issued)
    current = user_dimension(exported.withColumns({new: dated(name) for new, name in issued.items()}), lookup_build(conformed), keep=keep)
    both = fill_null_sentinel(recode_columns(current, codes, issued), issued, S.MISSING_RATING)
    stale = [F.col(old) != F.col(new) for old, new in zip(issued, S.RATING_COLUMNS, strict=True)]
    return both.where(stale[0] | stale[1]).select(S.USER_ID, *S.USER_DIMENSION_COLUMNS, *issued)


def latest_per_document(dimension: DataFrame) -> DataFrame:
    """One current row per document: the latest change time wins, then the larger user id.

    Needs ``user_id`` among the columns. The choice is a grouped maximum, reduced within
    each task before the shuffle, so a document shared by a large share of the rows
    (such as a placeholder) still moves one row per task.
    """
    columns = dimension.columns
    ranked = F.struct(dimension_change_time().alias("_changed"), F.col(S.USER_ID).alias("_uid"),
                      *[F.col(c) for c in columns])
    return (dimension.groupBy("Numero_Identificacion").agg(F.max(ranked).alias("_best"))
            .select(*[F.col(f"_best.{c}").alias(c) for c in columns]))


def user_dimension_history(dimension: DataFrame) -> DataFrame:
    """Dated versions of every document's dimension record, across re-registrations.

    Needs ``user_id`` among the columns. Of several rows of a document with the same change time
    the largest user id counts. A version ends where any column but the two times changes, and
    values that come back later start a new one. See :func:`version_history`.
    """
    values = [c for c in S.USER_DIMENSION_COLUMNS if c not in ("Numero_Identificacion", "Fecha_Creacion", "Fecha_Modificacion")]
    records = dimension.withColumn("_at", dimension_change_time())
    versions = version_history(records, ["Numero_Identificacion"], "_at", values, "user_history", prefer=(S.USER_ID,))
    return versions.select("Numero_Identificacion", "valid_from", "valid_to", "is_current", *values)


def user_rating_crosstab(dimension: DataFrame) -> DataFrame:
    """Users per (development, loyalty) rating pair."""
    return dimension.groupBy(*S.RATING_COLUMNS).agg(F.count(F.lit(1)).alias("users"))


def user_signups_by_month(dimension: DataFrame, rating_lookup: DataFrame) -> DataFrame:
    """Users per sign-up month, and how many carry a rating code (not ``-1``)."""
    codes = rating_lookup.select(F.col(CODE).alias("_rated_code")).distinct()
    codes, _ = broadcast_if_small(codes)
    flagged = dimension.join(codes, dimension["Vpc_Desarrollo_Op"] == codes["_rated_code"], "left")
    rated = F.col("_rated_code").isNotNull() & (F.col("Vpc_Desarrollo_Op") != S.MISSING_RATING)
    return (flagged.groupBy(F.trunc("Fecha_Creacion", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(rated, F.lit(1))).alias("rated")))


def user_unmatched_ratings(users: DataFrame, rating_lookup: DataFrame) -> DataFrame:
    """Lower-cased rating values that match no lookup label, with their user counts.

    Values are counted first (combined map-side), so the anti-join sees one row per
    distinct value.
    """
    extracted = users.where(F.col(S.USER_DOCUMENT).isNotNull())
    pairs = extracted.select(F.explode(F.array(*[
        F.struct(F.lit(dim).alias("rating_column"), F.lower(F.col(src)).alias("value"))
        for src, dim in zip(S.RATING_SOURCE_COLUMNS, S.RATING_COLUMNS)
    ])).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counted = pairs.groupBy("rating_column", "value").agg(F.count(F.lit(1)).alias("users"))
    labels = rating_lookup.select(F.col(LABEL).alias("_label")).distinct()
    labels, _ = broadcast_if_small(labels)
    return counted.join(labels, counted["value"] == labels["_label"], "left_anti")


# Age-band labels: a closed range "18-24", an open upper band "70 o más" (70 or more,
# also "70+"), and a lower band "menor de 18" (under 18).
_BAND_RANGE = r"^\s*(\d+)\s*-\s*(\d+)\s*\z"
_BAND_AT_LEAST = r"^\s*(\d+)\s*(?:\+|o m[aá]s|or more)\s*\z"
_BAND_UNDER = r"^\s*(?:menor de|under)\s*(\d+)\s*\z"


def age_bands(age_lookup: DataFrame) -> DataFrame:
    """Age-band lookup rows with the inclusive age range each label names."""
    label = F.lower(F.col(LABEL))
    low = (F.when(label.rlike(_BAND_RANGE), F.regexp_extract(label, _BAND_RANGE, 1))
           .when(label.rlike(_BAND_AT_LEAST), F.regexp_extract(label, _BAND_AT_LEAST, 1))
           .when(label.rlike(_BAND_UNDER), F.lit("0"))).cast("int")
    high = (F.when(label.rlike(_BAND_RANGE), F.regexp_extract(label, _BAND_RANGE, 2).cast("int"))
            .when(label.rlike(_BAND_UNDER), F.regexp_extract(label, _BAND_UNDER, 1).cast("int") - 1))
    return (age_lookup.select(F.col(LABEL).alias("age_band"), F.col(CODE).alias("age_band_code"),
                              low.alias("_low"), high.alias("_high"))
            .where(F.col("_low").isNotNull()))


def user_age_band(dimension: DataFrame, age_lookup: DataFrame, max_bins: int = 1000) -> DataFrame:
    """Attach the age band (label and code) whose range holds the user's age.

    Where several bands hold an age, the one that starts latest counts, and of those the
    greatest code. Users with no age or an age outside every band get nulls.

    Bands are found once per distinct age, by a binned range join: ages are cut into at most
    ``max_bins`` bins of equal width, each band is listed once per bin it covers, and ages
    meet the bands of their own bin, where the range test decides. Ages above every closed band share
    the last bin with the open-ended bands. Users then join on their age.
    """
    bands = age_bands(age_lookup)
    top = bands.agg(F.max(F.coalesce("_high", "_low"))).first()[0]
    if top is None:
        return dimension.select(*dimension.columns, F.lit(None).cast("string").alias("age_band"),
                                F.lit(None).cast("string").alias("age_band_code"))
    width = max(1, -(-(top + 1) // max_bins))
    last_bin = top // width + 1
    binned = bands.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("_low") / width).cast("int"),
        F.greatest(F.floor(F.col("_low") / width), F.coalesce(F.floor(F.col("_high") / width), F.lit(last_bin))).cast("int"))))
    binned, _ = broadcast_if_small(binned)
    age = F.col("_age")
    ages = dimension.select(F.col("Cant_Edad").alias("_age")).where(age.isNotNull()).distinct().withColumn(
        "_bin", F.least(F.floor(age / width).cast("int"), F.lit(last_bin)))
    found = (ages.join(binned, "_bin").where((age >= F.col("_low")) & (F.col("_high").isNull() | (age <= F.col("_high"))))
             .groupBy("_age").agg(F.max(F.struct("_low", "age_band_code", "age_band")).alias("_band")))
    found, _ = broadcast_if_small(materialize(found, "age_bands"))
    return dimension.join(found, F.col("Cant_Edad") == age, "left").select(
        *dimension.columns, F.col("_band.age_band").alias("age_band"), F.col("_band.age_band_code").alias("age_band_code"))


def recode_through_groups(dimension: DataFrame, group_lookups: DataFrame,
                          columns_to_groups: dict[str, int]) -> DataFrame:
    """Swap values of each named column for codes of its own catalog group.

    ``group_lookups`` is the all-groups lookup (group id, label, code). Values equal to
    a label of the column's group become that label's code; others stay as they are.
    """
    out = dimension
    for column, group_id in columns_to_groups.items():
        one_group = group_lookups.where(F.col("group_id") == F.lit(group_id)).select(LABEL, CODE)
        out = recode_columns(out, one_group, [column])
    return out
