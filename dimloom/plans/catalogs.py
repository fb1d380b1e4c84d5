"""Catalog jobs: conform raw catalog lines to the warehouse layout, and reports over them.

Raw lines come either from the catalog files themselves (one scan per file, with its own
separator) or from a landing table that holds one row per file line. Both give the same
``catalog_file, id, valor, created_at`` rows, and every job below works on either.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.parsing import is_integer_code, normalise_code, parse_timestamp, strip_blanks
from dimloom.functions.windows import LoadWindow, full_window, ntz_literal, window_for
from dimloom.operators.joins import broadcast_if_small
from dimloom.operators.projections import catalog_group_tag
from dimloom.sources.catalog_files import plan_concurrently, read_catalog_file
from dimloom.sources.manifest import CatalogFile, manifest_entries


def conform_tagged_lines(tagged: DataFrame, window: LoadWindow | None) -> DataFrame:
    """Raw lines carrying a group id to the conformed five-column layout.

    The date is parsed, rows outside ``window`` (and unparsable dates) are dropped, the
    code is normalised and the modification time copies the creation time. Labels are
    kept exactly as written, except that an empty label is missing, just as the CSV
    reader reads an empty field, so lines give the same rows whether they come from the
    files or from a landing table. ``window=None`` keeps every row, unparsable dates
    included.
    """
    parsed = tagged.withColumn("_parsed", parse_timestamp(S.CATALOG_CREATED))
    if window is not None:
        parsed = parsed.where(window.contains("_parsed"))
    return parsed.select(
        F.when(F.col(S.CATALOG_LABEL) != "", F.col(S.CATALOG_LABEL)).alias(S.DESC),
        normalise_code(S.CATALOG_CODE).alias(S.CODE),
        F.col("_parsed").alias(S.CREATED),
        F.col(S.GROUP).cast("int").alias(S.GROUP),
        F.col("_parsed").alias(S.MODIFIED),
    )


def conform_catalog_lines(lines: DataFrame, manifest: DataFrame, window: LoadWindow | None) -> DataFrame:
    """Conform raw lines of every manifest file; lines of unlisted files are dropped."""
    return conform_tagged_lines(catalog_group_tag(lines, manifest), window)


def catalog_conform(spark: SparkSession, catalog_dir: str, entry: CatalogFile,
                    window: LoadWindow) -> DataFrame:
    """One catalog file to conformed rows for a load window.

    The file is read as delimited text with a header, every field as text, columns bound
    by name. An empty window gives an empty, typed result.
    """
    lines = read_catalog_file(spark, f"{catalog_dir.rstrip('/')}/{entry.file_name}", entry.separator)
    tagged = lines.withColumn(S.GROUP, F.lit(entry.group_id).cast("int"))
    return conform_tagged_lines(tagged, window)


def catalog_load_all(spark: SparkSession, catalog_dir: str, entries: list[CatalogFile],
                     window: LoadWindow) -> DataFrame:
    """Every manifest catalog, read with its own separator, conformed and combined.

    Each file's rows carry its own group id; a label found in several groups keeps each.
    A missing file fails the job.
    """
    if not entries:
        raise ValueError("the manifest lists no catalog files")
    frames = plan_concurrently(lambda entry: catalog_conform(spark, catalog_dir, entry, window), entries)
    return reduce(DataFrame.unionByName, frames)


def catalog_load_all_from_table(lines: DataFrame, manifest: DataFrame, mode: str = "full",
                                as_of: dt.date | str | None = None) -> DataFrame:
    """:func:`catalog_load_all` over a landing table of raw lines."""
    return conform_catalog_lines(lines, manifest, window_for(mode, as_of))


def catalog_daily_delta_counts(conformed: DataFrame) -> DataFrame:
    """Rows per (calendar day, group): what each daily delta load carries."""
    return (conformed.groupBy(F.to_date(S.CREATED).alias("day"), F.col(S.GROUP).alias("group_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


def catalog_group_names(conformed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Name every manifest group from the directory catalog (group 0).

    A group's name is the label of the directory row whose code is the group id, the
    latest such row winning and ties going to the greatest label.
    """
    names = (
        conformed.where((F.col(S.GROUP) == S.DIRECTORY_GROUP) & F.col(S.DESC).isNotNull()
                        & F.col(S.CODE).isNotNull())
        .groupBy(F.col(S.CODE).alias("_code"))
        .agg(F.max(F.struct(F.col(S.CREATED).alias("at"), F.col(S.DESC).alias("name"))).alias("_best"))
    )
    names, _ = broadcast_if_small(names)
    ids = manifest.select(F.col(S.MANIFEST_GROUP).cast("bigint").alias("group_id"),
                          F.col(S.MANIFEST_DATASET).alias("dataset_name"))
    return (ids.join(names, ids["group_id"].cast("string") == names["_code"], "left")
            .select("group_id", "dataset_name", F.col("_best.name").alias("group_name")))


def catalog_orphan_groups(conformed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Directory ids without a file (``no_file``) and files missing from the directory
    (``not_listed``, group 0 itself excluded)."""
    listed = (conformed.where((F.col(S.GROUP) == S.DIRECTORY_GROUP) & is_integer_code(S.CODE))
              .select(F.col(S.CODE).try_cast("bigint").alias("group_id"))
              .where(F.col("group_id").isNotNull()).distinct())
    files = manifest.select(F.col(S.MANIFEST_GROUP).cast("bigint").alias("group_id")).distinct()
    no_file = listed.join(files, "group_id", "left_anti").withColumn("kind", F.lit("no_file"))
    not_listed = (files.where(F.col("group_id") != S.DIRECTORY_GROUP)
                  .join(listed, "group_id", "left_anti").withColumn("kind", F.lit("not_listed")))
    return no_file.unionByName(not_listed)


def _with_label_and_code(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col(S.DESC).isNotNull() & F.col(S.CODE).isNotNull())


def catalog_label_conflicts(conformed: DataFrame) -> DataFrame:
    """Labels carrying two or more distinct codes within a group."""
    return (
        _with_label_and_code(conformed)
        .groupBy(F.col(S.GROUP).alias("group_id"), F.col(S.DESC).alias("label"))
        .agg(F.array_sort(F.collect_set(S.CODE)).alias("codes"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("codes") >= 2)
    )


def catalog_code_conflicts(conformed: DataFrame) -> DataFrame:
    """Codes naming two or more distinct labels within a group."""
    return (
        _with_label_and_code(conformed)
        .groupBy(F.col(S.GROUP).alias("group_id"), F.col(S.CODE).alias("code"))
        .agg(F.array_sort(F.collect_set(S.DESC)).alias("labels"))
        .withColumn("n_labels", F.size("labels"))
        .where(F.col("n_labels") >= 2)
    )


def catalog_window_drops(lines: DataFrame, manifest: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Why rows of manifest files fall outside a full load, counted per file and reason."""
    window = full_window(as_of)
    tagged = catalog_group_tag(lines, manifest).withColumn("_parsed", parse_timestamp(S.CATALOG_CREATED))
    reason = (
        F.when(F.col("_parsed").isNull(), F.lit("unparsed_date"))
        .when(F.col("_parsed") < ntz_literal(window.start), F.lit("before_start"))
        .when(F.col("_parsed") >= ntz_literal(window.end), F.lit("after_as_of"))
    )
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(S.CATALOG_FILE, "reason").agg(F.count(F.lit(1)).alias("rows")))


def catalog_validation_reasons(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every raw line with the sorted list of checks it fails (empty when it passes).

    Checks: ``unknown_file`` (not in the manifest), ``missing_label`` (null or blank
    label), ``bad_code`` (no integer code after normalising) and ``bad_date`` (date does
    not parse).
    """
    known = sorted({e.file_name for e in manifest_entries(manifest)})
    checked = lines
    code = normalise_code(S.CATALOG_CODE)
    failures = F.array(
        F.when(~F.col(S.CATALOG_FILE).isin(known), F.lit("unknown_file")),
        F.when(F.coalesce(strip_blanks(S.CATALOG_LABEL) == "", F.lit(True)), F.lit("missing_label")),
        F.when(code.isNull() | ~is_integer_code(code), F.lit("bad_code")),
        F.when(parse_timestamp(S.CATALOG_CREATED).isNull(), F.lit("bad_date")),
    )
    return checked.select(*lines.columns, F.array_sort(F.array_compact(failures)).alias("reasons"))


def catalog_validation_quarantine(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw lines failing at least one check, with their reasons."""
    return catalog_validation_reasons(lines, manifest).where(F.size("reasons") > 0)


def catalog_passing_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw lines passing every check, unchanged, to go on to the load."""
    return catalog_validation_reasons(lines, manifest).where(F.size("reasons") == 0).drop("reasons")
