"""Renames and added columns of the conformed layouts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.parsing import parse_timestamp
from dimloom.sources.manifest import manifest_entries


def catalog_rename(lines: DataFrame) -> DataFrame:
    """The three raw catalog columns under their conformed names, as unchanged text."""
    return lines.select(
        F.col(S.CATALOG_LABEL).alias(S.DESC),
        F.col(S.CATALOG_CODE).alias(S.CODE),
        F.col(S.CATALOG_CREATED).alias(S.CREATED),
    )


def audit_column_copy(df: DataFrame, source: str = S.CREATED, target: str = S.MODIFIED) -> DataFrame:
    """Append a modification time equal to the creation time."""
    return df.withColumn(target, F.col(source))


def parse_created(lines: DataFrame, target: str = S.CREATED) -> DataFrame:
    """Append the parsed creation time of raw catalog lines."""
    return lines.withColumn(target, parse_timestamp(S.CATALOG_CREATED))


def catalog_group_tag(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tag each raw line with its file's group id; lines of unlisted files are dropped.

    The manifest lists the files that a load plans to read. Lines are kept by
    a literal list of file names, which reaches the Parquet scan, and tagged through a
    literal map, so the lines are neither shuffled nor joined. A file listed under two
    groups gives its lines to both.
    """
    groups_of: dict[str, list[int]] = {}
    for entry in manifest_entries(manifest):
        groups_of.setdefault(entry.file_name, []).append(entry.group_id)
    if not groups_of:
        return lines.where(F.lit(False)).withColumn(S.GROUP, F.lit(None).cast("int"))
    mapping = F.create_map(*[item for name, ids in sorted(groups_of.items())
                             for item in (F.lit(name), F.array(*[F.lit(i).cast("int") for i in sorted(set(ids))]))])
    kept = lines.where(F.col(S.CATALOG_FILE).isin(sorted(groups_of)))
    return kept.withColumn(S.GROUP, F.explode(mapping[F.col(S.CATALOG_FILE)]))


def user_rename(users: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The eleven user columns under their dimension names, values and types unchanged."""
    return users.select(*keep, *[F.col(src).alias(dst) for src, dst in S.USER_RENAMES])
