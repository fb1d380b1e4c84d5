"""The catalog manifest: the list of catalog files a load reads, one row per file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimloom import schemas as S


@dataclass(frozen=True)
class CatalogFile:
    """One manifest row: a catalog file, its separator, group id and output dataset."""

    file_name: str
    separator: str
    group_id: int
    dataset_name: str


def manifest_entries(manifest: DataFrame) -> list[CatalogFile]:
    """The manifest as a list, from which the driver plans one read or write per file."""
    rows = (manifest.select(S.MANIFEST_FILE, S.MANIFEST_SEPARATOR, S.MANIFEST_GROUP, S.MANIFEST_DATASET)
            .collect())
    return [CatalogFile(r[0], r[1], int(r[2]), r[3]) for r in rows]
