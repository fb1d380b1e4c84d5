"""Text clean-up of user columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case the named columns with full Unicode rules.

    No trimming and no accent folding: spaces, punctuation and accents count when the
    values are later matched against catalog labels. Null stays null.
    """
    return df.withColumns({name: F.lower(F.col(name)) for name in columns})


def fill_null_sentinel(df: DataFrame, columns: Iterable[str], sentinel: str = "-1") -> DataFrame:
    """Replace nulls in the named text columns by a sentinel; empty text is not null."""
    return df.fillna(sentinel, subset=list(columns))


def change_time(updated: str = "updated_at", created: str = "created_at"):
    """A row's change time: the update time, or the creation time when it is missing."""
    return F.coalesce(F.col(updated), F.col(created))
