"""Row selection: load windows, closed time ranges and the user extract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.windows import LoadWindow, closed_range, delta_window, full_window


def window_filter(df: DataFrame, column: str, window: LoadWindow) -> DataFrame:
    """Rows whose time lies in ``window``; null times are dropped."""
    return df.where(window.contains(column))


def date_range_filter(df: DataFrame, column: str, begin: dt.datetime | str,
                      end: dt.datetime | str) -> DataFrame:
    """Rows with ``begin <= column <= end`` as zone-less wall-clock time."""
    return window_filter(df, column, closed_range(begin, end))


def delta_window_filter(df: DataFrame, column: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows dated on the whole day before ``as_of`` (by default the current UTC date)."""
    return window_filter(df, column, delta_window(as_of))


def full_window_filter(df: DataFrame, column: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows dated from 2020-01-01 through the whole day ``as_of``."""
    return window_filter(df, column, full_window(as_of))


def user_extract(users: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Users with a document: the eleven source columns, in order.

    Empty, blank and repeated documents are kept; only a missing document drops the row.
    ``keep`` names extra leading columns to carry along, such as the user id.
    """
    columns = [*keep, *S.USER_SOURCE_COLUMNS]
    return users.where(F.col(S.USER_DOCUMENT).isNotNull()).select(*columns)
