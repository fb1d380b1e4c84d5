"""Load windows: half-open or closed ranges of zone-less time."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# First instant of every full load: the application holds no data before this day.
FULL_LOAD_START = dt.datetime(2020, 1, 1)


def _as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    """A load day; ``None`` is the current UTC date."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the session and Python time zones."""
    moment = _as_datetime(value)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class LoadWindow:
    """A range of zone-less time: ``start`` inclusive, ``end`` exclusive or inclusive."""

    start: dt.datetime
    end: dt.datetime
    end_inclusive: bool = False

    def contains(self, column: str | Column) -> Column:
        """Predicate on a timestamp column; null times are in no window.

        Comparing the bare column with literals lets the filter reach the Parquet scan.
        """
        ts = F.col(column) if isinstance(column, str) else column
        upper = ts <= ntz_literal(self.end) if self.end_inclusive else ts < ntz_literal(self.end)
        return (ts >= ntz_literal(self.start)) & upper


def full_window(as_of: dt.date | str | None = None) -> LoadWindow:
    """Full load: from 2020-01-01 00:00 through the whole load day."""
    day = as_date(as_of)
    return LoadWindow(FULL_LOAD_START, _as_datetime(day + dt.timedelta(days=1)))


def delta_window(as_of: dt.date | str | None = None) -> LoadWindow:
    """Daily delta: the whole calendar day before the load day."""
    day = as_date(as_of)
    return LoadWindow(_as_datetime(day - dt.timedelta(days=1)), _as_datetime(day))


def window_for(mode: str, as_of: dt.date | str | None = None) -> LoadWindow:
    """The window of a load mode, ``full`` or ``delta``; any other mode is an error."""
    if mode == "full":
        return full_window(as_of)
    if mode == "delta":
        return delta_window(as_of)
    raise ValueError(f"load mode must be 'full' or 'delta', got {mode!r}")


def closed_range(begin: dt.datetime | str, end: dt.datetime | str) -> LoadWindow:
    """Both bounds inclusive."""
    return LoadWindow(_as_datetime(begin), _as_datetime(end), end_inclusive=True)
