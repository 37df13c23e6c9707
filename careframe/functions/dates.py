"""Date ranges and calendar arithmetic."""

import datetime as dt
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column

NullEnd = Literal["never", "point", "open"]

_EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class Span:
    """An inclusive date range defined by a start column and an end column.

    ``null_end`` controls how a null end date is handled: ``"never"`` overlaps nothing, ``"point"``
    covers only the start date, and ``"open"`` is open-ended.
    """

    start: str
    end: str
    null_end: NullEnd = "never"

    def __post_init__(self) -> None:
        if self.null_end not in get_args(NullEnd):
            raise ValueError(
                f"null_end must be one of {get_args(NullEnd)}, not {self.null_end!r}"
            )

    @classmethod
    def day(cls, column: str) -> "Span":
        """Create a one-day range from a single date column."""
        return cls(column, column)

    def with_null_end(self, null_end: NullEnd) -> "Span":
        """Return a copy with the given policy for null end dates."""
        return replace(self, null_end=null_end)

    @property
    def columns(self) -> list[str]:
        """The distinct names of the start and end columns."""
        return list(dict.fromkeys([self.start, self.end]))

    @property
    def first_day(self) -> Column:
        """The start date."""
        return F.col(self.start)

    @property
    def last_day(self) -> Column:
        """The end date, with nulls handled according to ``null_end``."""
        if self.null_end == "point":
            return F.coalesce(self.end, self.start)
        if self.null_end == "open":
            return F.coalesce(self.end, F.lit(dt.date.max))
        return F.col(self.end)

    def is_forward(self) -> Column:
        """Check that both bounds are known and the start is on or before the end."""
        return self.first_day <= self.last_day

    def overlaps(self, other: "Span") -> Column:
        """Check that neither range starts after the other ends. Reversed bounds are not swapped."""
        return (self.first_day <= other.last_day) & (other.first_day <= self.last_day)

    def day_count(self) -> Column:
        """Return the number of days in the range."""
        return F.datediff(self.last_day, self.first_day) + 1

    def shared_days(self, other: "Span") -> Column:
        """Return the overlap in days, or null if the ranges are disjoint or either is missing."""
        overlap_start = F.greatest(self.first_day, other.first_day)
        overlap_end = F.least(self.last_day, other.last_day)
        return F.when(self.overlaps(other), F.datediff(overlap_end, overlap_start) + 1)


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted label."""
    return F.trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: ColumnOrName) -> Column:
    """Return a month index that increases by one each month, across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def calendar_month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the signed difference in calendar months, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def start_of_day(date: dt.date) -> Column:
    """Return midnight on a date as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.lit(date.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start_of_day(_EPOCH), as_column(timestamp))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", as_column(micros), start_of_day(_EPOCH))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    is_iso_format = as_column(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_iso_format, as_column(text).try_cast("date"))
