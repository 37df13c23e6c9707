"""Convert dates and local times to watermark timestamps, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column

_DAY_SECONDS = 86_400

# Watermarks start in 1970 and treat anything earlier as late, so days are counted from year 1.
_DAYS_BEFORE_1970 = dt.date(1970, 1, 1).toordinal()

_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000


def day_to_instant(day: ColumnOrName) -> Column:
    """Map a date to noon on a shifted timeline whose one-day windows match calendar days."""
    ordinal = F.unix_date(as_column(day).cast("date")).cast("long") + _DAYS_BEFORE_1970
    return F.timestamp_seconds(ordinal * _DAY_SECONDS + _DAY_SECONDS // 2)


def instant_to_day(instant: ColumnOrName) -> Column:
    """Return the calendar date of an instant on the :func:`day_to_instant` timeline."""
    epoch_days = F.floor(F.unix_seconds(instant) / _DAY_SECONDS) - _DAYS_BEFORE_1970
    return F.date_from_unix_date(epoch_days.cast("int"))


def micros_to_scaled_instant(micros: ColumnOrName) -> Column:
    """Return an instant with one millisecond per input microsecond, capping input at the year 2262.

    Watermarks and timers have millisecond resolution, so this scaling preserves full precision.
    """
    limit = F.lit(_MAX_TIMESTAMP_MILLIS)
    return F.timestamp_millis(F.greatest(F.least(as_column(micros), limit), -limit))
