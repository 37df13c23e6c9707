"""Sessionization by inactivity gap, with output that can be merged incrementally."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import epoch_micros


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: dt.timedelta,
    **aggregations: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart into sessions.

    An interval runs from ``start`` to ``end``, both local timestamps, and is either a single event
    or a session from an earlier call. ``aggregations`` must be re-aggregatable, like a sum.
    Intervals with a null start or end are dropped.

    Intervals starting in the same ``gap``-sized time bucket are pre-aggregated before the shuffle,
    so each key contributes at most one row per bucket to its session window.
    """
    gap_micros = gap // dt.timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError("The gap must be positive")
    agg_exprs = alias_columns({start: F.min(start), end: F.max(end), **aggregations})
    timeout_micros = epoch_micros(end) - epoch_micros(start) + gap_micros
    timeout = F.make_interval(
        secs=(timeout_micros.cast("decimal(18,0)") / 10**6).cast("decimal(18,6)")
    )
    bucket_start = epoch_micros(start) - F.pmod(epoch_micros(start), F.lit(gap_micros))
    return (
        intervals_df.where(filled(start, end))
        .groupBy(*keys, bucket_start.alias("_tick"))
        .agg(*agg_exprs)
        .groupBy(*keys, F.session_window(start, timeout))
        .agg(*agg_exprs)
        .drop("session_window")
    )
