"""Merging and counting date ranges without exploding each range into days.

Rows are pre-aggregated by date, so window partition sizes are bounded by the dates covered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span
from careframe.operators.overlap import Ranges

MERGED_SPAN = Span("span_start", "span_end")


def merge_spans(ranges: Ranges, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent ranges into contiguous spans (gaps and islands).

    Returns the keys, span_start, span_end, range_count, and gap_days: the uncovered days since
    the key's previous span. Reversed ranges and rows with a null key are excluded.
    """
    by_start = (
        ranges.rows.where(filled(*keys) & ranges.span.is_forward())
        .groupBy(*keys, ranges.span.first_day.alias("_start"))
        .agg(F.max(ranges.span.last_day).alias("_end"), F.count("*").alias("_ranges"))
    )
    window = Window.partitionBy(*keys).orderBy("_start")
    prev_max_end = F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_days = F.datediff("_start", prev_max_end) - 1
    return (
        by_start.withColumn("_gap", F.when(gap_days > 0, gap_days))
        .withColumn("_run", F.count("_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("_start").alias(MERGED_SPAN.start),
            F.max("_end").alias(MERGED_SPAN.end),
            F.sum("_ranges").alias("range_count"),
            F.max("_gap").alias("gap_days"),
        )
        .drop("_run")
    )


def count_per_day(ranges: Ranges, keys: Sequence[str]) -> DataFrame:
    """Count the ranges in_progress, starting and ending for each key and day with an active range.

    Uses a sweep line: each range contributes +1 on its first day and -1 after its last, so its
    cost is independent of its length. Reversed ranges are excluded.
    """
    span = ranges.span
    starts = F.struct(
        span.first_day.alias("day"), F.lit(1).alias("up"), F.lit(0).alias("down")
    )
    ends = F.struct(
        span.last_day.alias("day"), F.lit(0).alias("up"), F.lit(1).alias("down")
    )
    deltas = (
        ranges.rows.where(span.is_forward())
        .select(*keys, F.inline(F.array(starts, ends)))
        .groupBy(*keys, F.col("day").alias("change_day"))
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    )
    window = Window.partitionBy(*keys).orderBy("change_day")
    open_count = F.sum(F.col("up") - F.col("down")).over(window)
    fill_until = F.when(
        open_count > 0, F.date_sub(F.lead("change_day").over(window), 1)
    )
    days = deltas.withColumns(
        {"overnight": open_count, "until": F.coalesce(fill_until, "change_day")}
    ).withColumn("day", F.explode(F.sequence("change_day", "until")))

    is_change_day = (F.col("day") == F.col("change_day")).cast("int")
    return days.select(
        *keys,
        "day",
        (F.col("overnight") + F.col("down") * is_change_day).alias("in_progress"),
        (F.col("up") * is_change_day).alias("starting"),
        (F.col("down") * is_change_day).alias("ending"),
    )


def with_distinct_count_weights(ranges: Ranges, key: str, id_col: str) -> Ranges:
    """Return ranges with a ``weight`` whose sum over any overlap is the count of distinct ids.

    An id may have several ranges. Each gets weight +1, plus a correction range with weight -1 that
    overlaps exactly what both this range and an earlier one for the id overlap. Unlike a distinct
    count, the weights of identical ranges can be pre-aggregated before a join.
    """
    span = Span("_weighted_start", "_weighted_end")
    distinct_ranges = (
        ranges.rows.select(
            key,
            id_col,
            ranges.span.first_day.alias(span.start),
            ranges.span.last_day.alias(span.end),
        )
        .where(filled(key, *span.columns))
        .distinct()
    )
    preceding_window = (
        Window.partitionBy(key, id_col)
        .orderBy(*span.columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(span.end).over(preceding_window)
    correction_end = F.when(
        prev_max_end.isNotNull(), F.least(prev_max_end, span.last_day)
    )
    weighted_ends = F.array(
        F.struct(F.col(span.end), F.lit(1).alias("weight")),
        F.struct(F.col("_counted_until").alias(span.end), F.lit(-1).alias("weight")),
    )
    weighted = (
        distinct_ranges.withColumn("_counted_until", correction_end)
        .select(key, span.start, F.inline(weighted_ends))
        .where(filled(span.end))
    )
    return Ranges(weighted, span)
