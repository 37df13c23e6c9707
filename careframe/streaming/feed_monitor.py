"""Monitor weekly HIE notice volume per facility, using event-time windows that slide daily.

Notices are deduplicated and pre-aggregated in one-day tumbling windows, so only the daily counts
are expanded into the sliding windows. One watermark finalizes and evicts all three stages, so the
state holds the notices for open days, plus two periods of daily counts per facility.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.numbers import percent, sum_or_zero
from careframe.operators.skew import find_hot_keys
from careframe.settings import HOT_KEY_ROWS
from careframe.sources.storage import (
    child_path,
    exists,
    materialize,
    read_json,
    write_json,
)
from careframe.streaming.event_time import day_to_instant, instant_to_day
from careframe.streaming.runner import StreamJob, deduplicate_stream

NOTICE_KEY = ["hie_encounter_id", "facility", "notified_at"]


def stream_facility_feed_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    period_days: int = 7,
    grace_days: int = 0,
    sort_backlog: bool = False,
    expect_floods: bool = False,
    interval: str | None = None,
) -> DataFrame:
    """Append current- and previous-period notice counts to facility_volumes as each day closes.

    A day closes when any facility sends a notice dated more than ``grace_days`` days after it.
    Published rows are never updated: a notice that arrives for a published day is written to
    late_notices and not counted. A facility has a row for every day on which either count is
    positive, so an outage appears as a drop in volume.

    Set ``sort_backlog`` if the source folder's files are not in arrival order. Set
    ``expect_floods`` if the feed has no hot keys yet but may later send more duplicates of a notice
    than one task can handle. Only ``interval`` may change between runs with the same output.
    """
    if period_days < 1 or grace_days < 0:
        raise ValueError("period_days must be at least 1, and grace_days not negative")
    job = StreamJob(spark, source, output, "facility_volumes", interval)
    volumes = job.table("facility_volumes")
    late_notices = job.table("late_notices")
    progress = job.work_table("clock")
    (feed,) = job.feeds_in_order(sort_backlog, hie_encounters="notified_at")
    notices = feed.where(filled("notified_at")).select(NOTICE_KEY)
    use_salting = _guards_against_floods(job, expect_floods)
    period_counts = count_notices_by_period(
        notices, period_days, grace_days, use_salting
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        day = F.col("notified_at").cast("date")
        volumes.merge(
            df.where(filled("report_date")).select(period_counts.columns), batch_id
        )
        progress.merge(
            df.agg(F.max(day).alias("latest_day"), F.lit(batch_id).alias("batch")),
            batch_id,
        )
        # Days closed by batch N are published in batch N + 1 and reject late rows from batch N + 2.
        latest_day = (
            progress.read()
            .where(F.col("batch") <= batch_id - 2)
            .agg(F.max("latest_day"))
            .scalar()
        )
        late_notices.merge(
            df.where(day < F.date_sub(latest_day, grace_days)).select(NOTICE_KEY),
            batch_id,
        )

    combined_df = period_counts.unionByName(notices, allowMissingColumns=True)
    job.for_each_batch(combined_df, process_batch, mode="append")
    return volumes.read()


def count_notices_by_period(
    notices: DataFrame, period_days: int, grace_days: int, floods: bool = True
) -> DataFrame:
    """Return a stream of facility, report_date, notice_count, previous_count and pct_change."""
    # Notices are timestamped at noon, so the extra 12 hours align the watermark with midnight.
    timed_df = notices.withColumn("instant", day_to_instant("notified_at"))
    timed_df = timed_df.withWatermark("instant", f"{grace_days} days 12 hours")
    daily_counts = (
        deduplicate_stream(timed_df, *NOTICE_KEY, "instant", floods=floods)
        .groupBy("facility", F.window("instant", "1 day"))
        .agg(
            F.count("*").alias("notices"),
            F.min(F.col("notified_at").cast("date")).alias("day"),
        )
    )
    sliding_window = F.window("window", f"{2 * period_days} days", "1 day")
    report_date = F.date_sub(instant_to_day("window.end"), 1)
    in_current_period = F.datediff(report_date, "day") < period_days
    current_count = F.col("notice_count")
    previous_count = F.col("previous_count")
    return (
        daily_counts.select("facility", "day", "notices", sliding_window)
        .groupBy("facility", "window")
        .agg(
            sum_or_zero(F.when(in_current_period, F.col("notices"))).alias(
                "notice_count"
            ),
            sum_or_zero(F.when(~in_current_period, F.col("notices"))).alias(
                "previous_count"
            ),
        )
        .select(
            "facility",
            report_date.alias("report_date"),
            current_count,
            previous_count,
            percent(current_count - previous_count, previous_count).alias("pct_change"),
        )
    )


def _guards_against_floods(job: StreamJob, expect_hot_keys: bool) -> bool:
    """Return whether to use salted, two-stage deduplication.

    This determines the state layout, so the first run's choice is persisted. An existing checkpoint
    with no recorded choice uses both stages.
    """
    spark = job.spark
    metadata_path = child_path(job.work_folder, "_state.json")
    if not exists(spark, metadata_path):
        use_salting = (
            expect_hot_keys or exists(spark, job.checkpoint) or _may_have_hot_keys(job)
        )
        write_json(spark, metadata_path, {"floods": use_salting})
    return read_json(spark, metadata_path)["floods"]


def _may_have_hot_keys(job: StreamJob) -> bool:
    """Return whether the feed so far has a hot notice key, or too few rows to tell."""
    history = job.current("hie_encounters")
    threshold = HOT_KEY_ROWS.value(job.spark)
    notices = history.where(filled("notified_at"))
    return notices.limit(threshold).count() < threshold or bool(
        find_hot_keys(NOTICE_KEY, notices)
    )
