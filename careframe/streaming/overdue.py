"""Raise alerts for stays with no HIE notice by their deadline.

These alerts detect a *missing* event, so each stay is buffered until an event-time timer fires, and
only pending stays are kept in state. Notices never expire and an alert can be closed at any time,
so both are stored in tables organized by date bucket and patient. Each batch reads only the rows it
affects, and its join spreads a hot patient key across many tasks.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span, month_number
from careframe.functions.labels import first_matching_label
from careframe.operators.overlap import Ranges, aggregate_overlapping, calendar_bins
from careframe.plans.definitions import ENCOUNTER, PATIENT, STAY
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import materialize
from careframe.streaming.deadlines import emit_when_due
from careframe.streaming.runner import StreamJob, read_matching_rows

# Stored tables are partitioned into date buckets of this size, so it must not change between runs.
DATE_BUCKET_DAYS = 128

_ALERT_DETAIL_COLUMNS = ["admission_id", PATIENT, "office_name", "due_at"]
_ENCOUNTER_COLUMNS = [PATIENT, *ENCOUNTER.columns]


def stream_overdue_notice_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_hours: int = 48,
    interval: str | None = None,
) -> DataFrame:
    """Maintain overdue_notice_alerts for stays with no notice ``within_hours`` of being recorded.

    An alert is raised once either feed has a row later than the stay's deadline. Its status is
    open, closed if a notice came after the deadline, or unmatchable if the stay is missing its
    patient or a date. It is retracted if a notice that was sent on time arrives out of order.
    """
    job = StreamJob(spark, source, output, "overdue_notice_alerts", interval)
    sink = _OverdueAlertSink(
        alerts=job.table(
            "overdue_notice_alerts", ["admission_id"], month_number("due_at")
        ),
        notices=job.work_table("notices", part=F.col("stretch"), sorted_by=PATIENT),
        overdue=job.work_table(
            "overdue_stays", part=F.col("stretch"), sorted_by=PATIENT
        ),
    )
    stays, notices = job.feeds_in_order(
        admissions="recorded_at", hie_encounters="notified_at"
    )
    due_stays = emit_stays_when_due(stays, notices, dt.timedelta(hours=within_hours))
    combined_df = due_stays.unionByName(
        notices.select(*_ENCOUNTER_COLUMNS, "notified_at"), allowMissingColumns=True
    )
    job.for_each_batch(
        combined_df, lambda df, batch_id: sink.take_in(job.stored(df), batch_id)
    )
    return sink.alerts.read()


def emit_stays_when_due(
    stays: DataFrame, notices: DataFrame, timeout: dt.timedelta
) -> DataFrame:
    """Emit each stay with its due_at once event time in either feed has passed that deadline."""
    recorded_at = F.col("recorded_at")
    pending_stays = stays.withColumn("due_at", recorded_at + F.lit(timeout)).select(
        *_ALERT_DETAIL_COLUMNS, *STAY.columns, recorded_at.alias("arrived_at")
    )
    notice_times = notices.select(F.col("notified_at").alias("arrived_at"))
    arrivals = pending_stays.unionByName(notice_times, allowMissingColumns=True)
    return emit_when_due(arrivals, "arrived_at", "due_at").drop("arrived_at")


@dataclass(frozen=True)
class _OverdueAlertSink:
    """Maintains the alerts table, and work tables of notices and overdue stays tagged by batch."""

    alerts: MergedTable
    notices: MergedTable
    overdue: MergedTable

    def take_in(self, stays_and_notices: DataFrame, batch_id: int) -> None:
        """Raise alerts for newly overdue stays and apply new notices to existing alerts."""
        df = stays_and_notices.withColumn("batch", F.lit(batch_id).cast("long"))
        notices = df.where(filled(*_ENCOUNTER_COLUMNS, "notified_at"))
        first_notices = notices.groupBy(*_ENCOUNTER_COLUMNS, "batch").agg(
            F.min("notified_at").alias("sent")
        )
        self.notices.merge(_explode_date_buckets(first_notices, ENCOUNTER), batch_id)

        stays = df.where(filled("due_at")).select(
            *_ALERT_DETAIL_COLUMNS, *STAY.columns, "batch"
        )
        if self.overdue.exists():
            alerted_stays = _read_matching_buckets(
                self.overdue, notices, ENCOUNTER
            ).where(F.col("batch") < batch_id)
            stays = stays.unionByName(materialize(alerted_stays.distinct()))
        enriched_df = materialize(self._with_first_notices(stays, batch_id))

        first_notified_at = F.col("first_notified_at")
        is_newly_due = F.col("batch") == batch_id
        has_changed = ~is_newly_due & ~first_notified_at.eqNullSafe(
            F.col("known_before")
        )
        is_on_time = (first_notified_at <= F.col("due_at")).eqNullSafe(True)
        statuses = {
            "unmatchable": ~filled(PATIENT, *STAY.columns),
            "closed": filled(first_notified_at),
        }
        alert_cols = [
            *_ALERT_DETAIL_COLUMNS,
            first_notified_at,
            first_matching_label(statuses, default="open").alias("status"),
        ]
        newly_overdue = enriched_df.where(is_newly_due & ~is_on_time).select(
            stays.columns
        )
        self.overdue.merge(_explode_date_buckets(newly_overdue, STAY), batch_id)
        self.alerts.merge(
            enriched_df.where((is_newly_due | has_changed) & ~is_on_time).select(
                alert_cols
            ),
            batch_id,
            withdrawn=enriched_df.where(has_changed & is_on_time).select(alert_cols),
        )

    def _with_first_notices(self, stays: DataFrame, batch_id: int) -> DataFrame:
        """Add the earliest notice time with (first_notified_at) and without (known_before) this batch."""
        time_cols = {
            "first_notified_at": F.col("sent"),
            "known_before": F.when(F.col("batch") < batch_id, F.col("sent")),
        }
        notices = (
            _read_matching_buckets(self.notices, stays, STAY)
            .withColumns(time_cols)
            .select(*_ENCOUNTER_COLUMNS, *time_cols)
        )
        min_aggs = {name: F.min(name) for name in time_cols}
        join_sides = Ranges(stays, STAY), Ranges(materialize(notices), ENCOUNTER)
        return aggregate_overlapping(
            *join_sides, key=PATIENT, measures=min_aggs, fold=min_aggs
        )


def _explode_date_buckets(df: DataFrame, span: Span) -> DataFrame:
    """Explode each row into the date buckets it spans, dropping rows missing a patient or date."""
    matchable_df = df.where(filled(PATIENT, *span.columns))
    return matchable_df.withColumn(
        "stretch", F.explode(calendar_bins(span, DATE_BUCKET_DAYS))
    )


def _read_matching_buckets(table: MergedTable, df: DataFrame, span: Span) -> DataFrame:
    """Read the table rows that match ``df`` on patient and date bucket."""
    return read_matching_rows(
        table, _explode_date_buckets(df, span), [PATIENT, "stretch"]
    ).drop("stretch")
