"""Tests for event-time streaming: watermarks, timers, window finalization and sessions."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest

from careframe.catalog import JOBS
from careframe.settings import FILES_PER_BATCH
from careframe.sources.merged_table import read_stored_table
from careframe.streaming.runner import StreamJob
from tests.odd_rows import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql_spec,
    to_multiset,
    day,
    noon,
    records,
    write_rows,
)

ONE_MICROSECOND = dt.timedelta(microseconds=1)


class IncrementalFeeds:
    """Test harness that adds one file to each given source table before each run of a job."""

    def __init__(self, spark, base_dir: Path, job_name: str) -> None:
        self.spark = spark
        self.source = base_dir / "source"
        self.output = base_dir / "output"
        self.job = JOBS[job_name]
        self.deliveries = Counter()

    def run(self, options: dict | None = None, **tables: list[dict]):
        for table, rows in tables.items():
            self.deliveries[table] += 1
            file_path = (
                self.source / f"{table}.parquet" / f"{self.deliveries[table]}.parquet"
            )
            write_rows(file_path, table, rows)
        return self.job(self.spark, self.source, self.output, **options or {})

    def stored(self, table: str):
        return read_stored_table(self.spark, str(self.output / table))

    def state_rows(self) -> int:
        (checkpoint,) = self.output.glob("streams/*/checkpoint")
        reader = self.spark.read.format("statestore")
        operator_ids = (path.name for path in (checkpoint / "state").iterdir())
        return sum(
            reader.load(str(checkpoint), operatorId=n).count() for n in operator_ids
        )


@pytest.fixture
def live(spark, tmp_path):
    return lambda job_name: IncrementalFeeds(spark, tmp_path, job_name)


def make_claims(*rows):
    """Build claims for one payer and procedure from (id, patient id, service day, arrival day)."""
    return [
        {
            "claim_id": claim_id,
            "patient_id": patient_id,
            "payer": "a",
            "npi": "1",
            "procedure_code": "P",
        }
        | {"service_date": day(service_day), "received_at": noon(arrival_day)}
        for claim_id, patient_id, service_day, arrival_day in rows
    ]


def make_stays(*rows):
    columns = "admission_id patient_id admit_date discharge_date recorded_at"
    return records(
        columns,
        *(
            (n, patient_id, day(start), day(end), ts)
            for n, patient_id, start, end, ts in rows
        ),
    )


def notices(*rows):
    columns = "hie_encounter_id patient_id encounter_start encounter_end notified_at"
    return records(
        columns,
        *(
            (0, patient_id, day(start), day(end), ts)
            for patient_id, start, end, ts in rows
        ),
    )


def test_single_file_feeds_are_replayed_together_in_arrival_order(
    spark, source_of, tmp_path
):
    def replay(stay_days, notice_days):
        write_rows(
            Path(source, "admissions.parquet"),
            "admissions",
            make_stays(*map(make_row, stay_days)),
        )
        rows = notices(*(make_row(n)[1:] for n in notice_days))
        write_rows(Path(source, "hie_encounters.parquet"), "hie_encounters", rows)
        job = StreamJob(spark, source, tmp_path, "arrivals")
        batches = []
        stays_df, notices_df = job.feeds_in_order(
            admissions="recorded_at", hie_encounters="notified_at"
        )
        timestamps_df = stays_df.select("recorded_at").union(
            notices_df.select("notified_at")
        )
        job.for_each_batch(
            timestamps_df,
            lambda batch_df, _: batches.append(sorted(batch_df.collect())),
        )
        assert len(batches) == 3 and all(batches)
        return [ts for batch in batches for (ts,) in batch]

    def make_row(arrival_day):
        return arrival_day, 1, 1, 1, noon(arrival_day)

    source = source_of()
    assert replay(range(60, 10, -1), range(10)) == [
        noon(n) for n in range(61) if n != 10
    ]
    assert replay(range(11, 80), range(10)) == [noon(n) for n in range(61, 80)]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_claim_intake", "claims"),
        ("stream_facility_feed_monitor", "hie_encounters"),
    ],
)
def test_sort_backlog_handles_out_of_order_files(
    spark, odd_source, tmp_path, configure, name, table
):
    configure({FILES_PER_BATCH.name: 1})
    rows = generate_edge_case_extracts(seed=0)[table]
    for part in range(5):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::5]
        )
    assert_matches_sql_spec(
        JOBS[name](spark, tmp_path, sort_backlog=True), JOBS[name], odd_source
    )


def test_intake_stores_all_claims_with_bounded_state(live):
    feeds = live("stream_claim_intake")
    state_sizes = []
    for month in range(3):
        days = range(30 * month, 30 * month + 30)
        rows = make_claims(
            *((2 * n + late, n, n - 1 - 20 * late, n) for n in days for late in (0, 1))
        )
        feeds.run({"filing_days": 5}, claims=rows)
        state_sizes.append(feeds.state_rows())
    # State holds two claims for each of the last six days, plus the five still-billable services.
    assert state_sizes == [17] * 3
    accepted_df, quarantined_df = (
        feeds.stored(f"{status}_claims") for status in ("accepted", "quarantined")
    )
    assert to_multiset(accepted_df["claim_id", "npi"]) == to_multiset(
        (n, "1") for n in range(0, 180, 2)
    )
    assert to_multiset(quarantined_df["claim_id", "outcome"]) == to_multiset(
        (n, "late") for n in range(1, 180, 2)
    )


def test_intake_handles_filing_limit_boundary_and_rows_behind_watermark(live):
    feeds = live("stream_claim_intake")
    feeds.run(
        claims=make_claims((1, 1, 0, 0), (2, 2, 10, 9), (3, None, 5, 5), (4, 3, 90, 90))
    )
    feeds.run(
        claims=make_claims(
            (4, 3, 90, 90), (5, 1, 0, 90), (6, 1, 0, 91), (7, 9, 900, 900)
        )
    )
    redelivered = (1, 1, 0, 0), (2, 2, 10, 9)
    late_arrivals = (8, 3, 90, 95), (9, 4, 20, 31), (10, 4, 20, 30), (11, 5, 800, 850)
    result = feeds.run(claims=make_claims(*redelivered, *late_arrivals))
    assert to_multiset(
        result["claim_id", "outcome", "original_claim_id"]
    ) == to_multiset(
        [
            *((claim_id, "accepted", None) for claim_id in (1, 4, 7, 10, 11)),
            *((2, "premature", None), (3, "incomplete", None), (6, "late", None)),
            *((5, "rebilled", 1), (8, "rebilled", 4), (9, "rebilled", 10)),
        ]
    )


def test_intake_materializes_only_required_history_and_skips_empty_commits(
    live, monkeypatch
):
    feeds = live("stream_claim_intake")
    original_stored = StreamJob.stored
    known_claim_ids = []

    def capture_known_claims(job, batch_df):
        stored_df = original_stored(job, batch_df)
        known_claim_ids.append(
            {
                claim_id
                for (claim_id,) in stored_df.select("known_claim_id").dropna().collect()
            }
        )
        return stored_df

    monkeypatch.setattr(StreamJob, "stored", capture_known_claims)
    initial_claims = make_claims(
        (1, 1, 5, 5), (2, 1, 5, 6), (3, None, 5, 6), (4, 2, None, 6)
    )
    feeds.run(claims=initial_claims * 2)
    result = feeds.run(claims=initial_claims + make_claims((5, 1, 5, 6), (6, 3, 7, 6)))
    assert known_claim_ids == [{3, 4}, set(), {1, 2, 3, 4, 6}]
    assert {commit.name for commit in feeds.output.glob("*_claims/*/*")} == {
        "commit=0",
        "commit=2",
    }
    assert to_multiset(
        result["claim_id", "outcome", "original_claim_id"]
    ) == to_multiset(
        [
            *((1, "accepted", None), (2, "rebilled", 1), (5, "rebilled", 1)),
            *((3, "incomplete", None), (4, "incomplete", None), (6, "premature", None)),
        ]
    )


def test_timer_raises_alert_and_later_notices_close_or_retract_it(live):
    def run_alerts(*new_notices, new_stays=()):
        result = feeds.run(
            admissions=make_stays(*new_stays), hie_encounters=notices(*new_notices)
        )
        return {
            row.admission_id: (row.status, row.first_notified_at)
            for row in result.collect()
        }

    feeds = live("stream_overdue_notice_alerts")
    deadline = noon(3)
    long_stays = [(n, n, 1, 100, noon(1)) for n in (1, 2, 3)] + [
        (4, 4, 1, None, noon(1))
    ]
    assert run_alerts((3, 99, 99, deadline), new_stays=long_stays) == {}
    raised_alerts = {1: ("open", None), 2: ("open", None), 4: ("unmatchable", None)}
    assert run_alerts((None, None, None, deadline + ONE_MICROSECOND)) == raised_alerts
    overdue_notices = [(1, 2, 2, noon(9)), (1, 90, 90, noon(8))]
    on_time_notice = (2, 50, 50, noon(2))
    updated_alerts = run_alerts(
        *overdue_notices, on_time_notice, (3, 1, 1, noon(9)), (4, 1, 1, noon(9))
    )
    assert updated_alerts == {1: ("closed", noon(8)), 4: ("unmatchable", None)}


def test_alerts_are_independent_of_arrival_order(live, odd_source):
    feeds = live("stream_overdue_notice_alerts")
    extracts = generate_edge_case_extracts(seed=0)
    for part in range(2):
        result = feeds.run(
            **{n: extracts[n][part::2] for n in ("admissions", "hie_encounters")}
        )
    assert_matches_sql_spec(result, feeds.job, odd_source)


def test_closed_daily_windows_are_final_and_evicted_from_state(live):
    def make_facility_notices(*timestamps):
        rows = ((n, "North", ts) for n, ts in enumerate(timestamps))
        return records("hie_encounter_id facility notified_at", *rows)

    def run_monitor(*timestamps):
        result = feeds.run(
            {"period_days": 2}, hie_encounters=make_facility_notices(*timestamps)
        )
        return sorted(tuple(row)[1:] for row in result.collect())

    feeds = live("stream_facility_feed_monitor")
    midnight = dt.datetime(2024, 1, 3)
    first_days = [(day(1), 2, 0, None), (day(2), 2, 0, None)]
    assert run_monitor(midnight, noon(1), noon(1)) == first_days
    later_days = [
        (day(3), 2, 2, 0.0),
        (day(4), 2, 2, 0.0),
        *((day(n), 0, 2, -100.0) for n in (5, 6)),
    ]
    assert (
        run_monitor(midnight, midnight, midnight - ONE_MICROSECOND, noon(50))
        == first_days + later_days
    )
    assert to_multiset(feeds.stored("late_notices")) == to_multiset(
        [(2, "North", midnight - ONE_MICROSECOND)]
    )
    # State holds the latest notice in both deduplication stages, plus the count for its day.
    assert feeds.state_rows() == 3


def test_late_version_merges_two_bursts(live):
    def detect_bursts(*versions):
        rows = (
            (record_id, 1, day(1), created_at, noon(99))
            for record_id, created_at in versions
        )
        columns = "record_id patient_id event_date created_timestamp received_at"
        result = feeds.run(source_events=records(columns, *rows))
        return sorted(tuple(row)[2:] for row in result.collect())

    feeds = live("stream_resubmission_bursts")
    separate_bursts = detect_bursts(
        (1, noon(1)),
        (2, noon(2)),
        (4, noon(4)),
        (3, noon(4)),
        (5, noon(5) + ONE_MICROSECOND),
    )
    assert separate_bursts == [(noon(1), noon(2), 2, 2), (noon(4), noon(4), 2, 3)]
    assert detect_bursts((6, noon(3)), (1, noon(1)), (7, noon(0))) == [
        (noon(0), noon(4), 6, 3)
    ]


def test_intake_accepts_one_of_many_claims_for_same_service(spark, source_of):
    rng = random.Random(0)
    job = JOBS["stream_claim_intake"]
    source = source_of(
        claims=make_claims(*((n, 1, 5, rng.randrange(120)) for n in range(500))) * 2
    )
    assert_matches_sql_spec(job(spark, source), job, source)
