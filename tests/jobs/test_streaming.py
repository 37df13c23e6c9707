"""Tests for streaming job restarts, failure recovery and incremental file ingestion."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from careframe.catalog import JOBS
from careframe.settings import BROADCAST_ROWS
from careframe.sources.merged_table import MergedTable, read_stored_table
from careframe.streaming.admissions import PATIENT_BUCKETS, join_stays_to_notices
from careframe.streaming.claims import load_events_by_month, match_claims_to_events
from careframe.streaming.runner import StreamJob, build_partition_filters
from tests.odd_rows import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql_spec,
    to_multiset,
    day,
    noon,
    physical_plan,
    records,
    write_rows,
)

FEEDS = ("claims", "source_events", "admissions", "hie_encounters")

# Watermarked jobs run an extra micro-batch whenever the watermark advances, so they are tested separately.
JOBS_WITH_A_WATERMARK = {
    "stream_claim_intake",
    "stream_facility_feed_monitor",
    "stream_overdue_notice_alerts",
}
JOBS_WITHOUT_A_WATERMARK = [
    name
    for name in JOBS
    if name.startswith("stream_") and name not in JOBS_WITH_A_WATERMARK
]


def write_feed_batch(source: Path, batch_index: int) -> None:
    """Write one half of each shuffled edge-case feed, and the static tables in full."""
    for table, rows in generate_edge_case_extracts(seed=0).items():
        if table in FEEDS:
            random.Random(0).shuffle(rows)
            write_rows(
                source / f"{table}.parquet" / f"{batch_index}.parquet",
                table,
                rows[batch_index::2],
            )
        else:
            write_rows(source / f"{table}.parquet", table, rows)


@pytest.mark.parametrize("name", JOBS_WITHOUT_A_WATERMARK)
def test_second_run_ingests_only_new_files(spark, odd_source, tmp_path, name):
    source = tmp_path / "source"
    output = tmp_path / "output"
    for batch_index in range(2):
        write_feed_batch(source, batch_index)
        result_df = JOBS[name](spark, source, output)
    assert_matches_sql_spec(result_df, JOBS[name], odd_source)
    assert {
        file.name for file in output.glob("streams/*/checkpoint/commits/[0-9]")
    } == {"0", "1"}


@pytest.mark.parametrize(
    ("name", "crash_after_commit"),
    [
        ("stream_daily_claim_totals", True),
        ("stream_latest_record", False),
        ("stream_claim_event_match", False),
        ("stream_readmission_alerts", True),
        ("stream_admission_notice_match", True),
        ("stream_claim_intake", True),
        ("stream_overdue_notice_alerts", True),
        ("stream_facility_feed_monitor", True),
        ("stream_resubmission_bursts", True),
    ],
)
def test_output_is_exactly_once_after_batch_failure(
    spark, odd_source, tmp_path, monkeypatch, name, crash_after_commit
):
    original_merge = MergedTable.merge

    def fail_on_second_batch(table, rows, commit=None, withdrawn=None):
        if commit != 1 or crash_after_commit:
            original_merge(table, rows, commit, withdrawn)
        if commit == 1:
            raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "merge", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            JOBS[name](spark, odd_source, tmp_path)
    assert_matches_sql_spec(
        JOBS[name](spark, odd_source, tmp_path), JOBS[name], odd_source
    )


def test_late_arriving_stay_updates_readmission_alerts(spark, tmp_path):
    def ingest_stays(*stays):
        rows = [
            (admission_id, 1, day(start), day(end), noon(99))
            for admission_id, start, end in stays
        ]
        columns = "admission_id patient_id admit_date discharge_date recorded_at"
        file = tmp_path / "admissions.parquet" / f"{stays[0][0]}.parquet"
        write_rows(file, "admissions", records(columns, *rows))
        return to_multiset(
            JOBS["stream_readmission_alerts"](spark, tmp_path, tmp_path / "output")
        )

    assert ingest_stays((1, 1, 2), (2, 5, 6), (3, 30, 31)) == to_multiset(
        [(1, 1, 2, 3), (2, 1, 3, 24)]
    )
    assert ingest_stays((4, 10, 12)) == to_multiset(
        [(1, 1, 2, 3), (2, 1, 4, 4), (4, 1, 3, 18)]
    )


def test_rejects_existing_table_without_checkpoint(spark, odd_source, tmp_path):
    MergedTable(spark, tmp_path / "daily_claim_totals", ["id"]).merge(spark.range(1))
    with pytest.raises(FileExistsError, match="checkpoint"):
        JOBS["stream_daily_claim_totals"](spark, odd_source, tmp_path)


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_unknown_npi_queue_reflects_reference_table_changes(
    spark, tmp_path, configure, broadcast_rows
):
    configure({BROADCAST_ROWS.name: broadcast_rows})

    def refresh_queue(reference_npis, *claims):
        rows = records("npi", *([npi] for npi in reference_npis))
        write_rows(
            tmp_path / "reference_providers.parquet", "reference_providers", rows
        )
        if claims:
            file = tmp_path / "claims.parquet" / f"{claims[0][0]}.parquet"
            write_rows(file, "claims", records("claim_id npi", *claims))
        result_df = JOBS["stream_unknown_npis"](spark, tmp_path, tmp_path / "output")
        return dict(result_df.select("npi", "claim_count").collect())

    assert refresh_queue("ax", (1, "a"), (2, "b")) == {"b": 1}
    assert refresh_queue("xy", (3, "a")) == {"a": 2, "b": 1}
    assert refresh_queue("bx") == {"a": 2}


@pytest.mark.parametrize("in_catalog", [False, True])
def test_ingests_rows_added_to_single_file_or_catalog_table_between_runs(
    spark, tmp_path, in_catalog
):
    claims = records(
        "claim_id payer service_date", *((n, "a", day(1)) for n in range(3))
    )

    def ingest_and_count(file, rows):
        write_rows(tmp_path / file, "claims", rows)
        if in_catalog:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS feeds LOCATION '{tmp_path}/schema'")
            location = f"LOCATION '{tmp_path}/table'"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS feeds.claims USING parquet {location}"
            )
        source = "catalog:feeds" if in_catalog else tmp_path
        totals_df = JOBS["stream_daily_claim_totals"](
            spark, source, tmp_path / "output"
        )
        return totals_df.first().claim_count

    if in_catalog:
        batches = [("table/a.parquet", claims[:1]), ("table/b.parquet", claims[1:])]
    else:
        batches = [("claims.parquet", claims[:1]), ("claims.parquet", claims)]
    assert [ingest_and_count(*batch) for batch in batches] == [1, 3]


def test_continuous_run_rejects_single_file_source(spark, odd_source):
    with pytest.raises(ValueError, match="single file"):
        JOBS["stream_daily_claim_totals"](spark, odd_source, interval="1 second")


def test_stay_notice_join_spreads_skewed_patient_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 8}
    )
    arrivals_df = spark.range(16_000).selectExpr(
        "1L AS patient_id",
        "id",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS arrived_at",
        "date_add('2000-01-01', int(id / 2)) AS first_day",
        "first_day AS last_day",
        "id % 2 = 0 AS is_stay",
    )
    partition_counts = (
        join_stays_to_notices(arrivals_df, arrivals_df, 7)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 8000
        and max(count for _, count in partition_counts) < 2000
    )


def test_small_claim_batch_prunes_event_partitions_by_month(spark, source_of):
    event_rows = records(
        "event_id patient_id admit_date", *((n, 1, day(n)) for n in range(700))
    )
    events = load_events_by_month(
        StreamJob(spark, source_of(clinical_events=event_rows), None, "matches")
    )
    claim_df = spark.sql("SELECT 1L AS patient_id, DATE '2024-02-01' AS service_date")
    matched_df = match_claims_to_events(events, claim_df, 1)
    assert [row.event_id for row in matched_df.collect()] == [32]
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 202402", physical_plan(matched_df)
    )


def test_small_stay_batch_prunes_stays_and_alerts_to_one_bucket(
    spark, tmp_path, monkeypatch
):
    original_read, plans = MergedTable.read, {}

    def read_and_capture_plan(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        plans.setdefault(Path(table.path).name, physical_plan(df))
        return df

    for admission_ids in (range(200), [200]):
        stays = ((n, n % 100, day(n // 100), day(n // 100)) for n in admission_ids)
        rows = records("admission_id patient_id admit_date discharge_date", *stays)
        write_rows(
            tmp_path / "admissions.parquet" / f"{admission_ids[0]}.parquet",
            "admissions",
            rows,
        )
        alerts_df = JOBS["stream_readmission_alerts"](
            spark, tmp_path, tmp_path / "output"
        )
        monkeypatch.setattr(MergedTable, "read", read_and_capture_plan)
    assert alerts_df.count() == 101 and set(plans) == {"stays", "readmission_alerts"}
    single_bucket_pattern = r"PartitionFilters: \[[^\]]*stored_part#\d+L = "
    assert all(re.search(single_bucket_pattern, plan) for plan in plans.values())


def test_patient_batch_scans_small_fraction_of_stays(spark, tmp_path):
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_BUCKETS))
    stays_table = MergedTable(
        spark, str(tmp_path), (), part=bucket, sorted_by="patient_id"
    )
    stays_table.merge(spark.range(1_000_000).selectExpr("id", "id div 2 AS patient_id"))
    batch_df = spark.range(0, 500_000, 500).toDF("patient_id")
    history_df = stays_table.read(
        parts=build_partition_filters(batch_df, bucket, "patient_id")
    )
    assert len(history_df.collect()) == 2000
    scans = history_df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_row_counts = (
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
    assert sum(scan_row_counts) < 80_000


def test_append_only_table_compacts_only_recent_commits(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), (), compact_after=2, append_only=True)
    for i in range(5):
        table.merge(spark.range(i, i + 1))
    table.prune()
    assert to_multiset(read_stored_table(spark, str(tmp_path))) == to_multiset(
        spark.range(5)
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/snapshots/commit=3")
    ) == to_multiset([(2,), (3,)])


def test_heavily_duplicated_claims_are_counted_once(spark, source_of, hot_keys):
    claims = generate_edge_case_extracts(seed=0)["claims"]
    source = source_of(claims=claims + claims[:3] * 200)
    job = JOBS["stream_daily_claim_totals"]
    assert_matches_sql_spec(job(spark, source), job, source)


def test_continuous_run_ingests_files_as_they_arrive(spark, odd_source, tmp_path):
    source = tmp_path / "source"
    job = JOBS["stream_daily_claim_totals"]
    claims = generate_edge_case_extracts(seed=0)["claims"]
    write_rows(source / "claims.parquet" / "first.parquet", "claims", claims[::2])
    write_rows(tmp_path / "second.parquet", "claims", claims[1::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, source, tmp_path / "output", interval="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "second.parquet").rename(
                source / "claims.parquet" / "second.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql_spec(future.result(), job, odd_source)
