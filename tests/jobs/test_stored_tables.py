"""Tests for the tables that jobs persist, including reruns and recovery after interruption."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from careframe.catalog import JOBS
from careframe.plans.matching.classification import classify_events, read_match_sources
from careframe.plans.matching.coverage import (
    IncompleteTableError,
    check_each_event_once,
)
from careframe.plans.reports.management import management_reports
from careframe.plans.reports.summaries import SUMMARY_KEYS
from careframe.plans.versions.current import RECORD_KEY, merge_delivery
from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable
from careframe.sources.schemas import SCHEMAS
from tests.odd_rows import generate_edge_case_extracts
from tests.support import assert_matches_sql_spec, to_multiset, day, noon, records


def stored(table_dir, *columns):
    """Read the given columns of a published table as tuples, in file order."""
    rows = pq.read_table(
        table_dir, columns=list(columns), partitioning=None
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def read_merged_table(spark, table_dir, *keys):
    return MergedTable(spark, str(table_dir), keys).read()


def test_coverage_report_is_written_sorted_and_overwritten_on_rerun(
    spark, odd_source, source_of, tmp_path
):
    sort_columns = ["region", "office_name", "match_type"]
    JOBS["match_coverage_report"](spark, odd_source, tmp_path)
    report = stored(tmp_path / "match_coverage_report", *sort_columns)
    assert len(report) > 100 and report == sorted(report)

    JOBS["match_coverage_report"](spark, source_of(), tmp_path)
    report = stored(tmp_path / "match_coverage_report", *sort_columns, "event_count")
    assert report == [("ALL REGIONS", "ALL OFFICES", "ALL TYPES", 0)]


@pytest.mark.parametrize("stored_ids", [[1], [1, 2, 2], [1, 3]])
def test_rejects_table_with_missing_or_duplicate_events(spark, stored_ids):
    def make_events_df(event_ids):
        return spark.createDataFrame(
            [(event_id,) for event_id in event_ids], "event_id long"
        )

    with pytest.raises(IncompleteTableError):
        check_each_event_once(make_events_df(stored_ids), make_events_df([1, 2]))


def test_rerun_overwrites_all_summary_tables(spark, odd_source, source_of, tmp_path):
    JOBS["summary_tables_build"](spark, odd_source, tmp_path)
    single_event_source = source_of(
        clinical_events=records("event_id admit_date", (1, day(1)))
    )
    JOBS["summary_tables_build"](spark, single_event_source, tmp_path)
    assert [stored(tmp_path / name, "event_count") for name in SUMMARY_KEYS] == [
        [(1,)]
    ] * 4


def test_late_claim_merge_is_idempotent_and_equals_full_rematch(
    spark, odd_source, tmp_path
):
    job = JOBS["late_claim_rematch"]
    job(spark, odd_source, tmp_path)
    assert_matches_sql_spec(job(spark, odd_source, tmp_path), job, odd_source)
    columns = ["event_id", "has_claim", "has_hie", "has_auth", "match_type"]
    expected_df = classify_events(*read_match_sources(spark, odd_source))
    actual_df = read_merged_table(spark, tmp_path / "event_classes", "event_id")
    assert to_multiset(actual_df.select(columns)) == to_multiset(
        expected_df.select(columns)
    )


@pytest.mark.parametrize(
    "name", ["source_event_upsert", "eligibility_npi_merge", "late_claim_rematch"]
)
def test_incremental_loads_match_full_load(
    spark, odd_source, source_of, tmp_path, name
):
    for offset in range(2):
        batch_source = source_of(
            **{
                table: rows[offset::2]
                for table, rows in generate_edge_case_extracts(seed=0).items()
            }
        )
        result_df = JOBS[name](spark, batch_source, tmp_path)
    assert_matches_sql_spec(result_df, JOBS[name], odd_source)


def test_rematch_rerun_reports_changes_using_new_cutoff(spark, source_of, tmp_path):
    claim_rows = [(1, 1, day(1), noon(10)), (2, 2, day(1), noon(20))]
    source = source_of(
        clinical_events=records(
            "event_id patient_id admit_date", (1, 1, day(1)), (2, 2, day(1))
        ),
        claims=records("claim_id patient_id service_date received_at", *claim_rows),
    )
    assert (
        JOBS["late_claim_rematch"](spark, source, tmp_path, cutoff=day(5)).count() == 2
    )
    changes_df = JOBS["late_claim_rematch"](spark, source, tmp_path, cutoff=day(15))
    assert to_multiset(changes_df) == to_multiset(
        [(2, "orphan", "claims-only", noon(20))]
    )


def test_releases_quarantined_claim_once_reference_provider_exists(
    spark, source_of, tmp_path
):
    claims = records(
        "claim_id npi procedure_code", (1, "904-815 0673.0", "PR1"), (2, "x", "PR2")
    )
    for providers in ([], records("npi", ["9048150673"])):
        source = source_of(claims=claims, reference_providers=providers)
        JOBS["claim_npi_repair"](spark, source, tmp_path)
    table_dir = tmp_path / "repaired_claims"
    columns = ("procedure_code", "current_npi", "outcome")
    assert stored(table_dir / "standing=usable", *columns) == [
        ("PR1", "9048150673", "cleaned")
    ]
    assert stored(table_dir / "standing=quarantined", *columns) == [
        ("PR2", None, "malformed")
    ]


def test_reconciliation_overwrites_only_its_run_date_partition(
    spark, source_of, tmp_path
):
    def run_reconciliation(npi, run_date):
        source = source_of(
            eligibility_npis=records("npi first_seen_date", (npi, day(1)))
        )
        JOBS["provider_reconciliation_run"](spark, source, tmp_path, run_date=run_date)

    run_reconciliation("first", day(2))
    run_reconciliation("second", day(3))
    run_reconciliation("corrected", day(3))
    earlier_partition = tmp_path / "run_date=2024-01-02"
    later_partition = tmp_path / "run_date=2024-01-03"
    assert stored(earlier_partition / "npi_not_onboarded", "npi", "days_waiting") == [
        ("first", 1)
    ]
    assert stored(later_partition / "npi_not_onboarded", "npi", "days_waiting") == [
        ("corrected", 2)
    ]
    assert set(stored(later_partition / "worklist", "npi")) == {("corrected",)}
    assert len(list(later_partition.glob("*/_SUCCESS"))) == 7


def test_event_load_writes_current_and_quarantined_records(spark, odd_source, tmp_path):
    JOBS["source_event_load"](spark, odd_source, tmp_path)
    load_log = JOBS["source_event_load"](spark, odd_source, tmp_path).collect()
    current_rows = [(row.record_id,) for row in load_log if row.outcome == "current"]
    quarantined_rows = [
        (row.record_id, row.outcome)
        for row in load_log
        if row.outcome.startswith("no_")
    ]
    assert to_multiset(stored(tmp_path / "current_events", "record_id")) == to_multiset(
        current_rows
    )
    assert to_multiset(
        stored(tmp_path / "quarantined_events", "record_id", "reason")
    ) == to_multiset(quarantined_rows)
    assert pq.read_table(tmp_path / "current_events").column_names == list(
        SCHEMAS["source_events"]
    )


def test_upsert_resumes_after_interruption_and_replay_is_idempotent(
    spark, odd_source, tmp_path, monkeypatch
):
    job = JOBS["source_event_upsert"]
    original_merge = MergedTable.merge
    attempted_commits = []

    def fail_once_on_second_commit(table, rows, commit):
        attempted_commits.append(commit)
        if attempted_commits == [1, 2]:
            raise InterruptedError
        original_merge(table, rows, commit)

    monkeypatch.setattr(MergedTable, "merge", fail_once_on_second_commit)
    with pytest.raises(InterruptedError):
        job(spark, odd_source, tmp_path)
    job(spark, odd_source, tmp_path)
    assert attempted_commits == [1, 2, 2, 3]

    table = MergedTable(spark, str(tmp_path / "event_records"), RECORD_KEY)
    merge_delivery(table, read_extract(spark, odd_source, "source_events"), 4)
    assert_matches_sql_spec(table.read(), job, odd_source)


def test_version_history_handles_record_with_many_versions(
    spark, source_of, hot_keys, tmp_path
):
    rng = random.Random(0)
    versions = [
        (
            record_id,
            1,
            day(1),
            noon(1) + dt.timedelta(microseconds=rng.randrange(90) * 300),
            cost,
        )
        for record_id, cost in enumerate(rng.choices([None, None, Decimal(1)], k=120))
    ]
    columns = "record_id patient_id event_date created_timestamp cost"
    source = source_of(source_events=records(columns, *versions))
    job = JOBS["event_version_history"]
    job(spark, source, tmp_path)
    assert_matches_sql_spec(
        spark.read.parquet(str(tmp_path / "event_history")), job, source
    )


def make_eligibility_lines(*lines):
    """Build synthetic eligibility lines from (line_id, payer, file_day, member_id, npi) tuples."""
    rows = [
        (line_id, payer, day(file_day), f"{member_id}|{npi}|Ada Quill|2024-01-01")
        for line_id, payer, file_day, member_id, npi in lines
    ]
    return records("line_id payer file_date raw_line", *rows)


def test_reloaded_file_replaces_only_its_own_rows(spark, source_of, tmp_path):
    valid_npi = "9048150673"
    initial_lines = make_eligibility_lines(
        (1, "a", 1, "M1", valid_npi),
        (2, "a", 1, "M2", "bad"),
        (3, "a", 32, "M1", valid_npi),
        (4, "b", 1, "M3", "bad"),
    )
    for lines in (initial_lines, make_eligibility_lines((5, "a", 1, "M2", valid_npi))):
        JOBS["eligibility_file_load"](
            spark, source_of(eligibility_files=lines), tmp_path
        )
    members_df = read_merged_table(spark, tmp_path / "eligibility_members", "line_id")
    assert to_multiset(members_df.select("line_id", "member_id")) == to_multiset(
        [(3, "M1"), (5, "M2")]
    )
    quarantined_df = read_merged_table(
        spark, tmp_path / "quarantined_lines", "line_id"
    ).select("raw_line", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [("M3|bad|Ada Quill|2024-01-01", "bad_npi")]
    )


def test_eligibility_merge_is_idempotent(spark, odd_source, tmp_path):
    job = JOBS["eligibility_npi_merge"]
    job(spark, odd_source, tmp_path)
    assert_matches_sql_spec(job(spark, odd_source, tmp_path), job, odd_source)


def test_older_file_does_not_overwrite_newer_member_count(spark, source_of, tmp_path):
    npi = "9048150673"
    newer_lines = make_eligibility_lines(
        (1, "a", 32, "M1", npi), (2, "b", 32, "M2", npi)
    )
    for lines in (newer_lines, make_eligibility_lines((3, "a", 1, "M1", npi))):
        source = source_of(eligibility_files=lines)
        providers_df = JOBS["eligibility_npi_merge"](spark, source, tmp_path)
    assert to_multiset(providers_df) == to_multiset(
        [(npi, "Ada Quill", day(1), 2, "insert")]
    )


def test_provider_sync_rerun_makes_no_inserts_or_deactivations(
    spark, source_of, tmp_path
):
    source = source_of(
        reference_providers=records(
            "npi status city", ("1111111111", "ACTIVE", "Lund")
        ),
        eligibility_npis=records("npi", ["2222222222"], ["22-2"], [None]),
    )
    first_sync_df = JOBS["reference_provider_sync"](spark, source, tmp_path)
    assert to_multiset(first_sync_df.select("action")) == to_multiset(
        [("deactivate",), ("insert",)]
    )
    JOBS["reference_provider_sync"](spark, source, tmp_path)
    providers_df = read_merged_table(spark, tmp_path / "reference_providers")
    providers_df = providers_df.select("npi", "status", "city", "action")
    expected = [
        ("1111111111", "INACTIVE", "Lund", "keep"),
        ("2222222222", "PENDING", None, "keep"),
    ]
    assert to_multiset(providers_df) == to_multiset(expected)
    quarantined_rows = stored(tmp_path / "quarantined_providers", "npi", "reason")
    assert to_multiset(quarantined_rows) == to_multiset(
        [("22-2", "malformed_npi"), (None, "no_npi")]
    )
