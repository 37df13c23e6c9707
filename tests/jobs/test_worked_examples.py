"""Small test cases with hand-computed results. All names and identifiers are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest

from careframe.catalog import JOBS
from careframe.plans.definitions import RUN_DATE_ENV_VAR
from tests.support import to_multiset, day, noon, records

NPI, OTHER_NPI = "9048150673", "9419542805"


def test_null_facility_notices_form_own_group_and_count_in_grand_total(
    spark, source_of
):
    notices = records(
        "hie_encounter_id facility encounter_start notified_at",
        (1, "North", day(1), noon(2)),
        (1, "North", day(1), noon(9)),
        (2, None, day(1), noon(6)),
        (3, "North", day(1), None),
    )
    report_df = JOBS["facility_notification_lag"](
        spark, source_of(hie_encounters=notices)
    )
    detail_rows = [("North", "DETAIL", 1, 1, 1, 1), (None, "DETAIL", 1, 5, 5, 5)]
    assert to_multiset(report_df) == to_multiset(
        [*detail_rows, (None, "GRAND TOTAL", 2, 1, 5, 5)]
    )


def test_payer_mismatch_is_reported_once_with_multiple_same_day_events(
    spark, source_of
):
    source = source_of(
        clinical_events=records(
            "event_id patient_id admit_date discharge_date",
            (1, 7, day(1), day(1)),
            (2, 7, day(1), day(5)),
        ),
        authorizations=records(
            "authorization_id patient_id auth_start_date payer",
            (1, 7, day(1), "a"),
            (2, 7, day(4), "b"),
        ),
        claims=records(
            "claim_id patient_id service_date payer amount",
            (1, 7, day(1), "b", Decimal(10)),
            *[(2, 7, day(1), "c", Decimal(20))] * 2,
            (3, 7, day(2), "c", Decimal(30)),
        ),
    )
    mismatches_df = JOBS["authorization_payer_mismatch"](spark, source)
    assert to_multiset(mismatches_df) == to_multiset([(2, 7, day(1), "c", 20, "a,b")])


def test_discharges_with_open_follow_up_window_are_counted_separately(spark, source_of):
    stays = [(1, 1, day(1)), (2, 2, day(15)), (3, 3, day(16)), (4, 4, day(20))]
    visits = [(1, 1, day(15), "OUTPATIENT"), (2, 4, day(21), "OUTPATIENT")]
    source = source_of(
        admissions=records("admission_id patient_id discharge_date", *stays),
        clinical_events=records("event_id patient_id admit_date event_type", *visits),
    )
    report_df = JOBS["post_discharge_follow_up"](spark, source, run_date=day(30))
    assert report_df.where("row_level = 'GRAND TOTAL'").first()[3:] == (2, 1, 2, 50.0)


def test_roster_lapses_exclude_adjacent_and_overlapping_periods(spark, source_of):
    periods = [(1, 10), (11, 12), (5, 8), (20, None), (40, 50)]
    claims = [(1, 12), (2, 13), (2, 13), (3, 19), (4, 20)]
    source = source_of(
        payer_rosters=records(
            "payer npi effective_date term_date",
            *(("a", NPI, day(start), day(end)) for start, end in periods),
        ),
        claims=records(
            "claim_id payer npi service_date amount",
            *(
                (claim_id, "a", NPI, day(service_day), Decimal(service_day))
                for claim_id, service_day in claims
            ),
        ),
    )
    lapses_df = JOBS["roster_lapses"](spark, source)
    assert to_multiset(lapses_df) == to_multiset(
        [("a", NPI, day(13), day(19), 7, 2, 32)]
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("notification_scorecard", "event_count"),
        ("cost_percentile_rollup", "cost_count"),
        ("approx_claim_lag_percentiles", "claim_count"),
    ],
)
def test_rollup_of_empty_input_returns_grand_total_row(spark, source_of, name, count):
    assert [row[count] for row in JOBS[name](spark, source_of()).collect()] == [0]


def test_run_date_defaults_to_today(spark, source_of, monkeypatch):
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    last_week = dt.date.today() - dt.timedelta(days=7)
    source = source_of(
        eligibility_npis=records("npi first_seen_date", (NPI, last_week))
    )
    assert JOBS["npi_not_onboarded"](spark, source).first().days_waiting in (7, 8)


def test_coverage_and_cost_use_latest_crosswalk_link(spark, source_of):
    members = [
        ("a", "M1", OTHER_NPI),
        ("a", "M1", NPI),
        ("a", "M2", NPI),
        ("b", "M3", NPI),
    ]
    links = [("a", "M1", 9, 1), ("a", "M1", 1, 2), ("a", "M2", 2, 1), ("b", "M3", 3, 1)]
    claims = [(1, 5), (3, 5), (9, 5), (4, 5), (1, 40)]
    source = source_of(
        eligibility_files=records(
            "line_id payer file_date raw_line",
            *(
                (i, payer, day(1), f"{member_id}|{npi}|Ada|2024-01-01")
                for i, (payer, member_id, npi) in enumerate(members)
            ),
        ),
        member_crosswalk=records(
            "link_id payer member_id patient_id linked_at",
            *((i, *link, noon(link_day)) for i, (*link, link_day) in enumerate(links)),
        ),
        claims=records(
            "claim_id patient_id payer service_date amount",
            *(
                (i, patient_id, "a", day(service_day), Decimal("0.05"))
                for i, (patient_id, service_day) in enumerate(claims)
            ),
        ),
    )
    coverage_df = JOBS["claim_coverage_check"](spark, source).select(
        "coverage", "covering_payers"
    )
    expected_coverage = [
        ("covered", "a"),
        ("other_payer", "b"),
        ("not_covered", None),
        ("unlinked", None),
    ]
    assert to_multiset(coverage_df) == to_multiset(expected_coverage)
    costs_df = JOBS["member_month_costs"](spark, source).where(
        "payer = 'a' AND npi IS NOT NULL"
    )
    assert to_multiset(costs_df) == to_multiset(
        [("2024-01", "a", NPI, 2, 1, Decimal("0.05"), Decimal("0.03"))]
    )


def test_backlog_reads_each_system_from_its_own_schema(spark, source_of, tmp_path):
    source = source_of(
        eligibility_npis=records(
            "npi first_seen_date member_count",
            *[
                ("1", day(1), 5),
                ("1", day(9), 7),
                ("2", day(30), None),
                ("3", day(2), 9),
            ],
        ),
        reference_providers=records("npi added_date", ("1", day(61)), ("3", None)),
        crm_providers=records("crm_id npi", (1, "1")),
    )
    tables = {}
    for system in ("reference", "crm", "claims"):
        spark.sql(f"CREATE SCHEMA {system} LOCATION '{tmp_path}/{system}'")
        spark.catalog.createTable(
            f"{system}.providers", f"{source}/{system}_providers.parquet"
        )
        tables[system] = f"catalog:{system}.providers"
    tables["eligibility"] = f"{source}/eligibility_npis.parquet"
    backlog_df = JOBS["onboarding_backlog_run"](
        spark, "unused", tmp_path, run_date=day(70), **tables
    )
    assert to_multiset(backlog_df) == to_multiset(
        [
            (day(31), 3, 2, 7, 1, 2, 15.5),
            (day(60), 0, 2, 7, 1, 2, 44.5),
            (day(70), 0, 1, 0, 1, 1, 40.0),
        ]
    )
    assert (
        tmp_path / "run_date=2024-03-10" / "onboarding_backlog" / "_SUCCESS"
    ).exists()
