"""Tests for report sort order and job output options."""

import datetime as dt
from decimal import Decimal

import pytest

from careframe.catalog import JOBS
from tests.support import to_multiset, day, to_tuples, nulls_first_key, records

SORTED_BY = {
    "match_coverage_report": ["region", "office_name", "match_type"],
    "office_totals": ["office_name"],
    "rollup_report": ["region", "office_name"],
    "cube_report": ["region", "match_type"],
    "npi_gaps": ["status", "provider_name"],
    "npi_presence_matrix": ["system_count", "npi"],
    "running_totals": ["event_date"],
    "period_change": ["month_year"],
}
SORTED_DESCENDING_BY = {
    "npi_not_onboarded": ["member_count"],
    "npi_orphaned": ["last_claim_date"],
    "percent_of_total": ["event_count"],
}


@pytest.fixture
def offices(source_of):
    return source_of(
        clinical_events=records(
            "event_id region office_name cost",
            (1, "East", "Birch", Decimal(10)),
            (2, "East", "Alder", None),
            (3, "East", None, Decimal(5)),
            (4, None, "Birch", None),
        )
    )


@pytest.mark.parametrize(
    ("name", "columns"), (SORTED_BY | SORTED_DESCENDING_BY).items()
)
def test_sort_order(spark, odd_source, configure, name, columns):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = JOBS[name](spark, odd_source).collect()
    sort_keys = [nulls_first_key(*(row[column] for column in columns)) for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=name in SORTED_DESCENDING_BY)


def test_subtotals_sort_after_detail_rows(spark, offices):
    assert to_tuples(JOBS["grouping_levels"](spark, offices)) == [
        (None, "Birch", 1, "DETAIL"),
        (None, None, 1, "REGION SUBTOTAL"),
        ("East", None, 1, "DETAIL"),
        ("East", "Alder", 1, "DETAIL"),
        ("East", "Birch", 1, "DETAIL"),
        ("East", None, 3, "REGION SUBTOTAL"),
        (None, None, 4, "GRAND TOTAL"),
    ]


def test_totals_last_controls_executive_report_order(spark, offices):
    def get_line_items(**options):
        report_df = JOBS["executive_report"](spark, offices, **options)
        return [(row.line_item, row.sort_order) for row in report_df.collect()]

    east_total = (">> East TOTAL", 1)
    company_total = ("=== COMPANY TOTAL ===", 0)
    east_offices = [(None, 2), ("Alder", 2), ("Birch", 2)]
    assert get_line_items() == [
        east_total,
        *east_offices,
        company_total,
        (None, 1),
        ("Birch", 2),
    ]
    assert get_line_items(totals_last=True) == [
        ("Birch", 2),
        (None, 1),
        *east_offices,
        east_total,
        company_total,
    ]


def test_null_office_gets_total_label_unless_labeled_by_grouping(spark, offices):
    named_offices = [("Alder", 1, None, None), ("Birch", 2, 10, 10)]
    total_row = ("COMPANY TOTAL", 4, 15, Decimal("7.50"))
    by_null_df = JOBS["office_totals"](spark, offices)
    assert to_tuples(by_null_df) == [
        *named_offices,
        ("COMPANY TOTAL", 1, 5, 5),
        total_row,
    ]
    by_grouping_df = JOBS["office_totals"](spark, offices, label_by="grouping")
    assert to_tuples(by_grouping_df) == [(None, 1, 5, 5), *named_offices, total_row]


def test_duplicate_and_null_npis_inflate_results_unless_distinct_keys(spark, source_of):
    source = source_of(
        eligibility_npis=records("npi", ["1"], ["1"], [None]),
        reference_providers=records("npi", ["1"], ["1"]),
        crm_providers=records("crm_id npi", (1, "1"), (2, None)),
    )

    def get_summary_values(**options):
        return [
            row.value for row in JOBS["npi_summary"](spark, source, **options).collect()
        ]

    assert get_summary_values() == [1, 1, 1, 4]
    assert get_summary_values(distinct_keys=True) == [1, 0, 0, 1]
    matched_row = ("1", "✓", "✓", "✓", "✗", 3)
    null_npi_row = (None, "✗", "✗", "✗", "✗", 0)
    assert (
        to_tuples(JOBS["npi_presence_matrix"](spark, source))
        == [null_npi_row] * 2 + [matched_row] * 4
    )
    assert to_tuples(
        JOBS["npi_presence_matrix"](spark, source, distinct_keys=True)
    ) == [matched_row]


def test_npi_summary_is_all_zeros_for_empty_sources(spark, source_of):
    assert [row.value for row in JOBS["npi_summary"](spark, source_of()).collect()] == [
        0
    ] * 4


def test_null_name_is_mismatch_only_when_null_safe(spark, source_of):
    source = source_of(
        reference_providers=records("npi provider_name", ("1", "Ada")),
        crm_providers=records("crm_id npi", (1, "1")),
    )
    assert JOBS["npi_mismatches"](spark, source).isEmpty()
    mismatches_df = JOBS["npi_mismatches"](spark, source, null_safe=True)
    assert to_tuples(mismatches_df) == [("1", "Ada", None, None, None, "Name Mismatch")]


def test_days_waiting_is_relative_to_run_date(spark, source_of):
    source = source_of(eligibility_npis=records("npi first_seen_date", ("1", day(10))))
    not_onboarded_df = JOBS["npi_not_onboarded"](
        spark, source, run_date=dt.date(2024, 1, 8)
    )
    assert not_onboarded_df.first().days_waiting == -2


@pytest.mark.parametrize(
    ("options", "flagged_gaps"),
    [({}, [-2, 0, 7, 30]), ({"min_gap": 1}, [7, 30]), ({"within_days": 7}, [-2, 0, 7])],
)
def test_flags_readmissions_within_gap_bounds(spark, source_of, options, flagged_gaps):
    stays = []
    for patient_id, gap_days in enumerate([-2, 0, 7, 30, 31]):
        stays.append((2 * patient_id, patient_id, day(1), day(5)))
        stays.append((2 * patient_id + 1, patient_id, day(5 + gap_days), None))
    columns = "admission_id patient_id admit_date discharge_date"
    source = source_of(admissions=records(columns, *stays))
    flagged_df = JOBS["readmissions"](spark, source, **options).where(
        "readmit_flag != 'OK'"
    )
    assert to_multiset(flagged_df.select("days_to_readmit")) == to_multiset(
        (gap_days,) for gap_days in flagged_gaps
    )
