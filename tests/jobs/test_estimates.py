"""Tests that compare approximate jobs with exact results."""

import datetime as dt
import math
from decimal import Decimal
from itertools import combinations

import pytest

from careframe.catalog import JOBS
from tests.support import to_multiset, connect_duckdb, day, noon, records


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, rel_tol, of=None):
    return abs(estimate - exact) <= max(2, rel_tol * (of or exact))


def test_patient_cube_cells_and_totals_are_within_tolerance(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT region, event_type, month, grouping(region, event_type, month),
            count(*), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(admit_date, '%Y-%m') AS month FROM clinical_events)
        WHERE patient_id IS NOT NULL
        GROUP BY CUBE (region, event_type, month)
        """)
    exact = {row[:5]: row[5] for row in exact.fetchall()}
    rows = JOBS["approx_patient_cube"](spark, source).collect()
    assert len(rows) == len(exact)
    assert all(is_close(row.patient_estimate, exact[row[:5]], 0.05) for row in rows)


def test_lag_percentiles_match_nearest_rank(spark, source):
    groups = connect_duckdb(source).sql("""
        SELECT payer, procedure_code, list_sort(list(received_at::DATE - service_date))
        FROM (SELECT DISTINCT * FROM claims)
        WHERE service_date IS NOT NULL AND procedure_code IS NOT NULL
        GROUP BY ROLLUP (payer, procedure_code)
        """)
    expected = {
        (
            payer,
            code,
            len(lags),
            *(lags[math.ceil(p * len(lags) / 100) - 1] for p in (50, 90, 99)),
        )
        for payer, code, lags in groups.fetchall()
    }
    rows = JOBS["approx_claim_lag_percentiles"](spark, source).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def assert_overlaps_are_close(spark, source):
    query = "SELECT payer, list(patient_id) FROM claims WHERE patient_id IS NOT NULL GROUP BY ALL"
    patients_by_payer = {
        payer: set(ids) for payer, ids in connect_duckdb(source).sql(query).fetchall()
    }
    rows = JOBS["approx_payer_overlap"](spark, source).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(patients_by_payer), 2)
    )
    for row in rows:
        first = patients_by_payer[row.first_payer]
        second = patients_by_payer[row.second_payer]
        assert is_close(row.first_patients, len(first), 0.05)
        assert is_close(row.second_patients, len(second), 0.05)
        assert is_close(row.either_patients, len(first | second), 0.05)
        assert is_close(
            row.shared_patients, len(first & second), 0.05, of=len(first | second)
        )


def test_payer_overlap(spark, source):
    assert_overlaps_are_close(spark, source)


def test_payer_overlap_with_sketches_in_estimation_mode(spark, source_of):
    patients_by_payer = {
        "a": range(90_000),
        "b": range(60_000, 130_000),
        "c": range(-5, 0),
    }
    pairs = [
        (payer, patient_id)
        for payer, ids in patients_by_payer.items()
        for patient_id in ids
    ]
    claims = [(claim_id, *pair, noon(1)) for claim_id, pair in enumerate(pairs)]
    source = source_of(claims=records("claim_id payer patient_id received_at", *claims))
    assert_overlaps_are_close(spark, source)


def test_outstanding_claims_estimate_includes_month_with_late_first_claim(
    spark, source_of
):
    january, february, march = 1, 32, 61
    arrivals = [(january, january, 100), (february, march, 50), (march, march, 40)]
    claims = [
        (claim_id, "a", day(service_day), noon(arrival_day), Decimal(amount))
        for claim_id, (service_day, arrival_day, amount) in enumerate(arrivals)
    ]
    source = source_of(
        claims=records("claim_id payer service_date received_at amount", *claims)
    )
    estimate_df = JOBS["outstanding_claims_estimate"](
        spark, source, run_date=dt.date(2024, 4, 15)
    )
    outstanding_df = estimate_df.select("service_month", "outstanding_amount")
    assert to_multiset(outstanding_df) == to_multiset(
        [("2024-01", 0), ("2024-02", 0), ("2024-03", 20)]
    )
