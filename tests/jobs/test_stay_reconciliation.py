"""Tests for one-to-one stay matching against a brute-force greedy reference implementation."""

import random
import tracemalloc
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from careframe.operators import pairing
from careframe.operators.overlap import Ranges
from careframe.operators.pairing import pair_closest
from careframe.plans.definitions import STAY
from careframe.plans.matching.coverage import IncompleteTableError
from careframe.plans.matching.stays import (
    check_reconciliation_counts,
    stay_reconciliation_run,
)
from tests.support import to_multiset, day, records

MISMATCH_TYPE_BY_COLUMN = {
    "admit_date": "date_mismatch",
    "discharge_date": "date_mismatch",
    "office_name": "office_mismatch",
    "diagnosis": "diagnosis_mismatch",
}


def find_candidate_pairs(stays, events):
    def has_required_fields(row):
        return None not in (row["patient_id"], row["admit_date"], row["discharge_date"])

    events_by_patient = defaultdict(list)
    for event in filter(has_required_fields, events):
        events_by_patient[event["patient_id"]].append(event)
    for stay in filter(has_required_fields, stays):
        for event in events_by_patient[stay["patient_id"]]:
            if (
                stay[STAY.start] <= event[STAY.end]
                and event[STAY.start] <= stay[STAY.end]
            ):
                distance = [
                    abs(stay[column] - event[column]) for column in STAY.columns
                ]
                yield distance, stay["admission_id"], event["event_id"]


def brute_force_reconcile(source):
    stays, events = (
        pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in ("admissions", "clinical_events")
    )
    stays = {row["admission_id"]: row for row in stays}
    events = {
        row["event_id"]: row for row in events if row["event_type"] == "ADMISSION"
    }
    for _, stay_id, event_id in sorted(
        find_candidate_pairs(stays.values(), events.values())
    ):
        if stay_id in stays and event_id in events:
            stay, event = stays.pop(stay_id), events.pop(event_id)
            mismatches = (
                MISMATCH_TYPE_BY_COLUMN[c]
                for c in MISMATCH_TYPE_BY_COLUMN
                if len({stay[c], event[c]} - {None}) == 2
            )
            yield stay_id, event_id, stay["patient_id"], next(mismatches, "agreed")
    yield from (
        (row_id, None, row["patient_id"], "register_only")
        for row_id, row in stays.items()
    )
    yield from (
        (None, row_id, row["patient_id"], "event_only")
        for row_id, row in events.items()
    )


@pytest.mark.parametrize("extracts", ["sample_source", "odd_source", "empty_source"])
def test_reconciliation_matches_brute_force(spark, request, extracts):
    source = request.getfixturevalue(extracts)
    assert to_multiset(stay_reconciliation_run(spark, source)) == to_multiset(
        brute_force_reconcile(source)
    )


def test_reconciles_hot_key_with_duplicates_ties_and_reversed_dates(
    spark, source_of, hot_keys
):
    def generate_skewed_rows(id_column, seed):
        rng = random.Random(seed)
        for row_id in rng.sample(range(600), 600):
            start = rng.choice([seed, seed, 4 - seed, rng.randrange(150)])
            end = start + rng.choice([-2, 0, 1, 3, 3, 3])
            row = {id_column: row_id, "patient_id": 1, "event_type": "ADMISSION"}
            yield row | {"admit_date": day(start), "discharge_date": day(end)}

    source = source_of(
        admissions=list(generate_skewed_rows("admission_id", 1)),
        clinical_events=list(generate_skewed_rows("event_id", 2)),
    )
    assert to_multiset(stay_reconciliation_run(spark, source)) == to_multiset(
        brute_force_reconcile(source)
    )


def test_duplicate_ranges_on_both_sides_do_not_fan_out(spark):
    def make_duplicate_ranges(id_column, offset_days):
        admit_date_expr = (
            f"date_add('2024-01-01', int(id % 2) * {offset_days}) AS admit_date"
        )
        columns = (
            f"id AS {id_column}",
            "1 AS key",
            admit_date_expr,
            "admit_date + 5 AS discharge_date",
        )
        return Ranges(spark.range(100_000).selectExpr(*columns), STAY)

    pairs_df = pair_closest(
        make_duplicate_ranges("a", 50),
        make_duplicate_ranges("b", 51),
        key="key",
        ids=("a", "b"),
    )
    assert to_multiset(
        pairs_df.groupBy(pairs_df.a == pairs_df.b).count()
    ) == to_multiset([(True, 100_000)])


def test_rerun_overwrites_links_and_worklist(spark, odd_source, source_of, tmp_path):
    stay_reconciliation_run(spark, odd_source, tmp_path)
    common_columns = "patient_id admit_date discharge_date office_name"
    stays = [
        (1, 1, day(1), day(2), "Elm"),
        (2, 2, day(1), day(2), "Elm"),
        (3, 3, None, None, None),
    ]
    events = [
        (7, 1, day(1), day(2), None, "ADMISSION"),
        (8, 2, day(1), day(2), "Oak", "ADMISSION"),
    ]
    source = source_of(
        admissions=records(f"admission_id {common_columns}", *stays),
        clinical_events=records(f"event_id {common_columns} event_type", *events),
    )
    stay_reconciliation_run(spark, source, tmp_path)
    links_df, worklist_df = (
        spark.read.parquet(f"{tmp_path}/stay_{suffix}")
        for suffix in ("links", "worklist")
    )
    assert to_multiset(links_df) == to_multiset(
        [(1, 7, 1, "agreed"), (2, 8, 2, "office_mismatch")]
    )
    actual_df = worklist_df[
        "admission_id", "outcome", "register_office_name", "event_office_name"
    ]
    expected = [(2, "office_mismatch", "Elm", "Oak"), (3, "register_only", None, None)]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_count_check_rejects_result_with_missing_stay(spark):
    result_df = spark.sql("SELECT 1 AS admission_id, 1 AS event_id")
    with pytest.raises(IncompleteTableError):
        check_reconciliation_counts(result_df, spark.range(2), spark.range(1))


def test_matches_fully_overlapping_island_without_materializing_candidates():
    island = [(1, 0, n % 2 == 0, n, n + 5000, n) for n in range(2000)]
    tracemalloc.start()
    try:
        pairs = sorted(pairing._match_island(island))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pairs == [(n, n + 1) for n in range(0, 2000, 2)]
    assert peak_bytes < 10_000 * len(island)
