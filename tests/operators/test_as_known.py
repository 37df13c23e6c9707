"""Tests for the as-known join on out-of-order versions against a brute-force reference."""

import random

import pytest

from careframe.catalog import JOBS
from careframe.operators.as_of import as_known_join
from tests.support import to_multiset, day, noon, nulls_first_key, records

ROWS_SCHEMA = "row int, key int, asked int"
VERSIONS_SCHEMA = "key int, arrived int, written int, version int"
TIME_COLUMNS = {
    "row_time": "asked",
    "known_from": "arrived",
    "newest_by": ["written", "version"],
}


def get_latest_version(versions):
    return max(
        versions, key=lambda version: nulls_first_key(*version[2:]), default=[None]
    )[-1]


def test_handles_hot_key_on_both_sides_with_ties_and_nulls(spark, both_routes):
    rng = random.Random(0)
    keys = [0] * 20 + [*range(1, 40), None]
    times = [*range(12), None]
    rows = [(n, rng.choice(keys), rng.choice(times)) for n in range(300)] * 2
    versions = [(rng.choice(keys), *rng.choices(times, k=2), n) for n in range(200)]
    expected = []
    for row_id, key, row_time in rows:
        key_versions = [
            v for v in versions if key is not None and v[0] == key and v[1] is not None
        ]
        known_versions = [
            v for v in key_versions if row_time is not None and v[1] <= row_time
        ]
        expected.append(
            (
                row_id,
                get_latest_version(known_versions),
                get_latest_version(key_versions),
            )
        )

    input_dfs = spark.createDataFrame(rows, ROWS_SCHEMA), spark.createDataFrame(
        versions * 2, VERSIONS_SCHEMA
    )
    result_df = as_known_join(*input_dfs, ["key"], **TIME_COLUMNS)
    assert to_multiset(
        result_df.select("row", "known.version", "latest.version")
    ) == to_multiset(expected)


def test_rejects_input_columns_that_collide_with_output_columns(spark):
    df = spark.createDataFrame([], f"{ROWS_SCHEMA}, latest int")
    with pytest.raises(ValueError, match="latest"):
        as_known_join(
            df, spark.createDataFrame([], VERSIONS_SCHEMA), ["key"], **TIME_COLUMNS
        )


def test_claim_is_not_matched_to_late_arriving_stale_version(spark, source_of):
    history = [(1, 2, 2, 100), (2, 1, 4, 50), (3, 6, 6, 130), (4, 8, 8, 130)]
    versions = records(
        "record_id patient_id event_date created_timestamp received_at cost",
        *(
            (n, 1, day(1), noon(created), noon(received), cost)
            for n, created, received, cost in history
        ),
    )
    claims = records(
        "claim_id patient_id service_date received_at",
        *((received, 1, day(1), noon(received)) for received in (1, 5, 6, 9)),
        (10, 2, day(1), noon(9)),
    )
    result_df = JOBS["claim_record_revisions"](
        spark, source_of(claims=claims, source_events=versions)
    )
    assert to_multiset(
        result_df["claim_id", "record_id", "record_status", "cost_change"]
    ) == to_multiset(
        [
            (1, None, "recorded_later", None),
            (5, 1, "revised", 30),
            (6, 3, "restated", 0),
            (9, 4, "current", 0),
            (10, None, "no_record", None),
        ]
    )
