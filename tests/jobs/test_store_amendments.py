"""Tests that amending the patient store matches a full rebuild from the corrected rows."""

import pytest

from careframe.plans.matching.patient_store import PROFILE_TABLE, patient_store_build
from careframe.plans.matching.store_amendments import (
    AMENDABLE_TABLES,
    patient_store_amend,
)
from careframe.settings import BROADCAST_ROWS
from careframe.sources.bucketed import BucketedSchema
from careframe.sources.extracts import read_extract
from tests.odd_rows import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql_spec,
    to_multiset,
    day,
    physical_plan,
    records,
)


def test_full_extract_amendment_recovers_after_interruption(
    spark, odd_source, source_of, tmp_path, monkeypatch, hot_keys
):
    def make_stale_rows(rows, id_column):
        unique_rows = list({row[id_column]: row for row in rows}.values())
        reassigned_rows = [
            row | {"patient_id": 9000 + i % 3}
            for i, row in enumerate(unique_rows[1::3])
        ]
        return (
            unique_rows[::3] + reassigned_rows + [{id_column: -7, "patient_id": 9999}]
        )

    def fail_on_authorizations(store, table, *args):
        if table == "authorizations":
            raise InterruptedError
        original_replace_rows(store, table, *args)

    extracts = generate_edge_case_extracts(seed=0)
    original_replace_rows = BucketedSchema.replace_rows
    extracts["clinical_events"] = make_stale_rows(
        extracts["clinical_events"], "event_id"
    )
    extracts["authorizations"] = make_stale_rows(
        extracts["authorizations"], "authorization_id"
    )
    patient_store_build(
        spark, source_of(**extracts), tmp_path, schema="outdated", buckets=4
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedSchema, "replace_rows", fail_on_authorizations)
        patient_store_amend(
            spark, odd_source, tmp_path, schema="outdated", complete=True
        )

    amendments_df = patient_store_amend(
        spark, odd_source, tmp_path, schema="outdated", complete=True
    )
    withdrawn_df = amendments_df.where("change = 'withdrawn'")
    assert to_multiset(withdrawn_df) == to_multiset(
        [("authorizations", -7, "withdrawn", None, 9999, None)]
    )
    for name in AMENDABLE_TABLES:
        stored_df = spark.table(f"outdated.{name}")
        source_df = read_extract(spark, odd_source, name)
        assert set(to_multiset(stored_df)) == set(to_multiset(source_df))
    assert_matches_sql_spec(
        spark.table(f"outdated.{PROFILE_TABLE}"), patient_store_build, odd_source
    )


def test_partial_delivery_upserts_only_new_and_changed_records(
    spark, source_of, tmp_path
):
    def make_event_source(*rows):
        return source_of(
            clinical_events=records("event_id patient_id admit_date diagnosis", *rows)
        )

    unchanged_row = (1, 1, day(1), None)
    omitted_row = (2, 1, day(2), "a")
    initial_source = make_event_source(
        unchanged_row, omitted_row, (3, 2, day(3), "a"), (4, None, day(4), "a")
    )
    patient_store_build(spark, initial_source, tmp_path, schema="amended")
    delivery = make_event_source(
        unchanged_row, (3, 1, day(3), "a"), (4, None, None, "b"), (5, 3, day(5), "a")
    )
    amendments_df = patient_store_amend(spark, delivery, tmp_path, schema="amended")
    assert to_multiset(amendments_df.drop("source_table")) == to_multiset(
        [
            (3, "moved", 1, 2, "patient_id"),
            (4, "corrected", None, None, "admit_date,diagnosis"),
            (5, "added", 3, None, None),
        ]
    )
    profiles_df = spark.table(f"amended.{PROFILE_TABLE}")
    assert to_multiset(profiles_df["patient_id", "event_count"]) == to_multiset(
        [(1, 3), (3, 1)]
    )
    assert patient_store_amend(spark, delivery, tmp_path, schema="amended").isEmpty()


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_replace_rows_writes_rekeyed_rows_to_correct_buckets(
    spark, tmp_path, configure, broadcast_rows
):
    configure(
        {
            BROADCAST_ROWS.name: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    initial_df = spark.range(300).selectExpr("id % 30 AS key", "id")
    rekeyed_df = spark.range(50).selectExpr("id + 1 AS key", "id")
    schema = BucketedSchema(spark, f"replaced_{broadcast_rows}", str(tmp_path))
    schema.publish(initial_df, "rows", "key", 5)
    schema.replace_rows("rows", spark.range(100), rekeyed_df)
    counts_df = schema.table("rows").groupBy("key").count()
    assert "Exchange" not in physical_plan(counts_df)
    assert to_multiset(counts_df) == to_multiset(
        initial_df.where("id >= 100").union(rekeyed_df).groupBy("key").count()
    )
