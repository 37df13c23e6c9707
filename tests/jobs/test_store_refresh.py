"""Tests that an incremental refresh of the patient store matches a full rebuild."""

import pytest

from careframe.plans.matching import store_refresh
from careframe.plans.matching.patient_store import PROFILE_TABLE, patient_store_build
from careframe.plans.matching.store_refresh import FEEDS, patient_store_refresh
from careframe.sources.bucketed import BucketedSchema
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize
from tests.odd_rows import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql_spec,
    to_multiset,
    day,
    noon,
    physical_plan,
    records,
)


def test_interrupted_refresh_resumes_without_rewriting_claim_files(
    spark, odd_source, source_of, tmp_path, monkeypatch, hot_keys
):
    def raise_interrupted(*_):
        raise InterruptedError

    extracts = generate_edge_case_extracts(seed=0)
    partial_source = source_of(
        **extracts | {feed: extracts[feed][::2] for feed in FEEDS}
    )
    patient_store_build(spark, partial_source, tmp_path, schema="halved", buckets=6)
    initial_files = set(tmp_path.glob("claims/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_refresh, "materialize", raise_interrupted)
        patient_store_refresh(spark, odd_source, tmp_path, schema="halved")

    assert not patient_store_refresh(
        spark, odd_source, tmp_path, schema="halved"
    ).isEmpty()
    assert initial_files and initial_files < set(tmp_path.glob("claims/*.parquet"))
    for feed in FEEDS:
        assert to_multiset(spark.table(f"halved.{feed}")) == to_multiset(
            read_extract(spark, odd_source, feed)
        )
    assert_matches_sql_spec(
        spark.table(f"halved.{PROFILE_TABLE}"), patient_store_build, odd_source
    )


def test_refresh_applies_and_reports_changes_since_given_date(
    spark, source_of, tmp_path
):
    def make_claims(*rows):
        claim_rows = (
            (claim_id, patient_id, day(service_day), noon(received_day))
            for claim_id, patient_id, service_day, received_day in rows
        )
        return records("claim_id patient_id service_date received_at", *claim_rows)

    events = records("event_id patient_id admit_date", (1, 1, day(3)), (2, 1, day(4)))
    existing_claim = (1, 2, 1, 9)
    claim_before_cutoff = (4, 4, 1, 8)
    initial_source = source_of(
        clinical_events=events, claims=make_claims(existing_claim)
    )
    patient_store_build(spark, initial_source, tmp_path, schema="built_elsewhere")
    delivery = source_of(
        claims=make_claims(
            existing_claim,
            (2, 1, 3, 9),
            (2, 1, 3, 9),
            (3, None, 3, 9),
            claim_before_cutoff,
        ),
        hie_encounters=records("hie_encounter_id patient_id", (1, 3)),
    )
    changes_df = patient_store_refresh(
        spark, delivery, tmp_path, schema="daily", since=day(9)
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            (1, False, 1, 0, 1, 0, 2, day(3), day(4)),
            (3, True, 0, 1, 0, 0, 1, None, None),
        ]
    )
    assert to_multiset(spark.table("daily.claims").select("claim_id")) == to_multiset(
        [(1,), (2,), (2,), (3,)]
    )


def test_refresh_requires_existing_store(spark, empty_source, tmp_path):
    with pytest.raises(FileNotFoundError, match="patient_store_build"):
        patient_store_refresh(spark, empty_source, tmp_path)


def test_key_lookup_after_append_does_not_shuffle_table(
    spark, tmp_path, configure, hot_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    schema = BucketedSchema(spark, "growing", str(tmp_path))
    schema.publish(skewed_df.where("id < 600"), "rows", "key", 12)
    assert schema.append_missing(skewed_df, "rows") == 300
    assert schema.append_missing(skewed_df, "rows") == 0

    keys_df = materialize(skewed_df.where("id IN (0, 1, 2, 899)").select("key"))
    matched_df = schema.rows_of("rows", keys_df)
    assert physical_plan(matched_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(matched_df) == to_multiset(
        skewed_df.where("key = 0 OR id IN (1, 2, 899)")
    )
    assert (
        len(to_multiset(matched_df.where("key = 0").selectExpr("spark_partition_id()")))
        > 1
    )
