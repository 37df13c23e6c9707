"""Tests for the catalog tables bucketed by patient."""

import pytest

from careframe.catalog import JOBS
from careframe.plans.matching import patient_store
from careframe.plans.matching.coverage import IncompleteTableError
from careframe.plans.matching.patient_store import (
    PROFILE_TABLE,
    RECORD_IDS,
    patient_store_build,
)
from careframe.sources.bucketed import BucketedSchema
from careframe.sources.extracts import read_extract
from tests.support import assert_matches_sql_spec, to_multiset, physical_plan, records


@pytest.fixture(scope="module")
def store(spark, odd_source, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store") / "it's a folder")
    patient_store_build(spark, odd_source, store_dir, schema="by_patient", buckets=3)
    return BucketedSchema(spark, "by_patient", store_dir)


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("name", RECORD_IDS)
def test_stored_table_matches_source_extract(spark, odd_source, store, name):
    assert to_multiset(spark.table(f"by_patient.{name}")) == to_multiset(
        read_extract(spark, odd_source, name)
    )


def test_joins_events_claims_and_profiles_without_shuffle(store, no_broadcasts):
    joined_df = store.table("clinical_events").join(store.table("claims"), "patient_id")
    joined_df = joined_df.where("service_date BETWEEN admit_date AND discharge_date")
    plan = physical_plan(joined_df.join(store.table(PROFILE_TABLE), "patient_id"))
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_builds_profiles_without_shuffle(store, no_broadcasts):
    tables = {name: store.table(name) for name in RECORD_IDS}
    assert "Exchange" not in physical_plan(patient_store.patient_profiles(tables))


def test_overlap_join_reads_store_without_shuffle(
    spark, odd_source, store, no_broadcasts
):
    result_df = JOBS["overlap_join"](spark, f"catalog:{store.name}")
    assert "Exchange" not in physical_plan(result_df)
    assert_matches_sql_spec(result_df, JOBS["overlap_join"], odd_source)


def test_patient_filter_prunes_to_one_bucket(store):
    counts_df = (
        store.table("claims").where("patient_id = 2").groupBy("patient_id").count()
    )
    assert counts_df.collect() and "SelectedBucketsCount: 1 out of 3" in physical_plan(
        counts_df
    )


def test_attach_all_registers_existing_tables_in_new_schema(spark, store):
    tables = BucketedSchema(spark, "attached", store.folder).attach_all()
    assert set(tables) == {*RECORD_IDS, PROFILE_TABLE}
    assert "Exchange" not in physical_plan(
        tables["claims"].groupBy("patient_id").count()
    )
    assert to_multiset(tables[PROFILE_TABLE]) == to_multiset(store.table(PROFILE_TABLE))


def test_failed_build_preserves_tables_and_rerun_replaces_them(
    spark, source_of, tmp_path, monkeypatch
):
    def build_store(*patient_ids):
        source = source_of(
            clinical_events=records("event_id patient_id", *enumerate(patient_ids))
        )
        return patient_store_build(spark, source, tmp_path, schema="redo")

    build_store(1, 2)
    original_check = patient_store.check_row_count
    with monkeypatch.context() as patch, pytest.raises(IncompleteTableError):
        patch.setattr(
            patient_store,
            "check_row_count",
            lambda table, n, rows: original_check(table, n + 1, rows),
        )
        build_store(3)
    assert spark.table("redo.clinical_events").count() == 2
    assert [row.patient_id for row in build_store(4).collect()] == [4]
    assert (
        len(spark.catalog.listTables("redo"))
        == len(list(tmp_path.glob("_superseded/*")))
        == 5
    )


def test_hot_key_gets_write_tasks_proportional_to_row_count(spark, tmp_path, hot_keys):
    skewed_df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    schema = BucketedSchema(spark, "crowded", str(tmp_path))
    stored_df = schema.publish(skewed_df, "rows", "key", 12)
    assert (
        stored_df.where("key = 0").select("_metadata.file_name").distinct().count() == 4
    )
    assert to_multiset(stored_df.groupBy("key").count()) == to_multiset(
        skewed_df.groupBy("key").count()
    )


def test_publish_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA occupied LOCATION '{tmp_path}/managed'")
    spark.range(3).write.saveAsTable("occupied.claims")
    with pytest.raises(FileExistsError):
        BucketedSchema(spark, "occupied", str(tmp_path)).publish(
            spark.range(1), "claims", "id", 2
        )
    assert spark.table("occupied.claims").count() == 3
