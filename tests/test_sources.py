from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable, read_stored_table
from careframe.sources.schemas import SchemaError, check_schema
from careframe.sources.storage import (
    CHECKPOINT_SETTING,
    SUPERSEDED_FOLDER,
    materialize,
    publish,
    shared_folder,
    list_subfolders,
    temporary_steps,
)
from tests.support import to_multiset


def test_schema_check_reports_all_errors_and_allows_extra_columns(spark):
    expected_message = "npi is bigint, expected string; provider_name is missing"
    with pytest.raises(SchemaError, match=expected_message):
        check_schema(spark.createDataFrame([], "npi long"), "claims_providers")
    extra_column_df = spark.createDataFrame(
        [], "npi string, provider_name string, extra int"
    )
    check_schema(extra_column_df, "claims_providers")


def test_revalidates_schema_when_file_is_replaced(spark, source_of):
    source = source_of()
    read_extract(spark, source, "claims")
    pq.write_table(pa.table({"claim_id": ["1"]}), f"{source}/claims.parquet")
    with pytest.raises(SchemaError):
        read_extract(spark, source, "claims")


def test_reads_extract_from_catalog(spark, odd_source):
    parquet_df = read_extract(spark, odd_source, "claims_providers")
    parquet_df.createOrReplaceGlobalTempView("claims_providers")
    assert to_multiset(
        read_extract(spark, "catalog:global_temp", "claims_providers")
    ) == to_multiset(parquet_df)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_steps_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    with temporary_steps(spark):
        intermediate_df = materialize(existing_df)
        published_df = publish(intermediate_df, tmp_path, "numbers")
    assert existing_df.count() == published_df.count() == 3
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(*intermediate_df.inputFiles())


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_publish_overwrites_only_target_table(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    publish(spark.range(5), tmp_path, "numbers")
    assert to_multiset(publish(spark.range(1), tmp_path, "numbers")) == to_multiset(
        [(0,)]
    )
    assert unrelated_file.read_text() == "keep"


def test_failed_write_or_validation_preserves_published_table(spark, tmp_path):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too few")

    publish(spark.range(2), tmp_path, "numbers")
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(3).where(F.raise_error("disk full").isNull()),
            tmp_path,
            "numbers",
        )
    with pytest.raises(ValueError, match="1 rows"):
        publish(spark.range(1), tmp_path, "numbers", fail_validation)
    assert to_multiset(read_stored_table(spark, tmp_path / "numbers")) == to_multiset(
        [(0,), (1,)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


def test_publish_retains_previous_version(spark, tmp_path):
    publish(
        publish(spark.range(2), tmp_path, "numbers").where("id = 1"),
        tmp_path,
        "numbers",
    )
    (previous_path,) = (tmp_path / SUPERSEDED_FOLDER).iterdir()
    assert [
        read_stored_table(spark, path).count()
        for path in (previous_path, tmp_path / "numbers")
    ] == [2, 1]


class TestMergedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return MergedTable(spark, str(tmp_path / "table"), ["key"], compact_after=3)

    @pytest.fixture
    def rows(self, spark):
        schema = "key int, part string, value int"
        return lambda *values: spark.createDataFrame(list(values), schema)

    def test_reading_missing_table_raises(self, table):
        assert not table.exists()
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_merge_upserts_deletes_and_reinserts_rows(self, table, rows):
        table.replace(rows((1, "a", 10), (2, "a", 20), (3, "b", 30)))
        table.merge(
            rows((1, "a", 11), (4, "b", 40)), withdrawn=rows((2, "a", 0), (3, "b", 0))
        )
        table.merge(rows((3, "b", None)))
        assert to_multiset(table.read()) == to_multiset(
            [(1, "a", 11), (3, "b", None), (4, "b", 40)]
        )

    def test_skips_replayed_commit(self, table, rows):
        table.merge(rows((1, "a", 10)), commit=9)
        table.merge(rows((1, "a", 11)), commit=10)
        table.merge(rows((1, "a", 10)), commit=9)
        assert to_multiset(table.read()) == to_multiset([(1, "a", 11)])

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        table.merge(rows((1, "a", 10)))
        with pytest.raises(Exception, match="disk full"):
            table.merge(rows((1, "a", 11)).where(F.raise_error("disk full").isNull()))
        assert to_multiset(table.read()) == to_multiset([(1, "a", 10)])
        table.merge(rows((1, "a", 12)))
        assert (table.last_commit(), to_multiset(table.read())) == (
            1,
            to_multiset([(1, "a", 12)]),
        )

    def test_compacted_table_preserves_rows_and_reads_only_snapshot(self, table, rows):
        table.merge(rows((1, "a", 10), (2, "a", 20)))
        table.merge(rows((1, "a", 11)))
        table.merge(rows(), withdrawn=rows((2, "a", 0)))
        assert to_multiset(table.read()) == to_multiset([(1, "a", 11)])
        assert all("/snapshots/" in file for file in table.read().inputFiles())

    def test_merge_without_keys_appends_rows(self, spark, tmp_path, rows):
        append_only_table = MergedTable(spark, str(tmp_path), keys=(), compact_after=2)
        for _ in range(3):
            append_only_table.merge(rows((None, "a", 10)))
        assert to_multiset(append_only_table.read()) == to_multiset(
            [(None, "a", 10)] * 3
        )

    def test_replace_matching_overwrites_only_matching_rows(self, table, rows):
        table.merge(rows((1, "a", 10), (2, "a", 20), (3, "b", 30)))
        replacement_df = rows((2, "a", 21))
        table.replace_matching(replacement_df, matching=replacement_df.select("part"))
        assert to_multiset(table.read()) == to_multiset([(2, "a", 21), (3, "b", 30)])

    def test_synchronized_table_is_readable_by_path_alone(self, spark, table, rows):
        table.synchronize(rows((1, "a", 10), (2, "a", 20), (3, "b", None)))
        table.synchronize(rows((1, "a", 11), (3, "b", None)))
        assert to_multiset(read_stored_table(spark, table.path)) == to_multiset(
            [(1, "a", 11), (3, "b", None)]
        )
        assert spark.read.parquet(f"{table.path}/changes-from-1").count() == 2

    def test_prune_deletes_current_run_folders_and_reports_previous_run_folders(
        self, spark, table, rows
    ):
        MergedTable(spark, table.path, ["key"]).merge(rows((1, "a", 10)))
        table.merge(rows((1, "a", 11)))
        table.compact()
        assert table.prune() == [f"{table.path}/changes-from-0/commit=0"]
        assert list_subfolders(spark, f"{table.path}/changes-from-0") == ["commit=0"]
        assert to_multiset(table.read()) == to_multiset([(1, "a", 11)])
