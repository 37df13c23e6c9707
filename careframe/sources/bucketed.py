"""Catalog tables bucketed by a single key, so they can be joined without a shuffle."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careframe.functions.columns import all_of, filled
from careframe.operators.skew import find_hot_keys, lookup
from careframe.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from careframe.sources import storage
from careframe.sources.storage import (
    child_path,
    materialize,
    materialize_with_count,
    staging,
)

# Stored alongside a table's data files, since the bucket spec cannot be inferred from them.
_LAYOUT_FILE = "_layout.json"

# Maximum number of hot keys read outside the bucketed scan. Any other key has under 1% of the rows.
_MAX_KEYS_READ_SEPARATELY = 100


@dataclass(frozen=True)
class BucketedSchema:
    """A catalog schema of bucketed Parquet tables stored at ``<folder>/<table>``.

    The tables are external: overwriting one archives its old files and never deletes them.
    """

    spark: SparkSession
    name: str
    folder: str

    def publish(
        self,
        df: DataFrame,
        table: str,
        key: str,
        buckets: int,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write a table bucketed and sorted by ``key``, replacing any existing version.

        The existing table is kept until the write completes and ``check`` runs without raising.
        """
        return self._write(
            _repartition_by_bucket(df, key, buckets), table, key, buckets, check
        )

    def replace_rows(self, table: str, deletes: DataFrame, inserts: DataFrame) -> None:
        """Delete the rows that match a row in ``deletes``, and add the rows in ``inserts``.

        Both inputs should be materialized. With no deletes, the inserts are appended. With few
        deletes, the table is rewritten file by file, which preserves bucketing without a shuffle.
        """
        (key, buckets), existing = self.bucketing(table), self.files(table)
        partitioned_inserts = _repartition_by_bucket(
            inserts.select(existing.columns), key, buckets
        )
        if not (delete_count := deletes.count()):
            if not inserts.isEmpty():
                partitioned_inserts.write.insertInto(self._qualified(table))
        elif delete_count <= BROADCAST_ROWS.value(self.spark):
            retained = lookup(
                existing, F.broadcast(deletes), deletes.columns, "left_anti"
            )
            self._write(retained.unionByName(partitioned_inserts), table, key, buckets)
        else:
            retained = materialize(
                lookup(existing, deletes, deletes.columns, "left_anti")
            )
            self.publish(retained.unionByName(inserts), table, key, buckets)

    def append_missing(self, df: DataFrame, table: str) -> int:
        """Append the rows not already in the table as new bucket files, and return their count.

        Rows are compared on all columns, and a duplicated row ends up with the higher of its input
        and table counts. Batches can therefore overlap or be retried after an interruption.
        """
        key, buckets = self.bucketing(table)
        existing = self.rows_of(table, materialize(df.select(key).distinct()))
        missing, count = materialize_with_count(
            df.select(existing.columns).exceptAll(existing)
        )
        if count:
            _repartition_by_bucket(missing, key, buckets).write.insertInto(
                self._qualified(table)
            )
        return count

    def rows_of(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` (null-safe), which must be distinct and materialized.

        Uses a bucketed semi join to avoid shuffling the table. Hot keys that exceed the target
        bucket size are read directly from the files instead, to spread them across many tasks.
        """
        (key, buckets), bucketed_scan = self.bucketing(table), self.table(table)
        file_scan = self.files(table)
        hot_keys = _find_oversized_keys(file_scan.where(filled(key)), key, buckets)
        is_regular = filled(key) & all_of(F.col(key) != value for value in hot_keys)
        hot_or_null_keys = F.broadcast(keys.where(~is_regular))
        file_rows = lookup(
            file_scan.where(~is_regular), hot_or_null_keys, [key], "left_semi"
        )
        return file_rows.unionByName(
            bucketed_scan.where(is_regular).join(keys, key, "left_semi")
        )

    def bucketing(self, table: str) -> tuple[str, int]:
        """Return a table's bucket key and number of buckets."""
        layout = storage.read_json(
            self.spark, child_path(self.folder, table, _LAYOUT_FILE)
        )
        return layout["key"], layout["buckets"]

    def attach(self, table: str) -> DataFrame:
        """Register a stored table in the session catalog, replacing any existing entry."""
        self._prepare(table)
        folder = child_path(self.folder, table)
        layout = storage.read_json(self.spark, child_path(folder, _LAYOUT_FILE))
        key = _quote_identifier(layout["key"])
        self._forget(table)
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} "
            f"({StructType.fromJson(layout['schema']).toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']:d} BUCKETS "
            f"LOCATION {_quote_literal(self._location(folder))}"
        )
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.table(table)

    def attach_all(self) -> dict[str, DataFrame]:
        """Register every table in the folder using :meth:`attach`."""
        names = storage.list_subfolders(self.spark, self.folder)
        layouts = {name: child_path(self.folder, name, _LAYOUT_FILE) for name in names}
        return {
            n: self.attach(n)
            for n in sorted(names)
            if storage.exists(self.spark, layouts[n])
        }

    def table(self, table: str) -> DataFrame:
        """Read a table through the catalog, so the planner can use its bucket spec."""
        return self.spark.table(self._qualified(table))

    def files(self, table: str) -> DataFrame:
        """Read a table's Parquet files directly, so a large bucket can be split across tasks."""
        reader = self.spark.read.schema(self.table(table).schema)
        return reader.parquet(child_path(self.folder, table))

    def _write(
        self,
        partitioned_df: DataFrame,
        table: str,
        key: str,
        buckets: int,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table. Each task writes one file per bucket present in its partition."""
        self._prepare(table)
        writer = (
            partitioned_df.write.format("parquet").bucketBy(buckets, key).sortBy(key)
        )
        # Spark only supports bucketed writes through the catalog.
        staging_table = f"{table}_unpublished"
        with staging(self.spark, self.folder, table) as staging_dir:
            self._forget(staging_table)
            try:
                writer.saveAsTable(
                    self._qualified(staging_table), path=self._location(staging_dir)
                )
                if check:
                    check(self.table(staging_table))
                schema_json = self.table(staging_table).schema.jsonValue()
            finally:
                self._forget(staging_table)
            layout = {"key": key, "buckets": buckets, "schema": schema_json}
            storage.write_json(
                self.spark, child_path(staging_dir, _LAYOUT_FILE), layout
            )
            self._forget(table)
        return self.attach(table)

    def _prepare(self, table: str) -> None:
        location = _quote_literal(self._location(self.folder))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )
        self._refuse_if_managed(table)

    def _forget(self, table: str) -> None:
        self._refuse_if_managed(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")

    def _refuse_if_managed(self, table: str) -> None:
        name = self._qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is not an external table; replacing it would delete it"
            )

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _location(self, folder: str) -> str:
        """Fully qualify a path, since the catalog resolves relative paths against its warehouse."""
        return unquote(storage.qualify_path(self.spark, folder))


def _repartition_by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition to match the buckets, salting hot keys that exceed the target bucket size.

    A hot key is split into ``ceil(row count / target size)`` tasks, each writing one file.
    """
    target = _target_rows_per_bucket(df, buckets)
    hot = find_hot_keys([key], df, hot_rows=target)
    if not hot:
        return df.repartition(buckets, key)
    splits = (
        df.where(hot.matches)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / target).alias("_tasks"))
    )
    salted_hash = F.hash(key) + F.zeroifnull(F.pmod(F.xxhash64(*df.columns), "_tasks"))
    joined = lookup(df, F.broadcast(splits), [key])
    return joined.repartitionById(
        buckets, F.pmod(salted_hash, F.lit(buckets)).cast("int")
    ).drop("_tasks")


def _find_oversized_keys(df: DataFrame, key: str, buckets: int) -> list:
    """Return the most frequent keys whose row counts exceed the target bucket size."""
    hot = find_hot_keys([key], df, hot_rows=_target_rows_per_bucket(df, buckets))
    if not hot:
        return []
    counts = df.where(hot.matches).groupBy(key).agg(F.count("*").alias("_rows"))
    return [
        value
        for value, _ in counts.orderBy(F.desc("_rows")).take(_MAX_KEYS_READ_SEPARATELY)
    ]


def _target_rows_per_bucket(df: DataFrame, buckets: int) -> int:
    return max(df.count() // buckets, HOT_KEY_ROWS.value(df.sparkSession))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
