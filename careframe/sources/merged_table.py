"""A Parquet table that supports upserts and deletes without rewriting unchanged rows."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careframe.operators.groups import first_per_group
from careframe.operators.skew import lookup
from careframe.sources import storage
from careframe.sources.storage import (
    child_path,
    is_write_complete,
    materialize,
    list_subfolders,
)

_METADATA_FILE = "_table.json"
_SNAPSHOTS_FOLDER = "snapshots"
_COMMIT = "commit"
_PARTITION_COLUMN = "stored_part"
_TOMBSTONE = "_withdrawn"

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 64,
    "parquet.page.size.row.check.min": 64,
}

# The partition values to read, optionally mapped to disjoint row filters for each partition.
PartitionSelection = Collection[int] | Mapping[int, Sequence[Column]]


class MergedTable:
    """A merge-on-read Parquet table with one row per key, updated through numbered commits.

    Each commit is a folder. ``snapshots/commit=N`` holds the full table as of commit N, and
    ``changes-from-M/commit=N`` holds only the rows that N inserted, updated or deleted. Readers
    combine the latest snapshot with subsequent changes. A commit is visible only once Spark marks
    it complete, so an interrupted job leaves the table unchanged. Completed commits are immutable.

    Keys must not be null. A table without keys allows duplicates, and merging appends to it. If it
    is ``append_only``, snapshots are incremental and readers scan all of them. ``part`` is an
    integer partition expression whose value must never change for a key. ``sorted_by`` sorts files
    by a column and uses small Parquet pages, so filters on that column can skip most pages.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
        part: Column | None = None,
        sorted_by: str | None = None,
        append_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after
        self.part = part
        self.sorted_by = sorted_by
        self.append_only = append_only
        self._written: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MergedTable":
        """Open an existing table for reading, using the keys stored in its metadata."""
        metadata = _read_metadata(spark, path)
        return cls(
            spark,
            path,
            metadata["keys"],
            append_only=metadata.get("append_only", False),
        )

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if the table does not exist."""
        snapshot = self._snapshot()
        return next(self._finished(_changes_folder_name(snapshot)), snapshot)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self.last_commit() is not None

    def has_commit(self, commit: int) -> bool:
        """Return whether the table is at or past the given commit."""
        return commit < _next_commit(self.last_commit())

    def read(
        self, matching: DataFrame | None = None, parts: PartitionSelection | None = None
    ) -> DataFrame:
        """Return the current rows, scanning only the partitions in ``parts`` if given.

        ``matching`` filters the rows with a semi join on all of its columns. The join runs before
        deduplication, so the values of those columns must never change for a key.
        """
        snapshot = self._snapshot()
        commits = list(self._finished(_changes_folder_name(snapshot)))
        if snapshot is None and not commits:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        schema = self._schema()

        def scan_with_filters(subfolder: str, commit_numbers: list[int]) -> DataFrame:
            df = self._scan(schema, subfolder, commit_numbers)
            if parts and isinstance(parts, Mapping):
                filters = [
                    (F.col(_PARTITION_COLUMN) == n) & predicate
                    for n in parts
                    for predicate in parts[n]
                ]
                df = reduce(DataFrame.union, map(df.where, filters))
            elif parts is not None:
                df = df.where(F.col(_PARTITION_COLUMN).isin(*parts))
            if matching is not None:
                df = lookup(df, matching.distinct(), matching.columns, "left_semi")
            return df

        snapshot_df = (
            None
            if snapshot is None
            else scan_with_filters(_SNAPSHOTS_FOLDER, self._live_snapshots())
        )
        if not commits:
            return snapshot_df.select(schema.names)
        changes_df = scan_with_filters(_changes_folder_name(snapshot), commits)
        if self.keys and snapshot_df is not None:
            # The snapshot holds most of the data; a small enough change set avoids shuffling it.
            snapshot_df = snapshot_df.join(
                changes_df.select(*self.keys), self.keys, "left_anti"
            )
        if self.keys and len(commits) > 1:
            changes_df = first_per_group(changes_df, self.keys, [F.desc(_COMMIT)])
        upserts_df = changes_df.where(~F.col(_TOMBSTONE))
        return (
            upserts_df if snapshot_df is None else upserts_df.unionByName(snapshot_df)
        ).select(schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if self.append_only:
            raise ValueError(f"{self.path} can only be appended to")
        self._write(df, _SNAPSHOTS_FOLDER, _next_commit(self.last_commit()))

    def merge(
        self,
        df: DataFrame,
        commit: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` (at most one row per key) and delete the rows in ``withdrawn``.

        Pass the batch ID as ``commit`` to make the merge idempotent: replayed batches are skipped.
        """
        if commit is None:
            commit = _next_commit(self.last_commit())
        elif self.has_commit(commit):
            return
        changes_df = df.withColumn(_TOMBSTONE, F.lit(False))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn(_TOMBSTONE, F.lit(True))
            )
        subfolder = _changes_folder_name(self._snapshot())
        self._write(changes_df, subfolder, commit)
        if len(list(self._finished(subfolder))) >= self.compact_after:
            # Prune first so that folders still being read are retained for one more cycle.
            self.prune()
            self.compact()

    def replace_matching(
        self,
        df: DataFrame,
        matching: DataFrame,
        commit: int | None = None,
        parts: PartitionSelection | None = None,
    ) -> None:
        """Replace all rows returned by ``read(matching, parts)`` with ``df``."""
        existing_df = self.read(matching, parts) if self.exists() else df.limit(0)
        self.merge(df, commit, withdrawn=existing_df.join(df, self.keys, "left_anti"))

    def synchronize(self, df: DataFrame) -> None:
        """Update the table to match ``df``, committing only the differences."""
        if not self.exists():
            self.replace(df)
            return
        df, existing_df = materialize(df), self.read()
        self.merge(
            df.subtract(existing_df),
            withdrawn=existing_df.join(df, self.keys, "left_anti"),
        )

    def compact(self) -> None:
        """Write a snapshot so that readers no longer need to scan earlier change folders."""
        subfolder = _changes_folder_name(self._snapshot())
        if commits := list(self._finished(subfolder)):
            changes_df = self._scan(self._schema(), subfolder, commits).drop(
                _TOMBSTONE, _COMMIT, _PARTITION_COLUMN
            )
            self._write(
                changes_df if self._adds_up() else self.read(),
                _SNAPSHOTS_FOLDER,
                commits[0],
            )

    def prune(self) -> list[str]:
        """Delete the obsolete commit folders written by this instance.

        Returns the obsolete folders written by earlier runs, for a retention job to delete.
        """
        snapshot = self._snapshot()
        active_snapshots = {(_SNAPSHOTS_FOLDER, n) for n in self._live_snapshots()}
        obsolete_folders = {
            self._folder(subfolder, commit)
            for subfolder in list_subfolders(self.spark, self.path)
            for commit in self._finished(subfolder)
            if commit < _next_commit(snapshot)
            and (subfolder, commit) not in active_snapshots
        }
        for folder in obsolete_folders & self._written:
            storage.remove_owned_folder(self.spark, folder)
        return sorted(obsolete_folders - self._written)

    def _snapshot(self) -> int | None:
        return next(self._finished(_SNAPSHOTS_FOLDER), None)

    def _live_snapshots(self) -> list[int]:
        snapshots = list(self._finished(_SNAPSHOTS_FOLDER))
        return snapshots if snapshots[1:] and self._adds_up() else snapshots[:1]

    def _adds_up(self) -> bool:
        """Return whether the table was created append-only, making its snapshots incremental."""
        return _read_metadata(self.spark, self.path).get("append_only", False)

    def _schema(self) -> StructType:
        return StructType.fromJson(_read_metadata(self.spark, self.path)["schema"])

    def _scan(
        self, schema: StructType, subfolder: str, commits: list[int]
    ) -> DataFrame:
        storage_schema = f"{schema.toDDL()}, {_TOMBSTONE} boolean, {_COMMIT} long, {_PARTITION_COLUMN} long"
        reader = self.spark.read.schema(storage_schema).options(
            basePath=child_path(self.path, subfolder)
        )
        return reader.parquet(*(self._folder(subfolder, commit) for commit in commits))

    def _finished(self, subfolder: str) -> Iterator[int]:
        """Iterate over the completed commit numbers in ``subfolder``, latest first."""
        names = list_subfolders(self.spark, child_path(self.path, subfolder))
        commits = sorted(
            (int(name.removeprefix(f"{_COMMIT}=")) for name in names), reverse=True
        )
        return (
            n
            for n in commits
            if is_write_complete(self.spark, self._folder(subfolder, n))
        )

    def _folder(self, subfolder: str, commit: int) -> str:
        return child_path(self.path, subfolder, f"{_COMMIT}={commit}")

    def _write(self, df: DataFrame, subfolder: str, commit: int) -> None:
        metadata_path = child_path(self.path, _METADATA_FILE)
        folder = self._folder(subfolder, commit)
        if not self.exists():
            schema = df.drop(_TOMBSTONE).schema.jsonValue()
            metadata = {
                "keys": self.keys,
                "append_only": self.append_only,
                "schema": schema,
            }
            storage.archive_existing(self.spark, metadata_path)
            storage.write_json(self.spark, metadata_path, metadata)
        storage.archive_existing(self.spark, folder)
        partition_columns, options = [], {}
        if self.part is not None:
            df = df.withColumn(_PARTITION_COLUMN, self.part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partition_columns = [_PARTITION_COLUMN]
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, self.sorted_by)
            options = _SMALL_PAGE_OPTIONS
        df.write.options(**options).partitionBy(partition_columns).parquet(folder)
        self._written.add(folder)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a :class:`MergedTable` or a plain Parquet table."""
    if storage.exists(spark, child_path(path, _METADATA_FILE)):
        return MergedTable.open(spark, path).read()
    return spark.read.parquet(str(path))


def _read_metadata(spark: SparkSession, path: str) -> dict:
    return storage.read_json(spark, child_path(path, _METADATA_FILE))


def _next_commit(commit: int | None) -> int:
    return 0 if commit is None else commit + 1


def _changes_folder_name(snapshot: int | None) -> str:
    return f"changes-from-{_next_commit(snapshot)}"
