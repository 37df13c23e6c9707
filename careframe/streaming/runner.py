"""Read extracts as streams and run streaming queries that write to stored tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.settings import FILES_PER_BATCH, PAGE_FILTER_BYTES
from careframe.sources.extracts import (
    Source,
    catalog_table_name,
    extract_location,
    fingerprint_input_files,
    read_extract,
)
from careframe.sources.merged_table import MergedTable, PartitionSelection
from careframe.sources.schemas import SCHEMAS, schema_ddl
from careframe.sources.storage import (
    child_path,
    exists,
    file_size_and_mtime,
    folder_bytes,
    is_local,
    materialize_all,
    output_folder,
    list_subfolders,
    temporary_steps,
    write_new_file,
)
from careframe.streaming.replay import ReplaySource, create_replay_streams

# A single-file source is split and read over several batches, so an interruption loses little work.
_COPY_PARTITIONS = 12
_COPY_PARTITIONS_PER_BATCH = 4

_MAX_PUSHDOWN_IDS = 4000

# Generated code for a much longer filter would exceed the JVM's method size limit.
_IDS_PER_FILTER = 200

# Defaults for streaming queries. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Manages a streaming job's input feeds, checkpoint and result table ``<output>/<table>``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        table: str,
        interval: str | None = None,
    ) -> None:
        output = output_folder(spark, output)
        self.spark = spark
        self.source = source
        self.interval = interval
        self.output = output
        self.table_path = child_path(output, table)
        self._work_name = child_path("streams", table)
        self.work_folder = child_path(output, self._work_name)
        self.checkpoint = child_path(self.work_folder, "checkpoint")
        if list_subfolders(spark, self.table_path) and not list_subfolders(
            spark, self.checkpoint
        ):
            # Batch IDs would restart at 0 and be mistaken for batches that are already committed.
            raise FileExistsError(f"{self.table_path} exists without {self.checkpoint}")

    def current(self, extract: str) -> DataFrame:
        """Read the current snapshot of an extract as a batch DataFrame."""
        if name := catalog_table_name(extract_location(self.source, extract)):
            self.spark.catalog.refreshTable(name)
        return read_extract(self.spark, self.source, extract)

    def feed(self, extract: str, *columns: str) -> DataFrame:
        """Read the given columns of an extract as a stream, using its declared schema.

        Folders and catalog tables are streamed directly. A single file cannot be, so each run
        ingests only its new rows, and a continuous run raises ``ValueError``.
        """
        df = self.current(extract).select(*columns)
        location = extract_location(self.source, extract)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=FILES_PER_BATCH.value(self.spark)
        )
        if name := catalog_table_name(location):
            return reader.table(name).select(*columns)
        if self._is_single_file(extract):
            if self.interval:
                raise ValueError(
                    f"{location} is a single file; a live feed must be a folder"
                )
            location = self._copied_in_parts(extract, df)
            reader = reader.option("maxFilesPerTrigger", _COPY_PARTITIONS_PER_BATCH)
        return reader.schema(schema_ddl(extract)).parquet(location).select(*columns)

    def feeds_in_order(
        self, sort_backlog: bool = False, **arrival_cols: str
    ) -> list[DataFrame]:
        """Read full extracts as streams, given the arrival time column of each.

        Single files are replayed together, ordered by that column. Folders and catalog tables are
        read in file order, unless ``sort_backlog`` is set to replay them too. A job that uses
        ``sort_backlog`` must use it on every run and cannot run continuously.
        """
        if sort_backlog and self.interval:
            raise ValueError("A continuous run cannot sort its feed")
        sources = {
            extract: ReplaySource(
                self.current(extract).select(*SCHEMAS[extract]),
                arrival_col,
                child_path(self.work_folder, extract),
            )
            for extract, arrival_col in arrival_cols.items()
            if sort_backlog or (self._is_single_file(extract) and not self.interval)
        }
        streams = (
            create_replay_streams(list(sources.values()), self.work_folder)
            if sources
            else []
        )
        by_name = dict(zip(sources, streams, strict=True))
        return [
            by_name[n] if n in by_name else self.feed(n, *SCHEMAS[n])
            for n in arrival_cols
        ]

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
        sorted_by: str | None = None,
    ) -> MergedTable:
        """Return the table ``<output>/<name>``, which is append-only if no keys are given."""
        path = child_path(self.output, name)
        layout = {"part": part, "sorted_by": sorted_by, "append_only": not keys}
        return MergedTable(self.spark, path, keys, **layout)

    def work_table(
        self,
        name: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
        sorted_by: str | None = None,
    ) -> MergedTable:
        """Return an internal table for data that the job persists between batches."""
        return self.table(child_path(self._work_name, name), keys, part, sorted_by)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Upsert a stream's new and changed rows into the result table, and return the table.

        ``transform`` is applied to each batch before it is written, and may use any batch operator.
        """
        table = MergedTable(self.spark, self.table_path, keys, append_only=not keys)
        self.for_each_batch(
            changes, lambda df, batch_id: merge_batch(table, df, batch_id, transform)
        )
        return table.read()

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch and read it back in the job's own session.

        A stateful query disables adaptive query execution in its session, but skewed keys need it.
        """
        return materialize_all([batch_df], reader=self.spark)

    def for_each_batch(
        self,
        stream: DataFrame,
        process: Callable[[DataFrame, int], None],
        mode: str = "update",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process`` with each micro-batch and its ID. It must be idempotent under replay.

        ``settings`` are defaults for this query. Values already set on the session take precedence.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.spark):
                process(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
        defaults = {**STATE_SETTINGS, **(settings or {})}
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and local mode needs only a few.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with _session_defaults(self.spark, defaults):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _is_single_file(self, extract: str) -> bool:
        location = extract_location(self.source, extract)
        return not catalog_table_name(location) and bool(
            file_size_and_mtime(self.spark, location)
        )

    def _copied_in_parts(self, extract: str, df: DataFrame) -> str:
        """Append a single file's new rows to a folder, once per file version, and return its path."""
        folder = child_path(self.work_folder, extract)
        marker_path = child_path(folder, f"_copied-{fingerprint_input_files(df)}")
        if not exists(self.spark, marker_path):
            if exists(self.spark, folder):
                df = df.subtract(self.spark.read.schema(df.schema).parquet(folder))
            rows_per_file = math.ceil(df.count() / _COPY_PARTITIONS)
            df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
                folder
            )
            write_new_file(self.spark, marker_path, b"")
        return folder


def merge_batch(
    table: MergedTable,
    df: DataFrame,
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Idempotently merge a micro-batch of a stateful stream into a table."""
    if table.has_commit(batch_id):
        # A replayed batch is already committed, but must still run to update the state store.
        df.write.format("noop").mode("append").save()
    else:
        table.merge(transform(df), commit=batch_id)


def add_to_totals(
    table: MergedTable,
    df: DataFrame,
    batch_id: int,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Idempotently add a batch's per-key totals to the running totals in a table.

    Columns are summed unless ``agg_funcs`` specifies another aggregate. Data types are preserved.
    """
    agg_exprs = [
        agg_funcs.get(name, F.sum)(name).cast(data_type).alias(name)
        for name, data_type in df.dtypes
        if name not in table.keys
    ]
    if table.exists():
        existing_df = table.read(df.select(table.keys))
        df = df.unionByName(existing_df).groupBy(table.keys).agg(*agg_exprs)
    table.merge(df, batch_id)


def deduplicate_stream(stream: DataFrame, *key: str, floods: bool = True) -> DataFrame:
    """Keep one row per key, however far apart its duplicates arrive.

    With ``floods``, rows are first deduplicated on a key salted with the input partition ID, so a
    hot key cannot overload one task. This shuffles and stores every row twice, which
    ``floods=False`` avoids. The setting must not change between runs with the same checkpoint.
    """
    if not floods:
        return stream.dropDuplicates([*key])
    salted_df = stream.withColumn("_origin", F.spark_partition_id())
    return (
        salted_df.dropDuplicates([*key, "_origin"])
        .drop("_origin")
        .dropDuplicates([*key])
    )


def get_affected_partitions(df: DataFrame, part: Column) -> list[int]:
    """Collect the distinct partition values, whose count is bounded by the calendar or a modulus."""
    return [value for (value,) in df.select(part).distinct().dropna().collect()]


def read_matching_rows(
    table: MergedTable, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the rows of a partitioned, sorted table that match ``df`` on ``join_keys``.

    Only the affected partitions are read. Large tables are also pruned at the Parquet page level.
    """
    if folder_bytes(table.spark, table.path) < PAGE_FILTER_BYTES.value(table.spark):
        return table.read(
            df.select(*join_keys), get_affected_partitions(df, table.part)
        )
    return table.read(
        df.select(*join_keys), build_partition_filters(df, table.part, table.sorted_by)
    )


def build_partition_filters(
    df: DataFrame, part: Column, column: str
) -> PartitionSelection:
    """Return the affected partitions, each with pushdown filters on an integer column's values.

    Parquet uses these filters to skip pages. That saves little I/O when there are many values, so
    partitions that exceed their share of the pushdown limit are read in full.
    """
    ids, full_scan_partitions = (
        df.select(part.alias("_part"), column).dropna().distinct(),
        [],
    )
    if len(id_rows := ids.take(_MAX_PUSHDOWN_IDS + 1)) > _MAX_PUSHDOWN_IDS:
        sizes = ids.groupBy("_part").count().collect()
        full_scan_partitions = [
            partition
            for partition, size in sizes
            if size * len(sizes) > _MAX_PUSHDOWN_IDS
        ]
        if len(full_scan_partitions) == len(sizes):
            return full_scan_partitions
        id_rows = ids.where(~F.col("_part").isin(full_scan_partitions)).collect()
    return {partition: [F.lit(True)] for partition in full_scan_partitions} | {
        partition: _build_id_filters(column, [value for _, value in partition_rows])
        for partition, partition_rows in groupby(sorted(id_rows), itemgetter(0))
    }


def _build_id_filters(column: str, values: Sequence[int]) -> list[Column]:
    # OR equality predicates together, since an IN list would be pushed down as a min/max range.
    predicates = [f"`{column}` = {value}L" for value in values]
    starts = range(0, len(predicates), _IDS_PER_FILTER)
    return [
        F.expr(" OR ".join(predicates[start : start + _IDS_PER_FILTER]))
        for start in starts
    ]


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A stream keeps the configs it starts with."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
