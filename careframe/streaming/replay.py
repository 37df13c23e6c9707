"""Replay stored extracts as micro-batches in arrival order."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.functions.dates import epoch_micros
from careframe.sources.extracts import fingerprint_input_files
from careframe.sources.storage import (
    child_path,
    exists,
    read_json,
    staging,
    list_subfolders,
    write_json,
)

REPLAY_BATCHES = 3

_ROWS_PER_FILE = 2_000_000
_LEAST_FILES_PER_BATCH = 4

# Flags the placeholder row added to each file, since empty partitions would not be written.
_FILLER = "_filler"


@dataclass(frozen=True)
class ReplaySource:
    """An extract to replay: its rows, its arrival time column, and the folder for its copy."""

    rows: DataFrame
    arrival: str
    folder: str

    def uncopied(self) -> DataFrame:
        """Return the rows added to the extract since it was last copied."""
        spark = self.rows.sparkSession
        if not list_subfolders(spark, self.folder):
            return self.rows
        copied_df = spark.read.schema(self.rows.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
        return self.rows.subtract(copied_df)

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the copy as a stream, dropping placeholder rows."""
        schema = f"{self.rows.schema.toDDL()}, {_FILLER} boolean"
        options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
        df = self.rows.sparkSession.readStream.load(
            self.folder, "parquet", schema, **options
        )
        return df.where(F.col(_FILLER).isNull()).drop(_FILLER)


def create_replay_streams(
    sources: Sequence[ReplaySource], work_folder: str
) -> list[DataFrame]:
    """Copy each source's new rows and return streams whose nth batches cover the same period.

    A file stream reads a fixed number of files per trigger, in the order they were written. Periods
    are therefore written sequentially, each with the file count chosen by the first replay.
    """
    spark = sources[0].rows.sparkSession
    metadata_path = child_path(work_folder, "_replay.json")
    if not exists(spark, metadata_path):
        max_rows = max(source.rows.count() for source in sources)
        files_needed = math.ceil(max_rows / REPLAY_BATCHES / _ROWS_PER_FILE)
        write_json(
            spark,
            metadata_path,
            {"files_per_batch": max(files_needed, _LEAST_FILES_PER_BATCH)},
        )
    files_per_batch = read_json(spark, metadata_path)["files_per_batch"]
    version = "-".join(
        fingerprint_input_files(source.rows) or uuid.uuid4().hex for source in sources
    )
    if stale_sources := [
        s for s in sources if not exists(spark, child_path(s.folder, version))
    ]:
        _copy_by_period(stale_sources, version, files_per_batch)
    return [source.stream(files_per_batch) for source in sources]


def _copy_by_period(
    sources: Sequence[ReplaySource], version: str, files_per_batch: int
) -> None:
    new_dfs = [
        s.uncopied().withColumn("_arrival", epoch_micros(s.arrival)) for s in sources
    ]
    arrival_times = reduce(
        DataFrame.unionByName, (df.select("_arrival") for df in new_dfs)
    )
    probabilities = [index / REPLAY_BATCHES for index in range(1, REPLAY_BATCHES)]
    bounds = arrival_times.approxQuantile("_arrival", probabilities, relativeError=0.01)
    period = sum(
        (F.when(F.col("_arrival") > bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
    for source, df in zip(sources, new_dfs, strict=True):
        with staging(df.sparkSession, source.folder, version) as folder:
            for index in range(REPLAY_BATCHES):
                path = child_path(folder, f"period-{index}")
                _write_files(df.where(period == index), path, files_per_batch)


def _write_files(df: DataFrame, folder: str, num_files: int) -> None:
    file_id = F.pmod(
        F.xxhash64("_arrival", df.columns[0], F.spark_partition_id()), F.lit(num_files)
    )
    placeholders = df.sparkSession.range(0, num_files, numPartitions=1).toDF("_file")
    padded_df = df.withColumn("_file", file_id).unionByName(
        placeholders.withColumn(_FILLER, F.lit(True)), allowMissingColumns=True
    )
    partitioned_df = padded_df.repartitionById(num_files, F.col("_file").cast("int"))
    partitioned_df.drop("_file", "_arrival").write.option(
        "maxRecordsPerFile", 0
    ).parquet(folder)
