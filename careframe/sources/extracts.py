"""Read source extracts from folders and catalogs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careframe.functions.numbers import checksum
from careframe.sources.schemas import check_schema
from careframe.sources.storage import child_path, file_size_and_mtime, uri_to_path

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Relocated:
    """A source with per-extract location overrides, each a path or ``catalog:<table name>``."""

    rest: "Source"
    locations: Mapping[str, str]


# A folder containing ``<extract>.parquet``, or ``catalog:<schema>`` for catalog tables.
Source = str | Relocated


def extract_location(source: Source, table: str) -> str:
    """Resolve an extract's location: a Parquet file or folder, or ``catalog:<table name>``."""
    if isinstance(source, Relocated):
        return str(source.locations.get(table) or extract_location(source.rest, table))
    if str(source).startswith(CATALOG_PREFIX):
        return f"{source}.{table}"
    return child_path(source, f"{table}.parquet")


def catalog_table_name(location: str) -> str | None:
    """Return the table name of a catalog location, or None if the location is a path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table without validating its schema."""
    location = extract_location(source, table)
    if name := catalog_table_name(location):
        return spark.table(name)
    if file_stat := file_size_and_mtime(spark, location):
        return spark.read.schema(
            _cached_file_schema(spark, location, file_stat)
        ).parquet(location)
    return spark.read.parquet(location)


def read_extract(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an extract, failing fast if a column is missing or has the wrong type."""
    df = read_table(spark, source, table)
    check_schema(df, table)
    return df


def fingerprint_input_files(df: DataFrame) -> str | None:
    """Return a checksum of the input files' paths, sizes and mtimes, or None if there are none."""
    paths = [uri_to_path(uri) for uri in df.inputFiles()]
    if not paths:
        return None
    files = df.sparkSession.read.format("binaryFile").load(paths)
    return files.agg(
        checksum("path", "length", F.unix_millis("modificationTime"))
    ).first()[0]


@lru_cache(maxsize=256)
def _cached_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Return a file's schema, cached by size and mtime to avoid a schema inference job per read."""
    return spark.read.parquet(path).schema
