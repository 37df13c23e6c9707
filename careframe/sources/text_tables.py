"""Read and write tables as CSV or JSON Lines for exchange with other organisations.

Values round-trip exactly, including quotes, delimiters, line breaks, leading and trailing
whitespace, and the distinction between empty strings and nulls. Reads never drop records: each is
either loaded or rejected, and rejected records retain their raw text and source file name.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.sources.storage import materialize

TextFormat = Literal["csv", "json"]

# Multiline CSV files are not splittable, so cap the number of records per file.
RECORDS_PER_FILE = 1_000_000

_RAW_TEXT_COLUMN = "_raw_text"

_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# RFC 4180 CSV: embedded quotes are doubled and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    # Use a sentinel that never occurs in the data; otherwise the parser also reads "" as null.
    "nullValue": uuid.uuid4().hex,
    # The default is the NUL character, which the parser would then strip from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class TextRecords:
    """The ``loaded`` rows, and the ``rejected`` records with file_name, reason and raw_text."""

    loaded: DataFrame
    rejected: DataFrame


def write_text(
    df: DataFrame,
    folder: str,
    text_format: TextFormat,
    partition_columns: Sequence[str] = (),
) -> None:
    """Write UTF-8 files to a new folder, partitioned by ``partition_columns``."""
    options = _CSV_OPTIONS if text_format == "csv" else {"ignoreNullFields": False}
    writer = df.write.options(
        **options, lineSep="\n", timestampNTZFormat=_TIMESTAMP_NTZ_FORMAT
    )
    writer = writer.option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy(
        list(partition_columns)
    )
    writer.save(folder, text_format)


def read_text(
    spark: SparkSession,
    path: str,
    text_format: TextFormat,
    schema: str,
    required_columns: Sequence[str] = (),
    line_separator: str = "\n",
) -> TextRecords:
    """Read a file, or a folder recursively, using a DDL schema string.

    A record is rejected as *unreadable* if it is malformed or has a type mismatch. It is rejected
    as *incomplete* if any of ``required_columns`` is null; its raw text is then its values
    serialized as JSON. A CSV header that does not match the schema's column names and order raises
    an error. Blank lines are skipped.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _RAW_TEXT_COLUMN,
        "lineSep": line_separator,
    }
    if text_format == "csv":
        options |= _CSV_OPTIONS | _CSV_READ_OPTIONS
    reader = spark.read.options(**options, recursiveFileLookup=True)
    parsed_df = reader.load(
        str(path), text_format, f"{schema}, {_RAW_TEXT_COLUMN} string"
    )
    columns = parsed_df.drop(_RAW_TEXT_COLUMN).columns
    # Corrupt record detection depends on which columns are parsed, so materialize one full scan.
    records_df = materialize(
        parsed_df.select("*", F.col("_metadata.file_path").alias("_file"))
    )
    reason = first_matching_label(
        {
            "unreadable": filled(_RAW_TEXT_COLUMN),
            "incomplete": ~filled(*required_columns),
        }
    )
    rejected_df = records_df.where(reason.isNotNull()).select(
        F.col("_file").alias("file_name"),
        reason.alias("reason"),
        F.coalesce(_RAW_TEXT_COLUMN, F.to_json(F.struct(*columns))).alias("raw_text"),
    )
    return TextRecords(records_df.where(reason.isNull()).select(columns), rejected_df)
