"""Ingest a CSV or JSON Lines extract into Parquet for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from careframe.sources.schemas import SCHEMAS, SchemaError, schema_ddl
from careframe.sources.storage import output_folder, publish
from careframe.sources.text_tables import TextFormat, read_text


def text_extract_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    extract: str = "eligibility_files",
    text_format: TextFormat = "csv",
    windows_line_ends: bool = False,
) -> DataFrame:
    """Load the text files at ``source`` into ``<extract>.parquet`` and ``quarantined_<extract>``.

    Every record goes to one of the two tables. Records that are malformed or missing the id (if
    the extract has one) are quarantined with their raw text. Returns the loaded extract.
    """
    if extract not in SCHEMAS:
        raise SchemaError(f"{extract} is none of the extracts {', '.join(SCHEMAS)}")
    first_column, *_ = SCHEMAS[extract]
    required_columns = [first_column] if first_column.endswith("_id") else []
    line_sep = "\r\n" if windows_line_ends else "\n"
    records = read_text(
        spark, source, text_format, schema_ddl(extract), required_columns, line_sep
    )
    output = output_folder(spark, output)
    publish(records.rejected, output, f"quarantined_{extract}")
    return publish(records.loaded, output, f"{extract}.parquet")
