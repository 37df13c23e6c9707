"""Parse, validate and load eligibility files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns
from careframe.functions.dates import parse_iso_date
from careframe.functions.identifiers import is_ten_digits
from careframe.functions.labels import first_matching_label
from careframe.functions.text import trim_to_null
from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import child_path, materialize, output_folder

# The fields of a line, in order. They are pipe-delimited and never quoted.
LINE_FIELDS = ("member_id", "npi", "provider_name", "effective_date")

# Composite key that identifies a file.
FILE_KEY = ("payer", "file_date")


def eligibility_file_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse eligibility files into the eligibility_members and quarantined_lines tables.

    Reloading a file replaces its rows in both tables without affecting other files.
    Returns the load log: each line's outcome, plus the parsed fields for valid lines.
    """
    output = output_folder(spark, output)
    lines = materialize(parse_lines(read_extract(spark, source, "eligibility_files")))
    line_key = ["line_id", *FILE_KEY]
    is_valid = F.col("outcome") == "ok"
    tables = {
        "eligibility_members": lines.where(is_valid).select(*line_key, *LINE_FIELDS),
        "quarantined_lines": lines.where(~is_valid).select(
            *line_key, "raw_line", F.col("outcome").alias("reason")
        ),
    }
    for name, df in tables.items():
        table = MergedTable(spark, child_path(output, name), line_key)
        table.replace_matching(df, matching=lines.select(*FILE_KEY))
    return lines.select(*line_key, "outcome", *LINE_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's outcome ("ok" or a rejection reason) and the parsed fields of valid lines."""
    field_exprs = {
        name: F.trim(F.get("_fields", index)) for index, name in enumerate(LINE_FIELDS)
    }
    field_exprs["_field_count"] = F.size("_fields")
    # The generator blocks predicate pushdown, so an outcome filter cannot repeat the split per rule.
    split_lines = lines.withColumn("_fields", F.split("raw_line", r"\|")).select(
        *lines.columns, F.inline(F.array(F.struct(*alias_columns(field_exprs))))
    )
    typed_lines = split_lines.withColumns(
        {
            "provider_name": F.nullif("provider_name", F.lit("")),
            "effective_date": parse_iso_date("effective_date"),
        }
    )
    rejection_rules = {
        "blank": trim_to_null("raw_line").isNull(),
        "header": (F.col("member_id") == "member_id") & (F.col("npi") == "npi"),
        "bad_field_count": F.col("_field_count") != len(LINE_FIELDS),
        "no_member": F.col("member_id") == "",
        "bad_npi": ~is_ten_digits("npi"),
        "bad_date": F.col("effective_date").isNull(),
    }
    return (
        typed_lines.withColumn(
            "outcome", first_matching_label(rejection_rules, default="ok")
        )
        .withColumns(
            {
                name: F.when(F.col("outcome") == "ok", F.col(name))
                for name in LINE_FIELDS
            }
        )
        .drop("_field_count")
    )


def read_members(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse all eligibility files, returning only valid lines."""
    lines = parse_lines(read_extract(spark, source, "eligibility_files"))
    return lines.where(F.col("outcome") == "ok").select(*FILE_KEY, *LINE_FIELDS)
