"""Build the provider directory and maintain the provider reference list."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import start_of_day
from careframe.functions.identifiers import is_ten_digits
from careframe.functions.text import trim_to_null
from careframe.operators.reconcile import union_systems
from careframe.operators.skew import anti_join, with_exists_flag
from careframe.plans.definitions import default_run_date
from careframe.plans.providers.systems import is_active, read_systems
from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import child_path, output_folder, publish

# Directory source tables, highest priority first, mapped to their recency columns.
TRUSTED_SOURCES = {
    "reference_providers": "added_date",
    "crm_providers": "updated_at",
    "eligibility_npis": "first_seen_date",
    "claims_providers": None,
}


def provider_directory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the provider_directory table, with one row per well-formed NPI in any system.

    Name and specialty each come from the highest-priority system that has a value. Ties within a
    system are broken by the latest row, then the lowest value.
    """
    entries = {
        table: _to_directory_entries(
            read_extract(spark, source, table), priority, date_column
        )
        for priority, (table, date_column) in enumerate(TRUSTED_SOURCES.items())
    }

    def get_preferred(column: str) -> Column:
        sort_key = F.struct("trust", F.col("age").isNull(), "age", column, "source")
        return F.min(F.when(filled(column), sort_key))

    directory = (
        union_systems(
            entries, "source", "npi", "provider_name", "specialty", "trust", "age"
        )
        .where(is_ten_digits("npi"))
        .groupBy("npi")
        .agg(
            get_preferred("provider_name")["provider_name"].alias("provider_name"),
            get_preferred("provider_name")["source"].alias("name_source"),
            get_preferred("specialty")["specialty"].alias("specialty"),
            sum(
                F.max((F.col("source") == table).cast("int")) for table in entries
            ).alias("system_count"),
        )
    )
    return publish(directory, output_folder(spark, output), "provider_directory")


def reference_provider_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: dt.date | None = None
) -> DataFrame:
    """Sync the reference list with eligibility: insert new providers and deactivate missing ones.

    The list is stored in the reference_providers table, which is seeded from the extract. The
    action column records what this run did to each row. New providers without a well-formed NPI
    are written to quarantined_providers instead.
    """
    output = output_folder(spark, output)
    eligibility, extract = read_systems(
        spark, source, "eligibility", "reference"
    ).values()
    # The list can contain duplicate rows, so it has no merge key and is always fully overwritten.
    table = MergedTable(spark, child_path(output, "reference_providers"), keys=())
    reference = table.read().drop("action") if table.exists() else extract

    unmatched = anti_join(eligibility, reference, ["npi"])
    reason = F.when(filled("npi"), "malformed_npi").otherwise("no_npi")
    rejected = unmatched.where(~filled("npi") | ~is_ten_digits("npi")).withColumn(
        "reason", reason
    )
    publish(rejected, output, "quarantined_providers")

    inserts = _build_pending_providers(
        unmatched.where(is_ten_digits("npi")), run_date or default_run_date()
    )
    table.replace(
        _flag_deactivations(reference, eligibility).unionByName(
            inserts, allowMissingColumns=True
        )
    )
    return table.read().select("npi", "provider_name", "status", "added_date", "action")


def _to_directory_entries(
    df: DataFrame, priority: int, date_column: str | None
) -> DataFrame:
    text_columns = [
        column
        for column in ("npi", "provider_name", "specialty")
        if column in df.columns
    ]
    exprs = {column: trim_to_null(column) for column in text_columns} | {
        "trust": F.lit(priority)
    }
    if date_column:
        # The epoch is arbitrary: age is only used to sort newer rows first.
        exprs["age"] = start_of_day(dt.date(2000, 1, 1)) - F.col(date_column).cast(
            "timestamp_ntz"
        )
    return df.select(*alias_columns(exprs))


def _flag_deactivations(reference: DataFrame, eligibility: DataFrame) -> DataFrame:
    should_deactivate = is_active() & ~F.col("eligible")
    return (
        with_exists_flag(reference, eligibility, ["npi"], "eligible")
        .withColumn("action", F.when(should_deactivate, "deactivate").otherwise("keep"))
        .withColumn(
            "status", F.when(should_deactivate, "INACTIVE").otherwise(F.col("status"))
        )
        .drop("eligible")
    )


def _build_pending_providers(new_providers: DataFrame, run_date: dt.date) -> DataFrame:
    return new_providers.groupBy("npi").agg(
        F.min("provider_name").alias("provider_name"),
        F.lit("PENDING").alias("status"),
        F.lit(run_date).alias("added_date"),
        F.lit("insert").alias("action"),
    )
