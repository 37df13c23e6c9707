"""Provider upserts and member change detection from eligibility files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.functions.text import concat_distinct
from careframe.operators.skew import lookup
from careframe.plans.eligibility.loading import FILE_KEY, read_members
from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import child_path, materialize, output_folder


def eligibility_npi_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert providers from the eligibility files into eligibility_providers and return the table.

    The table is seeded from the eligibility_npis extract, deduplicated by NPI. The action column
    shows whether an NPI was added by a file (insert), refreshed by one (update) or untouched (keep).
    Files can arrive out of order and across multiple runs, because the provider_members table
    tracks the latest file date for each NPI and member.
    """
    output = output_folder(spark, output)
    providers = MergedTable(spark, child_path(output, "eligibility_providers"), ["npi"])
    members = MergedTable(
        spark, child_path(output, "provider_members"), ["npi", "member_id"]
    )
    seed_providers = _deduplicate_providers(
        read_extract(spark, source, "eligibility_npis")
    )
    lines = materialize(read_members(spark, source))
    if not providers.exists():
        providers.replace(seed_providers)

    incoming = lines.select(*members.keys, "file_date")
    existing = (
        members.read(matching=lines.select("npi"))
        if members.exists()
        else incoming.limit(0)
    )
    latest_members = materialize(
        incoming.union(existing)
        .groupBy(members.keys)
        .agg(F.max("file_date").alias("file_date"))
    )
    members.merge(latest_members.subtract(existing))
    providers.synchronize(
        upsert_providers(providers.read().union(seed_providers), lines, latest_members)
    )
    return providers.read().drop("name_is_listed")


def upsert_providers(
    existing: DataFrame, lines: DataFrame, latest_members: DataFrame
) -> DataFrame:
    """Return all eligibility_providers rows after upserting the providers in ``lines``.

    ``latest_members`` holds the latest file date per NPI and member for those providers.
    member_count is taken from each NPI's latest file date across all payers.
    """
    member_counts = (
        latest_members.groupBy("npi", "file_date")
        .count()
        .groupBy("npi")
        .agg(F.max_by("count", "file_date").alias("recount"))
    )
    incoming = lines.select(
        "npi",
        "provider_name",
        F.col("file_date").alias("first_seen_date"),
        F.lit("insert").alias("action"),
    )
    is_in_file = F.col("action") != "keep"
    is_in_seed = F.col("action") != "insert"
    seed_name = F.max(F.when(F.col("name_is_listed"), F.col("provider_name")))
    previous_count = F.max(F.when(is_in_file, F.col("member_count")))
    action_rules = {"keep": ~F.bool_or(is_in_file), "update": F.bool_or(is_in_seed)}
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .unionByName(member_counts, allowMissingColumns=True)
        .groupBy("npi")
        .agg(
            F.coalesce(seed_name, F.min("provider_name")).alias("provider_name"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.coalesce(F.max("recount"), previous_count, F.max("member_count")).alias(
                "member_count"
            ),
            first_matching_label(action_rules, default="insert").alias("action"),
            seed_name.isNotNull().alias("name_is_listed"),
        )
    )


def eligibility_member_changes(spark: SparkSession, source: str) -> DataFrame:
    """Diff each payer's consecutive files to find added members, dropped members and provider changes.

    old_npis and new_npis list all of a member's providers in the earlier and later file.
    """
    members = materialize(
        read_members(spark, source).select(*FILE_KEY, "member_id", "npi")
    )
    payer_window = Window.partitionBy("payer").orderBy("file_date")
    files = members.select(*FILE_KEY).distinct()
    # Each file appears in up to two comparisons, each keyed by the later file's date.
    files = files.withColumns(
        {
            "new": F.when(F.row_number().over(payer_window) > 1, F.col("file_date")),
            "old": F.lead("file_date").over(payer_window),
        }
    )
    comparisons = (
        lookup(members, files, FILE_KEY, "inner")
        .unpivot(["payer", "member_id", "npi"], ["old", "new"], "side", "compared_on")
        .where(filled("compared_on"))
        .groupBy("payer", F.col("compared_on").alias("file_date"), "member_id")
        .agg(
            concat_distinct(F.when(F.col("side") == "old", F.col("npi"))).alias(
                "old_npis"
            ),
            concat_distinct(F.when(F.col("side") == "new", F.col("npi"))).alias(
                "new_npis"
            ),
        )
    )
    change_rules = {"added": ~filled("old_npis"), "dropped": ~filled("new_npis")}
    return comparisons.where(~F.col("old_npis").eqNullSafe(F.col("new_npis"))).select(
        *FILE_KEY,
        "member_id",
        first_matching_label(change_rules, default="provider_changed").alias("change"),
        "old_npis",
        "new_npis",
    )


def _deduplicate_providers(providers: DataFrame) -> DataFrame:
    return (
        providers.where(filled("npi"))
        .groupBy("npi")
        .agg(
            F.max(F.nullif("provider_name", F.lit(""))).alias("provider_name"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("member_count").cast("long").alias("member_count"),
            F.lit("keep").alias("action"),
        )
        .withColumn("name_is_listed", filled("provider_name"))
    )
