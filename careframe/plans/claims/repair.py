"""Resolve each claim's billed NPI to the provider's current NPI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.identifiers import clean_npi, is_ten_digits
from careframe.functions.labels import first_matching_label
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.plans.providers.linking import npi_successor_resolution
from careframe.sources.extracts import read_extract
from careframe.sources.storage import output_folder, publish


def claim_npi_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean each claim's NPI and resolve its successor chain, quarantining unrepairable claims.

    Writes the claims with all their columns to repaired_claims, partitioned into
    ``standing=usable`` and ``standing=quarantined``. A single write replaces both partitions, so
    a claim is always in exactly one. Returns each claim's outcome: ok, cleaned or replaced if
    usable; otherwise missing, malformed, unknown, or unresolved (the chain has no current NPI).
    """
    raw_claims = read_extract(spark, source, "claims").withColumnRenamed(
        "npi", "billed_npi"
    )
    providers = npi_successor_resolution(spark, source).where(is_ten_digits("npi"))
    cleaned_cols = {"npi": clean_npi("billed_npi")}
    hot_keys = find_hot_keys(["npi"], raw_claims.withColumns(cleaned_cols))
    claims = salted_lookup(
        raw_claims.withColumns(cleaned_cols),
        providers,
        hot_keys,
        "claim_id",
        distinct=True,
    )

    is_resolved = F.col("resolution").isin("current", "replaced")
    outcome_rules = {
        "missing": F.coalesce("npi", F.lit("")) == "",
        "malformed": ~is_ten_digits("npi"),
        "unknown": ~filled("resolution"),
        "unresolved": ~is_resolved,
        "replaced": F.col("resolution") == "replaced",
        "cleaned": F.col("npi") != F.col("billed_npi"),
    }
    repaired = claims.select(
        *raw_claims.columns,
        F.when(is_resolved, F.col("current_npi")).alias("current_npi"),
        first_matching_label(outcome_rules, default="ok").alias("outcome"),
        F.when(is_resolved, "usable").otherwise("quarantined").alias("standing"),
    )
    published = publish(
        repaired, output_folder(spark, output), "repaired_claims", parts=["standing"]
    )
    return published.select(
        "claim_id", "payer", "amount", "billed_npi", "current_npi", "outcome"
    )
