"""Top providers per payer by claim volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.numbers import MONEY_TOTAL, sum_or_zero
from careframe.operators.heavy_hitters import top_k_frequent
from careframe.plans.definitions import deduplicate_claims
from careframe.sources.extracts import read_extract


def top_billing_providers(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Rank each payer's ``top`` providers by claim count, with denial counts and billed amounts.

    These are the providers whose setup matters most. The ranking is exact, with ties broken by
    lowest NPI; a sketch prunes the other providers to avoid deduplicating their claims.
    """
    claims = read_extract(spark, source, "claims")
    return top_k_frequent(
        claims, ["payer"], "npi", top, tally=_aggregate_provider_billing
    ).select(
        "payer",
        F.col("rank").alias("provider_rank"),
        "npi",
        F.col("frequency").alias("claim_count"),
        "denied_count",
        "billed_amount",
    )


def _aggregate_provider_billing(claims: DataFrame) -> DataFrame:
    deduplicated = deduplicate_claims(claims, "payer", "npi", "claim_status", "amount")
    return deduplicated.groupBy("payer", "npi").agg(
        F.count("*").alias("frequency"),
        F.count_if(F.col("claim_status") == "DENIED").alias("denied_count"),
        sum_or_zero("amount").cast(MONEY_TOTAL).alias("billed_amount"),
    )
