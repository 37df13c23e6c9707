"""Billed amounts per patient and provider, including all claim statuses and negative amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.numbers import MONEY_TOTAL, sum_or_zero
from careframe.operators.ordering import OrderedGroups, Position, Previous, RunningSum
from careframe.operators.ranking import assign_tiers, cumulative_share
from careframe.plans.definitions import PATIENT, deduplicate_claims
from careframe.sources.extracts import read_extract


def patient_running_spend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each patient's running billed total, ordered by service date and claim ID."""
    claims = read_extract(spark, source, "claims").where(
        filled(PATIENT, "service_date")
    )
    claims = claims.select("claim_id", PATIENT, "service_date", "amount")
    order = OrderedGroups.of(claims, [PATIENT], ["service_date", "claim_id"])
    return order.run_steps(claims, _build_ledger)


def patient_cost_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Rank all patients by billed amount and assign them to quartiles of nearly equal size."""
    patient_totals = billed_totals(read_extract(spark, source, "claims"), PATIENT)
    tiers = assign_tiers(patient_totals, "total_amount", [PATIENT])
    return tiers.drop("unique_position").withColumnRenamed("tier_number", "quartile")


def provider_spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all billing providers by amount and compute the cumulative share of total spend."""
    provider_totals = billed_totals(read_extract(spark, source, "claims"), "npi")
    return cumulative_share(provider_totals, "total_amount").select(
        "npi",
        "total_amount",
        F.col("rank_with_gaps").alias("spend_rank"),
        F.col("cumulative").cast(MONEY_TOTAL).alias("cumulative_amount"),
        "cumulative_pct",
    )


def billed_totals(claims: DataFrame, key: str) -> DataFrame:
    """Return total_amount per non-null key, or 0 if all of the key's claim amounts are null."""
    deduplicated = deduplicate_claims(claims.where(filled(key)), key, "amount")
    return deduplicated.groupBy(key).agg(sum_or_zero("amount").alias("total_amount"))


def _build_ledger(claims: DataFrame, order: OrderedGroups) -> DataFrame:
    ledger = order.annotate(
        claims.distinct(),
        running_total=RunningSum("amount"),
        running_count=Position(),
        previous_date=Previous("service_date"),
    )
    return (
        ledger.withColumn("running_total", F.col("running_total").cast(MONEY_TOTAL))
        .withColumn("days_since_previous", F.datediff("service_date", "previous_date"))
        .drop("previous_date")
    )
