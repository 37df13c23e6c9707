"""Claims at risk of non-payment due to provider setup or network status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import MONEY_TOTAL, percent
from careframe.operators.overlap import Ranges
from careframe.operators.reconcile import with_system_counts
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.operators.spans import MERGED_SPAN, merge_spans
from careframe.operators.subtotals import subtotals
from careframe.plans.definitions import NETWORK_PERIOD, deduplicate_claims
from careframe.plans.providers.systems import read_systems
from careframe.sources.extracts import read_extract


def claims_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate by payer the claims whose provider is not in the reference list or claims system.

    Claims from known providers are included for comparison. Null-payer rows total all payers.
    """
    claims = read_extract(spark, source, "claims")
    provider_totals = (
        deduplicate_claims(claims, "payer", "npi", "amount", "claim_status")
        .groupBy("payer", "npi")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("claim_status") == "DENIED").alias("denied_count"),
        )
    )
    not_in_reference = F.col("reference") == 0
    not_in_claims_system = F.col("claims") == 0
    gap_conditions = {
        "no_npi": ~filled("npi"),
        "missing_both": not_in_reference & not_in_claims_system,
        "missing_reference": not_in_reference,
        "missing_claims_system": not_in_claims_system,
    }
    systems = read_systems(spark, source, "reference", "claims")
    classified = with_system_counts(provider_totals, systems, "npi").withColumn(
        "gap", first_matching_label(gap_conditions, default="known")
    )
    measures = {
        name: F.sum(name) for name in ("claim_count", "total_amount", "denied_count")
    }
    return subtotals(
        classified, ["payer", "gap"], measures, [["payer", "gap"], ["gap"]]
    ).select(
        "payer",
        "gap",
        "claim_count",
        F.col("total_amount").cast(MONEY_TOTAL),
        "denied_count",
        percent("denied_count", "claim_count").alias("denied_pct"),
    )


def out_of_network_claims(spark: SparkSession, source: str) -> DataFrame:
    """List the claims whose provider was not in the billed payer's network on the service date.

    other_payer_count is the number of payers for which the provider was in network on that date.
    """
    claims = read_extract(spark, source, "claims").where(filled("npi", "service_date"))
    listings = build_network_listings(read_extract(spark, source, "payer_rosters"))
    joined = salted_lookup(claims, listings, find_hot_keys(["npi"], claims), "claim_id")
    reason = F.when(F.col("ever_listed"), "outside_period").otherwise("never_listed")
    out_of_network = (
        with_network_status(joined)
        .where(~F.col("in_network"))
        .withColumns({"reason": reason, "other_payer_count": F.col("network_count")})
    )
    return deduplicate_claims(
        out_of_network,
        "payer",
        "npi",
        "service_date",
        "amount",
        "reason",
        "other_payer_count",
    )


def build_network_listings(rosters: DataFrame) -> DataFrame:
    """Return one row per NPI with each payer's network periods in ``listings``.

    Invalid periods get null dates. Valid periods are merged, which keeps the array small and
    ensures that at most one period per payer covers any given date.
    """
    rosters = rosters.where(filled("npi"))
    periods = merge_spans(Ranges(rosters, NETWORK_PERIOD), ["npi", "payer"])
    invalid_periods = rosters.where(
        ~NETWORK_PERIOD.is_forward().eqNullSafe(True)
    ).select("npi", "payer")
    return (
        periods.unionByName(invalid_periods, allowMissingColumns=True)
        .groupBy("npi")
        .agg(F.collect_set(F.struct("payer", *MERGED_SPAN.columns)).alias("listings"))
    )


def with_network_status(claims: DataFrame) -> DataFrame:
    """Add network status columns to claims already joined to their provider's ``listings``.

    ever_listed and in_network flag whether the claim's payer listed the provider at any time and on
    the service date, respectively. network_count is the number of payers listing it on that date.
    """
    service_date = F.col("service_date")
    active_listings = F.filter(
        "listings",
        lambda period: service_date.between(
            period[MERGED_SPAN.start], period[MERGED_SPAN.end]
        ),
    )
    status_cols = {
        "ever_listed": F.array_contains("listings.payer", F.col("payer")),
        "in_network": F.array_contains("covering.payer", F.col("payer")),
        "network_count": F.array_size("covering"),
    }
    return (
        claims.withColumn("covering", active_listings)
        .withColumns(status_cols)
        .fillna({"ever_listed": False, "in_network": False, "network_count": 0})
        .drop("listings", "covering")
    )
