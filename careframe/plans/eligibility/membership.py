"""Reconcile claims with payers' monthly eligibility files.

Each eligibility line maps to a patient through the latest crosswalk link for its payer and member
ID, and means that the payer covers that patient for the entire month of the file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_label, month_start
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import MONEY_TOTAL, mean_money, sum_or_zero
from careframe.operators.groups import first_per_group
from careframe.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup,
    salted_lookup,
)
from careframe.operators.subtotals import rollup_levels, subtotals
from careframe.plans.definitions import PATIENT, deduplicate_claims
from careframe.plans.eligibility.loading import read_members
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

MEMBER_MONTH_KEY = ["month", "payer", PATIENT]


def claim_coverage_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each claim's patient was enrolled with the billed payer in the service month.

    coverage is covered, other_payer, not_covered, or unlinked if the patient is not in the
    crosswalk. Claims whose payer sent no file for that month cannot be checked and are excluded.
    """
    crosswalk = read_extract(spark, source, "member_crosswalk")
    raw_claims = read_extract(spark, source, "claims")
    members = materialize(member_months(read_members(spark, source), crosswalk))
    payer_months = broadcast_if_small(members.select("payer", "month").distinct())
    # Memberships per patient are bounded by months times payers, so they fit in one row.
    patients = (
        members.select(PATIENT, F.struct("payer", "month").alias("membership"))
        .unionByName(crosswalk.select(PATIENT), allowMissingColumns=True)
        .where(filled(PATIENT))
        .groupBy(PATIENT)
        .agg(F.sort_array(F.collect_list("membership")).alias("memberships"))
    )
    output_cols = [PATIENT, "payer", "service_date", "amount"]
    with_month = raw_claims.withColumn("month", month_start("service_date"))
    claims = deduplicate_claims(
        with_month.join(payer_months, ["payer", "month"], "left_semi"),
        *output_cols,
        "month",
    )
    covering_payers = F.filter(
        "memberships", lambda membership: membership["month"] == F.col("month")
    )["payer"]
    coverage_rules = {
        "covered": F.array_contains("payers", F.col("payer")),
        "other_payer": F.array_size("payers") > 0,
        "not_covered": filled("memberships"),
    }
    return (
        salted_lookup(
            claims, patients, find_hot_keys([PATIENT], raw_claims), "claim_id"
        )
        .withColumn("payers", covering_payers)
        .select(
            "claim_id",
            *output_cols,
            first_matching_label(coverage_rules, default="unlinked").alias("coverage"),
            F.when(coverage_rules["other_payer"], F.array_join("payers", ",")).alias(
                "covering_payers"
            ),
        )
    )


def member_month_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute billed amount per member per month (PMPM) by attributed provider, payer and overall.

    Includes members without claims. Only claims billed to the member's payer are counted.
    """
    crosswalk = read_extract(spark, source, "member_crosswalk")
    members = member_months(read_members(spark, source), crosswalk).where(
        filled(PATIENT)
    )
    claims = read_extract(spark, source, "claims").withColumn(
        "month", month_start("service_date")
    )
    claim_totals = (
        deduplicate_claims(
            claims.where(filled(*MEMBER_MONTH_KEY)), *MEMBER_MONTH_KEY, "amount"
        )
        .groupBy(*MEMBER_MONTH_KEY)
        .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"))
    )
    dimensions = ["month", "payer", "npi"]
    measures = {
        "member_count": F.count("*"),
        "claim_count": sum_or_zero("claims"),
        "total_amount": sum_or_zero("amount"),
    }
    costs = members.join(claim_totals, MEMBER_MONTH_KEY, "left")
    return subtotals(
        costs, dimensions, measures, rollup_levels(dimensions)[:-1]
    ).select(
        month_label("month").alias("month_year"),
        "payer",
        "npi",
        "member_count",
        "claim_count",
        F.col("total_amount").cast(MONEY_TOTAL),
        mean_money("total_amount", "member_count", MONEY_TOTAL).alias(
            "amount_per_member"
        ),
    )


def member_months(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per month, payer and patient (null if unlinked), with the lowest NPI."""
    member_key = ["payer", "member_id"]
    latest_links = first_per_group(
        crosswalk, member_key, [F.desc("linked_at"), F.desc("link_id")]
    )
    return (
        lookup(lines, latest_links.select(*member_key, PATIENT), member_key)
        .withColumn("month", month_start("file_date"))
        .groupBy(*MEMBER_MONTH_KEY)
        .agg(F.min("npi").alias("npi"))
    )
