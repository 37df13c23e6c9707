"""Detect lapses in providers' membership of a payer's network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span
from careframe.functions.numbers import MONEY_TOTAL, sum_or_zero
from careframe.operators.overlap import Ranges
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.operators.spans import MERGED_SPAN, merge_spans
from careframe.plans.definitions import NETWORK_PERIOD, SERVICE_DAY, deduplicate_claims
from careframe.sources.extracts import read_extract

LAPSE = Span("lapse_start", "lapse_end")
MEMBERSHIP_KEY = ["payer", "npi"]


def roster_lapses(spark: SparkSession, source: str) -> DataFrame:
    """List network membership gaps by payer and provider, with claim totals for each gap.

    A gap containing claims is usually a late renewal, which the payer can be asked to backdate.
    """
    rosters = Ranges(read_extract(spark, source, "payer_rosters"), NETWORK_PERIOD)
    lapses = (
        merge_spans(rosters, MEMBERSHIP_KEY)
        .where(filled("gap_days"))
        .select(
            *MEMBERSHIP_KEY,
            F.date_sub(MERGED_SPAN.start, "gap_days").alias(LAPSE.start),
            F.date_sub(MERGED_SPAN.start, 1).alias(LAPSE.end),
            F.col("gap_days").alias("lapse_days"),
        )
    )
    claims = read_extract(spark, source, "claims")
    lapsed_keys = lapses.select(*MEMBERSHIP_KEY).distinct()
    hot_keys = find_hot_keys(MEMBERSHIP_KEY, claims)
    candidate_claims = salted_lookup(
        claims, lapsed_keys, hot_keys, "claim_id", "left_semi"
    )
    # Pre-aggregate to limit join skew: even a hot key contributes at most one row per day.
    daily_totals = (
        deduplicate_claims(candidate_claims, *MEMBERSHIP_KEY, "service_date", "amount")
        .groupBy(
            F.col("payer").alias("billed"),
            F.col("npi").alias("billing"),
            "service_date",
        )
        .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"))
    )
    keys_match = (F.col("payer") == F.col("billed")) & (
        F.col("npi") == F.col("billing")
    )
    return (
        lapses.join(daily_totals, keys_match & LAPSE.overlaps(SERVICE_DAY), "left")
        .groupBy(*lapses.columns)
        .agg(
            sum_or_zero("claims").alias("claim_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
    )
