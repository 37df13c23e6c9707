"""Cross-payer claim reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.text import concat_distinct
from careframe.operators.overlap import aggregate_overlapping
from careframe.operators.skew import broadcast_if_small, find_hot_keys, salted_lookup
from careframe.plans.definitions import (
    AUTH_PERIOD,
    PATIENT,
    STAY,
    deduplicate_claims,
    patient_ranges,
)
from careframe.plans.matching.classification import (
    PATIENT_DAY_KEY,
    key_claims_by_patient_day,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

# Composite key that identifies claims for the same service.
SERVICE_KEY = (PATIENT, "service_date", "npi", "procedure_code")

# 2**14 entries give cardinality estimates a 0.8% standard error; smaller sets are counted exactly.
_SKETCH_LOG_SIZE = 14


def cross_payer_duplicate_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find services billed to more than one payer, with the total amount paid for each."""
    claims = read_extract(spark, source, "claims").where(filled(*SERVICE_KEY))
    is_paid = F.col("claim_status") == "PAID"
    return (
        deduplicate_claims(
            _filter_multi_payer_candidates(claims),
            *SERVICE_KEY,
            "payer",
            "amount",
            "claim_status"
        )
        .groupBy(*SERVICE_KEY)
        .agg(
            F.count("*").alias("claim_count"),
            F.size(F.collect_set("payer")).alias("payer_count"),
            concat_distinct("payer").alias("payers"),
            F.count_if(is_paid).alias("paid_count"),
            F.sum(F.when(is_paid, F.col("amount"))).alias("paid_amount"),
        )
        .where(F.col("payer_count") > 1)
    )


def authorization_payer_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Find claims for authorized care that were billed to a payer that did not authorize it.

    These claims are likely to be denied and can be rebilled to one of authorizing_payers: the payers
    that authorized any of the patient's events starting on the service date. Returns one row per claim.
    """
    events = read_extract(spark, source, "clinical_events")
    authorizations = read_extract(spark, source, "authorizations")
    claims = key_claims_by_patient_day(
        read_extract(spark, source, "claims"), "claim_id", "payer", "amount"
    )
    # Keep only the longest event per patient and start date, since its range contains the others.
    longest_stays = events.groupBy(*PATIENT_DAY_KEY).agg(
        F.max(STAY.end).alias(STAY.end)
    )
    distinct_payers = F.sort_array(F.array_distinct(F.flatten(F.collect_set("payers"))))
    authorized_stays = aggregate_overlapping(
        patient_ranges(longest_stays, STAY),
        patient_ranges(
            authorizations.withColumn("payers", F.array("payer")), AUTH_PERIOD, "payers"
        ),
        key=PATIENT,
        measures={"authorizers": distinct_payers},
        fold={"payers": distinct_payers},
        hot=find_hot_keys([PATIENT], events, authorizations),
    ).where(F.array_size("authorizers") > 0)
    authorizing_payers = F.array_join("authorizers", ",").alias("authorizing_payers")
    return (
        salted_lookup(
            claims,
            authorized_stays,
            find_hot_keys(PATIENT_DAY_KEY, claims),
            "claim_id",
            "inner",
        )
        .where(~F.array_contains("authorizers", F.col("payer")))
        .withColumnRenamed("admit_date", "service_date")
        .select(
            "claim_id", PATIENT, "service_date", "payer", "amount", authorizing_payers
        )
        .distinct()
    )


def approx_payer_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct patient counts for each payer pair: per payer, union and intersection.

    Builds one theta sketch per payer in a single pass over the claims, then joins only the sketches.
    """
    sketches = materialize(
        read_extract(spark, source, "claims")
        .where(filled(PATIENT))
        .groupBy("payer")
        .agg(F.theta_sketch_agg(PATIENT, _SKETCH_LOG_SIZE).alias("patients"))
    )
    subsequent_payers = F.slice("payers", F.col("place") + 2, F.size("payers"))
    pairs = (
        sketches.agg(F.sort_array(F.collect_list("payer")).alias("payers"))
        .select("payers", F.posexplode("payers").alias("place", "first_payer"))
        .select("first_payer", F.explode(subsequent_payers).alias("second_payer"))
        .join(sketches.toDF("first_payer", "first"), "first_payer")
        .join(sketches.toDF("second_payer", "second"), "second_payer")
    )
    sketch_exprs = {
        "first_patients": F.col("first"),
        "second_patients": F.col("second"),
        "either_patients": F.theta_union("first", "second", _SKETCH_LOG_SIZE),
        "shared_patients": F.theta_intersection("first", "second"),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_exprs.items()
    )
    return pairs.select("first_payer", "second_payer", *estimates)


def _filter_multi_payer_candidates(claims: DataFrame) -> DataFrame:
    """Filter out claims for single-payer services (the majority), shuffling only hashes."""
    claims = claims.withColumn("fingerprint", F.xxhash64(*SERVICE_KEY))
    payer_hash = F.xxhash64("payer")
    services = claims.groupBy("fingerprint").agg(
        (F.min(payer_hash) != F.max(payer_hash)).alias("shared")
    )
    candidate_keys = broadcast_if_small(services.where("shared").select("fingerprint"))
    return claims.join(candidate_keys, "fingerprint", "left_semi")
