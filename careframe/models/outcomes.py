"""Models that predict readmissions, claim denials and costs.

Each model uses a time-based train/test split: it trains on rows before ``test_from`` and holds out
later rows for out-of-time evaluation.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import start_of_day
from careframe.functions.labels import first_matching_label
from careframe.functions.text import normalize_text
from careframe.models.regression import bucketize, with_estimate, with_probability
from careframe.operators.ordering import Next, Position, Previous
from careframe.operators.reconcile import count_by_system
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.plans.admissions.readmissions import stay_order
from careframe.plans.claims.exposure import build_network_listings, with_network_status
from careframe.plans.definitions import (
    PATIENT,
    READMISSION_DAYS,
    STAY,
    claim_lag_days,
    default_run_date,
)
from careframe.plans.providers.systems import read_systems
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

TEST_START_DATE = dt.date(2024, 1, 1)


def case_mix_features() -> dict[str, Column]:
    """Return the features that describe the patient at admission."""
    return {
        "decades_over_60": F.round((F.col("patient_age") - 60) / 5) / 2,
        "condition": normalize_text("diagnosis"),
    }


def readmission_risk_model(
    spark: SparkSession,
    source: str,
    *,
    test_from: dt.date = TEST_START_DATE,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Score every discharge with its 30-day readmission risk.

    Features come only from the current stay and the patient's earlier stays. Discharges whose
    30-day follow-up window is still open on ``run_date`` are assigned to the "recent" split.
    """
    admissions = read_extract(spark, source, "admissions").where(
        filled(PATIENT, "admit_date")
    )
    stays = stay_order(admissions).annotate(
        admissions,
        stay_number=Position(),
        last_discharge=Previous("discharge_date"),
        next_admit_date=Next("admit_date"),
    )
    features = case_mix_features() | {
        "destination": normalize_text("disposition"),
        "length": _log2_bucket(STAY.day_count()),
        "history": _log2_bucket(F.col("stay_number")),
        "days_at_home": bucketize(
            F.datediff("admit_date", "last_discharge"), 0, READMISSION_DAYS
        ),
    }
    discharge_date = F.col("discharge_date")
    splits = {
        "train": discharge_date < test_from,
        "test": discharge_date
        < (run_date or default_run_date()) - dt.timedelta(days=READMISSION_DAYS),
    }
    is_readmitted = F.datediff("next_admit_date", discharge_date) <= READMISSION_DAYS
    examples = stays.where(filled(discharge_date)).select(
        "admission_id",
        first_matching_label(splits, default="recent").alias("split"),
        F.when(is_readmitted, 1).otherwise(0).alias("readmitted"),
        *alias_columns(features),
    )
    return _with_risk_score(examples, list(features), "readmitted")


def claim_denial_model(
    spark: SparkSession, source: str, *, test_from: dt.date = TEST_START_DATE
) -> DataFrame:
    """Score every claim with its risk of denial.

    Features cover the payer, the filing delay, and whether the provider appears in the reference
    list, the claims system and the payer's roster.
    """
    claims = read_extract(spark, source, "claims")
    system_counts = count_by_system(
        read_systems(spark, source, "reference", "claims"), "npi"
    )
    listings = build_network_listings(read_extract(spark, source, "payer_rosters"))
    providers = system_counts.where(filled("npi")).join(listings, "npi", "full")
    hot_keys = find_hot_keys(["npi"], claims)
    claims = with_network_status(salted_lookup(claims, providers, hot_keys, "claim_id"))
    claims = claims.fillna(0, subset=["reference", "claims"])
    features = {
        "payer": F.col("payer"),
        "has_npi": filled("npi"),
        "in_reference": F.col("reference") > 0,
        "in_claims_system": F.col("claims") > 0,
        "ever_listed": F.col("ever_listed"),
        "in_network": F.when(filled("service_date"), F.col("in_network")),
        # Bucket boundaries follow common timely filing deadlines.
        "filing_delay": bucketize(claim_lag_days(), -1, 30, 60, 90, 180, 365),
    }
    denied = F.when(F.col("claim_status") == "DENIED", 1).when(
        F.col("claim_status") == "PAID", 0
    )
    splits = {
        "undecided": denied.isNull(),
        "train": F.col("received_at") < start_of_day(test_from),
    }
    examples = claims.select(
        "claim_id",
        first_matching_label(splits, default="test").alias("split"),
        denied.alias("denied"),
        *alias_columns(features),
    )
    return _with_risk_score(examples.distinct(), list(features), "denied")


def event_cost_model(
    spark: SparkSession, source: str, *, test_from: dt.date = TEST_START_DATE
) -> DataFrame:
    """Predict the typical cost of every event so that missing costs can be imputed.

    The model is a linear regression on log cost, so it estimates the median. Events without a
    positive cost are assigned to the "unknown" split.
    """
    event_type = F.coalesce(normalize_text("event_type"), F.lit("unknown"))
    features = {
        "kind": event_type,
        "condition": normalize_text("diagnosis"),
        "log_days": F.when(STAY.is_forward(), F.round(F.log(STAY.day_count()), 1)),
        # When the duration is unknown, the event type is a proxy for its typical duration.
        "kind_of_unknown_length": F.when(STAY.is_forward(), None).otherwise(event_type),
        "area": normalize_text("region"),
    }
    splits = {
        "unknown": ~filled("cost") | (F.col("cost") <= 0),
        "train": F.col("admit_date") < test_from,
    }
    examples = read_extract(spark, source, "clinical_events").select(
        "event_id",
        first_matching_label(splits, default="test").alias("split"),
        "cost",
        *alias_columns(features),
    )
    scored = with_estimate(
        examples, list(features), F.log("cost"), _is_training(), "log_cost"
    )
    return scored.select(
        "event_id", "split", "cost", F.exp("log_cost").alias("predicted_cost")
    )


def _is_training() -> Column:
    return F.col("split") == "train"


def _log2_bucket(count: Column) -> Column:
    return F.round(F.log2(F.greatest(count, F.lit(1))))


def _with_risk_score(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> DataFrame:
    scored = with_probability(
        materialize(examples), feature_cols, label_col, _is_training(), "risk"
    )
    return scored.drop(*feature_cols)
