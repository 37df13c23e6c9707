"""Risk-standardized 30-day readmission rates by office.

The measure follows the published design of hospital readmission measures: a logistic model
estimates each discharge's risk from its case mix, and each office adds a normally distributed
random intercept. An office's rate is the overall rate times its predicted-to-expected ratio.
"""

import datetime as dt
import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import Span
from careframe.functions.labels import first_matching_label
from careframe.functions.text import normalize_text
from careframe.models.outcomes import case_mix_features
from careframe.models.regression import bucketize, with_probability
from careframe.operators.overlap import Ranges, aggregate_overlapping, flag_overlapping
from careframe.operators.skew import find_hot_keys
from careframe.plans.admissions.readmissions import with_index_stay
from careframe.plans.definitions import (
    OFFICE,
    PATIENT,
    READMISSION_DAYS,
    SERVICE_DAY,
    STAY,
    default_run_date,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

_LOOKBACK_DAYS = 365

# Discharge dispositions for which a readmission does not reflect the quality of care.
_EXCLUDED_DISPOSITIONS = ["died", "left_early", "transfer"]

# Grid of between-office standard deviations, in log odds, evaluated under a half-normal prior.
_STDDEV_GRID = [step / 100 for step in range(1, 151)]
_STDDEV_PRIOR_SCALE = 0.5

_NEWTON_STEPS = 25


def risk_standardized_readmissions(
    spark: SparkSession,
    source: str,
    *,
    run_date: dt.date | None = None,
    confidence: float = 0.95
) -> DataFrame:
    """Compute office readmission rates and intervals, adjusted for case mix and small samples.

    An office is "better" or "worse" only if its whole interval lies on that side of the overall
    rate. Case mix is age, diagnosis and the patient's claims in the year before admission. Length
    of stay and discharge destination are under the office's control, so they are not adjusted for.
    """
    discharges = select_index_discharges(
        read_extract(spark, source, "admissions"), run_date or default_run_date()
    )
    return _compute_risk_adjusted_rates(
        discharges, read_extract(spark, source, "claims"), confidence
    )


def unplanned_readmission_measure(
    spark: SparkSession,
    source: str,
    *,
    run_date: dt.date | None = None,
    confidence: float = 0.95
) -> DataFrame:
    """Compare offices on unplanned readmissions, from the partner hospitals' discharge abstracts.

    This is :func:`risk_standardized_readmissions` with exclusions that only the abstracts support:
    planned admissions do not count as readmissions, and deaths do not count as index discharges.
    """
    abstracts = read_extract(spark, source, "discharge_abstracts")
    stays = abstracts.withColumnRenamed("abstract_id", "admission_id")
    unplanned_stays = stays.where(~F.col("planned").eqNullSafe(True))
    discharges = select_index_discharges(
        stays, run_date or default_run_date(), returns=unplanned_stays
    )
    return _compute_risk_adjusted_rates(
        discharges, read_extract(spark, source, "claims"), confidence
    )


def select_index_discharges(
    admissions: DataFrame, run_date: dt.date, returns: DataFrame | None = None
) -> DataFrame:
    """Return the eligible index discharges, with the 0/1 outcome ``readmitted``.

    Only the last stay in a transfer chain is eligible, and a readmission is not an index stay
    itself. Excludes patients who died, left early or were transferred out, stays without an
    office, and discharges with incomplete follow-up. The outcome is an admission in ``returns``
    (all admissions by default) 1 to 30 days after discharge.
    """
    hot_keys = find_hot_keys([PATIENT], admissions)
    stays = admissions.where(filled(PATIENT) & STAY.is_forward()).withColumns(
        {
            "day_after": F.date_add("discharge_date", 1),
            "follow_up_end": F.date_add("discharge_date", READMISSION_DAYS),
        }
    )
    # This reversed range overlaps stays that start on or before the discharge date and end after it.
    transfer_ranges = Ranges(stays, Span("day_after", "discharge_date"))
    stays = flag_overlapping(
        transfer_ranges, {"moved": Ranges(admissions, STAY)}, key=PATIENT, hot=hot_keys
    )
    follow_up_ranges = Ranges(
        stays.where(~F.col("moved")), Span("day_after", "follow_up_end")
    )
    admit_date_ranges = Ranges(
        admissions if returns is None else returns, Span.day("admit_date")
    )
    stays = materialize(
        flag_overlapping(
            follow_up_ranges, {"returned": admit_date_ranges}, key=PATIENT, hot=hot_keys
        )
    )
    return (
        with_index_stay(stays)
        .where((F.col("readmit_number") == 0) & (F.col("follow_up_end") < run_date))
        .where(
            filled("office_name")
            & ~normalize_text("disposition")
            .isin(_EXCLUDED_DISPOSITIONS)
            .eqNullSafe(True)
        )
        .withColumn("readmitted", F.col("returned").cast("int"))
        .select(*admissions.columns, "readmitted")
    )


def compute_standardized_rates(
    discharges: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each office's standardized rate from discharges with ``readmitted`` and ``risk``."""
    risk = F.least(F.greatest("risk", F.lit(1e-6)), F.lit(1 - 1e-6))
    offices = materialize(
        discharges.groupBy(
            *OFFICE, F.round(F.log(risk / (1 - risk)), 2).alias("log_odds")
        )
        .agg(F.count("*").alias("stays"), F.sum("readmitted").alias("readmissions"))
        .groupBy(*OFFICE)
        .agg(
            F.sum("stays").alias("discharges"),
            F.sum("readmissions").alias("readmissions"),
            F.sort_array(F.collect_list(F.struct("log_odds", "stays"))).alias(
                "risk_bands"
            ),
        )
    )
    variance = _estimate_effect_variance(offices)
    effect = F.col("effect")
    standard_error = F.col("error")
    margin = standard_error * NormalDist().inv_cdf((1 + confidence) / 2)
    pooled_pct = 100 * F.sum("readmissions") / F.sum("discharges")
    overall_pct = F.col("overall_pct")

    def compute_rate(office_effect: Column) -> Column:
        return (
            overall_pct
            * _predicted_readmissions(office_effect)
            / F.col("expected_readmissions")
        )

    comparison_conditions = {
        "better": F.col("upper_pct") < overall_pct,
        "worse": F.col("lower_pct") > overall_pct,
    }
    return (
        offices.withColumns(
            {
                "effect": _estimate_office_effect(variance),
                "expected_readmissions": _predicted_readmissions(F.lit(0.0)),
                "overall_pct": offices.agg(pooled_pct).scalar(),
            }
        )
        .withColumn("error", 1 / F.sqrt(_fisher_information(effect) + 1 / variance))
        .select(
            *OFFICE,
            "discharges",
            "readmissions",
            "expected_readmissions",
            (100 * F.col("readmissions") / F.col("discharges")).alias("observed_pct"),
            compute_rate(effect).alias("standardized_pct"),
            compute_rate(effect - margin).alias("lower_pct"),
            compute_rate(effect + margin).alias("upper_pct"),
            overall_pct,
        )
        .withColumn(
            "comparison",
            first_matching_label(comparison_conditions, default="no different"),
        )
    )


def _compute_risk_adjusted_rates(
    discharges: DataFrame, claims: DataFrame, confidence: float
) -> DataFrame:
    discharges = _with_prior_claims(materialize(discharges), claims)
    features = case_mix_features() | {
        "prior_use": bucketize("prior_claims", 2, 5, 10, 20, 50)
    }
    cohort = materialize(
        discharges.select(*OFFICE, "readmitted", *alias_columns(features))
    )
    scored_cohort = with_probability(
        cohort, list(features), "readmitted", F.lit(True), "risk"
    )
    return compute_standardized_rates(scored_cohort, confidence)


def _with_prior_claims(stays: DataFrame, claims: DataFrame) -> DataFrame:
    lookback_bounds = {
        "look_back_start": F.date_sub("admit_date", _LOOKBACK_DAYS),
        "look_back_end": F.date_sub("admit_date", 1),
    }
    daily_claim_counts = claims.groupBy(PATIENT, "service_date").agg(
        F.count_distinct("claim_id").alias("claims")
    )
    return aggregate_overlapping(
        Ranges(stays.withColumns(lookback_bounds), Span(*lookback_bounds)),
        Ranges(daily_claim_counts, SERVICE_DAY),
        key=PATIENT,
        measures={"prior_claims": F.sum("claims")},
        fold={"claims": F.sum("claims")},
        hot=find_hot_keys([PATIENT], stays),
    )


def _sum_over_risk_bands(effect: Column, risk_fn: Callable[[Column], Column]) -> Column:
    """Sum ``risk_fn`` of each discharge's risk, after adding the office effect to its log odds."""

    def add_band(acc: Column, risk_band: Column) -> Column:
        risk = 1 / (1 + F.exp(-(risk_band["log_odds"] + effect)))
        return acc + risk_band["stays"] * risk_fn(risk)

    return F.aggregate("risk_bands", F.lit(0.0), add_band)


def _predicted_readmissions(effect: Column) -> Column:
    return _sum_over_risk_bands(effect, lambda risk: risk)


def _fisher_information(effect: Column) -> Column:
    return _sum_over_risk_bands(effect, lambda risk: risk * (1 - risk))


def _estimate_office_effect(variance: float) -> Column:
    """Return the MAP estimate of an office's effect, using Newton steps of at most 1 in log odds."""

    def apply_newton_step(effect: Column, _: Column) -> Column:
        gradient = (
            F.col("readmissions") - _predicted_readmissions(effect) - effect / variance
        )
        step = gradient / (_fisher_information(effect) + 1 / variance)
        return effect + F.greatest(F.least(step, F.lit(1.0)), F.lit(-1.0))

    return F.aggregate(
        F.array_repeat(F.lit(0), _NEWTON_STEPS), F.lit(0.0), apply_newton_step
    )


def _estimate_effect_variance(offices: DataFrame) -> float:
    """Return the posterior mean of the between-office variance, using a normal likelihood per office.

    Unlike a method-of-moments estimate it is never zero, which would produce zero-width intervals.
    """
    residual = F.col("readmissions") - _predicted_readmissions(F.lit(0.0))
    variance = F.col("spread") ** 2
    variance_ratio = 1 + variance * F.col("information")
    log_likelihoods = (
        offices.select(
            residual.alias("surprise"),
            _fisher_information(F.lit(0.0)).alias("information"),
        )
        .withColumn("spread", F.explode(F.lit(_STDDEV_GRID)))
        .groupBy("spread")
        .agg(
            F.sum(
                (
                    F.col("surprise") ** 2 * variance / variance_ratio
                    - F.log(variance_ratio)
                )
                / 2
            )
        )
        .collect()
    )
    if not log_likelihoods:
        return _STDDEV_PRIOR_SCALE**2
    log_weights = {
        stddev: log_likelihood - (stddev / _STDDEV_PRIOR_SCALE) ** 2 / 2
        for stddev, log_likelihood in log_likelihoods
    }
    max_log_weight = max(log_weights.values())
    weights = {
        stddev: math.exp(log_weight - max_log_weight)
        for stddev, log_weight in log_weights.items()
    }
    return sum(stddev**2 * weight for stddev, weight in weights.items()) / sum(
        weights.values()
    )
