"""Tests that evaluate models on held-out data and check for target leakage."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from careframe.catalog import JOBS
from careframe.models.provider_links import find_candidate_pairs
from careframe.models.readmission_measure import select_index_discharges
from careframe.models.regression import with_estimate, with_probability
from careframe.sources.extracts import read_extract
from tests.odd_rows import generate_edge_case_extracts
from tests.support import to_multiset, connect_duckdb, day, records


def run(spark, job_name, source):
    result = JOBS[job_name](spark, source).toArrow().to_pandas()
    return result.sort_values(result.columns[0], ignore_index=True)


def area_under_roc(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_readmission_risk_auc_and_calibration_on_test_split(spark, sample_source):
    scored_df = run(spark, "readmission_risk_model", sample_source)
    test_df = scored_df[scored_df.split == "test"]
    assert area_under_roc(test_df.readmitted, test_df.risk) >= 0.66
    assert abs(test_df.risk.mean() - test_df.readmitted.mean()) <= 0.05


def test_denial_risk_auc_and_calibration_on_test_split(spark, sample_source):
    scored_df = run(spark, "claim_denial_model", sample_source)
    test_df = scored_df[scored_df.split == "test"]
    assert area_under_roc(test_df.denied, test_df.risk) >= 0.76
    assert abs(test_df.risk.mean() - test_df.denied.mean()) <= 0.03


def test_cost_estimates_halve_baseline_mae_on_test_split(spark, sample_source):
    scored_df = run(spark, "event_cost_model", sample_source).astype({"cost": float})
    test_df = scored_df[scored_df.split == "test"]
    train_median = scored_df[scored_df.split == "train"].cost.median()
    assert (test_df.cost - test_df.predicted_cost).abs().mean() <= (
        test_df.cost - train_median
    ).abs().mean() / 2


def test_provider_link_accuracy_on_test_split(spark, sample_source):
    crm_df = pd.read_parquet(f"{sample_source}/crm_providers.parquet")
    links_df = run(spark, "provider_link_model", sample_source).merge(crm_df)
    test_df = links_df[links_df.split == "test"]
    assert (test_df.predicted_npi == test_df.npi).mean() >= 0.9


def test_segments_have_low_within_cluster_variance(spark, sample_source):
    patients_df = run(spark, "patient_segments", sample_source)
    utilization_df = patients_df[
        ["event_count", "admission_count", "total_cost"]
    ].astype(float)
    features = np.log1p(utilization_df.clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(patients_df.segment).transform("mean")
    ) ** 2
    assert set(patients_df.segment) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


def test_readmission_risk_ignores_later_stays(spark, odd_source, source_of):
    scored_df = run(spark, "readmission_risk_model", odd_source)
    labels = connect_duckdb(odd_source).sql("""
        SELECT
            admission_id,
            CASE
                WHEN discharge_date < '2024-01-01' THEN 'train'
                WHEN discharge_date < '2024-06-01' THEN 'test'
                ELSE 'recent'
            END,
            if(lead(admit_date) OVER history - discharge_date <= 30, 1, 0)
        FROM admissions
        WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
        WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
        QUALIFY discharge_date IS NOT NULL
        """)
    assert to_multiset(scored_df.drop(columns="risk").to_numpy()) == to_multiset(
        labels.fetchall()
    )
    assert scored_df.risk.between(0, 1).all()

    june = dt.date(2024, 6, 1)
    later_stays = [
        (1000 + patient_id, patient_id, june, june) for patient_id in range(1, 16)
    ]
    later_stays = records(
        "admission_id patient_id admit_date discharge_date", *later_stays
    )
    extended_source = source_of(
        admissions=generate_edge_case_extracts(seed=0)["admissions"] + later_stays
    )
    rescored_df = run(spark, "readmission_risk_model", extended_source)
    assert set(rescored_df.split[len(scored_df) :]) == {"recent"}
    assert np.allclose(rescored_df.risk[: len(scored_df)], scored_df.risk)


def test_denial_risk_ignores_labels_outside_train_split(spark, odd_source, source_of):
    extracts = generate_edge_case_extracts(seed=0)
    expected = set()
    for claim in extracts["claims"]:
        split = "train" if claim["received_at"].year < 2024 else "test"
        denied = {"DENIED": 1, "PAID": 0}.get(claim["claim_status"], -1)
        expected.add(
            (claim["claim_id"], "undecided" if denied == -1 else split, denied)
        )
        if split == "test":
            claim["claim_status"] = "DENIED"
    scored_df = run(spark, "claim_denial_model", odd_source)
    assert to_multiset(
        scored_df.drop(columns="risk").fillna(-1).to_numpy()
    ) == to_multiset(expected)
    assert scored_df.risk.between(0, 1).all()
    assert np.allclose(
        run(spark, "claim_denial_model", source_of(**extracts)).risk, scored_df.risk
    )


def test_cost_estimates_ignore_costs_outside_train_split(spark, odd_source, source_of):
    events = generate_edge_case_extracts(seed=0)["clinical_events"]
    expected = []
    for event in events:
        split = (
            "train"
            if event["admit_date"] and event["admit_date"].year < 2024
            else "test"
        )
        expected.append(
            (event["event_id"], split if (event["cost"] or 0) > 0 else "unknown")
        )
        if split == "test":
            event["cost"] = Decimal(10**9)
    scored_df = run(spark, "event_cost_model", odd_source)
    assert to_multiset(scored_df[["event_id", "split"]].to_numpy()) == to_multiset(
        expected
    )
    assert scored_df.predicted_cost.between(0.001, 1000).all()
    rescored_df = run(spark, "event_cost_model", source_of(clinical_events=events))
    assert np.allclose(rescored_df.predicted_cost, scored_df.predicted_cost)


def test_provider_links_ignore_npi_case_and_surrounding_whitespace(spark, source_of):
    extracts = generate_edge_case_extracts(seed=0)
    named_providers = [
        record
        for record in extracts["crm_providers"]
        if record["provider_name"] is not None
    ]
    extracts["crm_providers"] += [
        record
        | {
            "crm_id": 1000 + record["crm_id"],
            "npi": None,
            "provider_name": padded_upper_name,
        }
        for record in named_providers
        if (padded_upper_name := f" {record['provider_name'].upper()} ")
    ]
    links_df = run(spark, "provider_link_model", source_of(**extracts))
    assert links_df.score.isna().equals(links_df.predicted_npi.isna())
    assert links_df.score.notna().any() and links_df.score.dropna().between(0, 1).all()
    originals_df = links_df[: len(named_providers)]
    variants_df = links_df[len(named_providers) :].reset_index(drop=True)
    assert set(variants_df.split) == {"unlinked"}
    assert originals_df[["predicted_npi", "score"]].equals(
        variants_df[["predicted_npi", "score"]]
    )


def test_all_providers_sharing_a_blocking_key_are_scored(spark, source_of):
    # Synthetic provider pairs share a first name; the true match alternates between the lower and
    # higher NPI.
    cities = [f"Town {city_index}" for city_index in range(12)]
    reference_rows = [
        (f"{city_index}-{(name_index + city_index) % 2}", name, "Oncology", city)
        for city_index, city in enumerate(cities)
        for name_index, name in enumerate(["Maria Adams", "Maria Gonzalez"])
    ]
    update_times = [dt.datetime(2023, 1, 1)] * 10 + [None] * 2
    crm_rows = [
        (n, row[0], "Maria Gonzales", *row[2:], update_times[n])
        for n, row in enumerate(reference_rows[1::2])
    ]
    source = source_of(
        reference_providers=records(
            "npi provider_name specialty city", *reference_rows
        ),
        crm_providers=records(
            "crm_id npi provider_name specialty city updated_at", *crm_rows
        ),
    )
    assert list(run(spark, "provider_link_model", source).predicted_npi) == [
        row[1] for row in crm_rows
    ]


def test_candidate_pairs_scale_linearly_with_common_name_prefix(spark):
    def count_pairs(row_count):
        name_expr = "concat('family medicine ', left(md5(string(id)), 10))"
        profile_expr = f"named_struct('name', {name_expr}, 'specialty', 'family medicine', 'city', 'lund')"
        providers_df = spark.range(row_count).selectExpr(
            "string(id) AS npi", f"{profile_expr} AS listed"
        )
        return find_candidate_pairs(
            providers_df.selectExpr("listed AS own"), providers_df
        ).count()

    assert 400 <= count_pairs(400) < 440


@pytest.mark.parametrize("costs", [[None, -5, 0], [None, 0, 50, 50]])
def test_segments_with_fewer_distinct_points_than_clusters(spark, source_of, costs):
    events = [(n, n, cost and Decimal(cost)) for n, cost in enumerate(costs)]
    events.append((9, None, None))
    source = source_of(clinical_events=records("event_id patient_id cost", *events))
    assert list(run(spark, "patient_segments", source).segment) == [
        int(c == 50) for c in costs
    ]


def test_regressions_score_all_rows_with_single_class_or_empty_training_set(spark):
    df = spark.createDataFrame([("a", 0), (None, 0)], "kind string, outcome int")
    single_class_df = with_probability(df, ["kind"], "outcome", F.lit(True), "risk")
    assert [row.risk for row in single_class_df.collect()] == [0.25, 0.25]
    untrained_df = with_estimate(
        df, ["kind"], F.col("outcome"), F.lit(False), "estimate"
    )
    assert [row.estimate for row in untrained_df.collect()] == [0, 0]


def test_readmission_measure_selects_eligible_index_discharges(spark, source_of):
    stays = records(
        "admission_id patient_id admit_date discharge_date office_name disposition",
        (1, 1, day(1), day(3), "Transferring", None),
        (2, 1, day(3), day(6), "Discharging", None),
        (3, 1, day(36), day(37), "Readmitting", None),
        (4, 1, day(68), day(70), "Discharging", None),
        (5, 2, day(1), day(2), "Walked out", "LEFT_EARLY"),
        (6, 3, day(1), None, "Still there", None),
        (7, 4, day(170), day(171), "Too recent", None),
        (8, 5, day(1), day(2), None, None),
    )
    admissions_df = read_extract(spark, source_of(admissions=stays), "admissions")
    index_discharges_df = select_index_discharges(admissions_df, day(183)).select(
        "admission_id", "readmitted"
    )
    assert to_multiset(index_discharges_df) == to_multiset([(2, 1), (4, 0)])


def test_readmission_measure_adjusts_for_case_mix_and_small_samples(spark, source_of):
    # (discharges, readmissions) for mild and severe diagnoses, with baseline rates of 10% and 40%.
    offices = {
        "Mild cases": [(900, 90), (100, 40)],
        "Severe cases": [(100, 10), (900, 360)],
        "Careless": [(500, 85), (500, 270)],
        "Careful": [(500, 20), (500, 130)],
        "Tiny": [(2, 2), (0, 0)],
    }
    stays = []
    for office, case_mix in offices.items():
        for diagnosis, (discharges, readmissions) in zip(("mild", "severe"), case_mix):
            for discharge_index in range(discharges):
                patient_id = len(stays)
                for start in (1, 10) if discharge_index < readmissions else (1,):
                    dates = day(start), day(start + 2)
                    stays.append((len(stays), patient_id, *dates, office, diagnosis))
    columns = "admission_id patient_id admit_date discharge_date office_name diagnosis"
    source = source_of(admissions=records(columns, *stays))
    rates_df = run(spark, "risk_standardized_readmissions", source).set_index(
        "office_name"
    )

    outliers = rates_df.comparison[rates_df.comparison != "no different"]
    assert outliers.to_dict() == {"Careless": "worse", "Careful": "better"}
    assert (
        rates_df.observed_pct["Severe cases"] - rates_df.observed_pct["Mild cases"]
        == 24
    )
    assert (
        abs(
            rates_df.standardized_pct["Severe cases"]
            - rates_df.standardized_pct["Mild cases"]
        )
        < 1
    )
    assert rates_df.standardized_pct.between(
        rates_df.lower_pct, rates_df.upper_pct
    ).all()
    assert (rates_df.upper_pct - rates_df.lower_pct).idxmax() == "Tiny"


def test_unplanned_measure_excludes_planned_readmissions_and_deaths(spark, source_of):
    stays = records(
        "abstract_id patient_id admit_date discharge_date office_name planned disposition",
        (1, 1, day(1), day(3), "Elm", False, "HOME"),
        (2, 1, day(9), day(10), "Elm", True, "HOME"),
        (3, 2, day(1), day(3), "Elm", True, "HOME"),
        (4, 2, day(9), day(10), "Elm", None, "DIED"),
        (5, 3, day(1), day(3), "Elm", False, "DIED"),
    )
    rates_df = run(
        spark, "unplanned_readmission_measure", source_of(discharge_abstracts=stays)
    )
    assert rates_df[["discharges", "readmissions"]].to_numpy().tolist() == [[2, 1]]
