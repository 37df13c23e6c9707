"""Tests that every job with an exact result matches its SQL specification."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from careframe.catalog import JOBS, get_reference_sql
from tests.support import HOT_KEY_SETTINGS, assert_matches_sql_spec

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs with a separate code path for hot keys or large ordered windows.
SKEW_AWARE_JOBS = [
    "hierarchy_report",
    "executive_report",
    "patient_events_build",
    "late_claim_rematch",
    "three_way_match",
    "overlap_join_strict",
    "overlap_join_open_ended",
    "best_match",
    "unauthorized_stay_days",
    "care_episodes",
    "notification_timing",
    "unmatched_hie_encounters",
    "readmissions",
    "index_admissions",
    "claims_to_events",
    "out_of_network_claims",
    "claim_coverage_check",
    "claim_npi_repair",
    "roster_lapses",
    "authorization_payer_mismatch",
    "patient_running_spend",
    "patient_cost_tiers",
    "provider_spend_concentration",
    "patient_store_build",
    "eligibility_patient_as_of",
    "claim_record_revisions",
]

# Jobs that maintain partitioned tables or rely on an aggregate that empty input may not produce.
EMPTY_INPUT_JOBS = [
    "late_claim_rematch",
    "management_reporting_run",
    "onboarding_backlog_run",
    "eligibility_npi_merge",
    "claim_coverage_check",
    "member_month_costs",
    "claim_npi_repair",
    "stream_claim_event_match",
    "stream_unknown_npis",
    "stream_admission_notice_match",
    "stream_readmission_alerts",
    "patient_store_build",
    "payer_roster_exchange_run",
    "eligibility_patient_as_of",
    "claim_record_revisions",
    "top_billing_providers",
    "stream_claim_intake",
    "stream_overdue_notice_alerts",
    "stream_facility_feed_monitor",
    "stream_resubmission_bursts",
]

# Scenario name -> (source fixture, session settings, job names).
SCENARIOS = {
    "sample": ("sample_source", {}, JOBS_WITH_SQL_SPEC),
    "odd_rows": (
        "odd_source",
        {"spark.sql.session.timeZone": "Pacific/Auckland"},
        JOBS_WITH_SQL_SPEC,
    ),
    "hot_keys": ("odd_source", HOT_KEY_SETTINGS, SKEW_AWARE_JOBS),
    "no_rows": ("empty_source", {}, EMPTY_INPUT_JOBS),
}
CASES = [
    (scenario, name)
    for scenario, (_, _, job_names) in SCENARIOS.items()
    for name in job_names
]


def compare(spark, source, settings, job, after=()):
    wait(after)
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_matches_sql_spec(job(session, source), job, source)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since small jobs mostly use a single core."""
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(3)
    futures, stream_dependencies = {}, ()
    for item in request.session.items:
        if item.module is request.module:
            scenario = item.callspec.params["scenario"]
            name = item.callspec.params["name"]
            source_fixture, settings, _ = SCENARIOS[scenario]
            source = request.getfixturevalue(source_fixture)
            case_args = spark, source, settings, JOBS[name]
            if name.startswith("stream_"):
                # The setup done by a session's first stream is not thread-safe, so the rest wait.
                futures[scenario, name] = stream_pool.submit(
                    compare, *case_args, stream_dependencies
                )
                stream_dependencies = stream_dependencies or (futures[scenario, name],)
            else:
                futures[scenario, name] = batch_pool.submit(compare, *case_args)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job_matches_sql_spec(comparisons, scenario, name):
    comparisons[scenario, name].result()
