"""Job registry and reference SQL lookup for jobs with exact results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from careframe.models import outcomes, provider_links, readmission_measure, segments
from careframe.plans import text_import
from careframe.plans.admissions import attribution, readmissions, visits
from careframe.plans.claims import (
    assignment,
    exposure,
    lag,
    payers,
    repair,
    revisions,
    spend,
    top_providers,
)
from careframe.plans.eligibility import changes, links, loading, membership
from careframe.plans.matching import (
    audit,
    authorizations,
    classification,
    coverage,
    episodes,
    patient_store,
    rematch,
    stays,
    store_amendments,
    store_refresh,
)
from careframe.plans.notifications import timing, unmatched
from careframe.plans.providers import (
    backlog,
    directory,
    exchange,
    linking,
    quality,
    reconciliation,
    rosters,
)
from careframe.plans.reports import management, offices, rollups, summaries, trends
from careframe.plans.versions import current, history
from careframe.streaming import (
    admissions,
    bursts,
    claims,
    feed_monitor,
    intake,
    overdue,
    records,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        coverage.hierarchy_report,
        coverage.match_coverage_report,
        coverage.patient_events_build,
        rematch.late_claim_rematch,
        classification.three_way_match,
        authorizations.overlap_join,
        authorizations.overlap_join_filtered,
        authorizations.overlap_join_strict,
        authorizations.overlap_join_open_ended,
        authorizations.best_match,
        authorizations.authorization_spans,
        authorizations.unauthorized_stay_days,
        episodes.care_episodes,
        audit.match_source_audit,
        patient_store.patient_store_build,
        stays.stay_reconciliation_run,
        timing.notification_timing,
        timing.notification_scorecard,
        timing.facility_notification_lag,
        unmatched.unmatched_hie_encounters,
        rollups.office_totals,
        rollups.grouping_levels,
        rollups.rollup_report,
        rollups.cube_report,
        rollups.executive_report,
        rollups.cost_percentile_rollup,
        rollups.approx_patient_cube,
        offices.vs_group_average,
        offices.percent_of_total,
        offices.rankings,
        offices.quartile_tiers,
        trends.running_totals,
        trends.period_change,
        trends.period_offsets,
        trends.office_capture_trend,
        summaries.summary_tables_build,
        management.management_reporting_run,
        visits.first_admission,
        visits.last_admission,
        visits.new_patient_cohorts,
        visits.daily_census,
        readmissions.readmissions,
        readmissions.readmission_rate_rollup,
        readmissions.post_discharge_follow_up,
        readmissions.index_admissions,
        attribution.provider_attribution,
        attribution.attribution_shift,
        current.latest_record,
        current.source_event_load,
        current.source_event_upsert,
        history.event_version_history,
        reconciliation.npi_gaps,
        reconciliation.npi_presence_matrix,
        reconciliation.npi_not_onboarded,
        reconciliation.npi_orphaned,
        reconciliation.npi_mismatches,
        reconciliation.npi_summary,
        reconciliation.payer_reconciliation,
        reconciliation.provider_reconciliation_run,
        backlog.onboarding_backlog_run,
        quality.npi_validity_audit,
        quality.npi_field_differences,
        directory.provider_directory,
        directory.reference_provider_sync,
        linking.npi_typo_candidates,
        linking.crm_name_candidates,
        linking.crm_duplicate_clusters,
        linking.npi_successor_resolution,
        rosters.roster_lapses,
        exchange.payer_roster_exchange_run,
        loading.eligibility_file_load,
        changes.eligibility_npi_merge,
        changes.eligibility_member_changes,
        links.eligibility_patient_as_of,
        membership.claim_coverage_check,
        membership.member_month_costs,
        assignment.claims_to_events,
        assignment.near_miss_claims,
        exposure.claims_at_risk,
        exposure.out_of_network_claims,
        repair.claim_npi_repair,
        revisions.claim_record_revisions,
        payers.cross_payer_duplicate_claims,
        payers.authorization_payer_mismatch,
        payers.approx_payer_overlap,
        spend.patient_running_spend,
        spend.patient_cost_tiers,
        spend.provider_spend_concentration,
        top_providers.top_billing_providers,
        lag.claim_lag_triangle,
        lag.approx_claim_lag_percentiles,
        lag.outstanding_claims_estimate,
        records.stream_latest_record,
        claims.stream_claim_event_match,
        claims.stream_daily_claim_totals,
        claims.stream_unknown_npis,
        admissions.stream_admission_notice_match,
        admissions.stream_readmission_alerts,
        intake.stream_claim_intake,
        overdue.stream_overdue_notice_alerts,
        feed_monitor.stream_facility_feed_monitor,
        bursts.stream_resubmission_bursts,
        outcomes.readmission_risk_model,
        outcomes.claim_denial_model,
        outcomes.event_cost_model,
        segments.patient_segments,
        provider_links.provider_link_model,
        readmission_measure.risk_standardized_readmissions,
        readmission_measure.unplanned_readmission_measure,
    )
}

# Jobs that need input beyond the extracts: another job's output or delivered text files.
FOLLOW_ON_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        management.management_reports,
        store_refresh.patient_store_refresh,
        store_amendments.patient_store_amend,
        exchange.roster_delivery_check,
        text_import.text_extract_import,
    )
}

# Jobs that write another job's result and therefore share its reference SQL.
_EQUIVALENT_JOBS = {coverage.match_coverage_report: coverage.hierarchy_report}


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB SQL for default options, or None if it has no SQL equivalent."""
    job = _EQUIVALENT_JOBS.get(job, job)
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
