"""Provider reconciliation reports.

NPIs are matched by exact string equality, so a padded or mistyped NPI is reported as a gap and a
null NPI never matches. Duplicate source rows are preserved in the reports unless stated otherwise.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import YES_NO, first_matching_label
from careframe.operators.reconcile import (
    Systems,
    attribute_mismatches,
    outer_join_row_count,
    count_by_source,
    missing_from_any,
    presence_columns,
    presence_matrix,
    reconciliation_totals,
    union_systems,
)
from careframe.operators.skew import anti_join, deduplicate_with_counts, repeat_rows
from careframe.plans.definitions import default_run_date
from careframe.plans.providers.systems import is_active, read_systems
from careframe.sources.extracts import read_extract
from careframe.sources.storage import child_path, output_folder, publish_all

PAYERS = ("payer_a", "payer_b", "payer_c", "payer_d", "payer_e")

# Display label for each metric in the management summary.
SUMMARY_CAPTIONS = {
    "unique_keys": "Total Unique NPIs",
    "missing_reference": "Missing from Reference",
    "missing_crm": "Missing from CRM",
    "reconciled": "Fully Reconciled",
}


def npi_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the eligibility providers missing from the reference list, the CRM or both.

    A provider with multiple matches in one of those systems appears once per matching row.
    """
    return build_gap_report(
        read_systems(spark, source, "eligibility", "reference", "crm")
    )


def npi_presence_matrix(
    spark: SparkSession, source: str, *, distinct_keys: bool = False
) -> DataFrame:
    """Show which of the four systems contain each NPI, sorted by ascending system count."""
    return presence_matrix(
        read_systems(spark, source), "npi", distinct_keys=distinct_keys
    )


def npi_not_onboarded(
    spark: SparkSession, source: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """List the eligibility providers not yet in the reference list, by descending member count."""
    systems = read_systems(spark, source, "eligibility", "reference")
    return build_onboarding_report(systems, run_date or default_run_date())


def npi_orphaned(
    spark: SparkSession, source: str, *, run_date: dt.date | None = None
) -> DataFrame:
    """List the active reference providers missing from eligibility, latest claim first."""
    systems = read_systems(spark, source, "eligibility", "reference")
    return build_orphan_report(systems, run_date or default_run_date())


def npi_mismatches(
    spark: SparkSession, source: str, *, null_safe: bool = False
) -> DataFrame:
    """Join reference and CRM rows on NPI and return the pairs whose names or specialties differ.

    If both differ, the name mismatch is reported. A null counts as different from a non-null value
    only when ``null_safe`` is set.
    """
    return build_mismatch_report(
        read_systems(spark, source, "reference", "crm"), null_safe
    )


def npi_summary(
    spark: SparkSession, source: str, *, distinct_keys: bool = False
) -> DataFrame:
    """Compute the four summary metrics across eligibility, the reference list and the CRM.

    By default, gaps count eligibility rows and reconciled NPIs count once per combination of
    matching rows. With ``distinct_keys``, each NPI counts once.
    """
    systems = read_systems(spark, source, "eligibility", "reference", "crm")
    return build_summary_report(systems, distinct_keys)


def payer_reconciliation(
    spark: SparkSession, source: str, *, payers: Sequence[str] = PAYERS
) -> DataFrame:
    """Show which payer rosters contain each NPI, regardless of effective dates."""
    rosters = read_extract(spark, source, "payer_rosters").where(filled("npi"))
    counts = count_by_source(rosters, "npi", "payer", payers)
    return counts.select("npi", *presence_columns("npi", payers))


def provider_reconciliation_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish the six reconciliation reports and a worklist of issues, and return the worklist.

    Tables are written to ``<output>/run_date=<date>``, overwriting any earlier run for that date.
    All four systems are validated before anything is written.
    """
    systems = read_systems(spark, source)
    run_date = run_date or default_run_date()
    tables = {
        "npi_gaps": build_gap_report(systems),
        "npi_presence_matrix": presence_matrix(systems, "npi"),
        "npi_not_onboarded": build_onboarding_report(systems, run_date),
        "npi_orphaned": build_orphan_report(systems, run_date),
        "npi_mismatches": build_mismatch_report(systems),
        "npi_summary": build_summary_report(systems),
        "worklist": build_worklist(systems),
    }
    run_path = child_path(
        output_folder(spark, output), f"run_date={run_date.isoformat()}"
    )
    return publish_all(tables, run_path)["worklist"]


def build_gap_report(systems: Systems) -> DataFrame:
    """Build the report for :func:`npi_gaps`."""
    target_systems = {name: systems[name] for name in ("reference", "crm")}
    eligible = deduplicate_with_counts(
        systems["eligibility"].select("npi", "provider_name"), "eligibility"
    )
    status_conditions = {
        "Missing from CRM": F.col("reference") > 0,
        "Missing from Reference": F.col("crm") > 0,
    }
    gaps = missing_from_any(eligible, target_systems, "npi").select(
        "npi",
        "provider_name",
        *presence_columns("npi", list(target_systems), YES_NO),
        first_matching_label(status_conditions, default="Missing from BOTH").alias(
            "status"
        ),
        outer_join_row_count(["eligibility", *target_systems]).alias("copies"),
    )
    report = repeat_rows(gaps, "copies", order=["status", "provider_name", "npi"])
    return report.drop("system_count", "copies")


def build_onboarding_report(systems: Systems, run_date: dt.date) -> DataFrame:
    """Build the report for :func:`npi_not_onboarded`."""
    candidates = systems["eligibility"].select(
        "npi",
        "provider_name",
        "first_seen_date",
        "member_count",
        F.datediff(F.lit(run_date), "first_seen_date").alias("days_waiting"),
    )
    return _sorted_anti_join(candidates, systems["reference"], F.desc("member_count"))


def build_orphan_report(systems: Systems, run_date: dt.date) -> DataFrame:
    """Build the report for :func:`npi_orphaned`."""
    active_providers = systems["reference"].where(is_active())
    candidates = active_providers.select(
        "npi",
        "provider_name",
        "added_date",
        "last_claim_date",
        F.datediff(F.lit(run_date), "last_claim_date").alias("days_since_claim"),
    )
    return _sorted_anti_join(
        candidates, systems["eligibility"], F.desc("last_claim_date")
    )


def build_mismatch_report(systems: Systems, null_safe: bool = False) -> DataFrame:
    """Build the report for :func:`npi_mismatches`."""
    columns = ["npi", "provider_name", "specialty"]
    comparisons = {
        "Name Mismatch": ("ref_name", "crm_name"),
        "Specialty Mismatch": ("ref_specialty", "crm_specialty"),
    }
    mismatches = attribute_mismatches(
        systems["reference"].select(columns).toDF("npi", "ref_name", "ref_specialty"),
        systems["crm"].select(columns).toDF("npi", "crm_name", "crm_specialty"),
        "npi",
        comparisons,
        null_safe,
    )
    return mismatches.select(
        "npi", *(name for pair in comparisons.values() for name in pair), "issue_type"
    )


def build_summary_report(systems: Systems, distinct_keys: bool = False) -> DataFrame:
    """Build the report for :func:`npi_summary`, ignoring the claims system."""
    compared_systems = {
        name: systems[name] for name in ("eligibility", "reference", "crm")
    }
    totals = reconciliation_totals(
        compared_systems, "npi", "eligibility", distinct_keys
    )
    return totals.withColumnsRenamed(SUMMARY_CAPTIONS).unpivot(
        [], None, "metric", "value"
    )


def build_worklist(systems: Systems) -> DataFrame:
    """Return one row per NPI and issue, with the NPI's maximum member count as its priority."""

    def exists_in(system: str) -> Column:
        return F.bool_or(F.col("system") == system)

    def has_mismatch(column: str) -> Column:
        # Comparing min and max is enough: some pair differs unless both systems have the same
        # single distinct value.
        ref_value, crm_value = (
            F.when(F.col("system") == system, F.col(column))
            for system in ("reference", "crm")
        )
        return (F.min(ref_value) != F.max(crm_value)) | (
            F.max(ref_value) != F.min(crm_value)
        )

    is_active_in_reference = (F.col("system") == "reference") & is_active()
    checks = {
        "missing_reference": exists_in("eligibility") & ~exists_in("reference"),
        "missing_crm": exists_in("eligibility") & ~exists_in("crm"),
        "missing_claims": exists_in("eligibility") & ~exists_in("claims"),
        "orphaned": F.bool_or(is_active_in_reference) & ~exists_in("eligibility"),
        "name_mismatch": has_mismatch("provider_name"),
        "specialty_mismatch": has_mismatch("specialty"),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    member_count = F.when(F.col("system") == "eligibility", F.col("member_count"))
    return (
        union_systems(
            systems,
            "system",
            "npi",
            "provider_name",
            "specialty",
            "status",
            "member_count",
        )
        .where(filled("npi"))
        .groupBy("npi")
        .agg(issues.alias("issues"), F.max(member_count).alias("member_count"))
        .select("npi", F.explode("issues").alias("issue"), "member_count")
    )


def _sorted_anti_join(left: DataFrame, right: DataFrame, sort_key: Column) -> DataFrame:
    """Anti-join on NPI, deduplicating before the sort and restoring duplicates after it."""
    unmatched = deduplicate_with_counts(anti_join(left, right, ["npi"]), "copies")
    return repeat_rows(unmatched, "copies", [sort_key, *left.columns]).drop("copies")
