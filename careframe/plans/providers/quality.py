"""Provider data quality checks for issues that reconciliation alone does not explain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.identifiers import get_npi_error
from careframe.functions.labels import first_matching_label
from careframe.functions.text import lower_without_spaces
from careframe.operators.reconcile import union_systems
from careframe.operators.skew import deduplicate_with_counts
from careframe.plans.providers.systems import PROVIDER_SYSTEMS, read_systems
from careframe.sources.extracts import read_extract

TABLES_WITH_NPIS = (*PROVIDER_SYSTEMS.values(), "payer_rosters", "claims")
COMPARED_FIELDS = ["provider_name", "specialty", "city"]


def npi_validity_audit(spark: SparkSession, source: str) -> DataFrame:
    """List each table's malformed NPIs, which cannot be reconciled, with their row counts.

    The problem column is one of missing, padded, bad_check_digit or bad_format.
    """
    tables = {name: read_extract(spark, source, name) for name in TABLES_WITH_NPIS}
    counts = deduplicate_with_counts(
        union_systems(tables, "source", "npi"), "row_count"
    )
    # Referencing row_count prevents predicate pushdown below the aggregation, so validation runs
    # once per NPI instead of once per claim.
    npi_error = F.when(F.col("row_count") > 0, get_npi_error("npi")).alias("problem")
    return counts.select("source", "npi", npi_error, "row_count").where(
        filled("problem")
    )


def npi_field_differences(spark: SparkSession, source: str) -> DataFrame:
    """List field-level differences between CRM records and reference rows with the same NPI.

    The kind column distinguishes missing values and case or spacing differences from other
    mismatches.
    """
    reference, crm = read_systems(spark, source, "reference", "crm").values()
    reference_values = reference.unpivot(
        "npi", COMPARED_FIELDS, "field", "ref_value"
    ).distinct()
    crm_values = crm.unpivot(["npi", "crm_id"], COMPARED_FIELDS, "field", "crm_value")
    kind_conditions = {
        "missing_in_reference": ~filled("ref_value"),
        "missing_in_crm": ~filled("crm_value"),
        "cosmetic": lower_without_spaces("ref_value")
        == lower_without_spaces("crm_value"),
    }
    return (
        crm_values.join(reference_values, ["npi", "field"])
        .where(~F.col("ref_value").eqNullSafe(F.col("crm_value")))
        .select("npi", "crm_id", "field", "ref_value", "crm_value")
        .withColumn("kind", first_matching_label(kind_conditions, default="different"))
    )
