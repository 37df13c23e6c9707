"""Data quality checks for the source tables used in matching."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span
from careframe.functions.numbers import sum_or_zero
from careframe.plans.definitions import (
    AUTH_PERIOD,
    ENCOUNTER,
    PATIENT,
    SERVICE_DAY,
    STAY,
)
from careframe.sources.extracts import read_extract

# Maps each audited table to its ID column and date range.
AUDITED_SOURCES = {
    "clinical_events": ("event_id", STAY),
    "claims": ("claim_id", SERVICE_DAY),
    "hie_encounters": ("hie_encounter_id", ENCOUNTER),
    "authorizations": ("authorization_id", AUTH_PERIOD),
}


def match_source_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the data quality issues in each source that silently drop or duplicate matches."""
    tables = {name: read_extract(spark, source, name) for name in AUDITED_SOURCES}
    known_patients = (
        tables["clinical_events"].select(PATIENT).where(filled(PATIENT)).distinct()
    )
    audits = (
        audit_source(tables[name], id_col, span, known_patients).select(
            F.lit(name).alias("source"), "*"
        )
        for name, (id_col, span) in AUDITED_SOURCES.items()
    )
    return reduce(DataFrame.unionByName, audits)


def audit_source(
    df: DataFrame, id_col: str, span: Span, known_patients: DataFrame
) -> DataFrame:
    """Return one row of data quality counts for a table; an input row can fail multiple checks."""
    patient_counts = (
        df.groupBy(PATIENT)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~filled(span.start)).alias("null_start"),
            F.count_if(~filled(span.end)).alias("null_end"),
            F.count_if(F.col(span.end) < F.col(span.start)).alias("reversed_ranges"),
        )
        .join(known_patients.withColumn("known", F.lit(True)), PATIENT, "left")
    )
    distinct_id_count = df.agg(F.count_distinct(id_col)).scalar()
    non_null_patient_rows = F.when(filled(PATIENT), F.col("rows"))
    totals = patient_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.when(~filled(PATIENT), F.col("rows"))).alias("null_patient"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("null_start", "null_end", "reversed_ranges")
        ),
        sum_or_zero(F.when(~filled("known"), non_null_patient_rows)).alias(
            "unknown_patient"
        ),
        F.coalesce(F.max(non_null_patient_rows), F.lit(0)).alias("top_patient_rows"),
    )
    duplicate_id_count = (F.col("row_count") - distinct_id_count).alias("repeated_ids")
    return totals.select("row_count", duplicate_id_count, *totals.columns[1:])
