"""Business definitions shared across jobs."""

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.functions.dates import Span
from careframe.operators.overlap import Ranges
from careframe.operators.subtotals import level_name

PATIENT = "patient_id"

STAY = Span("admit_date", "discharge_date")
ENCOUNTER = Span("encounter_start", "encounter_end")
# An authorization with a null end date covers only its start date.
AUTH_PERIOD = Span("auth_start_date", "auth_end_date", null_end="point")
SERVICE_DAY = Span.day("service_date")
NETWORK_PERIOD = Span("effective_date", "term_date", null_end="open")

# The office key includes the region because office names are not unique across regions.
OFFICE = ("region", "office_name")
OFFICE_LEVELS = ("DETAIL", "REGION SUBTOTAL", "GRAND TOTAL")

READMISSION_DAYS = 30

# For backfills, a scheduler can set this (yyyy-mm-dd) to override the default run date of all jobs.
RUN_DATE_ENV_VAR = "CAREFRAME_RUN_DATE"


def default_run_date() -> dt.date:
    """Return the run date from the environment, falling back to today."""
    override = os.environ.get(RUN_DATE_ENV_VAR)
    return dt.date.fromisoformat(override) if override else dt.date.today()


def patient_ranges(df: DataFrame, span: Span, *columns: str) -> Ranges:
    """Select the patient ID, span dates and given columns as Ranges for overlap matching."""
    return Ranges(df.select(*columns, PATIENT, *span.columns), span)


def deduplicate_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Select distinct claim_id and the given columns. Assumes rows sharing an ID are identical."""
    return claims.select("claim_id", *columns).distinct()


def claim_lag_days() -> Column:
    """Return the days from service date to receipt; negative if the claim was received earlier."""
    return F.datediff(F.col("received_at").cast("date"), "service_date")


def office_level() -> Column:
    """Return the row_level column for a rollup by region and office."""
    return level_name(OFFICE_LEVELS).alias("row_level")
