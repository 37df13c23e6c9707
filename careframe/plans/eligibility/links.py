"""Point-in-time and latest member-to-patient links for eligibility lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.operators.as_of import as_of_join
from careframe.operators.groups import first_per_group
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.plans.definitions import PATIENT
from careframe.plans.eligibility.loading import FILE_KEY, parse_lines
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

MEMBER_KEY = ["payer", "member_id"]


def eligibility_patient_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each valid eligibility line to its patient link as of the file date.

    link_status compares that link with the member's latest link: current if they are the same,
    confirmed if the latest has the same patient, corrected if it has a different patient,
    linked_later if no link existed on the file date, or never_linked.
    """
    parsed = parse_lines(read_extract(spark, source, "eligibility_files"))
    lines = parsed.where(F.col("outcome") == "ok").select(
        "line_id", *FILE_KEY, "member_id"
    )
    return with_links_as_of(
        materialize(lines), read_extract(spark, source, "member_crosswalk")
    )


def with_links_as_of(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add link_id, patient_id, latest_patient_id and link_status. Requires a line_id column."""
    links = crosswalk.where(filled(*MEMBER_KEY)).select(
        *MEMBER_KEY, "linked_at", "link_id", PATIENT
    )
    linked_lines = as_of_join(
        lines,
        links,
        MEMBER_KEY,
        row_time="file_date",
        entry_time=F.col("linked_at").cast("date"),
        tie_break=["linked_at", "link_id"],
    )
    latest_links = first_per_group(
        links, MEMBER_KEY, [F.desc("linked_at"), F.desc("link_id")]
    ).select(
        *MEMBER_KEY,
        *(F.col(name).alias(f"latest_{name}") for name in ("link_id", PATIENT)),
    )
    status_rules = {
        "never_linked": ~filled("latest_link_id"),
        "linked_later": ~filled("link_id"),
        "current": F.col("link_id") == F.col("latest_link_id"),
        "confirmed": F.col(PATIENT).eqNullSafe(F.col("latest_patient_id")),
    }
    return salted_lookup(
        linked_lines, latest_links, find_hot_keys(MEMBER_KEY, lines), "line_id"
    ).select(
        *lines.columns,
        "link_id",
        PATIENT,
        "latest_patient_id",
        first_matching_label(status_rules, default="corrected").alias("link_status"),
    )
