"""Readmissions and post-discharge follow-up visits."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import Span
from careframe.functions.numbers import percent
from careframe.operators.ordering import Next, OrderedGroups, Position
from careframe.operators.overlap import Ranges, flag_overlapping
from careframe.operators.skew import salted_lookup
from careframe.operators.subtotals import subtotals
from careframe.plans.definitions import (
    OFFICE,
    PATIENT,
    READMISSION_DAYS,
    STAY,
    office_level,
    default_run_date,
)
from careframe.sources.extracts import read_extract


def stay_order(stays: DataFrame) -> OrderedGroups:
    """Order each patient's stays by admit date (nulls first), then by admission id."""
    return OrderedGroups.of(stays, [PATIENT], ["admit_date", "admission_id"])


def with_next_stay(stays: DataFrame, order: OrderedGroups | None = None) -> DataFrame:
    """Add next_admission_id, next_admit_date and days_to_readmit, negative if the stays overlap."""
    annotated = (order or stay_order(stays)).annotate(
        stays,
        next_admission_id=Next("admission_id"),
        next_admit_date=Next("admit_date"),
    )
    return annotated.withColumn(
        "days_to_readmit", F.datediff("next_admit_date", "discharge_date")
    )


def readmissions(
    spark: SparkSession,
    source: str,
    *,
    within_days: int = READMISSION_DAYS,
    min_gap: int | None = None,
) -> DataFrame:
    """Flag each stay where the patient is readmitted within ``within_days`` days of discharge.

    Same-day transfers and overlapping stays are flagged too, unless ``min_gap`` excludes them.
    """
    gap = F.col("days_to_readmit")
    is_readmitted = (
        gap <= within_days if min_gap is None else gap.between(min_gap, within_days)
    )
    return with_next_stay(read_extract(spark, source, "admissions")).select(
        "admission_id",
        PATIENT,
        *STAY.columns,
        "next_admit_date",
        gap,
        F.when(is_readmitted, f"READMIT-{within_days}")
        .otherwise("OK")
        .alias("readmit_flag"),
    )


def readmission_rate_rollup(
    spark: SparkSession, source: str, *, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Report readmission rates by office, region and company, with and without transfers.

    A readmission is attributed to the discharging office. A transfer is a readmission that
    begins on or before the discharge date.
    """
    stays = read_extract(spark, source, "admissions").where(
        filled(PATIENT, "admit_date")
    )
    gap = F.col("days_to_readmit")
    measures = {
        "discharges": F.count("*"),
        "readmits": F.count_if(gap <= within_days),
        "transfers": F.count_if(gap <= 0),
    }
    return subtotals(
        with_next_stay(stays).where(filled("discharge_date")), OFFICE, measures
    ).select(
        *OFFICE,
        office_level(),
        *measures,
        percent("readmits", "discharges").alias("readmit_pct"),
        percent(F.col("readmits") - F.col("transfers"), "discharges").alias(
            "net_readmit_pct"
        ),
    )


def post_discharge_follow_up(
    spark: SparkSession,
    source: str,
    *,
    within_days: int = 14,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Report post-discharge outpatient follow-up rates by office, region and company.

    Timely follow-up is the usual way to prevent a readmission. A visit qualifies if it appears in
    the clinical events, at any office, 1 to ``within_days`` days after discharge. Discharges whose
    follow-up window has not closed before ``run_date`` are counted only as pending.
    """
    follow_up_bounds = {
        "follow_up_start": F.date_add("discharge_date", 1),
        "follow_up_end": F.date_add("discharge_date", within_days),
    }
    discharges = (
        read_extract(spark, source, "admissions")
        .where(filled(PATIENT, "discharge_date"))
        .select(PATIENT, *OFFICE, *alias_columns(follow_up_bounds))
    )
    events = read_extract(spark, source, "clinical_events")
    visits = Ranges(
        events.where(F.col("event_type") == "OUTPATIENT"), Span.day("admit_date")
    )
    flagged = flag_overlapping(
        Ranges(discharges, Span(*follow_up_bounds)), {"seen": visits}, key=PATIENT
    )
    is_window_closed = F.col("follow_up_end") < (run_date or default_run_date())
    measures = {
        "discharges": F.count_if(is_window_closed),
        "followed_up": F.count_if(is_window_closed & F.col("seen")),
        "pending": F.count_if(~is_window_closed),
    }
    return subtotals(flagged, OFFICE, measures).select(
        *OFFICE,
        office_level(),
        *measures,
        percent("followed_up", "discharges").alias("follow_up_pct"),
    )


def index_admissions(
    spark: SparkSession, source: str, *, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Classify each patient's completed stays as index stays or readmissions.

    A stay that begins at most ``within_days`` days after the discharge from the latest index stay
    is a readmission of it, and does not extend that window. Any other stay is a new index stay.
    """
    stays = with_index_stay(read_extract(spark, source, "admissions"), within_days)
    return stays.select(
        "admission_id", PATIENT, "index_admission_id", "index_number", "readmit_number"
    )


def with_index_stay(
    admissions: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Keep the completed stays, and add index_admission_id, index_number and readmit_number.

    Whether a stay opens a window depends on all the stays before it. But only a day's first stay
    can open one, so the sequential part runs over a patient's days, however many stays they hold.
    """
    stays = admissions.where(filled(PATIENT) & STAY.is_forward())
    daily_stays = stays.groupBy(PATIENT, "admit_date").agg(
        F.min("admission_id").alias("first_id"),
        F.date_add(F.min_by("discharge_date", "admission_id"), within_days).alias(
            "window_end"
        ),
        F.count("*").alias("stays"),
    )
    admit_days = F.collect_list(
        F.struct("admit_date", "first_id", "window_end", "stays")
    )
    windows = daily_stays.groupBy(PATIENT).agg(
        _find_index_stays(F.sort_array(admit_days)).alias("windows")
    )

    order = stay_order(stays)
    numbered = order.annotate(stays, position=Position())
    joined = salted_lookup(numbered, windows, order.hot, "admission_id")
    opened_windows = F.filter(
        "windows", lambda window: window["position"] <= F.col("position")
    )
    latest_index_stay = F.element_at("opened", -1)
    return (
        joined.withColumn("opened", opened_windows)
        .withColumns(
            {
                "index_admission_id": latest_index_stay["admission_id"],
                "index_number": F.size("opened").cast("long"),
                "readmit_number": F.col("position") - latest_index_stay["position"],
            }
        )
        .drop("windows", "opened", "position")
    )


def _find_index_stays(admit_days: Column) -> Column:
    """Scan a patient's sorted admit days and return the id and position of each index stay."""
    state_type = (
        "struct<windows: array<struct<admission_id: bigint, position: bigint>>,"
        " open_until: date, stays: bigint>"
    )

    def update_state(state: Column, day: Column) -> Column:
        is_in_window = day["admit_date"] <= state["open_until"]
        index_stay = F.struct(
            day["first_id"].alias("admission_id"),
            (state["stays"] + 1).alias("position"),
        )
        updated_windows = F.array_append(state["windows"], index_stay)
        return F.struct(
            F.when(is_in_window, state["windows"]).otherwise(updated_windows),
            F.when(is_in_window, state["open_until"]).otherwise(day["window_end"]),
            state["stays"] + day["stays"],
        ).cast(state_type)

    initial_state = F.struct(F.array(), F.lit(None), F.lit(0)).cast(state_type)
    return F.aggregate(admit_days, initial_state, update_state)["windows"]
