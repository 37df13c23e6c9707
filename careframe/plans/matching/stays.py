"""Reconcile hospital register stays one-to-one with the network's admission events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.operators.overlap import Ranges
from careframe.operators.pairing import pair_closest
from careframe.plans.definitions import PATIENT, STAY
from careframe.plans.matching.coverage import IncompleteTableError
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize, output_folder, publish_all

COMPARED_COLUMNS = [*STAY.columns, "office_name", "diagnosis"]

_ID_COLUMNS = ("admission_id", "event_id")
_LINK_COLUMNS = [*_ID_COLUMNS, PATIENT, "outcome"]


def stay_reconciliation_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Match stays to ADMISSION events, and publish the stay_links and stay_worklist tables.

    A patient's overlapping records are matched one-to-one, closest dates first. The worklist
    contains mismatched pairs and unmatched records from either side, with both sides' values.
    Returns every pair and unmatched record with its outcome.
    """
    stays = read_extract(spark, source, "admissions")
    events = read_extract(spark, source, "clinical_events").where(
        "event_type = 'ADMISSION'"
    )
    reconciled = materialize(reconcile_stays(stays, events))
    check_reconciliation_counts(reconciled, stays, events)
    tables = {
        "stay_links": reconciled.where(filled(*_ID_COLUMNS)).select(_LINK_COLUMNS),
        "stay_worklist": reconciled.where(F.col("outcome") != "agreed"),
    }
    links, worklist = publish_all(tables, output_folder(spark, output)).values()
    return links.unionByName(
        worklist.where(~filled(*_ID_COLUMNS)).select(_LINK_COLUMNS)
    )


def reconcile_stays(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Return each pair or unmatched record with its outcome and both sides' compared columns.

    Null values do not count as mismatches.
    """

    def prefix_columns(df: DataFrame, id_column: str, prefix: str) -> DataFrame:
        prefixed = (
            F.col(column).alias(f"{prefix}_{column}")
            for column in (PATIENT, *COMPARED_COLUMNS)
        )
        return df.select(id_column, *prefixed)

    def differs(column: str) -> Column:
        return F.col(f"register_{column}") != F.col(f"event_{column}")

    pairs = pair_closest(
        Ranges(stays, STAY), Ranges(events, STAY), key=PATIENT, ids=_ID_COLUMNS
    )
    pairs = materialize(pairs)
    register = prefix_columns(stays, "admission_id", "register")
    # Union unmatched stays separately: a full join would shuffle null event ids to one partition.
    matched_stays = register.join(pairs, "admission_id")
    joined = prefix_columns(events, "event_id", "event").join(
        matched_stays, "event_id", "left"
    )
    unmatched_stays = register.join(pairs, "admission_id", "left_anti")
    outcomes = {
        "register_only": ~filled("event_id"),
        "event_only": ~filled("admission_id"),
        "date_mismatch": differs(STAY.start) | differs(STAY.end),
        "office_mismatch": differs("office_name"),
        "diagnosis_mismatch": differs("diagnosis"),
    }
    return joined.unionByName(unmatched_stays, allowMissingColumns=True).select(
        *_ID_COLUMNS,
        F.coalesce(f"register_{PATIENT}", f"event_{PATIENT}").alias(PATIENT),
        first_matching_label(outcomes, default="agreed").alias("outcome"),
        *(
            f"{prefix}_{column}"
            for column in COMPARED_COLUMNS
            for prefix in ("register", "event")
        ),
    )


def check_reconciliation_counts(
    reconciled: DataFrame, stays: DataFrame, events: DataFrame
) -> None:
    """Raise :class:`IncompleteTableError` unless reconciled counts equal each input's row count."""
    actual = tuple(
        reconciled.agg(*(F.count(id_column) for id_column in _ID_COLUMNS)).first()
    )
    if actual != (expected := (stays.count(), events.count())):
        raise IncompleteTableError(
            f"Reconciled {actual} stays and events, but there are {expected}"
        )
