"""Apply event and authorization corrections to the patient store without a full rebuild."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.plans.definitions import PATIENT
from careframe.plans.matching.patient_store import (
    DEFAULT_SCHEMA,
    RECORD_IDS,
    open_store,
    replace_profiles,
    summarize_patients,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize, publish

AMENDMENTS_TABLE = "patient_store_amendments"

# Tables whose records are updated in place in the source system.
AMENDABLE_TABLES = ("clinical_events", "authorizations")


def patient_store_amend(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    schema: str = DEFAULT_SCHEMA,
    complete: bool = False,
) -> DataFrame:
    """Upsert new and corrected events and authorizations into the store in ``output``.

    An incoming record replaces the stored record with the same id. If ``complete`` is set, the
    extracts are full snapshots, and stored records missing from them are deleted. Profiles of
    affected patients are recomputed, or deleted if no records remain. Publishes and returns
    patient_store_amendments, a change log of the records this run added, withdrew, moved to
    another patient or otherwise corrected. Rerunning after a failure completes the update.
    """
    store = open_store(spark, schema, output)
    changes = {
        name: materialize(
            diff_records(
                store.files(name),
                read_extract(spark, source, name),
                RECORD_IDS[name],
                complete,
            )
        )
        for name in AMENDABLE_TABLES
    }
    change_log = reduce(
        DataFrame.union, (_build_change_log(df, name) for name, df in changes.items())
    )
    amendments = publish(change_log, output, AMENDMENTS_TABLE)
    if amendments.isEmpty():
        return amendments

    patient_ids = amendments.select(
        F.explode(F.array(PATIENT, "previous_patient_id")).alias(PATIENT)
    )
    affected_patients = materialize(patient_ids.where(filled(PATIENT)).distinct())
    sources = {name: store.rows_of(name, affected_patients) for name in RECORD_IDS}
    edits = {
        name: _split_deletes_and_inserts(df, RECORD_IDS[name])
        for name, df in changes.items()
    }
    for name, (deletes, inserts) in edits.items():
        unchanged = lookup(sources[name], deletes, deletes.columns, "left_anti")
        sources[name] = unchanged.unionByName(inserts.where(filled(PATIENT)))
    # Write profiles first: a retry only detects a record's patients until the record is replaced.
    replace_profiles(store, affected_patients, materialize(summarize_patients(sources)))
    for name, (deletes, inserts) in edits.items():
        store.replace_rows(name, deletes, inserts)
    return amendments


def diff_records(
    stored: DataFrame, incoming: DataFrame, id_column: str, complete: bool = False
) -> DataFrame:
    """Return one row per changed record, with its id and ``before`` and ``after`` structs.

    Rows with the same id must be exact duplicates. Unless ``complete`` is set, only stored
    records whose ids appear in ``incoming`` are shuffled and compared.
    """

    def pack_records(df: DataFrame, alias: str) -> DataFrame:
        deduplicated = df.select(stored.columns).distinct()
        return deduplicated.select(id_column, F.struct("*").alias(alias))

    if not complete:
        incoming_ids = broadcast_if_small(incoming.select(id_column).distinct())
        stored = lookup(stored, incoming_ids, [id_column], "left_semi")
    joined = pack_records(stored, "before").join(
        pack_records(incoming, "after"), id_column, "full"
    )
    return joined.where(~F.col("before").eqNullSafe(F.col("after")))


def _split_deletes_and_inserts(
    changes: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ids to delete and the rows to insert."""
    deletes, inserts = (changes.where(filled(state)) for state in ("before", "after"))
    return deletes.select(id_column), inserts.select("after.*")


def _build_change_log(changes: DataFrame, table: str) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    fields = changes.schema["after"].dataType.names
    field_changed = {name: ~before[name].eqNullSafe(after[name]) for name in fields}
    change_types = {
        "added": ~filled(before),
        "withdrawn": ~filled(after),
        "moved": field_changed[PATIENT],
    }
    changed_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in field_changed.items())
    )
    return changes.select(
        F.lit(table).alias("source_table"),
        F.col(RECORD_IDS[table]).alias("record_id"),
        first_matching_label(change_types, default="corrected").alias("change"),
        after[PATIENT].alias(PATIENT),
        before[PATIENT].alias("previous_patient_id"),
        F.when(filled(before, after), changed_names).alias("changed_fields"),
    )
