"""Build patient-bucketed tables of the matching sources and one combined profile per patient."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, all_of, filled
from careframe.functions.numbers import MONEY_TOTAL, sum_or_zero
from careframe.operators.skew import find_hot_keys
from careframe.plans.definitions import PATIENT, deduplicate_claims
from careframe.plans.matching.coverage import IncompleteTableError
from careframe.settings import shuffle_partitions
from careframe.sources.bucketed import BucketedSchema
from careframe.sources.extracts import read_extract
from careframe.sources.storage import output_folder

DEFAULT_SCHEMA = "patient_store"
PROFILE_TABLE = "patient_profiles"

# Number of top hot keys excluded by explicit predicates, so that scans can skip their files.
_SKIPPED_PATIENTS = 100

# Maps each source to its record ID column.
RECORD_IDS = {
    "clinical_events": "event_id",
    "claims": "claim_id",
    "hie_encounters": "hie_encounter_id",
    "authorizations": "authorization_id",
}


def patient_store_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    schema: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the four matching sources and patient_profiles as catalog tables bucketed by patient.

    Tables are registered in ``schema`` (default: patient_store) and written to ``output``, each with
    ``buckets`` buckets (default: the shuffle partition count). Joins on the patient key alone then
    need no shuffle, and other jobs can read the store as ``catalog:<schema>``. A rerun overwrites
    all five tables. A trial run without ``output`` defaults to a unique schema. Returns the profiles.
    """
    default_schema = (
        DEFAULT_SCHEMA if output else f"{DEFAULT_SCHEMA}_trial_{uuid.uuid4().hex}"
    )
    store = BucketedSchema(
        spark, schema or default_schema, output_folder(spark, output)
    )
    publish = partial(
        store.publish, key=PATIENT, buckets=buckets or shuffle_partitions(spark)
    )
    extracts = {name: read_extract(spark, source, name) for name in RECORD_IDS}
    bucketed_sources = {
        name: publish(df, name, check=partial(check_row_count, name, df.count()))
        for name, df in extracts.items()
    }
    return publish(patient_profiles(bucketed_sources), PROFILE_TABLE)


def open_store(spark: SparkSession, schema: str, folder: str) -> BucketedSchema:
    """Register the existing store at ``folder`` in the session catalog."""
    store = BucketedSchema(spark, schema, str(folder))
    if missing := {*RECORD_IDS, PROFILE_TABLE} - set(store.attach_all()):
        raise FileNotFoundError(
            f"{folder} lacks {sorted(missing)}; run patient_store_build first"
        )
    return store


def replace_profiles(
    store: BucketedSchema, patients: DataFrame, updated_df: DataFrame
) -> None:
    """Replace the stored profiles of ``patients`` with those in ``updated_df``."""
    unchanged_df = store.table(PROFILE_TABLE).join(patients, PATIENT, "left_anti")
    store.publish(
        unchanged_df.unionByName(updated_df),
        PROFILE_TABLE,
        *store.bucketing(PROFILE_TABLE),
    )


def check_row_count(table: str, expected: int, stored: DataFrame) -> None:
    """Raise :class:`IncompleteTableError` unless the stored table has the expected row count."""
    if (actual := stored.count()) != expected:
        raise IncompleteTableError(
            f"{table} has {expected} rows, but {actual} were stored"
        )


def patient_profiles(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build one profile per patient. With bucketed sources, only hot-key rows are shuffled."""
    valid_dfs = {name: df.where(filled(PATIENT)) for name, df in sources.items()}
    hot_keys = find_hot_keys([PATIENT], *valid_dfs.values())
    if not hot_keys:
        return summarize_patients(valid_dfs)
    patients = reduce(
        DataFrame.union, (df.select(PATIENT) for df in valid_dfs.values())
    )
    # Group by a struct: grouping by the bucket column itself would limit the scan to one task per bucket.
    key_counts = patients.where(hot_keys.matches).groupBy(F.struct(PATIENT)).count()
    top_keys = key_counts.orderBy(F.desc("count")).take(_SKIPPED_PATIENTS)
    is_cold_key = ~hot_keys.matches & all_of(
        F.col(PATIENT) != patient for (patient,), _ in top_keys
    )
    cold_dfs = {name: df.where(is_cold_key) for name, df in valid_dfs.items()}
    hot_dfs = {
        n: df.where(hot_keys.matches).repartition(RECORD_IDS[n])
        for n, df in valid_dfs.items()
    }
    return summarize_patients(cold_dfs).unionByName(summarize_patients(hot_dfs))


def summarize_patients(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the sources into profiles without skew handling. Every row must have a patient ID."""
    summaries = [
        _summarize_events(sources["clinical_events"]),
        _summarize_claims(sources["claims"]),
        _summarize_records(sources, "hie_encounters", "encounter_start", "hie_count"),
        _summarize_records(sources, "authorizations", "auth_start_date", "auth_count"),
    ]
    count_cols = ["event_count", "claim_count", "hie_count", "auth_count"]
    sum_cols = ["total_cost", "billed_amount"]
    claimed_days = F.filter(
        "event_days", lambda entry: F.array_contains("claim_days", entry["day"])
    )
    claimed_events = F.aggregate(
        claimed_days["events"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    # A union preserves its inputs' bucketing only if the key is no longer a direct table column.
    aliased_summaries = (
        summary.withColumnRenamed(PATIENT, "patient") for summary in summaries
    )
    return (
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), aliased_summaries
        )
        .groupBy(F.col("patient").alias(PATIENT))
        .agg(
            *alias_columns({name: sum_or_zero(name) for name in count_cols}),
            F.count("*").cast("int").alias("system_count"),
            *alias_columns({name: F.max(name).cast(MONEY_TOTAL) for name in sum_cols}),
            *alias_columns(
                {
                    name: F.max(name)
                    for name in ("event_days", "claim_days", "last_date")
                }
            ),
            F.min("first_date").alias("first_date"),
        )
        .withColumn("claimed_events", F.zeroifnull(claimed_events))
        .select(
            PATIENT,
            *count_cols,
            "system_count",
            "claimed_events",
            *sum_cols,
            *_date_range_aggregates("day"),
        )
    )


def _summarize_events(events: DataFrame) -> DataFrame:
    """Summarize events per patient, pre-aggregating by day to bound the collected list's size."""
    return (
        events.groupBy(PATIENT, F.col("admit_date").alias("day"))
        .agg(F.count("*").alias("events"), F.sum("cost").alias("cost"))
        .groupBy(PATIENT)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("cost").alias("total_cost"),
            F.collect_list(F.struct("day", "events")).alias("event_days"),
            *alias_columns(_date_range_aggregates("day")),
        )
    )


def _summarize_claims(claims: DataFrame) -> DataFrame:
    unique_claims = deduplicate_claims(claims, PATIENT, "service_date", "amount")
    return unique_claims.groupBy(PATIENT).agg(
        F.count("*").alias("claim_count"),
        F.sum("amount").alias("billed_amount"),
        F.collect_set("service_date").alias("claim_days"),
        *alias_columns(_date_range_aggregates("service_date")),
    )


def _summarize_records(
    sources: Mapping[str, DataFrame], name: str, day: str, count_col: str
) -> DataFrame:
    aggregates = {
        count_col: F.count_distinct(RECORD_IDS[name]),
        **_date_range_aggregates(day),
    }
    return sources[name].groupBy(PATIENT).agg(*alias_columns(aggregates))


def _date_range_aggregates(day: str) -> dict[str, Column]:
    return {"first_date": F.min(day), "last_date": F.max(day)}
