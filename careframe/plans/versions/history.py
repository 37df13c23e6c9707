"""SCD Type 2 history of corrections to each event record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.operators.groups import first_per_group
from careframe.operators.ordering import Next, OrderedGroups, Position, Previous
from careframe.plans.versions.current import RECORD_KEY, VERSION_COLUMNS, is_usable
from careframe.sources.extracts import read_extract
from careframe.sources.storage import output_folder, publish


def event_version_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the event_history table, with one row per record version and its validity period.

    A resubmission that changes neither the event type nor the cost does not create a new version.
    A record's validity periods have no gaps or overlaps.
    """
    feed = read_extract(spark, source, "source_events")
    usable = feed.where(is_usable()).select(*RECORD_KEY, *VERSION_COLUMNS)
    timeline = OrderedGroups.of(usable, RECORD_KEY, ["created_timestamp"])
    history = timeline.run_steps(usable, _build_validity_periods)
    return publish(history, output_folder(spark, output), "event_history")


def _build_validity_periods(usable: DataFrame, timeline: OrderedGroups) -> DataFrame:
    deduplicated = first_per_group(
        usable, [*RECORD_KEY, "created_timestamp"], ["record_id"]
    )
    tracked_values = F.struct("event_type", "cost")
    changes = timeline.annotate(
        deduplicated, earlier_content=Previous(tracked_values)
    ).where(~tracked_values.eqNullSafe(F.col("earlier_content")))
    versions = timeline.annotate(
        changes, version=Position(), valid_to=Next("created_timestamp")
    )
    return versions.select(
        *RECORD_KEY,
        F.col("version").cast("int"),
        "record_id",
        "event_type",
        "cost",
        F.col("created_timestamp").alias("valid_from"),
        "valid_to",
    )
