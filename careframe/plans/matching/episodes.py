"""Group events into episodes of care."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span
from careframe.operators.graphs import star_edges, with_components
from careframe.operators.overlap import Ranges, aggregate_overlapping
from careframe.operators.skew import find_hot_keys
from careframe.plans.definitions import (
    AUTH_PERIOD,
    ENCOUNTER,
    PATIENT,
    STAY,
    patient_ranges,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

_LINK_SPAN = Span("link_start", "link_end")


def care_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group events into episodes, connected through shared authorizations and HIE encounters.

    The episode id is its minimum event id. An unlinked event forms a single-event episode.
    """
    events = read_extract(spark, source, "clinical_events")
    authorizations = read_extract(spark, source, "authorizations")
    encounters = read_extract(spark, source, "hie_encounters")
    edges = build_episode_edges(events, authorizations, encounters)
    episodes = with_components(events.select("event_id"), "event_id", edges)
    return episodes.toDF("event_id", "episode_id", "episode_events")


def build_episode_edges(
    events: DataFrame, authorizations: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Build an edge list of event ids whose connected components are the episodes.

    Pairing all events that overlap an authorization or a notice would be quadratic. Instead, each
    is assigned an anchor (its minimum event id), and only edges to anchors are emitted.
    """
    hot_keys = find_hot_keys([PATIENT], events, authorizations, encounters)
    stays = patient_ranges(events, STAY, "event_id")
    links = _as_links(encounters, ENCOUNTER, "hie_encounter_id").unionByName(
        _as_links(authorizations, AUTH_PERIOD), allowMissingColumns=True
    )
    anchored_links = aggregate_overlapping(
        Ranges(links, _LINK_SPAN),
        stays,
        key=PATIENT,
        measures={"anchor": F.min("event_id")},
        fold={"event_id": F.min("event_id")},
        drop_copies=True,
        hot=hot_keys,
    )
    anchored_links = materialize(anchored_links.where(filled("anchor")))
    anchor_edges = aggregate_overlapping(
        stays,
        patient_ranges(anchored_links, _LINK_SPAN, "anchor"),
        key=PATIENT,
        measures={"anchors": F.collect_set("anchor")},
        fold={"anchor": F.min("anchor")},
        hot=hot_keys,
    ).select(
        F.array_min("anchors"), F.explode(F.array_append("anchors", F.col("event_id")))
    )
    # Notices for one encounter can have different dates or patients, and thus different anchors.
    return anchor_edges.union(star_edges(anchored_links, "anchor", "hie_encounter_id"))


def _as_links(df: DataFrame, span: Span, *columns: str) -> DataFrame:
    return df.select(
        *columns,
        PATIENT,
        span.first_day.alias(_LINK_SPAN.start),
        span.last_day.alias(_LINK_SPAN.end)
    )
