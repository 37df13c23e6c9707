"""Record linkage for providers with an incorrect, outdated or missing NPI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.identifiers import NPI_LENGTH, is_ten_digits
from careframe.functions.labels import first_matching_label
from careframe.functions.text import normalize_text, lower_without_spaces
from careframe.operators.graphs import resolve_chains, star_edges, with_components
from careframe.operators.groups import with_group_totals
from careframe.operators.reconcile import count_by_system
from careframe.operators.similarity import match_single_typos, match_within_two_edits
from careframe.operators.skew import anti_join, with_exists_flag
from careframe.plans.providers.systems import read_systems
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize


def npi_typo_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Suggest reference NPIs that differ from an unknown NPI by a single typo.

    An unknown NPI is a ten-digit NPI in eligibility or claims that is missing from the reference
    list. A typo is one substituted digit or a transposition of two adjacent digits.
    """
    systems = read_systems(spark, source, "reference", "eligibility")
    systems["billed"] = read_extract(spark, source, "claims")
    npis = materialize(count_by_system(systems, "npi").select("npi", "reference"))
    npis = npis.where(is_ten_digits("npi"))
    in_reference = F.col("reference") > 0
    pairs = match_single_typos(
        npis.where(~in_reference).select("npi"),
        npis.where(in_reference).select("npi"),
        NPI_LENGTH,
    )
    return pairs.select(
        F.col("typed").alias("unknown_npi"),
        F.col("known").alias("candidate_npi"),
        F.when(F.col("is_swap"), "swap").otherwise("digit").alias("error_kind"),
        F.col("position").alias("error_position"),
    )


def crm_name_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Suggest reference providers by fuzzy name match for CRM records with no NPI match.

    Full names must be within an edit distance of two, ignoring case and spaces.
    """
    reference, crm = read_systems(spark, source, "reference", "crm").values()
    normalized_name = F.nullif(lower_without_spaces("provider_name"), F.lit(""))
    unmatched = anti_join(crm, reference, ["npi"]).select(
        "crm_id", normalized_name.alias("query")
    )
    reference_names = reference.where(filled("npi")).select(
        "npi", normalized_name.alias("known")
    )
    return (
        match_within_two_edits(
            unmatched.select("query"), reference_names.select("known")
        )
        .join(reference_names, "known")
        .groupBy("query", "npi")
        .agg(F.min("distance").alias("distance"))
        .join(unmatched, "query")
        .select("crm_id", "npi", "distance")
    )


def crm_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster CRM records into connected components by shared NPI or email address.

    The cluster ID is the lowest crm_id in the cluster. Clusters with multiple NPIs need review,
    because colleagues can share an email address.
    """
    npi = F.trim("npi")
    records = read_extract(spark, source, "crm_providers").select(
        "crm_id",
        F.when(is_ten_digits(npi), npi).alias("npi"),
        normalize_text("email").alias("email"),
    )
    identifiers = records.unpivot("crm_id", ["npi", "email"], "kind", "contact")
    edges = star_edges(identifiers, "crm_id", "kind", "contact")
    clustered = with_components(records, "crm_id", edges)
    return with_group_totals(
        clustered, ["component"], npi_count=F.count_distinct("npi")
    ).select(
        "crm_id",
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
        "npi_count",
    )


def npi_successor_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each reference NPI to its current NPI by following its chain of replacements.

    The resolution is current, replaced, unlisted if the chain ends outside the reference list, or
    loop if it contains a cycle. If an NPI has conflicting successors, the lowest is used.
    """
    reference = read_extract(spark, source, "reference_providers").where(filled("npi"))
    providers = reference.groupBy("npi").agg(
        F.min("replaced_by_npi").alias("successor")
    )
    chains = resolve_chains(providers.where(filled("successor"))).toDF(
        "npi", "current_npi", "hops"
    )
    reference_npis = reference.select(F.col("npi").alias("current_npi"))
    resolution = first_matching_label(
        {"loop": ~filled("hops"), "replaced": F.col("listed")}, "unlisted"
    )
    replaced = with_exists_flag(
        chains, reference_npis, ["current_npi"], "listed"
    ).select(
        "npi", "current_npi", F.col("hops").cast("int"), resolution.alias("resolution")
    )
    current = providers.where(~filled("successor")).select(
        "npi", "npi", F.lit(0), F.lit("current")
    )
    return replaced.union(current)
