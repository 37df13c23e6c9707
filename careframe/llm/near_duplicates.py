"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

Texts are read twice: first to compute a 280-byte sketch of every text, then to compute full shingle
sets for the candidates only. Identical sets are deduplicated before the search, so exact duplicates
add no search cost.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm import shingles
from careframe.llm.chosen_paths import ForestConfig
from careframe.llm.similarity_join import JaccardLinker
from careframe.llm.workers import make_text_udf
from careframe.operators.graphs import connected_components
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.storage import materialize


def find_near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    *,
    shingle_words: int = 5,
    recall: float = 0.999
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept, text_hash and n_rows for each document.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least
    ``percent / 100``. component_id is the smallest doc_id in the connected component, and ``kept``
    marks that document. Every link is verified on the full sets. ``recall`` is the probability of
    finding a link in the worst case: a pair exactly at the threshold, in the deepest leaves.

    Null texts and texts without words have no shingles or links, and long texts are not truncated.
    Rows with a null doc_id are dropped. Rows that share a doc_id are counted in n_rows and treated
    as one document, using the text with the smallest hash. Other columns are ignored, and empty
    input produces an empty result.
    """
    spark = documents.sparkSession
    forest = ForestConfig(percent / 100, recall)

    def build_sketches(texts: pa.Array) -> pa.Array:
        return shingles.compute_sketches(texts, shingle_words)

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        return shingles.compute_full_sets(texts, shingle_words)

    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    sketches = materialize(
        texts.withColumn(
            "sketch", make_text_udf(spark, build_sketches, shingles.SKETCH_TYPE)("text")
        )
        .withColumn("n_rows", F.lit(1).cast("long"))
        .select("id", "n_rows", "text_hash", "sketch.*")
    )
    # Check the id column first to avoid two shuffles of wide rows when there are no duplicate ids.
    has_duplicate_ids = (
        not sketches.groupBy("id").count().where(F.col("count") > 1).isEmpty()
    )
    if has_duplicate_ids:
        sketches = materialize(_deduplicate_sketches(sketches))
    representative = F.min(F.struct("id", "text_hash", "minhashes")).alias("original")
    unique_sketches = (
        sketches.where(F.col("size") > 0).groupBy("fingerprint").agg(representative)
    )
    unique_sketches = materialize(unique_sketches.select("fingerprint", "original.*"))

    leaves, crowded = forest.grow(unique_sketches)
    candidates = unique_sketches.select("id", "text_hash").join(
        _find_candidate_ids(leaves, crowded), "id"
    )
    shingle_sets = (
        texts.join(broadcast_if_small(candidates), ["id", "text_hash"])
        .withColumn(
            "set",
            make_text_udf(spark, build_shingle_sets, shingles.FULL_SET_TYPE)("text"),
        )
        .select("id", "is_crowded", "set.*")
    )
    if has_duplicate_ids:
        shingle_sets = shingle_sets.dropDuplicates(["id"])
    components = connected_components(
        JaccardLinker(shingle_sets, percent).links(leaves)
    )

    nodes = unique_sketches.select("fingerprint", F.col("id").alias("node"))
    component_id = F.coalesce("component", "node", "id")
    return lookup(
        sketches, nodes.join(components, "node", "left"), ["fingerprint"]
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
        "text_hash",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, **options
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Documents without words form singleton groups, and all rows with a null doc_id are kept.
    """
    groups = find_near_duplicate_groups(documents, percent, **options)
    duplicates = materialize(groups.where(~F.col("kept") | (F.col("n_rows") > 1)))
    keyed_docs = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document")
    )
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"), duplicates.count())
    unique_docs = keyed_docs.join(duplicate_ids, "doc_id", "left_anti").select(
        "document.*"
    )
    keys_to_dedupe = duplicates.where("kept")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    deduped_docs = keyed_docs.join(
        keys_to_dedupe, ["doc_id", "text_hash"], "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.union(deduped_docs.select("document.*"))


def _find_candidate_ids(leaves: DataFrame, crowded: DataFrame) -> DataFrame:
    """Return the distinct ids that have a candidate match, each with its is_crowded flag."""
    leaf_members = leaves.select(
        F.explode("ids").alias("id"), F.lit(False).alias("is_crowded")
    )
    candidate_ids = leaf_members.union(crowded.select("id", F.lit(True)))
    return candidate_ids.groupBy("id").agg(F.max("is_crowded").alias("is_crowded"))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    first_row = F.min(F.struct("text_hash", *shingles.SKETCH_TYPE.names)).alias("row")
    deduped = sketches.groupBy("id").agg(first_row, F.count("*").alias("n_rows"))
    return deduped.select("id", "n_rows", "row.*")
