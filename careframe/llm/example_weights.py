"""Downweight near-duplicate labelled examples so each distinct text has similar total weight."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm.shingles import compute_full_sets, compute_sketches
from careframe.llm.workers import make_text_udf
from careframe.operators.graphs import star_edges
from careframe.operators.groups import with_group_totals
from careframe.operators.skew import lookup
from careframe.sources.storage import materialize

SHINGLE_WORDS = 5
DUPLICATE_SIMILARITY_PERCENT = 80

_BANDS, _BYTES_PER_BAND = 8, 8


def compute_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Return ``example``, which must be unique, and a ``weight`` for each row's ``text``.

    Texts in the same MinHash LSH bucket are compared with the first text in that bucket. Only those
    with a shingle Jaccard similarity of at least 80% count as its duplicates and split a total
    weight of 1 with it, so shared boilerplate alone does not make texts duplicates.
    """
    spark = examples.sparkSession
    band = F.substr(
        "minhashes", F.col("band") * _BYTES_PER_BAND + 1, F.lit(_BYTES_PER_BAND)
    )
    minhashes = make_text_udf(spark, _minhashes, pa.binary())("text").alias("minhashes")
    bands = (
        materialize(examples.select("example", minhashes))
        .withColumn("band", F.explode(F.lit(list(range(_BANDS)))))
        .select("example", F.xxhash64("band", band).alias("band"))
    )
    candidate_pairs = materialize(
        star_edges(bands, "example", "band").toDF("first", "example").distinct()
    )

    candidate_ids = candidate_pairs.select(
        F.explode(F.array("first", "example")).alias("example")
    )
    shingles = make_text_udf(spark, _shingles, pa.list_(pa.int64()))("text").alias(
        "own"
    )
    shingle_sets = materialize(
        examples.join(candidate_ids, "example", "left_semi").select("example", shingles)
    )
    overlap = F.size(F.array_intersect("own", "other"))
    representatives = (
        lookup(
            candidate_pairs.join(shingle_sets, "example"),
            shingle_sets.toDF("first", "other"),
            ["first"],
        )
        .where(
            (100 + DUPLICATE_SIMILARITY_PERCENT) * overlap
            >= DUPLICATE_SIMILARITY_PERCENT * (F.size("own") + F.size("other"))
        )
        .select("example", "first")
        .union(examples.select("example", "example"))
        .groupBy("example")
        .agg(F.min("first").alias("original"))
    )
    with_counts = with_group_totals(
        materialize(representatives), ["original"], copies=F.count("*")
    )
    return with_counts.select("example", (1 / F.col("copies")).alias("weight"))


def _minhashes(texts: pa.Array) -> pa.Array:
    return compute_sketches(texts, SHINGLE_WORDS).field("minhashes")


def _shingles(texts: pa.Array) -> pa.Array:
    return compute_full_sets(texts, SHINGLE_WORDS).field("shingles")
