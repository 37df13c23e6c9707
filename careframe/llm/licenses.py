"""Detect license text in documents by diagonal voting.

Each word k-gram of a text is hashed and joined to the template k-grams. A match votes for its
*diagonal*: its position in the text minus its position in the template. A verbatim copy of a
template puts all its votes on one diagonal, while inserted or deleted words shift later votes to a
nearby one. Nearby diagonals are merged, and the resulting candidate span is verified.

Almost no k-grams in a corpus match, so an exact prefilter drops non-matches before the explode.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import all_of
from careframe.llm.gram_screen import SCREEN_RESULT_TYPE, GramScreen
from careframe.llm.license_templates import TEMPLATES, Template
from careframe.llm.tables import create_literal_table
from careframe.llm.words import LETTER_OR_DIGIT
from careframe.llm.workers import make_text_udf

# Words per k-gram. A shorter template becomes a single gram of its own length.
GRAM_WORDS = 3

# Limits the size of the broadcast template table, which has about one row per word.
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]

_GRAM_SCHEMA = """
    template struct<number int, label string, size int, gram_words int, min_similarity double>,
    template_position int,
    gram array<string>
"""


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return doc_id, n_words and the ``spans`` of each ``text`` that match a template.

    Words are runs of letters and digits, with A-Z lowercased, indexed from 0. Each span has
    first_word, last_word, template (its index), label and similarity: the number of template words
    matched in order, divided by the template or span length, whichever is greater. Every match of
    an exact template is returned; among overlapping fuzzy matches, only the most similar are kept.

    Null and empty texts have no words or spans, and long texts are not truncated. The result has
    one row per distinct (doc_id, text) pair, and doc_id may be null. Other columns are ignored, and
    empty input produces an empty result. Texts are read once, and only their votes are shuffled.
    """
    grams, prefilter = _build_template_grams(documents.sparkSession, templates)
    diagonals = (
        _match_grams(documents, grams, prefilter)
        .groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal")
        .agg(F.collect_set(F.struct("position", "template_position")).alias("votes"))
    )
    # A single vote for a long template is just a common phrase and must not connect two diagonals.
    is_spurious = (F.size("votes") == 1) & (F.col("template.size") > 2 * GRAM_WORDS)
    diagonals = diagonals.where(F.col("template").isNull() | ~is_spurious).repartition(
        *_DOCUMENT_COLUMNS
    )
    spans = _resolve_overlapping_spans(_verify_spans(_merge_diagonals(diagonals)))
    span = F.struct(
        "first_word",
        "last_word",
        F.col("template.number").alias("template"),
        "template.label",
        "similarity",
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.when(F.col("template").isNotNull(), span))
    )
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sorted_spans.alias("spans"))
        .drop("text_hash")
    )


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, GramScreen]:
    """Return all template k-grams with their hashes and positions, and a prefilter for them."""
    rows = []
    for template_index, template in enumerate(templates):
        words = re.findall(
            f"{LETTER_OR_DIGIT}+", template.text.encode().lower().decode()
        )
        gram_words = min(GRAM_WORDS, len(words))
        metadata = {
            "number": template_index,
            "label": template.label,
            "size": len(words),
            "gram_words": gram_words,
            "min_similarity": template.min_similarity,
        }
        rows += [
            {
                "template": metadata,
                "template_position": i,
                "gram": words[i : i + gram_words],
            }
            for i in range(len(words) - gram_words + 1 if words else 0)
        ]
    if not 0 < len(rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    grams = create_literal_table(spark, rows, _GRAM_SCHEMA).withColumn(
        "gram_hash", F.xxhash64("gram")
    )
    return grams, GramScreen.of([row["gram"] for row in rows])


def _match_grams(
    documents: DataFrame, grams: DataFrame, prefilter: GramScreen
) -> DataFrame:
    """Return k-gram matches, plus a null-template row per text to preserve unmatched documents."""
    prefilter_bc = documents.sparkSession.sparkContext.broadcast(prefilter)

    def prefilter_grams(texts: pa.Array) -> pa.Array:
        return prefilter_bc.value.windows(texts, GRAM_WORDS)

    candidates = make_text_udf(
        documents.sparkSession, prefilter_grams, SCREEN_RESULT_TYPE
    )("text")
    windows = (
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), candidates.alias("found")
        )
        .select("doc_id", "text_hash", "found.*")
        .select(
            *_DOCUMENT_COLUMNS, F.posexplode_outer("windows").alias("place", "window")
        )
        .withColumn("position", F.col("window.position"))
    )
    words = [F.get("window.words", i) for i in range(GRAM_WORDS)]
    hashes = [F.xxhash64(*words[:size]) for size in prefilter.gram_sizes]
    hashes_with_null = F.array(*hashes, F.lit(None))
    join_keys = F.when(F.col("place") > 0, F.array(*hashes)).otherwise(hashes_with_null)
    words_match = all_of(
        F.get("gram", i).isNull() | (F.get("gram", i) == word)
        for i, word in enumerate(words)
    )
    return (
        windows.withColumn("window_hash", F.explode(join_keys))
        .join(
            F.broadcast(grams),
            (F.col("window_hash") == F.col("gram_hash")) & words_match,
            "left",
        )
        .where(F.col("template").isNotNull() | F.col("window_hash").isNull())
        .withColumn("diagonal", F.col("position") - F.col("template_position"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of adjacent diagonals whose gap is within the template's edit tolerance."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    max_gap = (1 - F.col("template.min_similarity")) * F.col("template.size")
    return (
        diagonals.withColumn(
            "is_apart", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
        )
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Keep spans that meet the similarity threshold, matching each word once in template order."""
    gram_words = F.col("template.gram_words")

    def make_state(text_end: Column, template_end: Column, n_matched: Column) -> Column:
        return F.struct(
            text_end.alias("text"), template_end.alias("template"), n_matched.alias("n")
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        text_end = vote["position"] + gram_words
        template_end = vote["template_position"] + gram_words
        n_new_words = F.least(
            gram_words, text_end - acc["text"], template_end - acc["template"]
        )
        next_state = make_state(text_end, template_end, acc["n"] + n_new_words)
        return F.when(n_new_words > 0, next_state).otherwise(acc)

    chains = bands.select(
        *_DOCUMENT_COLUMNS,
        "template",
        F.col("votes")[0]["position"].cast("long").alias("first_word"),
        F.aggregate(
            "votes", make_state(F.lit(0), F.lit(0), F.lit(0)), extend_chain
        ).alias("chain"),
    )
    max_length = F.greatest("template.size", F.col("chain.text") - F.col("first_word"))
    is_similar = F.col("similarity") >= F.col("template.min_similarity")
    return (
        chains.withColumn("last_word", F.col("chain.text").cast("long") - 1)
        .withColumn("similarity", F.try_divide("chain.n", max_length))
        .where(F.col("template").isNull() | is_similar)
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact-template matches and the most similar of any overlapping fuzzy matches."""
    partition_keys = [*_DOCUMENT_COLUMNS, "is_exact"]
    window = Window.partitionBy(*partition_keys).orderBy(
        "first_word", "template", "last_word"
    )
    previous_max_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_exact", F.coalesce("template.min_similarity", F.lit(1)) >= 1
        )
        .withColumn("is_apart", F.col("first_word") > previous_max_end)
        .withColumn("passage", F.count_if("is_apart").over(window))
        .withColumn(
            "best",
            F.max("similarity").over(Window.partitionBy(*partition_keys, "passage")),
        )
        .where(F.col("is_exact") | (F.col("similarity") == F.col("best")))
    )
