"""Queries that run each operator on a full table in the ``source`` folder and summarize the result.

The tables are documents (doc_id, text, lang), labels (doc_id, quality, toxic), benchmark (item_id,
text), pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.llm.conversation_trie import PATH_TURNS, conversation_trie
from careframe.llm.decontamination import with_leaks
from careframe.llm.digests import concat_sha256_by_key
from careframe.llm.domains import DomainClassifier
from careframe.llm.lexicon_training import train_lexicon
from careframe.llm.license_templates import BASE_PHRASES
from careframe.llm.licenses import find_licenses
from careframe.llm.mixing import expected_tokens, fit_rates
from careframe.llm.near_duplicates import find_near_duplicate_groups
from careframe.llm.pretokens import resolve_tokenizer_path
from careframe.llm.quality_ledger import QualityLedger
from careframe.llm.quality_rules import BASE_POLICY, CURRENT_POLICY
from careframe.llm.token_counts import with_token_counts
from careframe.llm.token_store import read_token_store, write_token_store
from careframe.llm.top_k import top_k_search
from careframe.llm.toxicity import Lexicon, with_toxicity
from careframe.llm.warc_reader import read_warc, resolve_revisits
from careframe.llm.warc_writer import write_warc
from careframe.sources.extracts import read_table
from careframe.sources.storage import child_path, output_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOKENS_FOLDER = "tokens"

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

LOW_QUALITY_DOMAIN = "low quality"
LOW_QUALITY_SHARE = 0.05


def token_store_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids to ``<output>/tokens`` and summarize the stored contents."""
    return write_and_read_tokens(read_table(spark, source, "documents"), output)


def write_and_read_tokens(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write a token store and read back doc_id, start, n_tokens and ids_crc32 of each document."""
    spark = documents.sparkSession
    folder = child_path(output_folder(spark, output), TOKENS_FOLDER)
    write_token_store(
        documents, folder, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID
    )
    return (
        read_token_store(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages in ``<output>/warc``, then read them back and summarize each payload."""
    folder = child_path(output_folder(spark, output), "warc")
    write_warc(read_table(spark, source, "pages"), folder)
    return resolve_revisits(read_warc(spark, folder))


def domain_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document token counts, posteriors, rates and copies for a language-balanced mix.

    Each document is assigned its most probable domain, with ties broken by name. target_share and
    expected_share are that domain's requested and expected fractions of the mix.
    """
    documents = read_table(spark, source, "documents")
    classifier = train_language_classifier(
        documents, read_table(spark, source, "labels")
    )
    weights = compute_balanced_weights(classifier)
    rates = fit_rates(documents, classifier, weights)
    top_domain_idx = F.array_position("posterior", F.array_max("posterior")) - 1
    domains = F.lit(list(classifier.domains)).cast("array<string>")

    def get_domain_share(amounts: Collection[float]) -> Column:
        amounts_col = F.lit(list(amounts)).cast("array<double>")
        return F.try_divide(F.get(amounts_col, top_domain_idx), F.lit(sum(amounts)))

    return rates.select(
        "doc_id",
        "n_tokens",
        F.get(domains, top_domain_idx).alias("domain"),
        F.arrays_zip(domains.alias("domain"), "posterior").alias("posteriors"),
        "rate",
        "copies",
        get_domain_share(weights.values()).alias("target_share"),
        get_domain_share(expected_tokens(rates, len(weights))).alias("expected_share"),
    )


def train_language_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier with a high-quality domain per language and one low-quality domain."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY_DOMAIN).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled = documents.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return DomainClassifier.fit(documents, labelled.withColumn("domain", domain))


def compute_balanced_weights(classifier: DomainClassifier) -> dict[str, float]:
    """Return target weights with a small share for low-quality text and equal shares per language."""
    language_share = (1 - LOW_QUALITY_SHARE) / max(
        len(set(classifier.domains) - {LOW_QUALITY_DOMAIN}), 1
    )
    return {
        d: LOW_QUALITY_SHARE if d == LOW_QUALITY_DOMAIN else language_share
        for d in classifier.domains
    }


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on five-word shingles, flagging the one to keep."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of the item ids."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return with_leaks(documents, benchmark).select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.item_ids"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, flagging the 20% held out from training."""
    scored = with_toxicity(
        read_table(spark, source, "documents"), train_toxicity_lexicon(spark, source)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_toxicity_lexicon(spark: SparkSession, source: str) -> Lexicon:
    """Train a lexicon on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, source, "labels").where(~_is_held_out())
    return train_lexicon(read_table(spark, source, "documents"), labels)


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the positions of base phrases."""

    def format_labels(labels: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    matches = find_licenses(read_table(spark, source, "documents")).withColumn(
        "base", base_spans
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        F.zeroifnull(F.array_max("spans.similarity")).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """For every hundredth vector, return the top 10 other vectors by integer inner product."""
    vectors = read_table(spark, source, "embeddings").withColumn(
        "vector", F.col("embedding")
    )
    return top_k_search(
        vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_table(spark, source, "documents")
    return with_token_counts(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record all documents in ``<output>/quality_ledger`` and evaluate the current policy."""
    ledger = QualityLedger.record(read_table(spark, source, "documents"), output=output)
    return ledger.verdicts(CURRENT_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~ledger.passes(BASE_POLICY)).alias("base_failed"),
        "kept",
        "failure_bits",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "policy_version",
    )


def summarize_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    path_turns: int = PATH_TURNS,
) -> DataFrame:
    """Return each trie node with its counts and a digest of the conversation ids ending there."""
    trie = conversation_trie(turns, conversations, path_turns=path_turns)
    end_ids = trie.ends.withColumn("digits", F.col("conv_id").cast("string"))
    end_digests = concat_sha256_by_key(
        end_ids, "node", ["conv_id"], "digits", separator=","
    )
    return trie.nodes.join(end_digests, "node", "left").select(
        F.col("conv_id").cast("long"),
        "depth",
        F.col("parent_conv_id").cast("long"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
