"""Naive Bayes domain classifier for text, trained and applied with DataFrame operations.

The model is a table of word counts by hash bucket and domain, and supports any number of domains.
Scoring runs in *panels*: batches of domains whose weights are small enough to broadcast, so the
words of the corpus are never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.sources.storage import materialize, materialize_all

# Words are hashed into buckets. Together, these limits cap a panel's weights at 64 MB.
BUCKETS = 1 << 18
PANEL_DOMAINS = 32

SMOOTHING = 0.1

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_rows", "words"]


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: sorted domains, log priors, word totals and counts by bucket and domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    word_totals: tuple[int, ...]
    counts: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "DomainClassifier":
        """Train on the documents whose doc_id has a ``domain`` in ``labels``.

        At most ``max_labelled`` labels are sampled by doc_id hash, and every domain in the sample
        becomes a class. Labels with a null id or domain are ignored, and duplicates count once.
        With no valid labels, the model has no domains.
        """
        valid_labels = (
            labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
        )
        sample = materialize(
            valid_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_labelled)
        )
        class_sizes = dict(sorted(sample.groupBy("domain").count().collect()))
        counts = materialize(
            documents.select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id")
            .select("domain", F.explode(_words()).alias("word"))
            .groupBy(_word_bucket().alias("bucket"), "domain")
            .count()
        )
        totals = dict(counts.groupBy("domain").sum("count").collect())
        log_priors = tuple(
            math.log(size / sum(class_sizes.values())) for size in class_sizes.values()
        )
        return cls(
            tuple(class_sizes),
            log_priors,
            tuple(totals.get(d, 0) for d in class_sizes),
            counts,
        )

    def posteriors(self, documents: DataFrame, evidence_words: int = 20) -> DataFrame:
        """Return doc_id, text_hash, n_rows, n_tokens and a ``posterior`` array in domain order.

        Tokens are whitespace-delimited words. Because they are highly correlated, the log
        likelihood is scaled to at most ``evidence_words`` average words, so a mixed-style text
        keeps probability in several domains. Long texts are scored in full, and null or empty texts
        get the priors. The result has one row per distinct (doc_id, text) pair, and n_rows is the
        number of input rows with that pair.
        """
        log_priors = F.from_json(F.lit(str(list(self.log_priors))), "array<double>")
        damping = F.greatest("n_rows", F.col("words") / evidence_words)
        scores = F.zip_with(
            log_priors, "sums", lambda prior, total: prior + total / damping
        )
        odds = F.transform("scores", lambda score: F.exp(score - F.col("best")))
        return (
            self._evidence(documents)
            .withColumn("scores", scores)
            .withColumn("best", _prevent_inlining(F.array_max("scores")))
            .withColumn("odds", odds)
            .withColumn(
                "total",
                _prevent_inlining(
                    F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
                ),
            )
            .select(
                "doc_id",
                "text_hash",
                "n_rows",
                F.expr("words div n_rows").alias("n_tokens"),
                F.transform("odds", lambda x: x / F.col("total")).alias("posterior"),
            )
        )

    def _evidence(self, documents: DataFrame) -> DataFrame:
        """Sum each document's word log likelihoods per domain into the ``sums`` array."""
        panel_starts = range(0, len(self.domains), PANEL_DOMAINS)
        if len(panel_starts) < 2:
            return self._panel_evidence(documents, 0)
        return (
            materialize_all(
                self._panel_evidence(documents, start) for start in panel_starts
            )
            .groupBy(_DOCUMENT_COLUMNS)
            .agg(
                F.sort_array(F.collect_list(F.struct("first", "sums"))).alias("panels")
            )
            .withColumn("sums", F.flatten("panels.sums"))
        )

    def _panel_evidence(self, documents: DataFrame, panel_start: int) -> DataFrame:
        panel = range(panel_start, min(panel_start + PANEL_DOMAINS, len(self.domains)))
        weights = self.counts.groupBy("bucket").agg(
            F.sum("count"),
            *(self._log_likelihood(d).alias(f"weight{d}") for d in panel),
        )
        sums = F.array(*(F.sum(F.zeroifnull(f"weight{d}")) for d in panel))
        return (
            documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .select(
                "doc_id",
                "text_hash",
                F.posexplode_outer(_words()).alias("place", "word"),
            )
            .withColumn("bucket", F.when(F.col("word").isNotNull(), _word_bucket()))
            .join(F.broadcast(weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.count_if(F.zeroifnull("place") == 0).alias("n_rows"),
                F.count("word").alias("words"),
                F.lit(panel_start).alias("first"),
                sums.cast("array<double>").alias("sums"),
            )
        )

    def _log_likelihood(self, domain_index: int) -> Column:
        """Return the smoothed log ratio of a bucket's observed to expected count in a domain.

        Smoothing towards the word's overall frequency avoids a bias towards small domains.
        """
        observed = F.zeroifnull(
            F.sum(F.when(F.col("domain") == self.domains[domain_index], F.col("count")))
        )
        expected = F.sum("count") * (
            self.word_totals[domain_index] / max(sum(self.word_totals), 1)
        )
        return F.log((observed + SMOOTHING) / (expected + SMOOTHING))


def _prevent_inlining(value: Column) -> Column:
    """Wrap the value so the optimizer cannot inline it into a lambda evaluated per element."""
    return F.explode(F.array(value))


def _words() -> Column:
    return F.array_remove(F.split("text", r"\s+"), "")


def _word_bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
