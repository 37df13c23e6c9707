"""Train a toxicity lexicon from labelled documents.

Spark finds the words and stems that are overrepresented in toxic documents. Many merely co-occur
with an insult, so the candidates are then weighted jointly by sparse logistic regression with a
working set. Spark computes the loss gradient for every candidate. Those whose negative gradient
exceeds the L1 penalty are added to the set, largest first, and the model is refitted until no new
candidates qualify.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.llm.example_weights import compute_duplicate_weights
from careframe.llm.toxicity import EXCEPTION_PHRASES, Lexicon, fold_column
from careframe.llm.workers import make_text_udf
from careframe.sources.storage import materialize

STEM_LETTERS = (4, 5, 6)

# Thresholds for candidate terms: the ratio of their frequency in toxic to non-toxic documents, and
# the log-likelihood ratio against the null hypothesis of no association.
_MIN_LIFT = 4
_MIN_SURPRISE = 6

_SPARSITY, _SHRINKAGE = 3e-4, 2e-5
_TRAINING_PASSES = 30

# Maximum number of candidates added to the working set per iteration.
_TERMS_PER_STEP = 2000

_DENSITIES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "density": pa.float64()}))


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Fit a lexicon to the documents whose doc_id has a ``toxic`` value (0 or 1) in ``labels``.

    At most ``max_labelled`` labels are sampled by a hash of the id; there is no other limit on the
    number of examples or terms. Near-duplicates share the weight of one example, so that a heavily
    duplicated document does not make all its words look toxic. Labels with a null id or value are
    ignored, an id with conflicting labels is toxic, and an id with several texts uses the one that
    sorts first. If either class has no examples, the lexicon is empty and classifies every text as
    non-toxic.
    """
    examples = _sample_examples(documents, labels, max_labelled)
    solver = _Fit.of(examples.select("example", "toxic", "weight").toArrow())
    terms = (
        _select_candidate_terms(examples, *solver.class_sizes)
        if all(solver.class_sizes)
        else []
    )
    if not terms:
        return Lexicon({}, exceptions=exceptions)

    occurrences = materialize(_find_term_occurrences(examples, terms, exceptions))
    weights, bias, working_set = {}, np.log(np.divide(*solver.class_sizes)), set()
    logits = np.full(len(solver.labels), bias)
    while new_term_ids := [
        i for i in solver.steep_terms(occurrences, logits) if i not in working_set
    ]:
        working_set.update(new_term_ids[:_TERMS_PER_STEP])
        in_working_set = f"term IN ({','.join(map(str, working_set))})"
        weights, bias, logits = solver.solve(
            occurrences.where(in_working_set).toArrow()
        )
    return Lexicon(
        {terms[i]: weight for i, weight in weights.items()}, float(bias), exceptions
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled documents and return example (the id), toxic, normalized text and weight."""

    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(fold_column(texts), pa.string())

    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    examples = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.col("doc_id").alias("example"), "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "text",
            make_text_udf(documents.sparkSession, normalize_texts, pa.string())("text"),
        )
    )
    return examples.join(
        F.broadcast(materialize(compute_duplicate_weights(examples))), "example"
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_total: float, nontoxic_total: float
) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, most significant first."""
    toxic_count = F.col("in_toxic")
    nontoxic_count = F.col("in_any") - F.col("in_toxic")

    def llr_term(observed: Column, class_total: float) -> Column:
        expected = F.col("in_any") * (class_total / (toxic_total + nontoxic_total))
        return F.zeroifnull(observed * F.log(observed / expected))

    candidates = (
        _count_terms(examples)
        .withColumn(
            "surprise",
            llr_term(toxic_count, toxic_total)
            + llr_term(nontoxic_count, nontoxic_total),
        )
        .where(F.col("surprise") >= _MIN_SURPRISE)
        .where(toxic_count / toxic_total >= _MIN_LIFT * nontoxic_count / nontoxic_total)
    )
    return [
        term
        for _, term in sorted(
            candidates.select(-F.round("surprise", 6), "term").collect()
        )
    ]


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute each word's weighted document frequency in toxic examples and in all examples.

    A stem's counts are the sums over its words. Stems whose toxic count comes mostly from one word
    are dropped, as they would only overgeneralize that word.
    """
    word, weight = F.col("word"), F.col("weight")
    stems = (
        F.when(
            F.length(word) > length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in STEM_LETTERS
    )
    return (
        examples.withColumn("word", F.explode(F.array_distinct(F.split("text", " "))))
        .groupBy("word")
        .agg(F.sum(weight * F.col("toxic").cast("int")), F.sum(weight))
        .toDF("word", "in_toxic", "in_any")
        .withColumn("term", F.explode(F.array(word, *stems)))
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_any").alias("in_any"),
            F.max("in_toxic").alias("main_word"),
        )
        .where(
            ~F.col("term").endswith("*") | (2 * F.col("main_word") <= F.col("in_toxic"))
        )
    )


def _find_term_occurrences(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return example, term (its index) and density for each candidate term found in an example."""
    spark = examples.sparkSession
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    lexicon_bc = spark.sparkContext.broadcast(Lexicon(term_ids, exceptions=exceptions))

    def compute_densities(texts: pa.Array) -> pa.Array:
        rows = map(lexicon_bc.value.densities, texts.to_pylist())
        term_to_id = lexicon_bc.value.weights
        return pa.array(
            [[(term_to_id[t], x) for t, x in row.items()] for row in rows],
            _DENSITIES_TYPE,
        )

    densities = make_text_udf(spark, compute_densities, _DENSITIES_TYPE)("text")
    return examples.select("example", densities.alias("found")).select(
        "example", F.inline("found")
    )


@dataclass(frozen=True)
class _Fit:
    """Solver for weighted elastic-net logistic regression over examples sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table) -> "_Fit":
        """Build from a table with example, toxic and weight columns."""
        ids, toxic, weights = (
            column.to_numpy() for column in examples.sort_by("example").columns
        )
        return cls(ids, toxic.astype(float), weights)

    @property
    def class_sizes(self) -> tuple[float, float]:
        """The total weights of the toxic and non-toxic examples."""
        return float(self.weights @ self.labels), float(
            self.weights @ (1 - self.labels)
        )

    def steep_terms(self, occurrences: DataFrame, logits: np.ndarray) -> list[int]:
        """Return the ids of terms whose negative gradient exceeds the L1 penalty, largest first."""
        spark = occurrences.sparkSession
        residuals = self.labels - _sigmoid(logits)
        weighted_residuals = pa.table(
            {"example": self.ids, "error": self.weights * residuals}
        )
        gains = (
            occurrences.join(
                F.broadcast(spark.createDataFrame(weighted_residuals)), "example"
            )
            .groupBy("term")
            .agg(F.round(F.sum(F.col("error") * F.col("density")), 9).alias("gain"))
            .where(F.col("gain") > _SPARSITY)
        )
        return [
            term for _, term in sorted(gains.select(-F.col("gain"), "term").collect())
        ]

    def solve(
        self, occurrences: pa.Table
    ) -> tuple[dict[int, float], float, np.ndarray]:
        """Fit by coordinate descent and return the positive term weights, bias and logits."""
        by_term = occurrences.sort_by([("term", "ascending"), ("example", "ascending")])
        terms, offsets = np.unique(by_term["term"].to_numpy(), return_index=True)
        example_indices = np.split(
            np.searchsorted(self.ids, by_term["example"].to_numpy()), offsets[1:]
        )
        densities = np.split(by_term["density"].to_numpy(), offsets[1:])

        weights = dict.fromkeys(terms.tolist(), 0.0)
        bias = np.log(np.divide(*self.class_sizes))
        logits = np.full(len(self.labels), bias)
        for _ in range(_TRAINING_PASSES):
            for term, rows, x in zip(weights, example_indices, densities, strict=True):
                penalty_gradient = _SPARSITY + _SHRINKAGE * weights[term]
                step = max(
                    self._newton_step(rows, logits, x, penalty_gradient), -weights[term]
                )
                weights[term] += step
                logits[rows] += step * x
            step = self._newton_step(slice(None), logits, np.ones(len(logits)), 0.0)
            bias, logits = bias + step, logits + step
        return (
            {term: float(weight) for term, weight in weights.items() if weight},
            bias,
            logits,
        )

    def _newton_step(
        self,
        rows: np.ndarray | slice,
        logits: np.ndarray,
        x: np.ndarray,
        penalty_gradient: float,
    ) -> float:
        """Return one coefficient's Newton step, clipped so that no logit changes by more than 1."""
        predicted = _sigmoid(logits[rows])
        weighted_x = self.weights[rows] * x
        gradient = (predicted - self.labels[rows]) @ weighted_x + penalty_gradient
        hessian = (predicted * (1 - predicted)) @ (weighted_x * x) + _SHRINKAGE
        max_step = 1 / x.max(initial=1e-3)
        return min(max(-gradient / hessian, -max_step), max_step)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
