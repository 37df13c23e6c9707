"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posterior p and rate r is expected to add r * n * p[d] tokens to domain d.
The rates minimise the sum over domains of (expected - target)**2 / baseline, where *baseline* is
the domain's total at rate 1, by projected gradient descent starting from rate 1. With each
document's gradient divided by its token count, a step size of 1 guarantees descent. The update is

    r <- clip(r + sum over d of p[d] * (target[d] - expected[d]) / baseline[d], 0, max_rate)

The rates stay distributed. Each step runs one aggregation, which returns one total per domain.
"""

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.llm.domains import DomainClassifier
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.storage import materialize

# Each aggregation recomputes all steps since the rates were last materialized.
_STEPS_PER_CHECKPOINT = 16


class TargetsMissedWarning(UserWarning):
    """Issued when the fitted rates miss a domain's target by more than the tolerance."""


def fit_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: int | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the classifier's posteriors with each document's sampling ``rate`` and ``copies``.

    The targets split ``total_tokens`` (default: the corpus total) in proportion to ``weights``;
    unlisted domains get a target of zero. Fitting stops when every domain total is within
    ``tolerance`` of its target, as a fraction of all tokens, or when the totals converge. Targets
    that are infeasible because of ``max_rate`` or overlapping domains are approximated as closely
    as possible, with a :class:`TargetsMissedWarning`. ``copies`` is the rate stochastically rounded
    using a hash of the id, text and ``seed``, so reruns are deterministic.

    Null ids are treated like any other id. Duplicate rows are all counted and share one output row.
    The rate stays at 1 for documents without tokens, and for all documents if there are no domains
    or weights. Other columns are ignored, long texts are counted in full, and empty input produces
    an empty result.
    """
    if set(weights) - set(classifier.domains):
        raise ValueError(f"The weights may name only the domains {classifier.domains}")
    if not all(0 <= weight < math.inf for weight in weights.values()) or max_rate < 1:
        raise ValueError(
            "Weights must be finite and not negative, and max_rate at least 1"
        )
    rates = materialize(classifier.posteriors(documents)).withColumn("rate", F.lit(1.0))
    baseline = expected_tokens(rates, len(classifier.domains))
    if sum(weights.values()) and sum(baseline):
        total = sum(baseline) if total_tokens is None else total_tokens
        targets = [
            total * weights.get(d, 0) / sum(weights.values())
            for d in classifier.domains
        ]
        rates = _descend(
            rates, baseline, targets, max_rate, tolerance * total, max_steps
        )
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 32)
        / 2.0**32
    )
    return rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_sample).cast("int")
    )


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row of ``documents``, unchanged, by its ``copies`` from :func:`fit_rates`."""
    keyed_docs = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document")
    )
    copy_overrides = rates.where(F.col("copies") != 1).select(
        "doc_id", "text_hash", "copies"
    )
    joined = lookup(
        keyed_docs, broadcast_if_small(copy_overrides), ["doc_id", "text_hash"]
    )
    return joined.select(
        F.inline(F.array_repeat("document", F.coalesce("copies", F.lit(1))))
    )


def expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    """Return the expected token count per domain at the given rates, in the classifier's order."""
    tokens = (F.col("rate") * F.col("n_tokens") * F.col("n_rows")).alias("tokens")
    posteriors = rates.select(tokens, "posterior").select(
        "tokens", F.posexplode("posterior")
    )
    totals = dict(
        posteriors.groupBy("pos").agg(F.sum(F.col("tokens") * F.col("col"))).collect()
    )
    return [totals.get(domain, 0.0) for domain in range(n_domains)]


def _descend(
    checkpoint: DataFrame,
    baseline: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    allowed_error: float,
    max_steps: int,
) -> DataFrame:
    rates, expected, steps = checkpoint, baseline, []
    for _ in range(max_steps):
        errors = [
            target - tokens for target, tokens in zip(targets, expected, strict=True)
        ]
        if max(map(abs, errors)) <= allowed_error:
            break
        steps.append(
            [
                error / max(total, 1.0)
                for error, total in zip(errors, baseline, strict=True)
            ]
        )
        rates = _apply_rate_steps(checkpoint, steps, max_rate)
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rates = checkpoint = materialize(rates)
            steps = []
        previous, expected = expected, expected_tokens(rates, len(targets))
        if math.dist(previous, expected) <= allowed_error / 20:
            break
    max_error = max(
        abs(target - tokens) for target, tokens in zip(targets, expected, strict=True)
    )
    if max_error > allowed_error:
        message = f"A domain misses its target by {max_error:.0f} of {sum(targets):.0f} tokens"
        warnings.warn(message, TargetsMissedWarning, stacklevel=3)
    return rates


def _apply_rate_steps(
    rates: DataFrame, steps: list[list[float]], max_rate: float
) -> DataFrame:
    """Apply the gradient steps in order, clipping the rates to [0, max_rate] after each step."""
    delta_sql = "aggregate(zip_with(posterior, step, (p, s) -> p * s), 0D, (total, x) -> total + x)"
    clipped_sql = f"least(greatest(r + {delta_sql}, 0D), double('{max_rate}'))"
    updated_rate = F.expr(
        f"if(n_tokens > 0, aggregate(steps, rate, (r, step) -> {clipped_sql}), rate)"
    )
    steps_array = F.from_json(F.lit(str(steps)), "array<array<double>>")
    return (
        rates.withColumn("steps", steps_array)
        .withColumn("rate", updated_rate)
        .drop("steps")
    )
