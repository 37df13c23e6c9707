"""Tests for domain posteriors on held-out documents, and sampling rates against a NumPy reference."""

from collections import Counter

import numpy as np
import pytest

from careframe.llm import domains, queries
from careframe.llm.domains import DomainClassifier
from careframe.llm.mixing import TargetsMissedWarning, fit_rates, resample
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset, physical_plan

LABELS_SCHEMA = "doc_id long, domain string"


def make_mixed_case_text(seed, n_lower, n_upper):
    return f"{random_text(seed, n_lower, 30)} {random_text(seed, n_upper, 30).upper()}"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return lowercase, uppercase and mixed-case documents, and a lower/upper domain classifier."""
    rows = [
        (n, make_mixed_case_text(n, 40, 0) if n % 4 else make_mixed_case_text(n, 0, 40))
        for n in range(200)
    ]
    labels = [(n, "lower" if n % 4 else "upper") for n in range(100)] + [
        (None, "x"),
        (1, None),
    ]
    rows += [(n, make_mixed_case_text(n, 2, 1 + n % 3)) for n in range(200, 260)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, make_mixed_case_text(0, 5, 0)),
        rows[150],
        rows[150],
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "'own' AS copies")
    return documents, DomainClassifier.fit(
        documents, table(spark, LABELS_SCHEMA, labels)
    )


def as_arrays(rows):
    token_counts = np.array([row.n_tokens * row.n_rows for row in rows])
    return (
        token_counts,
        np.array([row.posterior for row in rows]),
        np.array([row.rate for row in rows]),
    )


def test_expected_totals_meet_targets_and_resampling_follows_rates(corpus):
    documents, classifier = corpus
    rates = fit_rates(
        documents, classifier, {"lower": 1, "upper": 3}, total_tokens=6000
    )
    rows = rates.collect()
    token_counts, posteriors, fitted_rates = as_arrays(rows)
    assert (
        np.allclose(posteriors.sum(axis=1), 1)
        and (posteriors.max(axis=1) < 0.9).sum() > 5
    )
    assert np.allclose((fitted_rates * token_counts) @ posteriors, [1500, 4500], atol=6)
    assert all(
        abs(row.copies - row.rate) < 1 and (row.n_tokens or row.rate == 1)
        for row in rows
    )
    assert token_counts.sum() == sum(
        len((r.text or "").encode().split()) for r in documents.collect()
    )

    copies = {row.doc_id: row.copies for row in rows}
    resampled = resample(documents, rates)
    assert to_multiset(resampled) == to_multiset(
        row for row in documents.collect() for _ in range(copies[row.doc_id])
    )
    assert "Python" not in physical_plan(resampled) + physical_plan(
        classifier.posteriors(documents)
    )


def test_infeasible_targets_are_approximated_within_rate_bounds(corpus):
    with pytest.warns(TargetsMissedWarning):
        rows = fit_rates(
            *corpus, {"upper": 1}, max_rate=2, tolerance=0, max_steps=20
        ).collect()
    token_counts, posteriors, fitted_rates = as_arrays(rows)
    baseline_totals = token_counts @ posteriors
    expected_rates = np.ones(len(rows))
    for _ in range(20):
        residuals = (
            np.array([0, baseline_totals.sum()])
            - (expected_rates * token_counts) @ posteriors
        )
        expected_rates = np.clip(
            expected_rates + posteriors @ (residuals / baseline_totals), 0, 2
        )
    assert np.allclose(fitted_rates[token_counts > 0], expected_rates[token_counts > 0])
    assert (fitted_rates.min(), fitted_rates.max()) == (0, 2)


def test_rejects_unknown_domains_and_negative_weights(corpus):
    for weights in ({"other": 1}, {"lower": -1}):
        with pytest.raises(ValueError):
            fit_rates(*corpus, weights)


def test_posteriors_match_reference_naive_bayes_including_long_text(spark, monkeypatch):
    monkeypatch.setattr(domains, "PANEL_DOMAINS", 2)
    texts = [random_text(n, 3 + n, 8 + 4 * (n % 3)) for n in range(40)] + [
        random_text(0, 300_000, 30),
        "",
    ]
    labels = [(n, "abc"[n % 3]) for n in range(20)]
    domain_counts = [
        Counter(" ".join(texts[offset:20:3]).split()) for offset in range(3)
    ]
    total_counts = sum(domain_counts, Counter())

    def compute_posterior(text):
        word_counts = Counter(text.split())
        scores = np.log([7, 7, 6])
        for word, frequency in word_counts.items():
            expected = [
                total_counts[word] * counts.total() / total_counts.total()
                for counts in domain_counts
            ]
            ratios = [
                (counts[word] + 0.1) / (mean + 0.1)
                for counts, mean in zip(domain_counts, expected)
            ]
            scores += frequency * np.log(ratios) / max(1, word_counts.total() / 20)
        return np.exp(scores) / np.exp(scores).sum()

    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    posteriors_df = DomainClassifier.fit(
        documents, table(spark, LABELS_SCHEMA, labels)
    ).posteriors(documents)
    actual = [row.posterior for row in sorted(posteriors_df.collect())]
    assert np.allclose(actual, list(map(compute_posterior, texts)))


def test_domain_mix_meets_targets_for_100_languages(spark, tmp_path):
    languages = [f"l{n:03}" for n in range(100) for _ in range(2 + n % 3)] + [
        "junk"
    ] * 100
    rows = [
        (n, random_text(n, 40, 9).replace("z", lang), lang)
        for n, lang in enumerate(languages)
    ]
    labels = [(n, int(lang != "junk")) for n, _, lang in rows]
    table(spark, f"{DOCUMENTS_SCHEMA}, lang string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    mix_rows = queries.domain_mix(spark, tmp_path).collect()
    totals = sum(
        r.rate * r.n_tokens * np.array([p for _, p in r.posteriors]) for r in mix_rows
    )
    assert np.allclose(totals / totals.sum(), [0.0095] * 100 + [0.05], atol=1e-4)
    assert len({row.domain for row in mix_rows}) == 101
    assert all(
        row.expected_share == pytest.approx(row.target_share, abs=1e-4)
        for row in mix_rows
    )


def test_domain_ties_are_broken_alphabetically(spark, tmp_path):
    rows = [(1, "oui", "fr"), (2, "ja", "de"), (3, None, "fr")]
    table(spark, f"{DOCUMENTS_SCHEMA}, lang string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = table(spark, "doc_id long, quality int", [(1, 1), (2, 1)])
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        queries.domain_mix(spark, tmp_path).where("doc_id = 3").first().domain == "de"
    )


def test_resampling_is_noop_without_labels(spark, corpus):
    documents, _ = corpus
    classifier = DomainClassifier.fit(documents, table(spark, LABELS_SCHEMA, []))
    assert to_multiset(
        resample(documents, fit_rates(documents, classifier, {}))
    ) == to_multiset(documents)


def test_sample_data_is_classified_by_language_and_balanced(spark, sample_source):
    rows = queries.domain_mix(spark, sample_source).collect()
    languages = dict(read_rows(sample_source, "documents", "doc_id", "lang"))
    labels = dict(read_rows(sample_source, "labels", "doc_id", "quality"))
    held_out = [
        r
        for r in rows
        if r.doc_id not in labels and r.domain != queries.LOW_QUALITY_DOMAIN
    ]
    assert np.mean([row.domain == languages[row.doc_id] for row in held_out]) > 0.98

    totals = sum(
        r.rate * r.n_tokens * np.array([p for _, p in r.posteriors]) for r in rows
    )
    assert np.allclose(totals / totals.sum(), [0.2375] * 4 + [0.05], atol=0.003)
