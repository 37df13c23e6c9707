"""Tests for text metrics and quality ledger policies against pure-Python reference implementations."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from careframe.llm import queries
from careframe.llm.quality_ledger import QualityLedger
from careframe.llm.quality_rules import CURRENT_POLICY, POLICIES, RULES, Policy
from careframe.llm.text_measures import measure_texts
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset, physical_plan

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic test data: one text per rule, constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": " ".join([random_text(2, 30)] * 2),
    "repeated_lines": random_text(3, 90) + "\nread more" * 3,
    "many_symbols": random_text(4, 50).replace(" ", "## "),
    "odd_word_length": random_text(5, 150).replace("z", "zzzzzzzzzz"),
    "shouting": random_text(6, 50).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1050))),
    "small_vocabulary": random_text(7, 200, vocabulary=15).replace("z", "zzz"),
    "broken_encoding": random_text(8, 50).replace("b", "\ufffd"),
    "only_bullets": "\n".join(f" • {random_text(n, 9)}" for n in range(9)),
    "trailing_off": "\n".join(f"{random_text(n, 9)}... \r" for n in range(9)),
}
TEXT_WITH_TWO_MINOR_FAILURES = "\n".join(f"- {random_text(n, 9)}…" for n in range(9))


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_policy(policy, failed_rules):
    n_minor_failures = len(set(failed_rules) & set(policy.minor))
    return (
        not set(failed_rules) & set(policy.fatal)
        and n_minor_failures <= policy.tolerated
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        TEXT_WITH_TWO_MINOR_FAILURES,
        random_text(0, 80),
        random_text(0, 80),
        *EDGE_CASE_TEXTS,
    ]
    return QualityLedger.record(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "é😀 ", "\r\n", "#| ", "\x0b", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 9)),
        random_text(0, 200_000) + " " + random_text(0, 20),
    ]
    texts += ["".join(rng.choices(fragments[: 3 + n % 7], k=n)) for n in range(200)]
    metrics_df = measure_texts(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), "doc_id"
    )
    expected = [(n, *compute_base_metrics(text)) for n, text in enumerate(texts)]
    assert to_multiset(metrics_df.select("doc_id", *BASE_METRICS)) == to_multiset(
        expected
    )
    assert not re.search("Exchange|Python|InArrow|InPandas", physical_plan(metrics_df))


def test_each_rule_sets_its_own_bit(ledger):
    verdicts = ledger.verdicts(CURRENT_POLICY).orderBy("doc_id").collect()
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    for bit, rule in enumerate(LOW_QUALITY_TEXTS):
        assert (verdicts[bit].failure_bits, verdicts[bit].failed_rules) == (
            1 << bit,
            [rule],
        )
    two_failures_row, clean_row = verdicts[len(LOW_QUALITY_TEXTS) :][:2]
    assert not two_failures_row.kept and clean_row.kept and clean_row.failure_bits == 0
    assert all(
        row.kept == passes_policy(CURRENT_POLICY, row.failed_rules) for row in verdicts
    )


def test_ablations_match_policy_reevaluation_for_each_rule(ledger):
    verdicts = ledger.verdicts(CURRENT_POLICY).collect()
    ablations = ledger.ablations(CURRENT_POLICY).collect()
    assert {ablation.rule for ablation in ablations} == set(RULES)
    for ablation in ablations:
        failing = [row for row in verdicts if ablation.rule in row.failed_rules]
        other_failures = [set(row.failed_rules) - {ablation.rule} for row in failing]
        passing_without_rule = [
            row
            for row, rules in zip(failing, other_failures)
            if passes_policy(CURRENT_POLICY, rules)
        ]
        regained_word_counts = [
            row.n_words for row in passing_without_rule if not row.kept
        ]
        assert (ablation.docs_failed, ablation.docs_lost) == (
            len(failing),
            sum(r.kept for r in failing),
        )
        assert (ablation.docs_regained, ablation.words_regained) == (
            len(regained_word_counts),
            sum(regained_word_counts),
        )
        common_failures = set.intersection(*other_failures)
        assert ablation.fails_with == sum(
            1 << bit for bit, rule in enumerate(RULES) if rule in common_failures
        )


def test_each_rejection_is_attributed_to_one_rule_in_its_stratum(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        TEXT_WITH_TWO_MINOR_FAILURES,
        random_text(0, 80),
        random_text(0, 80),
        *EDGE_CASE_TEXTS,
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    stratified = documents.selectExpr(
        "*", "nullif(doc_id % 3, 0) AS rule", "7 AS strata"
    )
    ledger = QualityLedger.record(stratified, strata=["rule", "strata"])
    expected = Counter()
    for row in ledger.verdicts(CURRENT_POLICY).where("NOT kept").collect():
        rule_prefixes = (
            row.failed_rules[: n + 1] for n in range(len(row.failed_rules))
        )
        expected[
            row.strata.rule,
            next(r[-1] for r in rule_prefixes if not passes_policy(CURRENT_POLICY, r)),
        ] += 1
    ablations = (
        ledger.ablations(CURRENT_POLICY, by="rule").where("docs_removed > 0").collect()
    )
    assert {
        (ablation.stratum, ablation.rule): ablation.docs_removed
        for ablation in ablations
    } == expected


def test_rules_can_reference_strata_and_update_refreshes_strata(spark):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(1, random_text(1, 30)), (2, random_text(2, 30))]
    )
    rules = {"too_short": "n_words < if(strata.lang = 'de', 20, 40)"}
    before = QualityLedger.record(
        documents.withColumn("lang", F.lit("en")), rules, strata=["lang"]
    )
    after = before.updated(
        documents.selectExpr("*", "if(doc_id = 1, 'de', NULL) AS lang"), rules
    )
    assert to_multiset(before.rows["doc_id", "failure_bits"]) == to_multiset(
        [(1, 1), (2, 1)]
    )
    assert to_multiset(after.rows["doc_id", "failure_bits"]) == to_multiset(
        [(1, 0), (2, 1)]
    )


def test_policies_are_compared_with_previous_version(ledger):
    verdicts = ledger.verdicts(CURRENT_POLICY).collect()
    passing_ids = [
        {row.doc_id for row in verdicts if passes_policy(p, row.failed_rules)}
        for p in POLICIES
    ]
    expected = [
        (policy.version, len(current), len(current - previous), len(previous - current))
        for policy, current, previous in zip(
            POLICIES, passing_ids, [passing_ids[0], *passing_ids]
        )
    ]
    report = ledger.compare(POLICIES)
    assert to_multiset(
        report["policy_version", "docs_kept", "docs_gained", "docs_lost"]
    ) == to_multiset(expected)


def test_stored_ledger_applies_new_rules_without_source_texts(spark, tmp_path):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(1, random_text(1, 30)), (2, random_text(2, 60))]
    )
    QualityLedger.record(documents, output=str(tmp_path))
    stored_ledger = QualityLedger.open(spark, str(tmp_path))
    policy = Policy(4, ("under_fifty",))
    assert stored_ledger.rules == list(RULES)
    with pytest.raises(ValueError, match="under_fifty"):
        stored_ledger.verdicts(policy)
    rules = {f"never_{n}": "NULL::BOOLEAN" for n in range(62)} | {
        "under_fifty": "n_words < 50"
    }
    verdicts = (
        stored_ledger.under_rules(rules)
        .verdicts(policy)
        .select("doc_id", "failure_bits", "kept")
    )
    assert to_multiset(verdicts) == to_multiset([(1, 1 << 62, False), (2, 0, True)])


def test_in_place_update_matches_full_recompute(spark, tmp_path):
    unchanged = [
        (1, random_text(1, 30)),
        (None, random_text(2, 30)),
        (2, None),
        (3, ""),
    ]
    before = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*unchanged, unchanged[0], (4, "removed"), (5, "edited")],
    )
    rows = [
        *unchanged,
        unchanged[1],
        (5, random_text(5, 40)),
        (None, None),
        *[(6, "a b " * 50_000)] * 2,
    ]
    after = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "7 AS text_hash", "8 AS n_words"
    )
    QualityLedger.record(before, output=str(tmp_path)).updated(
        after, output=str(tmp_path)
    )
    stored_ledger = QualityLedger.open(spark, str(tmp_path))
    assert stored_ledger.rules == list(RULES)
    assert to_multiset(stored_ledger.rows) == to_multiset(
        QualityLedger.record(after).rows
    )
    assert stored_ledger.updated(table(spark, DOCUMENTS_SCHEMA, [])).rows.isEmpty()


def test_update_reuses_metrics_for_unchanged_texts(spark):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(1, random_text(1, 30)), (2, random_text(2, 60))]
    )
    initial_ledger = QualityLedger.record(documents.where("doc_id = 1"))
    sentinel_ledger = QualityLedger(
        initial_ledger.rows.withColumn("n_words", F.lit(7).cast("long"))
    )
    assert to_multiset(
        sentinel_ledger.updated(documents).rows["doc_id", "n_words"]
    ) == to_multiset([(1, 7), (2, 60)])


def test_filtering_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    valid_rows = [
        (1, random_text(1, 40)),
        (1, random_text(1, 40)),
        (None, random_text(2, 40)),
    ]
    base_df = table(
        spark, DOCUMENTS_SCHEMA, [*valid_rows, (1, "short"), (None, None), (3, "")]
    )
    conflicting_columns = "n_words", "failure_bits", "text_hash", "document", "_words"
    documents = base_df.selectExpr(
        "*", *(f"7 AS {name}" for name in conflicting_columns)
    )
    filtered_df = QualityLedger.record(documents).keep(
        documents, replace(CURRENT_POLICY, tolerated=0)
    )
    assert filtered_df.columns == documents.columns
    assert to_multiset(filtered_df) == to_multiset(
        row + (7,) * len(conflicting_columns) for row in valid_rows
    )


def test_empty_input_produces_empty_ledger(spark):
    ledger = QualityLedger.record(table(spark, DOCUMENTS_SCHEMA, []))
    assert (
        ledger.verdicts(CURRENT_POLICY).isEmpty()
        and ledger.ablations(CURRENT_POLICY).isEmpty()
    )


def test_sample_verdicts_have_exact_metrics_and_agree_with_labels(spark, sample_source):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_source).collect()
    }
    for doc_id, text in read_rows(sample_source, "documents", "doc_id", "text"):
        row = verdicts[doc_id]
        assert tuple(row[name] for name in BASE_METRICS) == compute_base_metrics(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_rows(sample_source, "labels", "doc_id", "quality")
    assert sum(verdicts[doc_id].kept == label for doc_id, label in labels) >= 0.9 * len(
        labels
    )
