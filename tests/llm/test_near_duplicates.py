"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from careframe.llm import queries, similarity_join
from careframe.llm.chosen_paths import ForestConfig
from careframe.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset


def brute_force_clusters(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, 1))
            if words
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                low, high = sorted((component[left_id], component[right_id]))
                if low != high:
                    component = {
                        n: low if c == high else c for n, c in component.items()
                    }
    return to_multiset((n, len(shingles[n]), c, n == c) for n, c in component.items())


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["the"], [f"new{rng.random()}"]])
    return " ".join(words)


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity_join, "_BLOCK_MEMBERS", 20)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two  WORDS", "two\nwords", "É", "é"]
    texts += [
        apply_random_edits(random_text("crowd", 150), rng.randrange(1, 6), rng)
        for _ in range(300)
    ]
    texts += [
        f"{random_text('boilerplate', 150)} {random_text(n, rng.randrange(8, 30))}"
        for n in range(80)
    ]
    texts += [random_text("copy", 30)] * 200 + [
        random_text("long", 400_000),
        random_text("long", 399_000),
    ]
    texts.append(random_text("chain", 200))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    for pair in range(40):
        texts += [
            random_text(("edge", pair), 104),
            random_text(("edge", pair), 88 + pair % 2),
        ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    documents = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS kept"
    )
    groups = find_near_duplicate_groups(documents, 85).drop("text_hash", "n_rows")
    assert to_multiset(groups) == brute_force_clusters(rows, 85)


def test_sample_data_groups_match_brute_force(spark, sample_source):
    expected = brute_force_clusters(
        read_rows(sample_source, "documents", "doc_id", "text"), 85
    )
    assert to_multiset(queries.near_duplicates(spark, sample_source)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [
        (1, random_text(1, 99), "a"),
        (4, None, "b"),
        (5, None, "c"),
        (None, random_text(1, 99), "d"),
    ]
    duplicates = [
        (1, random_text(1, 99), "a"),
        (2, random_text(1, 90), "e"),
        (3, random_text(1, 99).upper(), "f"),
    ]
    documents = table(
        spark, f"{DOCUMENTS_SCHEMA}, text_hash string", duplicates + expected
    )
    deduplicated = drop_near_duplicates(documents)
    assert (deduplicated.columns, to_multiset(deduplicated)) == (
        documents.columns,
        to_multiset(expected),
    )


def test_duplicate_ids_keep_text_with_smallest_hash(spark):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(1, random_text(n, 20)) for n in range(3)]
    )
    expected = documents.orderBy(F.xxhash64("text")).take(1)
    assert drop_near_duplicates(documents).collect() == expected


def test_tree_count_increases_with_higher_recall_or_lower_threshold():
    assert ForestConfig(1.0).trees() == 1
    assert (
        ForestConfig(0.85, recall=0.9).trees()
        < ForestConfig(0.85).trees()
        < ForestConfig(0.7).trees()
    )
    with pytest.raises(ValueError, match="threshold"):
        ForestConfig(0.1)
