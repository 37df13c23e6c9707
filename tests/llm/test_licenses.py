"""Tests for license detection against a naive phrase search and on edited license notices."""

import random
import re

import pytest

from careframe.llm import queries
from careframe.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    Template,
    load_templates,
)
from careframe.llm.licenses import find_licenses
from careframe.llm.words import LETTER_OR_DIGIT
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset


def expected_base_result(doc_id, text):
    words = re.findall(f"{LETTER_OR_DIGIT}+", (text or "").encode().lower().decode())
    phrases = {
        template.label: template.text.lower().split() for template in BASE_PHRASES
    }
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases.items()
        if words[pos : pos + len(phrase)] == phrase
    ]
    first_last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        *first_last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def test_finds_every_base_phrase_occurrence(spark, sample_source, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "public license",
        "gnu",
        "License",
        "MIT",
        "cc",
        "by",
        "apache",
        "MİT",
    ]
    texts = ["-".join(rng.choices(fragments, k=40)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by cc by",
        "cc\xa0by",
        random_text(0, 100_000) + " mit license",
    ]
    rows = [
        (None, "cc by"),
        (-1, "MIT License"),
        *((-n, text) for n, text in enumerate(texts, 1)),
    ]
    rows += read_rows(sample_source, "documents", "doc_id", "text")
    documents = table(spark, DOCUMENTS_SCHEMA, rows + rows[:5]).selectExpr(
        "*", "1 AS words", "2 AS spans"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_labels(spark, tmp_path).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        expected_base_result(*row) for row in rows
    )
    assert all(
        set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in actual
    )
    assert all(row.score == bool(row.labels) for row in actual)
    assert any(row.labels == "cc-by,cc-by-nc" for row in actual)


def test_notice_matching_tolerates_edits_but_not_reordering(spark):
    words = random_text("notice", 40).split()
    edited = [*words[:10], "inserted", "twice", *words[10:25], *words[28:]]
    reordered = [words[pos ^ 4] for pos in range(40)]
    texts = [["before", *edited, "after"], words + words, words[:20], reordered]
    documents = table(spark, DOCUMENTS_SCHEMA, enumerate(map(" ".join, texts)))
    actual = find_licenses(documents, [Template("own", " ".join(words), 0.7)])
    assert [
        list(map(tuple, row.spans)) for row in actual.orderBy("doc_id").collect()
    ] == [
        [(1, 39, 0, "own", 37 / 40)],
        [(0, 39, 0, "own", 1.0), (40, 79, 0, "own", 1.0)],
        [],
        [],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    documents = table(
        spark, DOCUMENTS_SCHEMA, enumerate(notice.text for notice in NOTICES)
    )
    actual = find_licenses(documents).orderBy("doc_id").collect()
    assert [{span.label for span in row.spans} for row in actual] == [
        {n.label} for n in NOTICES
    ]


def test_edited_full_text_score_equals_aligned_word_ratio(spark):
    def make_edited_words(seed):
        rng, words = random.Random(seed), list(original)
        for pos in sorted(rng.sample(range(5, 195, 8), seed), reverse=True):
            words[pos : pos + rng.randrange(4)] = ["new"] * rng.randrange(4)
        return words

    original = [f"w{n}" for n in range(200)]
    rows = [("own", " ".join(original)), (None, "")]
    full_texts = table(spark, "label string, text string", rows)
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, " ".join(make_edited_words(n))) for n in range(20)],
    )
    for doc_id, n_words, (span,) in find_licenses(
        documents, load_templates(full_texts)
    ).collect():
        # The original words are distinct and stay in order, so every remaining one can be aligned.
        n_aligned = len(set(make_edited_words(doc_id)) & set(original))
        assert span == (0, n_words - 1, 0, "own", n_aligned / max(n_words, 200))


def test_spdx_identifiers_map_to_license_families(spark):
    families = {
        "GPL-3.0-or-later": "gpl",
        "LGPL-2.1-only": "lgpl",
        "BSD-3-Clause": "bsd",
    }
    texts = [
        f"// SPDX-License-Identifier: {spdx_id}\nint x;"
        for spdx_id in [*families, "Unheard-Of"]
    ]
    actual = (
        find_licenses(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [[family] for family in families.values()] + [[]]
    assert [[span.label for span in row.spans] for row in actual] == expected


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert find_licenses(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="templates"):
        find_licenses(table(spark, DOCUMENTS_SCHEMA, []), [Template("none", "...")])
