"""Tests for text folding and matching on synthetic insults, and the trained lexicon on held-out data."""

import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careframe.llm import lexicon_training, queries
from careframe.llm.folding import fold_texts
from careframe.llm.lexicon_training import train_lexicon
from careframe.llm.toxicity import Lexicon, drop_toxic, with_toxicity
from careframe.sources.extracts import Relocated
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon({"trash": 50.0, "idiot*": 60.0, "shut up": 45.0})


def score(text, lexicon=LEXICON):
    return lexicon.score(*fold_texts([text]))


def brute_force_score(words, lexicon=LEXICON):
    """Score folded words by checking every term and exception at every position."""

    def find_spans(phrase):
        *leading_words, last_word = phrase.split()
        for start in range(len(words) - len(leading_words)):
            word = words[start + len(leading_words)]
            last_matches = (
                word.startswith(last_word[:-1])
                if last_word.endswith("*")
                else word == last_word
            )
            if (
                last_matches
                and words[start : start + len(leading_words)] == leading_words
            ):
                yield start, start + len(leading_words)

    exception_spans = [
        span for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    total_weight = sum(
        weight
        for term, weight in lexicon.weights.items()
        for start, end in find_spans(term)
        if not any(
            span_start <= start and end <= span_end
            for span_start, span_end in exception_spans
        )
    )
    return 1 / (1 + math.exp(-lexicon.bias - total_weight / math.sqrt(len(words) + 50)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("trash trashy can bags idiot idiots proof shut up x".split())
    )
)
def test_automaton_score_matches_brute_force(words):
    assert score(", ".join(words)) == pytest.approx(brute_force_score(words))


# Intentionally obfuscated: Cyrillic homoglyphs, full-width letters, a zero-width joiner, accents, digits.
@pytest.mark.parametrize(
    "disguised", ["іdіоts", "ＩＤＩＯＴＳ", "id\u200diots", "ídïóts", "1d!07$x"]
)
def test_detects_obfuscated_terms(disguised):
    assert score(f"you {disguised}!") == score("you idiots") > 0.5


def test_numbers_and_leading_or_trailing_symbols_are_not_folded_to_letters():
    assert fold_texts(["455 h4x0r", "@name, hey!!", "", "?"]) == [
        " 455 haxor ",
        " name hey ",
        " ",
        " ",
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("a1$!@ \u0301")))
def test_texts_are_folded_independently_of_each_other(texts):
    assert fold_texts(texts) == [fold_texts([text])[0] for text in texts]


def test_terms_match_whole_words_outside_exception_phrases():
    assert score("Shut... UP") > 0.5 and score("you trash, see the trash can") > 0.5
    assert score("a Trash-can, trash bags, ultrashort, idiot-proof") == score("") < 0.01


def test_score_decreases_with_text_length_and_increases_with_match_count():
    padding = random_text(0, 400)
    assert score(f"trash {padding}") < 0.5 < score(f"trash trash trash {padding}")


def test_edge_case_rows_keep_their_columns_and_long_texts_are_not_truncated(spark):
    clean_rows = [
        (n, text, "own")
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    ]
    toxic_row = (9, random_text(0, 400_000) + " trash" * 200, "own")
    documents_df = table(
        spark, f"{DOCUMENTS_SCHEMA}, score string", [*clean_rows, toxic_row]
    )
    expected = [
        (n, brute_force_score(fold_texts([t or ""])[0].split()))
        for n, t, _ in [*clean_rows, toxic_row]
    ]
    assert to_multiset(
        with_toxicity(documents_df, LEXICON).drop("text")
    ) == to_multiset(expected)
    assert to_multiset(drop_toxic(documents_df, LEXICON)) == to_multiset(clean_rows)
    assert drop_toxic(
        with_toxicity(table(spark, DOCUMENTS_SCHEMA, []), LEXICON), LEXICON
    ).isEmpty()


def test_near_duplicate_toxic_documents_do_not_make_neutral_words_toxic(spark):
    def make_text(doc_id):
        return random_text(doc_id, 60, 300) + (
            " wombat numbat" if doc_id % 5 == 0 else ""
        )

    duplicated_text = "quince medlar wombat numbat " + random_text("copied", 60, 300)
    rows = [(n, make_text(n)) for n in range(300)]
    rows += [
        (n, f"{duplicated_text} {random_text(n, n % 2)}") for n in range(300, 1300, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [(None, 1), (1, None), (-1, 0)]
    documents_df = table(spark, DOCUMENTS_SCHEMA, [*rows, (-1, None)])
    lexicon = train_lexicon(documents_df, table(spark, LABELS_SCHEMA, labels))
    assert all(
        (score(make_text(n), lexicon) > 0.5) == (n % 5 == 0) for n in range(2000, 2100)
    )
    assert score("quince medlar", lexicon) < 0.1


def test_learns_all_terms_over_multiple_steps_despite_shared_footer(spark, monkeypatch):
    def make_text(doc_id):
        sampled_insults = random.Random(doc_id).choices(
            insults, k=3 * (doc_id % 5 == 0)
        )
        return " ".join(
            [random_text(doc_id, 40), *sampled_insults, random_text("footer", 150)]
        )

    monkeypatch.setattr(lexicon_training, "_TERMS_PER_STEP", 8)
    insults = [f"{letter}ombat" for letter in "bcdfghjklmnpqrstvwxy"]
    # The first id has both labels, and so counts as toxic.
    labels_df = table(
        spark, LABELS_SCHEMA, [(0, 0), *((n, int(n % 5 == 0)) for n in range(1000))]
    )
    lexicon = train_lexicon(
        table(spark, DOCUMENTS_SCHEMA, [(n, make_text(n)) for n in range(1000)]),
        labels_df,
    )
    assert {folded.strip() for folded in fold_texts(insults)} <= set(lexicon.weights)
    assert all(
        (score(make_text(n), lexicon) > 0.5) == (n % 5 == 0) for n in range(1000, 1500)
    )


def test_conflicting_labels_resolve_to_toxic(spark):
    rows = [(n, random_text(n, 30) + " wombat" * (n < 10)) for n in range(100)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, 0) for n in range(100)] + [(n, 1) for n in range(10)]
    )
    assert set(
        train_lexicon(table(spark, DOCUMENTS_SCHEMA, rows), labels_df).weights
    ) == {"wombat"}


def test_held_out_labels_do_not_leak_into_training(spark, sample_source, tmp_path):
    labels = read_rows(sample_source, "labels", "doc_id", "toxic")
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, toxic in labels
    ]
    table(spark, LABELS_SCHEMA, flipped_labels).write.parquet(f"{tmp_path}/labels")
    flipped_source = Relocated(sample_source, {"labels": f"{tmp_path}/labels"})
    before, after = (
        queries.train_toxicity_lexicon(spark, source)
        for source in (sample_source, flipped_source)
    )
    assert flipped_labels != labels and before.weights and after == before


@pytest.mark.parametrize("labels", [[], [(3, 1)]])
def test_learns_nothing_without_both_label_classes(spark, labels):
    documents_df = table(spark, DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS))
    assert (
        score("x", train_lexicon(documents_df, table(spark, LABELS_SCHEMA, labels)))
        < 0.5
    )


def test_held_out_sample_documents_meet_f1_threshold(spark, sample_source):
    labels = dict(read_rows(sample_source, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_source).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = to_multiset(
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )
