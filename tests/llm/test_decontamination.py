"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careframe.llm import queries
from careframe.llm.benchmark_shards import BenchmarkShards, LeakLimits
from careframe.llm.decontamination import decontaminate, with_leaks
from careframe.llm.suffix_automaton import ItemAutomaton
from careframe.llm.words import LETTER_OR_DIGIT, NOT_WHITESPACE, split_words
from careframe.sources import storage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    random_text,
    table,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"
SHORT_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=5
)


def extract_words(text, char_class=LETTER_OR_DIGIT):
    return re.findall(f"{char_class}+", (text or "").encode().lower().decode())


def occurrences(text, items, limits):
    """Return (item_id, start, stop) for each benchmark n-gram match in the text, using word offsets."""
    words, matches = extract_words(text), set()
    for item_id, item in items:
        item = extract_words(item)
        ngram_size = limits.window_words(len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        starts = (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        )
        matches |= {(item_id, start, start + ngram_size) for start in starts}
    return matches


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ1 \n\x0b\x1c_-É中😀")),
    st.sampled_from([LETTER_OR_DIGIT, NOT_WHITESPACE]),
)
def test_split_words_matches_regex_tokenization(texts, characters):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:], characters)
    words = [
        word.decode() for word in tokenized.distinct.take(tokenized.codes).to_pylist()
    ]
    actual = [
        words[start:stop] for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert actual == [extract_words(text, characters) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    SHORT_TEXTS_STRATEGY,
    SHORT_TEXTS_STRATEGY,
    st.integers(1, 5),
    st.sampled_from([0.5, 1.0]),
)
def test_automaton_finds_all_benchmark_ngram_matches(items, texts, max_words, coverage):
    limits = LeakLimits(max_words, coverage)
    item_words = split_words(pa.array(items, pa.string()), LETTER_OR_DIGIT)
    text_words = split_words(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
    automaton = ItemAutomaton(item_words, limits.window_words)
    matches = [set() for _ in texts]
    for text_index, offset, segment in automaton.stretches(text_words):
        for ngram, start, stop, _ in automaton.occurrences(segment):
            matches[text_index] |= {
                (item_id, offset + start, offset + stop)
                for item_id in automaton.items_with(ngram)
            }
    assert matches == [
        occurrences(text, list(enumerate(items)), limits) for text in texts
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_edge_case_leaks_match_brute_force_regardless_of_sharding(spark, shard_bytes):
    limits = LeakLimits(max_words=6, shard_bytes=shard_bytes)
    rng = random.Random(0)
    items = [(n, random_text(n, rng.randrange(5, 14), 3)) for n in range(5, 13)]
    items += [items[0], (20, None), (21, "?!"), (None, "really"), (22, "DONE")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(("text", n), 60, 3) for n in range(20)),
        random_text(0, 30_000, 3),
    ]
    rows = [*enumerate(texts), (None, texts[8]), (8, texts[8])]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "1 AS leaks")
    result_rows = with_leaks(
        documents_df, table(spark, ITEMS_SCHEMA, items), limits
    ).collect()
    assert to_multiset(row[:2] for row in result_rows) == to_multiset(rows)
    for _, text, leaks in result_rows:
        expected = occurrences(text, items, limits)
        matched_positions = sorted(
            {position for _, start, stop in expected for position in range(start, stop)}
        )
        assert [
            position for span in leaks.spans for position in range(*span)
        ] == matched_positions
        assert (leaks.n_words, leaks.n_hit) == (
            len(extract_words(text)),
            len(matched_positions),
        )
        assert leaks.item_ids == sorted(
            {str(item_id) for item_id, _, _ in expected if item_id}
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 50])
def test_removes_contaminated_spans_and_drops_unrecoverable_documents(
    spark, shard_bytes
):
    item = random_text("item", 14)
    other_words = random_text("other", 10).split()
    filler = random_text("filler", 40)
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, item), (2, " ".join(other_words))])
    nested_leak_text = " ".join([filler, *other_words[:5], item, *other_words[5:]])
    clean_rows = [
        (1, filler, 7),
        (1, filler, 7),
        (2, None, 7),
        (None, random_text("item", 9), 7),
    ]
    contaminated_rows = [
        (3, f"Voilà: {item.upper()}. {filler}", 7),
        (4, f"{item} end", 7),
        (5, nested_leak_text, 7),
    ]
    documents_df = table(
        spark, f"{DOCUMENTS_SCHEMA}, leaks int", clean_rows + contaminated_rows
    )
    decontaminated_df = decontaminate(
        documents_df, benchmark_df, LeakLimits(shard_bytes=shard_bytes)
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        [*clean_rows, (3, f"Voilà: . {filler}", 7)]
    )
    assert (
        with_leaks(documents_df.where("doc_id = 3"), benchmark_df)
        .first()
        .leaks.longest_match
        == 14
    )


def test_sharded_run_matches_single_shard_without_persisting_clean_documents(
    spark, tmp_path, monkeypatch
):
    items = [(n, random_text(("item", n), 12)) for n in range(10)]
    rows = [
        (n, f"{random_text(n, 40)} {items[n][1]} {items[9 - n][1]}") for n in range(6)
    ]
    rows += [(n, f"spotless {random_text(n, 40)}") for n in range(6, 30)] + rows[:1]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows)
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    expected = to_multiset(decontaminate(documents_df, benchmark_df))
    limits = LeakLimits(shard_bytes=60)

    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    assert len(BenchmarkShards.build(benchmark_df, limits).numbers) >= 10
    assert (
        to_multiset(decontaminate(documents_df.coalesce(1), benchmark_df, limits))
        == expected
        != to_multiset(rows)
    )
    persisted_text = " ".join(
        str(pq.read_table(path).to_pylist()) for path in tmp_path.rglob("*.parquet")
    )
    assert rows[0][1] in persisted_text and "spotless" not in persisted_text


def test_short_item_is_counted_but_not_removed_below_min_words(spark):
    rows = [(1, "No, no."), (2, "There is no harm.")]
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "No.")])
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows)
    assert to_multiset(
        with_leaks(documents_df, benchmark_df).select("leaks.n_hit")
    ) == to_multiset([(2,), (1,)])
    assert to_multiset(
        decontaminate(documents_df, benchmark_df, LeakLimits(min_words=5))
    ) == to_multiset(rows)


def test_empty_benchmark_leaves_documents_unchanged(spark):
    documents_df = table(spark, DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS))
    assert to_multiset(
        decontaminate(documents_df, table(spark, ITEMS_SCHEMA, []))
    ) == to_multiset(enumerate(EDGE_CASE_TEXTS))


def test_benchmark_leaks_matches_reference_sql_on_sample_data(spark, sample_source):
    assert_matches_reference_sql(
        spark, queries.benchmark_leaks, sample_source, "documents", "benchmark"
    )
