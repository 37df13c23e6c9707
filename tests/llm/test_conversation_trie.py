"""Tests for the conversation trie, checked against brute-force prefix enumeration in Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from careframe.llm.conversation_trie import ConversationTrie, conversation_trie
from careframe.llm.queries import summarize_prefix_trie
from careframe.llm.zfast_trie import two_fattest
from careframe.settings import BROADCAST_ROWS
from tests.llm.support import table
from tests.support import HOT_KEY_SETTINGS, to_multiset

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force_summary(conversations):
    """Yield the expected trie summary rows for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, last_text = ids_by_prefix[node], node[-1][1] if node else ""
        leaf_counts[node] += not child_counts[node]
        saved_tokens[node] += (len(conv_ids) - 1) * len(
            re.findall(r"[^\x20\x09-\x0D]+", last_text)
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        counts = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent_conv_id, *counts, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
        if node:
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]


def make_branching_conversations(count):
    """Generate synthetic conversations, each extending a random prefix of an earlier one."""
    rng, chats = random.Random(count), [[]]
    turns = [
        ("user", "go on"),
        ("assistant", "go on"),
        ("user", "no\tthank  you"),
        ("", ""),
    ]
    while len(chats) < count:
        base_chat = rng.choice(chats)
        prefix = base_chat[
            : rng.choice([len(base_chat), rng.randint(0, len(base_chat))])
        ]
        chats.append(prefix + rng.choices(turns, k=rng.choice([0, 1, 2, 9, 20])))
    return dict(zip(rng.sample(range(-50, 1000), count), chats))


def test_two_fattest_matches_brute_force(spark):
    ranges = [(lower, upper) for upper in range(1, 40) for lower in range(upper)]
    result_df = table(spark, "a int, b int", ranges).select(
        "*", two_fattest(F.col("a"), F.col("b"))
    )
    expected = [
        (a, b, max(range(a + 1, b + 1), key=lambda n: n & -n)) for a, b in ranges
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(("path_turns", "is_hot"), [(63, False), (5, True)])
def test_summary_handles_branching_duplicate_and_empty_conversations(
    spark, configure, path_turns, is_hot
):
    if is_hot:
        configure(HOT_KEY_SETTINGS | {BROADCAST_ROWS.name: 0})
    chats = make_branching_conversations(150)
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = table(spark, "conv_id long", [(conv_id,) for conv_id in [*chats, None]])
    summary_df = summarize_prefix_trie(
        table(spark, TURNS_SCHEMA, rows), ids_df, path_turns=path_turns
    )
    assert to_multiset(summary_df) == to_multiset(brute_force_summary(chats))


def test_summary_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    # Synthetic turns. The role/text boundary must be preserved, and long texts differ only at the end.
    long_text = "word " * 300_000
    rows = [
        (1, 0, "user", long_text + "a"),
        (1, None, None, None),
        (2, 5, "", ""),
        (None, 0, "x", "y"),
    ]
    rows += [
        (2, 6, "user", long_text + "b"),
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (4, 0, "a", ":b"),
    ]
    chats = {
        1: [("", ""), ("user", long_text + "a")],
        2: [("", ""), ("user", long_text + "b")],
        3: [("a:", "b")],
        4: [("a", ":b")] * 2,
    }
    turns_df = table(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS depth", "2 AS digest", "3 AS prefix"
    )
    assert to_multiset(summarize_prefix_trie(turns_df)) == to_multiset(
        brute_force_summary(chats)
    )


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    summary_df = summarize_prefix_trie(table(spark, TURNS_SCHEMA, rows)).select(
        "depth", "n_convs"
    )
    assert to_multiset(summary_df) == to_multiset([(0, 2), (1, 2), (2, 2)])


def test_conversations_can_be_reconstructed_from_node_texts(spark):
    chats = {
        conv_id: turns
        for conv_id, turns in make_branching_conversations(30).items()
        if turns
    }
    chats[5000] = [("user", "word " * 300_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = (
        table(spark, TURNS_SCHEMA, rows)
        .replace("", None)
        .selectExpr("*", "1 AS digest", "2 AS node")
    )
    trie = conversation_trie(turns_df)
    node_rows = trie.with_texts(turns_df).collect()
    nodes_by_id = {row.node: row for row in node_rows}

    def reconstruct_turns(node):
        row = nodes_by_id[node]
        return (
            [*reconstruct_turns(row.parent), (row.role, row.text)] if row.depth else []
        )

    assert {
        conv_id: reconstruct_turns(node) for conv_id, node in trie.ends.collect()
    } == chats
    assert len(node_rows) == len(list(brute_force_summary(chats))) < len(rows)


@pytest.fixture(scope="module")
def halves(spark, tmp_path_factory):
    """Return two sets of conversations and the directory holding the first set's saved trie."""
    chats = [
        (conv_id, turns)
        for conv_id, turns in make_branching_conversations(60).items()
        if turns
    ]
    saved_chats = dict(chats[::2])
    new_chats = dict(chats[1::2]) | {5000: [("user", "word " * 300_000)]}
    trie_dir = str(tmp_path_factory.mktemp("trie"))
    conversation_trie(make_turns_df(spark, saved_chats), path_turns=7).save(trie_dir)
    return saved_chats, new_chats, trie_dir


def make_turns_df(spark, chats):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    return (
        table(spark, TURNS_SCHEMA, rows)
        .replace("", None)
        .selectExpr("*", "1 AS exit", "2 AS base")
    )


def test_extending_saved_trie_matches_full_rebuild(spark, halves):
    saved_chats, new_chats, trie_dir = halves
    trie = ConversationTrie.open(spark, trie_dir).extended(
        make_turns_df(spark, new_chats)
    )
    counts_df = trie.nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    assert to_multiset(counts_df) == to_multiset(
        node[:-1] for node in brute_force_summary(saved_chats | new_chats)
    )
    with pytest.raises(ValueError, match="already has conversation 5000"):
        trie.extended(make_turns_df(spark, {5000: [("user", "again")]}))


def test_longest_prefix_lookup_matches_brute_force(spark, halves):
    def count_words(turns):
        return sum(len(text.split()) for _, text in turns)

    saved_chats, new_chats, trie_dir = halves
    saved_prefixes = {
        tuple(turns[:depth])
        for turns in saved_chats.values()
        for depth in range(len(turns) + 1)
    }
    query_chats = new_chats | saved_chats
    expected = []
    for conv_id, turns in query_chats.items():
        depth = max(
            d for d in range(len(turns) + 1) if tuple(turns[:d]) in saved_prefixes
        )
        expected.append(
            (
                conv_id,
                len(turns),
                count_words(turns),
                depth,
                count_words(turns[:depth]),
                depth,
            )
        )
    trie = ConversationTrie.open(spark, trie_dir)
    matches_df = trie.longest_openings(make_turns_df(spark, query_chats)).join(
        trie.nodes["node", "depth"], "node"
    )
    assert to_multiset(matches_df.drop("node")) == to_multiset(expected)
    assert trie.longest_openings(make_turns_df(spark, {})).isEmpty()


def test_empty_trie_accepts_empty_extension_and_matches_no_prefix(spark, tmp_path):
    empty_df = make_turns_df(spark, {})
    single_turn_df = make_turns_df(spark, {1: [("user", "go on")]})
    trie = conversation_trie(empty_df).save(str(tmp_path)).extended(empty_df)
    assert trie.nodes.isEmpty()
    assert to_multiset(trie.longest_openings(single_turn_df)) == to_multiset(
        [(1, 1, 2, 0, 0, None)]
    )


def test_empty_input_produces_no_root_node(spark):
    assert summarize_prefix_trie(table(spark, TURNS_SCHEMA, [])).isEmpty()


def test_empty_trie_has_no_texts(spark):
    empty_df = table(spark, TURNS_SCHEMA, [])
    assert conversation_trie(empty_df).with_texts(empty_df).isEmpty()
