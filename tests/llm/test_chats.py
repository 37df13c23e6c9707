"""Tests for conversation reconstruction from synthetic event logs, checked against sequential replay."""

import random
from collections import defaultdict

from careframe.llm.chat_format import format_chats, parse_turns, extract_loss_text
from careframe.llm.chat_log import reconstruct_messages
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import to_multiset, to_tuples, nulls_first_key, physical_plan

EVENTS_SCHEMA = "conv_id long, turn int, message_id int, seq long, kind string, role string, text string"
EVENT_KINDS = ["delta"] * 6 + [
    "message",
    "edit",
    "regenerate",
    "delete",
    "typing",
    None,
]


def replay_events(events):
    messages = {}
    for *key, _, kind, role, text in sorted(
        set(events), key=lambda e: nulls_first_key(*e[:4])
    ):
        if kind not in ("typing", None):
            old_role, old_text, deleted = messages.get(tuple(key), ("", "", False))
            if kind != "delta":
                old_text, deleted = "", kind == "delete"
            messages[tuple(key)] = role or old_role, old_text + (text or ""), deleted
    positions = defaultdict(int)
    for (conv_id, _, _), (role, text, deleted) in messages.items():
        if not deleted:
            positions[conv_id] += 1
            yield conv_id, positions[conv_id], role, text


def test_reconstructs_final_messages_from_out_of_order_events(spark, both_routes):
    rng = random.Random(0)
    key_choices = [1] * 30 + [None, *range(2, 40)], [None, *range(6)], [None, 1]
    payload_choices = (
        EVENT_KINDS,
        ["user", "assistant", None],
        [None, "", "a", "bc", "😀"],
    )
    events = [
        (*map(rng.choice, key_choices), seq, *map(rng.choice, payload_choices))
        for seq in [None, *rng.sample(range(-9000, 9000), 400)]
    ]
    events_df = table(spark, EVENTS_SCHEMA, events + events[:50]).selectExpr(
        "*", "1 AS position", "2 AS change"
    )
    assert to_multiset(reconstruct_messages(events_df)) == to_multiset(
        replay_events(events)
    )


def test_delta_is_applied_last_when_sequence_numbers_tie(spark):
    changes = [("delta", "!"), ("edit", "b"), ("edit", "a")]
    events_df = table(
        spark,
        EVENTS_SCHEMA,
        [(1, 1, 1, 5, kind, "user", text) for kind, text in changes],
    )
    assert reconstruct_messages(events_df).first().text == "b!"


def test_format_chats_renders_text_and_loss_mask(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Hi 😀"),
        (1, 1, 0, 2, "delta", "assistant", "wrong"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "##"),
        (1, 1, 0, 5, "delta", None, "# ok"),
    ]
    chats_df = format_chats(table(spark, EVENTS_SCHEMA, events))
    expected_text = "### user: Hi 😀</turn>\n### assistant: \\h ok</turn>\n"
    assert physical_plan(chats_df).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(chats_df)
    assert to_tuples(chats_df) == [(1, 0, 2, expected_text, [(37, 5)])]


def test_arbitrary_texts_and_roles_round_trip_across_parts(spark):
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        "\\",
        "h",
        "b",
        "e",
        "c",
        "</turn>",
        "</turn>\n",
        "### user: ",
        ": ",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "long " * 500_000]
    turns = [(rng.choice(["assistant", None, *texts[:3]]), text) for text in texts]
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    parts_df = format_chats(table(spark, EVENTS_SCHEMA, events), part_turns=50).orderBy(
        "part"
    )
    parsed_rows = parts_df.select(
        parse_turns("text"), extract_loss_text("text", "loss_spans")
    ).collect()
    assert [len(part) for part, _ in parsed_rows] == [50] * 6 + [8]
    expected = [(role or "", text or "") for role, text in turns]
    assert [tuple(turn) for part, _ in parsed_rows for turn in part] == expected
    assistant_text = "".join(text for role, text in expected if role == "assistant")
    assert "".join(loss_text for _, loss_text in parsed_rows) == assistant_text


def test_empty_event_log_returns_no_conversations(spark):
    assert format_chats(table(spark, EVENTS_SCHEMA, [])).isEmpty()
