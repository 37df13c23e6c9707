"""Reconstruct conversation messages from a log of streamed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.operators.ordering import OrderedGroups, Position

# Event kinds. A delta appends to the message text; all other kinds overwrite it.
DELTA = "delta"
MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]

# Two-stage aggregation: merge within buckets of 2**_RUN_BITS sequence numbers, then across them.
_RUN_BITS = 12


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Reduce an event log to the conv_id, position (1-based), role and text of each final message.

    Each event has a message key (conv_id, turn, message_id), which also orders messages within a
    conversation; an integer ``seq``, which orders the events; and kind, role and text columns.
    ``message``, ``edit`` and ``regenerate`` set the text, ``delta`` appends to it, and ``delete``
    removes the message until its text is set again. The latest non-null role is used.

    Each conversation is shuffled once. Very large conversations are instead partitioned by message
    and sequence bucket, so no task collects more than one bucket or one message's merged buckets.

    A null text or role is treated as empty. Null keys are valid and sort first. Events with a null
    or unknown kind are ignored, and redelivered events are deduplicated. Ties on seq are broken by
    applying deltas last, then by ascending text. Extra columns are ignored, and empty input
    produces no rows.
    """
    is_known_kind = F.col("kind").isin(DELTA, MESSAGE, EDIT, REGENERATE, DELETE)
    changes = events.where(is_known_kind).select(
        *_MESSAGE_KEY,
        _build_change_struct(
            seq=F.col("seq").cast("long"),
            appends=F.col("kind") == DELTA,
            deletes=F.col("kind") == DELETE,
            text=F.coalesce("text", F.lit("")),
            role=F.col("role"),
        ),
    )
    conversations = OrderedGroups.of(events, _MESSAGE_KEY[:1], _MESSAGE_KEY[1:])
    return conversations.run_steps(changes, _build_final_messages)


def _build_final_messages(
    changes: DataFrame, conversations: OrderedGroups
) -> DataFrame:
    merged_buckets = _merge_changes(changes, F.shiftright("change.seq", _RUN_BITS))
    messages = _merge_changes(merged_buckets).where(~F.col("change.deletes"))
    return conversations.annotate(messages, position=Position()).select(
        "conv_id",
        "position",
        F.coalesce("change.role", F.lit("")).alias("role"),
        "change.text",
    )


def _merge_changes(changes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge changes into one equivalent change per message key and ``extra_keys``."""
    sorted_changes = F.sort_array(F.collect_set("change")).alias("history")
    history = F.col("history")
    # 1-based position of the last overwrite, counted from the end; 0 if every change appends.
    last_overwrite_pos = F.array_position(F.reverse(history["appends"]), False).cast(
        "int"
    )
    start_pos = F.when(F.col("live") > 0, -F.col("live")).otherwise(1)
    return (
        changes.groupBy(*_MESSAGE_KEY, *extra_keys)
        .agg(sorted_changes)
        .withColumn("live", last_overwrite_pos)
        .select(
            *_MESSAGE_KEY,
            _build_change_struct(
                seq=history[0]["seq"],
                appends=F.col("live") == 0,
                deletes=F.element_at(history, start_pos)["deletes"],
                text=F.concat_ws(
                    "", F.slice(history["text"], start_pos, F.size(history))
                ),
                role=F.try_element_at(F.array_compact(history["role"]), F.lit(-1)),
            ),
        )
    )


def _build_change_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "change"
    )
