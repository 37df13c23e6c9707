r"""Render conversations as training text with a loss mask, and parse that text back into turns.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Delimiters inside roles
and message text are escaped so that content cannot be mistaken for a turn boundary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column
from careframe.llm.chat_log import reconstruct_messages

_START, _AFTER_ROLE, _END = "### ", ": ", "</turn>\n"

# Escape backslashes first so that every backslash in the output starts an escape sequence.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}


def format_chats(
    events: DataFrame, part_turns: int = 256, loss_role: str = "assistant"
) -> DataFrame:
    """Rebuild messages with :func:`reconstruct_messages` and render each conversation.

    Returns conv_id, part (0-based), n_turns, text and loss_spans. Conversations are split into
    parts of at most ``part_turns`` turns so that row size does not grow with conversation length.
    Concatenating the parts in order gives the full text.

    loss_spans holds the 0-based offset and length, in code points, of each message from
    ``loss_role``, including empty ones. Long messages are never truncated. A conversation whose
    messages were all deleted produces no rows.
    """
    window = Window.partitionBy("conv_id", "part").orderBy("position")
    header = F.concat(F.lit(_START), _escape("role", _ROLE_ESCAPES), F.lit(_AFTER_ROLE))
    turns = (
        reconstruct_messages(events)
        .withColumn("part", F.floor((F.col("position") - 1) / part_turns))
        .withColumns({"head": header, "body": _escape("text", _TEXT_ESCAPES)})
        .withColumn("length", F.length("body").cast("long"))
        .withColumn(
            "end", F.sum(F.length("head") + F.col("length") + len(_END)).over(window)
        )
    )
    rendered = F.struct("position", F.concat("head", "body", F.lit(_END)).alias("text"))
    span = F.struct(
        (F.col("end") - len(_END) - F.col("length")).alias("start"), "length"
    )
    return turns.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.concat_ws("", F.sort_array(F.collect_list(rendered))["text"]).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse rendered text into an array of unescaped (role, text) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(_START) + 1)), _AFTER_ROLE, 2)
        return F.struct(
            _unescape(role_and_text[0], _ROLE_ESCAPES).alias("role"),
            _unescape(role_and_text[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, _END), ""), parse_turn)


def extract_loss_text(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract and unescape the text of each loss span, then concatenate without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substr(text, span["start"] + 1, span["length"]), _TEXT_ESCAPES
        )

    return F.concat_ws("", F.transform(loss_spans, extract_span))


def _escape(text: ColumnOrName, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(as_column(text), F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
