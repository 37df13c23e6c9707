"""The counts by which the quality of a text is judged, taken within its own row by the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW_WORDS = 8

_WHITESPACE = " \t\n\x0b\x0c\r"

# Most of any text in the Latin script, and in none of the classes below.
_PLAIN_TEXT_PATTERN = "[a-z ,.]+"

# Each count of characters with the class that it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_digits": "[0-9]",
    "n_capitals": r"\p{Lu}",
    "n_undecoded": r"[\ufffd\x00-\x08\x0E-\x1F]",
}

# Each count of lines with the pattern that the first and last characters of such a line have.
_LINE_END_CHARACTERS = 3
_LINE_PATTERNS = {
    "n_bullet_lines": r"\A[-*•‣◦▪]\s",
    "n_trailing_off_lines": r"(\.\.\.|…)\z",
}

MEASURES = (
    *(
        "n_words",
        "word_chars",
        "n_distinct_words",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
    *_CHARACTER_CLASSES,
    *_LINE_PATTERNS,
)


def measure_texts(documents: DataFrame, *carried: str) -> DataFrame:
    """Return the ``carried`` columns and the :data:`MEASURES` of each row's whole ``text``.

    Words lie between ASCII white space, and word_chars counts their code points. Lines end at a
    line feed and count only if they have a word; n_dup_lines counts those equal to an earlier one.
    n_repeat_words counts the words in runs of eight that occur more than once, first time included.
    Every count of a null text is 0. Nothing is shuffled.
    """
    words = F.col("_words")
    lines = F.col("_lines")
    spaced = F.col("_text")
    for blank in _WHITESPACE[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    pieces = {
        "_words": F.array_remove(F.split(spaced, " "), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: _trim_line(line) != ""),
        "_rare": F.regexp_replace("_text", _PLAIN_TEXT_PATTERN, ""),
    }
    parts = documents.select(*carried, F.coalesce("text", F.lit("")).alias("_text"))
    parts = parts.withColumns(pieces).withColumn(
        "_ends", F.transform(lines, _extract_line_ends)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": F.col("_repeated"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count("_rare", F.lit(kind))
            for name, kind in _CHARACTER_CLASSES.items()
        },
        **{
            name: F.size(_filter_matching("_ends", pattern))
            for name, pattern in _LINE_PATTERNS.items()
        },
    }
    return _with_repeated_words(parts).select(
        *carried, *(counts[name].cast("long").alias(name) for name in MEASURES)
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _extract_line_ends(line: Column) -> Column:
    starts = (1, -_LINE_END_CHARACTERS)
    return F.concat_ws(
        "_", *(F.substring(_trim_line(line), n, _LINE_END_CHARACTERS) for n in starts)
    )


def _filter_matching(texts: str, pattern: str) -> Column:
    return F.filter(texts, lambda text: text.rlike(pattern))


def _with_repeated_words(parts: DataFrame) -> DataFrame:
    """Add _repeated. Hashes show that most texts repeat nothing; the rest sort their windows."""
    words = F.col("_words")
    ordered = F.col("_ordered")
    starts = F.col("_starts")

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW_WORDS)]

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def has_twin(entry: Column, place: Column) -> Column:
        before, after = (F.get(ordered, place + step)["words"] for step in (-1, 1))
        return (entry["words"] == before) | (entry["words"] == after)

    def until_next(start: Column, place: Column) -> Column:
        return F.least(F.get(starts, place + 1) - start, F.lit(REPEAT_WINDOW_WORDS))

    last_start = F.size(words) - REPEAT_WINDOW_WORDS
    every_start = F.sequence(F.lit(0), last_start)
    hashes = F.transform(every_start, lambda start: F.xxhash64(*window(start)))
    may_repeat = F.when(last_start > 0, F.size(F.array_distinct(hashes)) <= last_start)
    covered = F.aggregate(
        F.transform(starts, until_next), F.lit(0), lambda total, n: total + n
    )
    in_order = F.sort_array(F.transform(every_start, spelled))
    return (
        parts.withColumn("_ordered", F.when(may_repeat, in_order))
        .withColumn("_starts", F.sort_array(F.filter(ordered, has_twin)["start"]))
        .withColumn("_repeated", F.zeroifnull(covered))
    )
