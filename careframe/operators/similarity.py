"""Exact similarity joins on strings within a small edit distance.

Each string gets a fixed number of signatures (blocking keys) such that two similar strings are
guaranteed to share one. An equi-join on signatures then finds every match without a cross join.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.operators.skew import find_hot_keys, join_exploded
from careframe.settings import HOT_KEY_ROWS, fanout_partitions
from careframe.sources.storage import materialize

MAX_EDITS = 2

# Returned by ``levenshtein`` when the distance exceeds its threshold.
_OVER_THRESHOLD = -1

# Two edits affect at most two segments of a string; the other four form its signature.
_NUM_SEGMENTS = 6

# Strings sharing a signature are compared pairwise, so blocks are split well below hot key size.
_BLOCK_SIZE_THRESHOLD = 300

# (first edited segment, second edited segment, first length change, second length change)
_EditPattern = tuple[int, int, int, int]


def match_within_two_edits(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Match strings from two single-column DataFrames within a Levenshtein distance of two.

    Returns each distinct pair as query, known and distance. An edit inserts, deletes or replaces
    one code point. Queries get more signatures than known strings, so pass the smaller table first.
    """
    num_partitions = fanout_partitions(queries.sparkSession)

    def prepare_input(texts: DataFrame, text_col: str) -> DataFrame:
        deduped = materialize(texts.toDF(text_col).dropna().distinct()).repartition(
            num_partitions
        )
        return deduped.withColumns({"signature": F.lit(0), "rest": F.col(text_col)})

    return (
        _find_candidate_pairs(
            prepare_input(queries, "query"), prepare_input(known, "known")
        )
        .withColumn("distance", F.levenshtein("query", "known", MAX_EDITS))
        .where(F.col("distance") != _OVER_THRESHOLD)
        .distinct()
    )


def match_single_typos(typed: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Match fixed-length codes that differ by one substitution or one adjacent transposition.

    Takes two single-column DataFrames of distinct codes, and returns typed, known, is_swap and
    position (the 1-based index of the first difference). A signature is a code with one position
    masked or two adjacent characters sorted, so block size is bounded by the alphabet size.
    """

    def generate_typo_signatures(codes: DataFrame, code_col: str) -> DataFrame:
        code = F.col(code_col)
        position = F.col("position")
        bigram = F.substring(code, position, 2)
        replacement = F.when(
            F.col("is_swap"), F.least(bigram, F.reverse(bigram))
        ).otherwise("?")
        return (
            codes.toDF(code_col)
            .withColumn("is_swap", F.explode(F.lit([False, True])))
            .withColumn("position", F.explode(F.lit(list(range(1, length + 1)))))
            .where(~F.col("is_swap") | (position < length))
            .withColumn("signature", F.overlay(code, replacement, position))
        )

    typo_cols = ["is_swap", "position"]
    pairs = join_exploded(
        generate_typo_signatures(typed, "typed"),
        generate_typo_signatures(known, "known"),
        ["signature", *typo_cols],
    )
    return pairs.where(F.col("typed") != F.col("known")).select(
        "typed", "known", *typo_cols
    )


def _find_candidate_pairs(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Find candidate pairs among strings that match so far and may differ only in ``rest``.

    Strings with a long common substring, such as a company suffix, form oversized blocks. The part
    excluded from the signature must itself be within two edits, so these blocks are split
    recursively by generating signatures for that part.
    """
    queries = _generate_signatures(
        queries, "query", _enumerate_edit_patterns(growth=(-1, 0, 1))
    )
    known = _generate_signatures(known, "known", _enumerate_edit_patterns(growth=(0,)))
    block_threshold = min(_BLOCK_SIZE_THRESHOLD, HOT_KEY_ROWS.value(known.sparkSession))
    hot_keys = find_hot_keys(
        ["signature"], known.where("divisible"), hot_rows=block_threshold
    )
    if not hot_keys:
        return join_exploded(queries, known, ["signature"]).select("query", "known")
    needs_split = hot_keys.matches & F.col("divisible")
    direct_pairs = join_exploded(
        queries.where(~needs_split), known.where(~needs_split), ["signature"]
    )
    refined_pairs = _find_candidate_pairs(
        materialize(queries.where(needs_split).distinct()),
        materialize(known.where(needs_split)),
    )
    return direct_pairs.select("query", "known").unionByName(refined_pairs)


def _enumerate_edit_patterns(growth: tuple[int, ...]) -> list[_EditPattern]:
    """List every pair of segments with every combination of the length changes in ``growth``.

    Patterns for adjacent segments are deduplicated, since only their total length change matters.
    """
    patterns = {}
    for first, second in combinations(range(_NUM_SEGMENTS), MAX_EDITS):
        for growths in product(growth, repeat=MAX_EDITS):
            growth_key = sum(growths) if second == first + 1 else growths
            patterns[first, second, growth_key] = (first, second, *growths)
    return list(patterns.values())


def _generate_signatures(
    texts: DataFrame, text_col: str, patterns: list[_EditPattern]
) -> DataFrame:
    """Return one row per string and edit pattern.

    The unedited segments are hashed into ``signature``, and the edited ones become ``rest``.
    """
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in patterns)
    pattern_cols = ["first", "second", "first_growth", "second_growth"]
    exploded = texts.withColumn("size", F.length("rest")).select(
        "*", F.inline(F.expr(f"array({patterns_sql})")).alias(*pattern_cols)
    )
    first, second, first_growth, second_growth = map(F.col, pattern_cols)
    known_size = F.col("size") - first_growth - second_growth

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * known_size / _NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        get_offset(first),
        get_offset(first + 1) + first_growth,
        get_offset(second) + first_growth,
        get_offset(second + 1) + first_growth + second_growth,
        F.col("size"),
    ]

    def slice_rest(start: int, end: int) -> Column:
        return F.substring("rest", offsets[start] + 1, offsets[end] - offsets[start])

    unedited_parts = [slice_rest(0, 1), slice_rest(2, 3), slice_rest(4, 5)]
    edited_text = F.when(second == first + 1, slice_rest(1, 4)).otherwise(
        F.concat(slice_rest(1, 2), slice_rest(3, 4))
    )
    edited_size = (
        get_offset(first + 1)
        - get_offset(first)
        + get_offset(second + 1)
        - get_offset(second)
    )
    return exploded.select(
        text_col,
        F.xxhash64("signature", known_size, first, second, *unedited_parts).alias(
            "signature"
        ),
        edited_text.alias("rest"),
        (edited_size > MAX_EDITS).alias("divisible"),
    )
