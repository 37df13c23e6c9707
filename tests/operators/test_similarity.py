"""Compare similarity joins with a brute-force reference, using synthetic strings and typos."""

import random
from itertools import product

import pytest

from careframe.operators.similarity import match_single_typos, match_within_two_edits
from tests.support import to_multiset

ALPHABET = "abcéø𝒵"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        inserted, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(ALPHABET) * inserted + text[pos + removed :]
    return text


def make_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def assert_finds_all_pairs(spark, queries, references):
    pairs = product(set(queries), set(references))
    candidates = (pair for pair in pairs if abs(len(pair[0]) - len(pair[1])) <= 2)
    expected = [
        (*pair, distance)
        for pair in candidates
        if (distance := edit_distance(*pair)) <= 2
    ]
    matches_df = match_within_two_edits(
        make_text_df(spark, [*queries, None]), make_text_df(spark, references * 2)
    )
    assert to_multiset(matches_df) == to_multiset(expected)


@pytest.mark.parametrize("seed", range(2))
def test_matches_strings_of_varying_length(spark, seed):
    rng = random.Random(seed)
    references = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in [*range(27), *range(9), 120]
    ]
    assert_finds_all_pairs(
        spark, [add_typos(rng, text) for text in references * 25], references
    )


def test_matches_strings_when_common_suffix_causes_skew(spark, hot_keys):
    rng = random.Random(0)
    prefixes = ["".join(rng.choices(ALPHABET, k=6)) for _ in range(50)]
    suffix = "-medicalgroup"
    references = [prefix + suffix for prefix in prefixes]
    queries = [add_typos(rng, prefix) + suffix for prefix in prefixes * 3]
    assert_finds_all_pairs(
        spark, queries + [add_typos(rng, text) for text in references], references
    )


def test_finds_all_single_substitutions_and_adjacent_transpositions(spark):
    codes = ["".join(digits) for digits in product("019", repeat=4)]
    expected = []
    for query, reference in product(codes, codes):
        mismatches = [pos for pos in range(4) if query[pos] != reference[pos]]
        is_swap = (
            len(mismatches) == 2
            and mismatches[1] - mismatches[0] == 1
            and sorted(query) == sorted(reference)
        )
        if len(mismatches) == 1 or is_swap:
            expected.append((query, reference, is_swap, mismatches[0] + 1))
    codes_df = make_text_df(spark, codes)
    assert to_multiset(match_single_typos(codes_df, codes_df, 4)) == to_multiset(
        expected
    )
