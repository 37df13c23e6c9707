"""Tests for hard-negative mining against brute force, and Strassen multiplication against NumPy."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careframe.llm import vector_grid
from careframe.llm.hard_negatives import MiningRules, mine_hard_negatives
from careframe.llm.strassen import strassen_product
from tests.llm.support import table
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, label int, vector array<double>"


def brute_force_hard_negatives(anchors, candidates, rules):
    def quantize(vector):
        return [math.floor(x * rules.scale) for x in vector]

    candidates = [
        (vec_id, label, quantize(vector)) for vec_id, label, vector in candidates
    ]
    for anchor_id, anchor_label, anchor in anchors:
        anchor = quantize(anchor)
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in candidates
        )
        positives = [
            (-s, vec_id)
            for s, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        for positive_score, positive_id in set(positives[: rules.positives]):
            low, high = (
                rules.min_percent * positive_score,
                rules.max_percent * positive_score,
            )
            negatives = [
                (-s, n)
                for s, n, same_label in ranked
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (negative_score, negative_id) in enumerate(
                negatives[: rules.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def collect_hard_negatives(spark, anchors, candidates, rules=MiningRules()):
    dfs = (table(spark, VECTORS_SCHEMA, rows) for rows in (anchors, candidates))
    return to_multiset(mine_hard_negatives(*dfs, rules))


@given(st.tuples(*[st.integers(0, 21)] * 3), st.sampled_from([9, 2**28, 2**63 - 1]))
def test_strassen_product_matches_matmul_even_on_overflow(shape, max_value):
    rng = np.random.default_rng(sum(shape))
    left, right = (
        rng.integers(-max_value, max_value, dims) for dims in (shape[:2], shape[1:])
    )
    assert np.array_equal(strassen_product(left, right, leaf_side=2), left @ right)


def test_handles_ties_duplicates_and_invalid_rows_across_blocks_stripes_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_grid, "_TILE_ROWS", 16)
    rng = random.Random(0)
    rules = MiningRules(positives=3, negatives=4, scale=2)
    rows = [
        (n, n % 4, [rng.uniform(-2, 2) for _ in range(2 + n % 2)]) for n in range(200)
    ]
    rows += [(-n, n % 2, [1.0, 1.0, 1.0]) for n in range(1, 100)] + rows[:9]
    rows += [
        (300, 0, []),
        (301, 9, [1.0]),
        (302, 8, [1.0]),
        (303, 8, [-1.0]),
        (304, 1, [0.5] * 70),
    ]
    invalid_rows = [
        (None, 0, [9.0]),
        (400, None, [9.0]),
        (401, 0, None),
        (402, 0, [9.0, None]),
    ]
    invalid_rows += [(403, 1, [math.nan]), (404, 1, [1.0, -math.inf])]
    anchors = rows[:12] + rows[200:202] + rows[-5:]
    candidates = table(spark, VECTORS_SCHEMA, rows + invalid_rows).repartition(3)
    actual = mine_hard_negatives(
        table(spark, VECTORS_SCHEMA, anchors + anchors[:1] + invalid_rows).selectExpr(
            "*", "1 AS windows"
        ),
        candidates.selectExpr("*", "1 AS score", "2 AS width"),
        rules,
        block_rows=8,
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_hard_negatives(anchors, rows, rules)
    )


def test_matches_brute_force_with_two_levels_of_strassen_recursion(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (450, 67)).tolist()
    rows = [(n, n % 2, vector) for n, vector in enumerate(vectors)]
    actual = collect_hard_negatives(spark, rows[:141], rows)
    assert actual and actual == to_multiset(
        brute_force_hard_negatives(rows[:141], rows, MiningRules())
    )


def test_large_finite_vectors_are_scored_exactly(spark):
    rows = [
        (0, 0, [1.0, 0.0]),
        (1, 0, [2.0**40, 3e38]),
        (2, 1, [2.0**39, 1e30]),
        (3, 1, [1e30, 0]),
    ]
    assert collect_hard_negatives(spark, rows[:1], rows) == to_multiset(
        [(0, 1, 1, 2, 2**56, 2**55)]
    )
    with pytest.raises(Exception, match="too large for a long"):
        collect_hard_negatives(spark, rows[:1], [*rows, (4, 0, [1e30, 0.0])])


@pytest.mark.parametrize(("n_anchors", "n_candidates"), [(0, 3), (3, 0)])
def test_empty_input_returns_no_rows(spark, n_anchors, n_candidates):
    rows = [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.5])]
    assert not collect_hard_negatives(spark, rows[:n_anchors], rows[:n_candidates])
