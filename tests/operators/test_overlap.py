"""Tests for the overlap operators against a brute-force comparison of all pairs."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from careframe.functions.dates import Span
from careframe.operators.overlap import (
    Ranges,
    aggregate_overlapping,
    flag_overlapping,
    join_overlapping,
)
from careframe.operators.spans import with_distinct_count_weights
from tests.support import to_multiset, day


def random_ranges(seed, n_rows=70):
    """Generate (id, key, start, end) rows with short, reversed, multi-year or incomplete ranges."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        start = rng.choice([0, 0, 1024, -20_000]) + rng.randrange(40)
        end = start + rng.choice([0, 0, 1, 7, 8, 20, -1, -9, 1100, 30_000])
        start, end = (
            None if rng.random() < 0.12 else day(value) for value in (start, end)
        )
        key = rng.choice([1, 1, 1, 1, None, None, *range(2, 9)])
        rows.append((row_id, key, start, end))
    return rows


def side(spark, prefix, rows, null_end="never", key_type="long"):
    schema = f"{prefix}_id int, key {key_type}, {prefix}_start date, {prefix}_end date"
    span = Span(f"{prefix}_start", f"{prefix}_end", null_end)
    return Ranges(spark.createDataFrame(rows, schema), span)


def matches(row, others, null_end="never", other_null_end="never"):
    def get_bounds(row, null_end_mode):
        return (
            row[2],
            row[3]
            or {"never": None, "point": row[2], "open": dt.date.max}[null_end_mode],
        )

    def overlaps(other):
        (start, end), (other_start, other_end) = get_bounds(row, null_end), get_bounds(
            other, other_null_end
        )
        is_complete = None not in (row[1], start, end, other_start, other_end)
        return (
            is_complete
            and row[1] == other[1]
            and start <= other_end
            and other_start <= end
        )

    return [other[0] for other in others if overlaps(other)]


@pytest.mark.parametrize("readings", [("never", "point"), ("open", "open")])
def test_join_preserves_unmatched_and_duplicate_rows(spark, both_routes, readings):
    left = random_ranges(1) + random_ranges(1, 9)
    right = random_ranges(2) + random_ranges(2, 9)
    joined_df = join_overlapping(
        side(spark, "a", left, readings[0]),
        side(spark, "b", right, readings[1], key_type="int"),
        key="key",
    )
    expected = [
        (row[0], match_id)
        for row in left
        for match_id in matches(row, right, *readings) or [None]
    ]
    assert to_multiset(joined_df.select("a_id", "b_id")) == to_multiset(expected)


def test_multiway_join_returns_every_combination_of_matches(spark, both_routes):
    left = random_ranges(3)
    second = random_ranges(4)
    third = random_ranges(5)
    sides = side(spark, "a", left), side(spark, "b", second), side(spark, "c", third)
    expected = [
        (row[0], *combination)
        for row in left
        for combination in product(
            matches(row, second) or [None], matches(row, third) or [None]
        )
    ]
    assert to_multiset(
        join_overlapping(*sides, key="key").select("a_id", "b_id", "c_id")
    ) == to_multiset(expected)


def test_flags_rows_with_any_overlap(spark, both_routes):
    left = random_ranges(6)
    second = random_ranges(7, 30)
    third = random_ranges(8, 30)
    ranges_by_flag = {
        "in_b": side(spark, "b", second),
        "in_c": side(spark, "c", third, "point"),
    }
    expected = [
        (
            *row,
            bool(matches(row, second)),
            bool(matches(row, third, other_null_end="point")),
        )
        for row in left
    ]
    assert to_multiset(
        flag_overlapping(side(spark, "a", left), ranges_by_flag, key="key")
    ) == to_multiset(expected)


def test_aggregates_are_null_without_a_match(spark, both_routes):
    left = random_ranges(9)
    right = random_ranges(10) * 2
    totals_df = aggregate_overlapping(
        side(spark, "a", left),
        side(spark, "b", right),
        key="key",
        measures={"total": F.sum("b_id")},
        fold={"b_id": F.sum("b_id")},
    )
    expected = [
        (*row, sum(match_ids) if (match_ids := matches(row, right)) else None)
        for row in left
    ]
    assert to_multiset(totals_df) == to_multiset(expected)


def test_weights_count_an_id_with_several_ranges_once(spark):
    left = random_ranges(11)
    right = [(row_id % 6, *rest) for row_id, *rest in random_ranges(12, 200)]
    counts_df = aggregate_overlapping(
        side(spark, "a", left),
        with_distinct_count_weights(side(spark, "b", right), "key", "b_id"),
        key="key",
        measures={"ids": F.sum("weight")},
        fold={"weight": F.sum("weight")},
    )
    expected = [(row[0], len(set(matches(row, right)))) for row in left]
    assert to_multiset(counts_df.select("a_id", "ids").fillna(0)) == to_multiset(
        expected
    )


def test_hot_key_on_both_sides_avoids_pairwise_comparison(spark):
    """Comparing all ten billion pairs would take many minutes."""

    def make_hot_key_ranges(name):
        start = F.date_add(F.lit(day(1)), (F.col("id") % 500).cast("int"))
        df = spark.range(100_000).select(
            F.col("id").alias(f"{name}_id"), start.alias(name)
        )
        return Ranges(df.withColumn("key", F.lit(1)), Span.day(name))

    min_ids_df = aggregate_overlapping(
        make_hot_key_ranges("a"),
        make_hot_key_ranges("b"),
        key="key",
        measures={"low": F.min("b_id")},
        fold={"b_id": F.min("b_id")},
    )
    assert min_ids_df.where(F.col("low") == F.col("a_id") % 500).count() == 100_000


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_id"):
        join_overlapping(side(spark, "a", []), side(spark, "a", []), key="key")
