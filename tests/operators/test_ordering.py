"""Tests for range-partitioned windows and ranks against Spark's native single-task windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from careframe.operators.ordering import (
    Next,
    OrderedGroups,
    Position,
    Previous,
    RunningSum,
)
from careframe.operators.ranking import assign_tiers, cumulative_share, rank_rows
from tests.support import to_multiset, day


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None] * 5 + ['"quoted", \\ and ü'] * 5 + list("abcdefghij")
    values = [None, None, None, -5, 0, 3, 3, 8]
    days = [None, 1, 1, 1, 2, 9]
    data = [
        (rng.choice(keys), day(rng.choice(days)), row_id, rng.choice(values))
        for row_id in range(200)
    ]
    return spark.createDataFrame(data, "key string, day date, id int, value int")


@pytest.mark.parametrize("keys", [["key"], ["key", "day"], []])
def test_range_partitioned_measures_match_native_windows(rows, hot_keys, keys):
    order_by = [column for column in ("day", "id") if column not in keys]
    groups = OrderedGroups.of(rows, keys, order_by)
    assert len(groups.cuts) > 5
    result_df = groups.annotate(
        rows,
        position=Position(),
        total=RunningSum("value"),
        before=Previous("value"),
        after=Next("value"),
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    measures = F.row_number(), F.sum("value"), F.lag("value"), F.lead("value")
    assert to_multiset(result_df) == to_multiset(
        rows.select("*", *(measure.over(window) for measure in measures))
    )


def test_range_boundaries_from_another_dataframe_give_same_result(rows, hot_keys):
    subset_df = rows.where(F.col("value") == 8)
    result_df = OrderedGroups.of(rows, ["key"], ["id"]).annotate(
        subset_df, after=Next("id")
    )
    next_id = F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    assert to_multiset(result_df) == to_multiset(subset_df.select("*", next_id))


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_and_tiers_match_native_windows(rows, both_routes, keys):
    value_window = Window.partitionBy(*keys).orderBy(F.desc("value"))
    tie_break_window = Window.partitionBy(*keys).orderBy(F.desc("value"), "id")
    expected_df = rows.select(
        "*",
        F.rank().over(value_window),
        F.dense_rank().over(value_window),
        F.row_number().over(tie_break_window),
        F.ntile(7).over(tie_break_window),
        F.ntile(7).over(tie_break_window).cast("string"),
    )
    assert to_multiset(
        assign_tiers(rows, "value", ["id"], keys, labels="1234567")
    ) == to_multiset(expected_df)


def test_rank_dense_rank_and_row_number_with_ties(spark):
    offices_df = spark.createDataFrame(
        [("b", 9), ("a", 9), ("c", 7)], "name string, rate int"
    )
    expected = [("a", 9, 1, 1, 1), ("b", 9, 1, 1, 2), ("c", 7, 3, 2, 3)]
    assert to_multiset(rank_rows(offices_df, "rate", ["name"])) == to_multiset(expected)


def test_cumulative_share_includes_ties_and_handles_zero_total(spark):
    amounts_df = spark.createDataFrame([(5,), (5,), (-10,)], "amount int")
    expected = [(5, 1, 10, None), (5, 1, 10, None), (-10, 3, 0, None)]
    assert to_multiset(cumulative_share(amounts_df, "amount")) == to_multiset(expected)
