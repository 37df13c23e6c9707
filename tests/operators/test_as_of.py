"""Tests for the as-of join against a brute-force scan of the full history for each row."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from careframe.operators.as_of import as_of_join
from tests.support import to_multiset, day, physical_plan

TIME_COLUMNS = {"row_time": "asked", "entry_time": "since"}


def find_as_of_match(key, row_time, history, direction, inclusive, tolerance):
    sign = 1 if direction == "backward" else -1
    candidates = [
        entry[1:]
        for entry in history
        if None not in (key, row_time, entry[1])
        and entry[0] == key
        and (0 if inclusive else 1) <= sign * (row_time - entry[1]) <= (tolerance or 99)
    ]
    return (max if sign == 1 else min)(candidates, default=(None,) * 3)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize(("inclusive", "tolerance"), [(True, None), (False, 2)])
def test_handles_ties_nulls_and_duplicates(
    spark, both_routes, direction, inclusive, tolerance
):
    rng = random.Random(0)
    keys = [1] * 9 + [2, 3, 4, None]
    rows = [(rng.choice(keys), rng.choice([None, *range(40)])) for _ in range(300)]
    history = [
        (rng.choice(keys), rng.choice([None, 5, 6, 12, 30]), n, rng.choice([None, "a"]))
        for n in range(50)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "key int, asked int"),
        spark.createDataFrame(history, "key int, since int, version int, value string"),
        ["key"],
        **TIME_COLUMNS,
        tie_break=["version"],
        direction=direction,
        inclusive=inclusive,
        tolerance=tolerance,
    )
    expected = [
        row + find_as_of_match(*row, history, direction, inclusive, tolerance)
        for row in rows
    ]
    assert to_multiset(joined_df) == to_multiset(expected)


def test_supports_timedelta_tolerance_on_dates(spark):
    df = spark.createDataFrame([(1, day(4)), (1, day(5))], "key int, asked date")
    history_df = spark.createDataFrame([(1, day(1))], "key int, since date")
    joined_df = as_of_join(
        df, history_df, ["key"], **TIME_COLUMNS, tolerance=dt.timedelta(days=3)
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, day(4), day(1)), (1, day(5), None)]
    )


def test_single_hot_key_is_spread_across_partitions_without_sort_merge_join(
    spark, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 8}
    )
    df = spark.range(60_000).selectExpr("id", "1 AS key", "id % 3 * 20000 AS asked")
    history_df = spark.range(60_000).selectExpr("1 AS key", "id AS since")
    joined_df = as_of_join(df, history_df, ["key"], **TIME_COLUMNS)
    partition_sizes = (
        joined_df.where("since = asked")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 60_000
        and max(n for _, n in partition_sizes) < 20_000
    )
    assert "SortMergeJoin" not in physical_plan(joined_df)


def test_rejects_column_name_collisions(spark):
    df = spark.sql("SELECT 1 AS key, 2 AS asked, 3 AS since")
    with pytest.raises(ValueError, match="since"):
        as_of_join(df, df.drop("asked"), ["key"], **TIME_COLUMNS)
