"""Tests for subtotals, percentiles, within-group comparisons and trends."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careframe.operators.groups import compare_to_group, share_of_total
from careframe.operators.percentiles import banded_percentiles, histogram_percentiles
from careframe.operators.subtotals import cube_levels, label_totals, subtotals
from careframe.operators.trends import with_change, with_running_total
from tests.support import to_multiset, to_tuples

DIMENSIONS = ["region", "office"]


@pytest.fixture(scope="module")
def visits(spark):
    rows = [("West", "Elm"), ("West", "Elm"), ("West", None), (None, "Oak")]
    return spark.createDataFrame(rows, "region string, office string")


def test_subtotals_match_native_rollup_and_cube(visits):
    measures = {"n": F.count("*")}
    native_aggs = F.grouping_id(), F.count("*")
    rollup_df = subtotals(visits, DIMENSIONS, measures)
    assert to_multiset(rollup_df) == to_multiset(
        visits.rollup(DIMENSIONS).agg(*native_aggs)
    )
    cube_df = subtotals(visits, DIMENSIONS, measures, cube_levels(DIMENSIONS))
    assert to_multiset(cube_df) == to_multiset(
        visits.cube(DIMENSIONS).agg(*native_aggs)
    )


def test_empty_input_produces_grand_total_row(visits):
    empty_df = visits.where(F.col("region") == "Nowhere")
    report_df = subtotals(
        empty_df, DIMENSIONS, {"n": F.count("*"), "total": F.sum(F.length("office"))}
    )
    assert to_tuples(report_df) == [(None, None, 3, 0, None)]


def test_totals_are_distinguished_from_null_keys_and_sorted_last(visits):
    report_df = subtotals(visits, DIMENSIONS, {"n": F.count("*")})
    labels = {"region": "ALL", "office": "ANY"}
    assert to_tuples(
        label_totals(report_df, labels, label_by="grouping", totals_last=True)
    ) == [
        (None, "Oak", 1),
        (None, "ANY", 1),
        ("West", None, 1),
        ("West", "Elm", 2),
        ("West", "ANY", 3),
        ("ALL", "ANY", 4),
    ]


@pytest.mark.parametrize("percentiles", [histogram_percentiles, banded_percentiles])
def test_percentiles_match_nearest_rank_method(spark, percentiles):
    rng = random.Random(0)
    cents = (
        [0] * 80 + [10**17, -(10**17)] + [rng.randrange(-300, 300) for _ in range(100)]
    )
    cents += [rng.randrange(10**6, 10**6 + 9000) for _ in range(200)]
    rows = [(rng.choice(["a", "b", None]), Decimal(value) / 100) for value in cents]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key, 0].append(value)
        groups[None, 1].append(value)
    percents = (1, 25, 50, 75, 100)
    expected = [
        (
            *group,
            len(values),
            *(values[math.ceil(p * len(values) / 100) - 1] for p in percents),
        )
        for group, values in groups.items()
    ]
    df = spark.createDataFrame([*rows, ("c", None)], "key string, value decimal(18,2)")
    assert to_multiset(percentiles(df, ["key"], "value", percents)) == to_multiset(
        expected
    )


def test_value_equal_to_mean_is_above_average_and_null_is_below(spark):
    rates = [(None, Decimal(text)) for text in ("0.1", "0.2", "0.3")] + [(None, None)]
    offices_df = spark.createDataFrame(rates, "region string, rate decimal(4,1)")
    result_df = compare_to_group(offices_df, ["region"], "rate").select(
        "vs_group_avg", "performance"
    )
    below, above = "Below Average", "Above Average"
    assert to_multiset(result_df) == to_multiset(
        [(-0.1, below), (0.0, above), (0.1, above), (None, below)]
    )


def test_share_is_null_when_total_is_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 15), ("b", 0)], "key string, n int")
    expected = [("a", 1, 16, 6.3), ("a", 15, 16, 93.8), ("b", 0, 0, None)]
    assert to_multiset(share_of_total(df, "n", ["key"])) == to_multiset(expected)


def test_running_total_skips_nulls(spark):
    daily_df = spark.createDataFrame(
        list(enumerate([None, 5, None, 7])), "day int, cost int"
    )
    totals_df = with_running_total(daily_df, "day", "cost").select(
        "running_count", "running_total"
    )
    assert to_multiset(totals_df) == to_multiset([(1, None), (2, 5), (3, 5), (4, 12)])


def test_change_skips_missing_periods_and_percent_change_is_null_after_zero(spark):
    monthly_df = spark.createDataFrame([(1, 10), (2, 0), (7, 5)], "month int, n int")
    expected = [(1, 10, None, None, None), (2, 0, 10, -10, -100.0), (7, 5, 0, 5, None)]
    assert to_multiset(with_change(monthly_df, "month", "n")) == to_multiset(expected)
