"""Tests for frequency summaries and the top-k rankings built on them against exact counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careframe.operators.heavy_hitters import frequency_summary, top_k_frequent
from tests.support import to_multiset


def make_skewed_rows(group, n_rows):
    rng = random.Random(group)
    return [(group, int(rng.paretovariate(0.5)) % 10**9) for _ in range(n_rows)]


def brute_force_top_k(rows, k):
    counts = Counter(row for row in rows if None not in row)
    for group in {group for group, _ in counts}:
        ranked = sorted(
            (-n, item)
            for (item_group, item), n in counts.items()
            if item_group == group
        )
        yield from (
            (group, item, -n, rank) for rank, (n, item) in enumerate(ranked[:k], 1)
        )


@pytest.fixture
def table(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    return lambda rows: spark.createDataFrame(
        rows, "group string, item long"
    ).repartition(3)


def test_merged_summary_stays_within_size_and_error_bounds(table):
    rows = make_skewed_rows("a", 4000) + make_skewed_rows("b", 2000)
    summary = frequency_summary(table(rows), ["group"], "item", counters=20).collect()
    counters = Counter({(group, item): n for group, item, n in summary})
    assert len(summary) <= 2 * (3 * 20 + 1) < len(set(rows))
    assert 0 < counters["a", None] <= 4000 / 21 and 0 < counters["b", None] <= 2000 / 21
    for (group, item), count in Counter(rows).items():
        assert 0 <= count - counters[group, item] <= counters[group, None]


@pytest.mark.parametrize("counters", [1, 30, 4096])
def test_rankings_are_exact_for_skewed_uniform_and_tiny_groups(table, counters):
    rows = (
        make_skewed_rows("a", 3000)
        + [("flat", n % 500) for n in range(1000)]
        + [("tiny", 1)]
    )
    rows += [(None, 1), ("a", None)] * 2000
    result_df = top_k_frequent(table(rows), ["group"], "item", 3, counters=counters)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, 3))


def test_counts_only_candidates_when_summary_bounds_guarantee_ranking(table):
    rows = make_skewed_rows("a", 5000)
    candidate_counts = []

    def count_frequencies(df):
        candidate_counts.append(df.select("item").distinct().count())
        return df.groupBy("group", "item").agg(F.count("*").alias("frequency"))

    result_df = top_k_frequent(
        table(rows), ["group"], "item", 2, tally=count_frequencies, counters=50
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, 2)
    ) and candidate_counts == [8]


def test_duplicates_do_not_mask_item_with_most_distinct_records(spark):
    duplicates_df = spark.range(2000).selectExpr(
        "'a' AS group", "id % 20 AS item", "0L AS record"
    )
    distinct_df = spark.range(3).selectExpr("'a'", "99L", "id")

    def count_distinct_records(df):
        return df.groupBy("group", "item").agg(
            F.count_distinct("record").alias("frequency")
        )

    result_df = top_k_frequent(
        duplicates_df.union(distinct_df),
        ["group"],
        "item",
        1,
        tally=count_distinct_records,
    )
    assert to_multiset(result_df) == to_multiset([("a", 99, 3, 1)])
