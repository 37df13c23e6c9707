from pyspark.sql import functions as F

from careframe.operators.skew import (
    anti_join,
    broadcast_if_small,
    find_hot_keys,
    left_join_many,
    lookup,
    repeat_rows,
    salted_lookup,
    with_exists_flag,
)
from careframe.settings import BROADCAST_ROWS
from tests.support import to_multiset, to_tuples, physical_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 4).withColumn("key", key)


def test_sampling_detects_only_the_hot_key(spark):
    df = make_skewed_df(spark)
    hot_keys = find_hot_keys(["key"], df)
    assert to_multiset(
        df.where(hot_keys.matches).groupBy("key").count()
    ) == to_multiset([(0, 20_000)])
    assert 15_000 < hot_keys.estimated_rows < 25_000
    assert not find_hot_keys(["id"], df)


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = make_skewed_df(spark)
    totals_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.max("id")
    )
    assert to_tuples(totals_df) == [(20_000**2 + 40_000, 59_999)]
    assert "skew=true" in physical_plan(totals_df)


def test_salted_lookup_balances_partitions_without_changing_results(spark, configure):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": 8})
    df = make_skewed_df(spark)
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "rare")], "key long, name string"
    )
    salted_df = salted_lookup(df, lookup_df, find_hot_keys(["key"], df), "id")
    assert to_multiset(salted_df) == to_multiset(lookup(df, lookup_df, ["key"]))
    partition_sizes = salted_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 12_000


def test_null_keys_match_in_lookup_but_not_in_exists_flag_or_anti_join(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert to_multiset(lookup(df, lookup_df, ["key"])) == to_multiset(
        [(1, "one"), (2, None), (None, "none")]
    )
    flagged_df = with_exists_flag(df, lookup_df.union(lookup_df), ["key"], "held")
    assert to_multiset(flagged_df) == to_multiset(
        [(1, True), (2, False), (None, False)]
    )
    assert to_multiset(anti_join(df, lookup_df, ["key"])) == to_multiset(
        [(2,), (None,)]
    )


def test_left_join_many_matches_plain_left_join(spark, both_routes):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "key int")
    keys = [1] * 20 + [None] * 20 + [2, 2, 4]
    details_df = spark.createDataFrame(list(enumerate(keys)), "detail int, key int")
    assert to_multiset(left_join_many(df, details_df, ["key"])) == to_multiset(
        df.join(details_df, "key", "left")
    )


def test_repeat_rows_returns_all_copies_in_order(spark):
    counts = [("c", 2001), ("a", 1), ("b", 1000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "name string, n long"), "n", ["name"]
    )
    assert to_tuples(repeated_df) == [
        row for row in sorted(counts) for _ in range(row[1])
    ]


def test_exists_flag_is_unchanged_by_hot_key_handling(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "key long")
    flagged_df = with_exists_flag(
        df, lookup_df, ["key"], "held", find_hot_keys(["key"], df)
    )
    assert to_multiset(flagged_df.groupBy("held").count()) == to_multiset(
        [(True, 20_001), (False, 39_999)]
    )


def test_broadcasts_only_tables_within_row_limit(spark, configure):
    configure({**NO_BROADCASTS, BROADCAST_ROWS.name: 5})

    def get_join_plan(num_rows):
        return physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(num_rows)), "id")
        )

    assert "Broadcast" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(6)
