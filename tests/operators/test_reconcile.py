"""Tests for count-based reconciliation against the equivalent joins, with duplicate and null keys."""

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careframe.operators.reconcile import presence_matrix, reconciliation_totals
from tests.support import to_multiset

key_lists = st.lists(st.sampled_from([None, "", "1", "2", "3"]), max_size=8)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(a=key_lists, b=key_lists, c=key_lists)
@example(a=["1", "1", "2", None, None], b=["1", "1", "1", "", None], c=["1", "3", "3"])
def test_count_based_reconciliation_matches_full_outer_join(spark, a, b, c):
    systems = {
        name: spark.createDataFrame([(key,) for key in keys], "key string")
        for name, keys in {"a": a, "b": b, "c": c}.items()
    }
    a_df, b_df, c_df = (
        df.withColumn(name, F.when(F.col("key").isNotNull(), "Y"))
        for name, df in systems.items()
    )
    joined_df = (
        a_df.join(b_df, "key", "full")
        .join(c_df, "key", "full")
        .fillna("N", list(systems))
    )
    assert to_multiset(
        presence_matrix(systems, "key", ("Y", "N")).drop("system_count")
    ) == to_multiset(joined_df)

    assert reconciliation_totals(systems, "key", base="a").first().asDict() == {
        "unique_keys": len({*a, *b, *c} - {None}),
        "missing_b": sum(key is None or key not in b for key in a),
        "missing_c": sum(key is None or key not in c for key in a),
        "reconciled": sum(b.count(key) * c.count(key) for key in a if key is not None),
    }
