"""Key reconciliation across source systems.

Chained outer joins would shuffle once per system and fan out on duplicate keys at each step.
These operators count each key's rows per system in one shuffle, and expand duplicates only in
the final report.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, any_of, filled
from careframe.functions.labels import CHECK_MARKS, first_matching_label, format_flag
from careframe.functions.numbers import sum_or_zero
from careframe.operators.skew import deduplicate_with_counts, lookup, repeat_rows

Systems = Mapping[str, DataFrame]


def union_systems(systems: Systems, source_col: str, *columns: str) -> DataFrame:
    """Union all systems, tagging each row with its system name in ``source_col``.

    Columns missing from a system are filled with null.
    """
    tagged_dfs = (
        df.select(
            F.lit(name).alias(source_col), *(c for c in columns if c in df.columns)
        )
        for name, df in systems.items()
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(source_col, *columns)


def count_by_source(
    df: DataFrame, key: str, source_col: str, names: Sequence[str]
) -> DataFrame:
    """Count rows per key, including the null key, with one count column per named source."""
    return df.groupBy(key).agg(
        *(F.count_if(F.col(source_col) == name).alias(name) for name in names)
    )


def count_by_system(systems: Systems, key: str) -> DataFrame:
    """Apply :func:`count_by_source` to systems that each have their own DataFrame."""
    return count_by_source(
        union_systems(systems, "_system", key), key, "_system", list(systems)
    )


def outer_join_row_count(names: Sequence[str]) -> Column:
    """Compute a key's row count in an outer join of the systems from its per-system counts."""
    return math.prod(
        (F.greatest(F.col(name), F.lit(1)) for name in names), start=F.lit(1)
    )


def presence_columns(
    key: str, names: Sequence[str], labels: tuple[str, str] = CHECK_MARKS
) -> list[Column]:
    """Build an ``in_<name>`` flag per system and system_count from per-system counts.

    A null key is treated as absent from every system.
    """
    presence = {name: filled(key) & (F.col(name) > 0) for name in names}
    return [
        *(
            format_flag(is_present, labels).alias(f"in_{name}")
            for name, is_present in presence.items()
        ),
        sum(is_present.cast("int") for is_present in presence.values()).alias(
            "system_count"
        ),
    ]


def presence_matrix(
    systems: Systems,
    key: str,
    labels: tuple[str, str] = CHECK_MARKS,
    distinct_keys: bool = False,
) -> DataFrame:
    """Report which systems contain each key, ordered by ascending system count.

    As in a full outer join, a key appears once per combination of its rows, and each row with a
    null key appears separately. ``distinct_keys`` returns one row per non-null key instead.
    """
    names = list(systems)
    counts_df = count_by_system(systems, key)
    sort_keys = ["system_count", key]
    if distinct_keys:
        matrix_df = counts_df.where(filled(key)).select(
            key, *presence_columns(key, names, labels)
        )
        return matrix_df.orderBy(*sort_keys)
    row_count = F.when(filled(key), outer_join_row_count(names)).otherwise(
        sum(map(F.col, names))
    )
    matrix_df = counts_df.select(
        key, *presence_columns(key, names, labels), row_count.alias("_copies")
    )
    return repeat_rows(matrix_df, "_copies", sort_keys).drop("_copies")


def with_system_counts(df: DataFrame, systems: Systems, key: str) -> DataFrame:
    """Add a column per system with its row count for the key; 0 for a null key."""
    counts_df = count_by_system(systems, key).where(filled(key))
    return lookup(df, counts_df, [key]).fillna(0, subset=list(systems))


def missing_from_any(df: DataFrame, systems: Systems, key: str) -> DataFrame:
    """Return rows whose key is missing from any system, with :func:`with_system_counts` columns."""
    is_missing = any_of(F.col(name) == 0 for name in systems)
    return with_system_counts(df, systems, key).where(is_missing)


def attribute_mismatches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    comparisons: Mapping[str, tuple[str, str]],
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``key`` and return mismatched pairs, naming the first mismatch in issue_type.

    ``comparisons`` maps each issue type to a left and a right column. Null versus non-null is a
    mismatch only if ``null_safe``. Duplicate rows are compared once and expanded afterwards.
    """

    def is_mismatch(left_name: str, right_name: str) -> Column:
        left_col = F.col(left_name)
        right_col = F.col(right_name)
        return ~left_col.eqNullSafe(right_col) if null_safe else left_col != right_col

    mismatches = {
        issue: is_mismatch(*columns) for issue, columns in comparisons.items()
    }
    pairs_df = (
        deduplicate_with_counts(left, "_left_rows")
        .join(deduplicate_with_counts(right, "_right_rows"), key)
        .where(any_of(mismatches.values()))
        .withColumn("issue_type", first_matching_label(mismatches))
    )
    expanded_df = repeat_rows(pairs_df, F.col("_left_rows") * F.col("_right_rows"))
    return expanded_df.drop("_left_rows", "_right_rows")


def reconciliation_totals(
    systems: Systems, key: str, base: str, distinct_keys: bool = False
) -> DataFrame:
    """Return one row of summary metrics reconciling the other systems against ``base``.

    unique_keys counts the distinct non-null keys across all systems, ``missing_<name>`` the base
    rows missing from a system, and reconciled the rows in an inner join of all systems.
    ``distinct_keys`` counts each non-null key once instead.
    """
    counts_df = count_by_system(systems, key)
    if distinct_keys:
        capped_counts = {name: F.least(F.col(name), F.lit(1)) for name in systems}
        counts_df = counts_df.where(filled(key)).withColumns(capped_counts)
    missing_counts = {
        f"missing_{name}": sum_or_zero(
            F.when(~filled(key) | (F.col(name) == 0), F.col(base))
        )
        for name in systems
        if name != base
    }
    inner_join_count = math.prod(map(F.col, systems), start=F.lit(1))
    return counts_df.agg(
        F.count(key).alias("unique_keys"),
        *alias_columns(missing_counts),
        sum_or_zero(F.when(filled(key), inner_join_count)).alias("reconciled"),
    )
