"""Exact top-k frequent items per group, without shuffling the long tail of rare items.

Each task reduces its rows to a Misra-Gries summary: a fixed number of counters per group, each
undercounting by at most a known *error bound*. Summaries merge by addition (Agarwal et al.,
"Mergeable summaries", 2012). The merged summary yields a few candidates and an upper bound on the
frequency of any other item, and a second pass counts only the candidates. If the bound cannot
confirm a group's ranking, because its items have similar frequencies, the rest of that group is
counted too.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.shipping import ship_library
from careframe.sources.storage import materialize, materialize_with_count

_CANDIDATES_PER_RANK = 4

# A task flushes and resets its summary when it sees enough groups to exceed this many counters.
_MAX_COUNTERS_PER_TASK = 1 << 18


def top_k_frequent(
    df: DataFrame,
    keys: Sequence[str],
    item_column: str,
    k: int,
    *,
    tally: Callable[[DataFrame], DataFrame] | None = None,
    counters: int = 4096,
) -> DataFrame:
    """Return the ``k`` most frequent items of each group, with their frequency and rank.

    ``tally`` aggregates a subset of the rows to one per group and item, with a frequency and any
    other columns; by default it counts rows. A frequency must not exceed the row count, so distinct
    counts are allowed. Ties go to the lower item, and rows with a null key or item are ignored.
    ``counters`` is the summary size per group, and affects only performance.
    """
    if min(k, counters) < 1:
        raise ValueError("k and counters must be at least 1")
    item_keys = [*keys, item_column]
    df = df.where(filled(*item_keys))
    tally = tally or (
        lambda subset_df: subset_df.groupBy(item_keys).agg(
            F.count("*").alias("frequency")
        )
    )

    def select_top_n(counts: DataFrame, n: int) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc("frequency"), item_column)
        return counts.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= n
        )

    summary = materialize(frequency_summary(df, keys, item_column, counters))
    cutoff_rank = _CANDIDATES_PER_RANK * k + 1
    top_items = select_top_n(summary.where(filled(item_column)), cutoff_rank)
    candidates = broadcast_if_small(
        top_items.where(F.col("rank") < cutoff_rank).select(item_keys)
    )
    exact_counts = materialize(tally(lookup(df, candidates, item_keys, "left_semi")))

    # A non-candidate's row count is at most the counter at the cutoff rank plus the error bound.
    bound_terms = top_items.where(F.col("rank") == cutoff_rank).drop("rank")
    bound_terms = bound_terms.unionByName(summary.where(~filled(item_column)))
    kth_frequencies = (
        select_top_n(exact_counts, k)
        .where(F.col("rank") == k)
        .select(*keys, F.col("frequency").alias("kth"))
    )
    unresolved_groups, unresolved_count = materialize_with_count(
        bound_terms.unionByName(kth_frequencies, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("ceiling"), F.zeroifnull(F.max("kth")).alias("kth")
        )
        .where(F.col("ceiling") >= F.col("kth"))
    )
    if unresolved_count:
        unresolved_rows = lookup(
            df,
            broadcast_if_small(unresolved_groups, unresolved_count),
            keys,
            "left_semi",
        )
        exact_counts = exact_counts.unionByName(
            tally(lookup(unresolved_rows, candidates, item_keys, "left_anti"))
        )
    return select_top_n(exact_counts, k)


def frequency_summary(
    df: DataFrame, keys: Sequence[str], item_column: str, counters: int
) -> DataFrame:
    """Return the merged Misra-Gries summary of non-null keys and items, as keys, item and frequency.

    The row with a null item, if any, holds its group's error bound. An item's true row count is at
    least its frequency (0 if it is not listed) and at most that plus the error bound. The error
    bound is at most the group's row count divided by ``counters + 1``.
    """
    item_keys = [*keys, item_column]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary_batches: list[pa.RecordBatch] = []
        for batch in batches:
            counts = pa.concat_tables(
                map(pa.table, [*summary_batches, batch]), promote_options="default"
            )
            summary_batches = _merge_and_prune_counters(counts, counters).to_batches()
            if sum(map(len, summary_batches)) > _MAX_COUNTERS_PER_TASK:
                yield from summary_batches
                summary_batches = []
        yield from summary_batches

    ship_library(df.sparkSession)
    unit_counts = df.where(filled(*item_keys)).select(
        *item_keys, F.lit(1).cast("long").alias("frequency")
    )
    partial_summaries = unit_counts.mapInArrow(
        summarize_partition, unit_counts.schema.toNullable()
    )
    return partial_summaries.groupBy(item_keys).agg(
        F.sum("frequency").alias("frequency")
    )


def _merge_and_prune_counters(counts: pa.Table, counters: int) -> pa.Table:
    """Sum counts per item, then decrement each group's counters until at most ``counters`` remain.

    The decrement is added to the group's error bound.
    """
    *keys, item_column, frequency_column = counts.column_names
    totals = counts.group_by([*keys, item_column], use_threads=False).aggregate(
        [(frequency_column, "sum")]
    )
    totals = totals.rename_columns(counts.column_names)
    sort_keys = [
        *((key, "ascending") for key in keys),
        (frequency_column, "descending"),
    ]
    items = totals.filter(totals[item_column].is_valid()).sort_by(sort_keys)

    is_group_start = np.arange(len(items)) == 0
    for key_values in (items[key].to_numpy() for key in keys):
        is_group_start[1:] |= key_values[1:] != key_values[:-1]
    group_ids = np.cumsum(is_group_start) - 1
    is_first_over_limit = (
        np.arange(len(items)) - np.flatnonzero(is_group_start)[group_ids] == counters
    )
    frequencies = items[frequency_column].to_numpy()
    decrements = np.zeros(is_group_start.sum(), np.int64)
    decrements[group_ids[is_first_over_limit]] = frequencies[is_first_over_limit]

    remaining_counts = frequencies - decrements[group_ids]
    retained_items = items.set_column(
        len(keys) + 1, frequency_column, pa.array(remaining_counts)
    ).filter(remaining_counts > 0)
    error_bounds = items.set_column(
        len(keys), item_column, pa.nulls(len(items), items[item_column].type)
    )
    tables = [
        retained_items,
        error_bounds.filter(is_first_over_limit),
        totals.filter(totals[item_column].is_null()),
    ]
    return pa.concat_tables(tables, promote_options="default")
