"""Hot key detection and skew-resistant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, all_of, as_column, filled
from careframe.settings import BROADCAST_ROWS, HOT_KEY_ROWS, shuffle_partitions
from careframe.sources.storage import materialize_with_count

# Only the most frequent keys get skew handling. Any key past this limit has less than 0.01% of the
# rows, and takes the regular code path, which gives the same result.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100

_ROWS_PER_SALT = 100
_SALTS_PER_PARTITION = 8

_COPIES_PER_CHUNK = 1000


@dataclass(frozen=True)
class HotKeys:
    """The key values with too many rows for one task. Falsy if there are none.

    They are estimated from a sample, but only affect the execution strategy, never the result.
    """

    key_types: tuple[tuple[str, str], ...]
    fingerprints: tuple[int, ...]
    estimated_rows: int

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    @property
    def matches(self) -> Column:
        """True for the rows of a hot key, false for all others; never null."""
        # A SQL expression is parsed in one JVM call, whereas ``isin`` makes one call per value.
        keys = ", ".join(
            f"CAST(`{name}` AS {data_type})" for name, data_type in self.key_types
        )
        return F.expr(f"xxhash64({keys}) IN ({', '.join(map(str, self.fingerprints))})")

    def on_first_key(self) -> "HotKeys":
        """Restrict to the first key column. The other keys must have been null in the sample."""
        return replace(self, key_types=self.key_types[:1])


def find_hot_keys(
    keys: Sequence[str], *tables: DataFrame, hot_rows: int | None = None
) -> HotKeys:
    """Estimate which values of ``keys`` have at least ``hot_rows`` rows across all ``tables``.

    The threshold defaults to the ``hotKeyRows`` setting. This scans the key columns once and
    shuffles a small sample of them. Pass source tables rather than a join result, which would be
    recomputed.
    """
    key_rows = reduce(DataFrame.unionByName, (table.select(*keys) for table in tables))
    hot_rows = hot_rows or HOT_KEY_ROWS.value(key_rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    top_keys = (
        key_rows.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("fingerprint"))
        .agg(F.count("*").alias("sampled"))
        .where(F.col("sampled") >= hot_rows * fraction)
        .orderBy(F.desc("sampled"), "fingerprint")
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        key_types=tuple(key_rows.dtypes),
        fingerprints=tuple(key.fingerprint for key in top_keys),
        estimated_rows=round(sum(key.sampled for key in top_keys) / fraction),
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per key.

    The join is null-safe; filter null keys out of ``table`` to prevent them from matching.

    Adaptive query execution splits a skewed partition only when both sides of a join come directly
    from a shuffle, which is not the case for a table just aggregated on the join key. The null-safe
    comparison forces a new shuffle of the table, so the split is always possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "left",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Run :func:`lookup` on the key columns of ``hot_keys``, salting hot keys by ``salt_by``.

    This works even below Spark's size threshold for splitting skewed partitions. The lookup row for
    a hot key is replicated once per salt, in total at most once per hundred hot rows.

    With ``distinct``, ``rows`` is deduplicated and null keys match nothing. Duplicates share
    their key and salt, so deduplication reuses the join's shuffle.
    """
    keys = [name for name, _ in hot_keys.key_types]
    join_fn = _join_distinct if distinct else lookup
    if not hot_keys:
        return join_fn(rows, table, keys, how)
    if distinct and (hot_values := find_hot_keys([salt_by], rows)):
        # Duplicates get the same salt, so deduplicate rows with a hot ``salt_by`` value first.
        rows = rows.where(~hot_values.matches).unionByName(
            rows.where(hot_values.matches).distinct()
        )
    salts_per_key = math.ceil(
        hot_keys.estimated_rows / len(hot_keys.fingerprints) / _ROWS_PER_SALT
    )
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    num_salts = (
        F.when(hot_keys.matches, min(salts_per_key, max_salts))
        .otherwise(1)
        .cast("long")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_fn(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _join_distinct(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Deduplicate ``rows`` and join to ``table``, sharing one shuffle and sort between both steps.

    Unlike ``distinct()``, the window builds no hash table, and leaves the rows sorted by join key.
    """
    non_key_cols = [F.col(f"`{name}`") for name in rows.columns if name not in keys]
    dedup_window = Window.partitionBy(*keys, *non_key_cols).orderBy(*keys)
    numbered = rows.repartition(*keys).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered.where(F.col("_copy") == 1).drop("_copy").join(table, keys, how)


def with_exists_flag(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the boolean ``flag_col``: whether ``other`` has a row with the same non-null keys.

    If the ``hot_keys`` of ``rows`` are given, only those use :func:`lookup`. The remaining keys use
    a regular join, which shuffles ``other`` once instead of twice.
    """
    existing_keys = (
        other.where(filled(*keys))
        .select(*keys)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    if hot_keys is None:
        joined = lookup(rows, existing_keys, keys)
    elif hot_keys:
        hot_joined = lookup(
            rows.where(hot_keys.matches), existing_keys.where(hot_keys.matches), keys
        )
        joined = (
            rows.where(~hot_keys.matches)
            .join(existing_keys, list(keys), "left")
            .unionByName(hot_joined)
        )
    else:
        joined = rows.join(existing_keys, list(keys), "left")
    return joined.select(*rows.columns, F.col(flag_col).isNotNull().alias(flag_col))


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching keys in ``other``. Rows with a null key are kept."""
    return lookup(
        rows, other.where(filled(*keys)).select(*keys).distinct(), keys, "left_anti"
    )


def left_join_many(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join to a table that may have any number of rows per key. Null keys match nothing.

    Spark cannot split skewed partitions on the right side of a left join. A key that is hot on the
    right is guaranteed to match, so its rows use an inner join, where both sides can be split.
    """
    keys = list(keys)
    details = details.where(filled(*keys))
    if hot_keys is None:
        hot_keys = find_hot_keys(keys, details)
    if not hot_keys:
        return rows.join(details, keys, "left")
    rows = with_exists_flag(rows, details.where(hot_keys.matches), keys, "_crowded")
    cold_joined = rows.where(~F.col("_crowded")).join(
        details.where(~hot_keys.matches), keys, "left"
    )
    hot_joined = rows.where(F.col("_crowded")).join(
        details.where(hot_keys.matches), keys
    )
    return cold_joined.unionByName(hot_joined).drop("_crowded")


def join_exploded(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two exploded DataFrames using a sort-merge join.

    Spark estimates their size from before the ``explode``, and could broadcast one that is far
    too large. The merge hint prevents that.
    """
    return left.join(right.hint("merge"), list(keys))


def deduplicate_with_counts(rows: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``count_col``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def repeat_rows(
    rows: DataFrame, num_copies: ColumnOrName, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Emit each row ``num_copies`` times (at least once), sorted by ``order`` if one is given.

    Copies are grouped into chunks that are sorted or rebalanced before being exploded, so a row
    with a very large count is expanded across many tasks.
    """
    last_chunk = F.floor((as_column(num_copies) - 1) / _COPIES_PER_CHUNK)
    chunks = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    chunks = chunks.orderBy(*order, "_chunk") if order else chunks.hint("rebalance")
    remaining = as_column(num_copies) - F.col("_chunk") * _COPIES_PER_CHUNK
    chunk_size = F.least(remaining, F.lit(_COPIES_PER_CHUNK)).cast("int")
    exploded = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return exploded.drop("_chunk", "_copy")


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``broadcastRows`` rows.

    If ``row_count`` is not given, the table is materialized and counted.
    """
    if row_count is None:
        rows, row_count = materialize_with_count(rows)
    return (
        F.broadcast(rows)
        if row_count <= BROADCAST_ROWS.value(rows.sparkSession)
        else rows
    )
