"""As-of joins: match each row to the history entry in effect for its key at its timestamp.

Rows and entries are unioned into one timeline per key, and the nearest entry is forward- or
backward-filled. No row-entry pairs are generated, and a hot key's timeline is split into slices, so
the cost is that of a sort even if one key accounts for a third of both tables.
"""

import datetime as dt
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, as_column, filled
from careframe.operators.ordering import (
    GroupMax,
    ForwardFill,
    BackwardFill,
    OrderedGroups,
    RunningMax,
)

Direction = Literal["backward", "forward"]


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    row_time: ColumnOrName,
    entry_time: ColumnOrName,
    tie_break: Sequence[str] = (),
    direction: Direction = "backward",
    inclusive: bool = True,
    tolerance: dt.timedelta | float | None = None,
) -> DataFrame:
    """Add the non-key columns of the matching ``history`` entry to each row, or nulls if unmatched.

    Entries are ordered by ``entry_time`` and then by ``tie_break``, which should make the order
    unique. A backward join matches the last entry before ``row_time``, and a forward join the first
    after it. ``inclusive`` allows exact time matches, and ``tolerance`` is the maximum time
    difference. All added values come from the same entry, even if they are null.

    Null keys and times never match. The tables must have no columns in common except the keys.
    """
    if direction not in get_args(Direction):
        raise ValueError(
            f"direction must be one of {get_args(Direction)}, not {direction!r}"
        )
    value_columns = [column for column in history.columns if column not in keys]
    if conflicting_columns := sorted(set(value_columns) & set(df.columns)):
        raise ValueError(
            f"Rename or drop the columns that both tables have: {conflicting_columns}"
        )

    is_backward = direction == "backward"
    entries = history.where(filled(*keys, entry_time)).select(
        *keys,
        as_column(entry_time).alias("_time"),
        F.lit(0).alias("_side"),
        *tie_break,
        F.struct(as_column(entry_time).alias("_time"), *value_columns).alias("_entry"),
    )
    probe_rows = _to_probe_rows(
        df, keys, row_time, side=1 if inclusive == is_backward else -1
    )
    timeline = probe_rows.unionByName(entries, allowMissingColumns=True)
    ordered_groups = OrderedGroups.of(
        timeline, keys, ["_time", "_side", *tie_break, "_spread"]
    )
    nearest_entry = ForwardFill("_entry") if is_backward else BackwardFill("_entry")

    is_match = filled("_time")
    if tolerance is not None:
        is_match = F.abs(F.col("_time") - F.col("_nearest._time")) <= F.lit(tolerance)
    return (
        ordered_groups.annotate(timeline, _nearest=nearest_entry)
        .where(F.col("_side") != 0)
        .select(
            "_row.*",
            *(
                F.when(is_match, F.col("_nearest")[name]).alias(name)
                for name in value_columns
            ),
        )
    )


def as_known_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    row_time: ColumnOrName,
    known_from: ColumnOrName,
    newest_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the newest version ``known`` at each row's time and the ``latest`` overall, or nulls.

    Handles versions that arrive out of order, where the last to arrive may already be stale. A
    version is available from its ``known_from`` time onward. The newest is the greatest by
    ``newest_by``, which should order versions uniquely; nulls sort lowest. Both added columns are
    structs of the non-key columns of ``versions``.

    Null keys never match, versions with a null time are ignored, and rows with a null time get a
    null ``known``.
    """
    if conflicting_columns := sorted({"known", "latest"} & set(df.columns)):
        raise ValueError(
            f"Rename or drop the columns that the join adds: {conflicting_columns}"
        )
    fields = F.struct(*(column for column in versions.columns if column not in keys))
    entries = versions.where(filled(*keys, known_from)).select(
        *keys,
        as_column(known_from).alias("_time"),
        F.lit(0).alias("_side"),
        F.xxhash64(*newest_by).alias("_spread"),
        F.struct(F.struct(*newest_by).alias("rank"), fields.alias("fields")).alias(
            "_entry"
        ),
    )
    probe_rows = _to_probe_rows(df, keys, row_time, side=1)
    timeline = probe_rows.unionByName(entries, allowMissingColumns=True)
    ordered_groups = OrderedGroups.of(timeline, keys, ["_time", "_side", "_spread"])
    version_aggregates = {"known": RunningMax("_entry"), "latest": GroupMax("_entry")}
    return (
        ordered_groups.annotate(timeline, **version_aggregates)
        .where(F.col("_side") != 0)
        .select(
            "_row.*",
            *(F.col(name)["fields"].alias(name) for name in version_aggregates),
        )
    )


def _to_probe_rows(
    df: DataFrame, keys: Sequence[str], row_time: ColumnOrName, side: int
) -> DataFrame:
    """Build timeline rows that sort before (``side`` -1) or after (1) entries with the same time."""
    return df.select(
        *keys,
        as_column(row_time).alias("_time"),
        F.lit(side).alias("_side"),
        # Salt, so that many rows with the same key and time can be split across slices.
        F.xxhash64(*df.columns).alias("_spread"),
        F.struct("*").alias("_row"),
    )
