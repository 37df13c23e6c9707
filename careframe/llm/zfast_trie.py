"""A DataFrame-backed z-fast trie (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).

Sequences are represented as *paths*: ``prefixes[i]`` is the hash of the sequence's first
``base + i`` items, and ``words[i]`` is a running total that is passed through. The ``base`` offset
allows one path to extend another.

A compacted node is a row with the same columns. It holds a slice of the path that created it, from
depth ``top``, where its parent ends, to its own end, both relative to the base. Its *name* is the
prefix one level below its parent, its *extent* is its last prefix, and its *handle* is the prefix
at the two-fattest depth (the depth with the most trailing zero bits). A path's exit node, where it
diverges from the trie, is found by a binary search that always probes the two-fattest depth in the
remaining range. Each probe costs one join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.operators.groups import first_per_group
from careframe.operators.skew import HotKeys, find_hot_keys, lookup, salted_lookup
from careframe.settings import BROADCAST_ROWS
from careframe.sources.storage import materialize

# Seed the trie from a 1/16 sample so that common prefixes exist before the other paths are searched.
_SEED_PRIORITY_THRESHOLD = -(2**63) + 2**60

_PATH_COLUMNS = ["conv_id", "base", "prefixes", "words"]


def two_fattest(low: Column, high: Column) -> Column:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    highest_differing_bit = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high.bitwiseAND(
        F.call_function("shiftleft", F.lit(-1), highest_differing_bit)
    )


def extent() -> Column:
    """Return the last prefix of a path or node."""
    return F.element_at("prefixes", -1)


def step_count() -> Column:
    """Return the number of items in a path or node."""
    return F.size("prefixes") - 1


@dataclass(frozen=True)
class TrieJoins:
    """Join strategy for lookup tables derived from the paths.

    These tables hold at most two prefixes per path step. Small tables are broadcast. Otherwise,
    the ``hot`` prefixes shared by many paths are salted by conv_id to reduce skew.
    """

    hot: HotKeys | None

    @classmethod
    def for_paths(cls, paths: DataFrame) -> "TrieJoins":
        """Choose broadcast or salted joins based on the total number of path steps."""
        total_steps = paths.agg(F.sum(step_count())).first()[0] or 0
        if 2 * total_steps <= BROADCAST_ROWS.value(paths.sparkSession):
            return cls(None)
        return cls(
            find_hot_keys(
                ["prefix"], paths.select(F.explode("prefixes").alias("prefix"))
            )
        )

    def side(self, df: DataFrame) -> DataFrame:
        """Prepare the right side of a join, adding a hint if using the broadcast strategy."""
        return F.broadcast(df) if self.hot is None else df

    def by_prefix(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join ``df`` to a lookup table that has one row per prefix."""
        if self.hot is None:
            return lookup(df, self.side(lookup_df), ["prefix"])
        return salted_lookup(df, lookup_df, self.hot, "conv_id")


def build_compacted_nodes(
    paths: DataFrame, joins: TrieJoins, nodes: DataFrame | None = None
) -> DataFrame:
    """Insert the paths and return conv_id, base, top, prefixes and words for each trie node.

    When several paths in a batch exit the trie on the same new item, the first in a deterministic
    pseudorandom order is inserted and the rest are deferred to the next batch. As in quicksort,
    this halves such groups on average, and the result matches sequential insertion in that order.
    A node's conv_id identifies the path that created it. Pass ``nodes`` to extend an existing trie.
    """
    distinct_paths = materialize(_deduplicate_by_prefix(paths, extent()))
    is_seed = _insertion_priority() < _SEED_PRIORITY_THRESHOLD
    pending = distinct_paths.where(is_seed)
    non_seed_paths = distinct_paths.where(~is_seed)
    if nodes is None:
        nodes = materialize(_build_new_leaves(pending.withColumn("exit", F.lit(0))))
    pending = _find_missing_paths(pending, nodes, joins).unionByName(non_seed_paths)
    while max_steps := pending.agg(F.max(step_count())).first()[0]:
        exits = materialize(locate_exits(pending, nodes, max_steps, joins))
        diverging = exits.where(F.col("exit") < step_count())
        nodes = materialize(
            _split_at_exits(nodes, exits, joins).union(_build_new_leaves(diverging))
        )
        pending = _find_missing_paths(diverging, nodes, joins)
    return nodes


def locate_exits(
    paths: DataFrame, nodes: DataFrame, max_steps: int, joins: TrieJoins
) -> DataFrame:
    """Add ``exit``, the length in steps of each path's longest prefix match in the trie.

    Also adds ``splits``: the exit node's name if the path exits before the node ends, otherwise
    null. Paths must have at most ``max_steps`` steps.
    """
    top = F.col("top")
    low = F.col("low")
    high = F.col("high")
    handle = F.get("prefixes", two_fattest(top, top + step_count()) - top)
    handles = nodes.select(
        handle.alias("prefix"),
        top,
        (top + step_count()).alias("bottom"),
        extent().alias("extent"),
    )
    # ``parent_end`` is the end depth of the deepest node that the path is known to match in full.
    initial_state = {"low": F.lit(0), "high": step_count(), "parent_end": F.lit(0)}
    search_state = paths.select(_PATH_COLUMNS).withColumns(initial_state)
    for _ in range(max_steps.bit_length()):
        # Finished searches probe their last prefix as a no-op, since null join keys would cause skew.
        depth = F.when(low < high, two_fattest(low, high)).otherwise(step_count())
        probes = search_state.withColumn("depth", depth).withColumn(
            "prefix", F.get("prefixes", depth)
        )
        is_hit = (low < high) & top.isNotNull()
        matches_extent = F.get("prefixes", "bottom") == F.col("extent")
        matched_depth = F.when(matches_extent, F.col("bottom")).otherwise(top)
        search_state = joins.by_prefix(probes, handles).select(
            *_PATH_COLUMNS,
            F.when(is_hit, F.col("bottom")).otherwise(low).alias("low"),
            F.when(is_hit, high)
            .otherwise(F.least(high, F.col("depth") - 1))
            .alias("high"),
            F.when(is_hit, matched_depth)
            .otherwise(F.col("parent_end"))
            .alias("parent_end"),
        )

    # The last hit was the exit node or its parent. Join the next prefix to node names to resolve it.
    node_names = nodes.select(
        _node_name().alias("prefix"), top, F.col("prefixes").alias("along")
    )
    next_prefix = F.get("prefixes", F.least(F.col("parent_end") + 1, step_count()))
    shared = F.filter(
        "along", lambda prefix, i: prefix.eqNullSafe(F.get("prefixes", top + i))
    )
    return (
        joins.by_prefix(search_state.withColumn("prefix", next_prefix), node_names)
        .withColumn("shared", F.array_size(shared))
        .select(
            *_PATH_COLUMNS,
            F.coalesce(top + F.col("shared") - 1, "parent_end").alias("exit"),
            F.when(F.col("shared") < F.array_size("along"), F.col("prefix")).alias(
                "splits"
            ),
        )
    )


def _split_at_exits(nodes: DataFrame, exits: DataFrame, joins: TrieJoins) -> DataFrame:
    """Split nodes at every interior depth where a path branches off or ends."""
    split_points = (
        exits.where("splits IS NOT NULL").groupBy("splits").agg(F.collect_set("exit"))
    )
    top = F.col("top")
    endpoints = F.array(top, top + step_count())
    bounds = F.sort_array(F.concat(endpoints, F.coalesce("cuts", F.array())))
    segments = (
        nodes.join(
            joins.side(split_points.toDF("splits", "cuts")),
            _node_name() == F.col("splits"),
            "left",
        )
        .withColumn("bounds", bounds)
        .select("*", F.posexplode("bounds").alias("piece", "from"))
        .withColumn("to", F.get("bounds", F.col("piece") + 1))
    )
    return _slice_node(
        segments.where("to IS NOT NULL"), top, F.col("from"), F.col("to")
    )


def _build_new_leaves(diverging: DataFrame) -> DataFrame:
    selected_paths = _deduplicate_by_prefix(
        diverging, F.get("prefixes", F.col("exit") + 1)
    )
    return _slice_node(selected_paths, F.lit(0), F.col("exit"), step_count())


def _slice_node(
    df: DataFrame, first_depth: Column, top: Column, bottom: Column
) -> DataFrame:
    """Slice out the node from ``top`` to ``bottom``, given arrays that start at ``first_depth``."""
    arrays = (
        F.slice(c, top - first_depth + 1, bottom - top + 1).alias(c)
        for c in _PATH_COLUMNS[2:]
    )
    return df.select("conv_id", "base", top.alias("top"), *arrays)


def _find_missing_paths(
    paths: DataFrame, nodes: DataFrame, joins: TrieJoins
) -> DataFrame:
    """Return the paths whose extent does not yet match any node's extent."""
    extents = joins.side(nodes.select(extent().alias("reached")))
    return paths.select(_PATH_COLUMNS).join(
        extents, extent() == F.col("reached"), "left_anti"
    )


def _deduplicate_by_prefix(paths: DataFrame, prefix: Column) -> DataFrame:
    keyed = paths.withColumn("prefix", prefix)
    return first_per_group(keyed, ["prefix"], [_insertion_priority(), "conv_id"]).drop(
        "prefix"
    )


def _node_name() -> Column:
    return F.get("prefixes", 1)


def _insertion_priority() -> Column:
    return F.xxhash64("conv_id")
