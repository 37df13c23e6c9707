"""Prefix trie over conversations, with the token savings from sharing common prefixes.

Each conversation is reduced to 128-bit prefix hashes, so no text is shuffled. The hashes are split
into paths with a bounded number of turns and inserted into a z-fast trie. Counts are computed on
the compacted nodes, which are then expanded to one row per turn. No row holds an entire long
conversation, and no task collects all members of a node.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from careframe.llm.words import NOT_WHITESPACE, count_words, text_bytes
from careframe.llm.workers import make_text_udf
from careframe.llm.zfast_trie import (
    TrieJoins,
    build_compacted_nodes,
    extent,
    locate_exits,
    step_count,
)
from careframe.operators.ordering import Measure, OrderedGroups, Position, RunningSum
from careframe.operators.skew import lookup
from careframe.sources.storage import (
    child_path,
    materialize,
    read_json,
    staging,
    write_json,
)

TRIE_FOLDER = "conversation_trie"

# Searching a path of this many turns takes at most six probes.
PATH_TURNS = 63

_DIGEST_TYPE = pa.struct({"digest": pa.binary(), "n_words": pa.int64()})
_TURN_ORDER = ["turn", "digest", "serial"]

_STORED_TABLES = ("nodes", "digests", "paths", "compacted")
_METADATA_FILE = "_trie.json"


@dataclass(frozen=True)
class ConversationTrie:
    """A conversation prefix trie: its ``nodes``, and each conv_id's terminal node in ``ends``.

    A node is a distinct prefix of turns, and its members are the conversations with that prefix.
    ``nodes`` has these columns:

    - node, parent: prefix hashes; the root has no parent.
    - depth: number of turns in the prefix.
    - conv_id, parent_conv_id: minimum member id of the node and of its parent.
    - n_words: whitespace-delimited word count of the last turn.
    - n_convs, n_children: number of members and of child nodes.
    - n_leaves: number of leaves in the subtree, including the node itself.
    - saved_tokens: sum of ``n_words * (n_convs - 1)`` over that subtree.

    ``digests`` holds the hashes of the input turns, and ``compacted`` is the z-fast trie built from
    their ``paths``.
    """

    nodes: DataFrame
    digests: DataFrame
    paths: DataFrame
    compacted: DataFrame
    path_turns: int

    @property
    def ends(self) -> DataFrame:
        """The terminal node of each conv_id."""
        return self.paths.groupBy("conv_id").agg(
            F.max_by(extent(), "base").alias("node")
        )

    def save(self, output: str) -> "ConversationTrie":
        """Write to ``<output>/conversation_trie`` and reload; any existing trie is moved aside."""
        spark = self.nodes.sparkSession
        with staging(spark, output, TRIE_FOLDER) as folder:
            for name in _STORED_TABLES:
                getattr(self, name).write.parquet(child_path(folder, name))
            write_json(
                spark,
                child_path(folder, _METADATA_FILE),
                {"path_turns": self.path_turns},
            )
        return self.open(spark, output)

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "ConversationTrie":
        """Load the trie saved under ``output``."""
        folder = child_path(output, TRIE_FOLDER)
        tables = {
            name: spark.read.parquet(child_path(folder, name))
            for name in _STORED_TABLES
        }
        return cls(**tables, **read_json(spark, child_path(folder, _METADATA_FILE)))

    def extended(
        self, turns: DataFrame, conversations: DataFrame | None = None
    ) -> "ConversationTrie":
        """Return a new trie with the given conversations inserted incrementally.

        The result matches a full rebuild with :func:`conversation_trie`. Only the new
        conversations are read and inserted; counts are recomputed from hashes. Empty input is a
        no-op. Raises ValueError if a conv_id is already in the trie.
        """
        digests, paths = _build_digests_and_paths(turns, conversations, self.path_turns)
        existing_ids, new_ids = (
            df.where("base < 0").select("conv_id") for df in (self.paths, paths)
        )
        if duplicate := existing_ids.join(new_ids, "conv_id").first():
            raise ValueError(f"The trie already has conversation {duplicate.conv_id}")
        all_digests = self.digests.unionByName(digests)
        all_paths = self.paths.unionByName(paths)
        joins = TrieJoins.for_paths(all_paths)
        compacted = build_compacted_nodes(paths, joins, self.compacted)
        nodes = _compute_node_counts(compacted, all_paths, joins)
        return ConversationTrie(
            nodes, all_digests, all_paths, compacted, self.path_turns
        )

    def longest_openings(self, turns: DataFrame) -> DataFrame:
        """Find the longest prefix match in the trie for each conversation in ``turns``.

        Returns conv_id, n_turns, n_words, shared_turns, shared_words and the ``node`` where the
        match ends: the root if nothing matches, or null if the trie is empty. Useful for estimating
        prefix cache savings or train/test overlap. Turns are interpreted as in
        :func:`conversation_trie`, and their conv_ids may overlap with those in the trie.
        """
        _, paths = _build_digests_and_paths(turns, None, self.path_turns)
        joins = TrieJoins.for_paths(
            self.paths.select("prefixes").union(paths.select("prefixes"))
        )
        max_steps = paths.agg(F.max(step_count())).first()[0] or 0
        matched_steps = F.col("exit")
        # Once a conversation diverges from the trie, its later paths match zero steps.
        depth = F.when(matched_steps > 0, F.col("base") + matched_steps)
        return (
            locate_exits(paths, self.compacted, max_steps, joins)
            .groupBy("conv_id")
            .agg(
                F.max(F.col("base") + step_count()).alias("n_turns"),
                F.max(F.element_at("words", -1)).alias("n_words"),
                F.zeroifnull(F.max(depth)).alias("shared_turns"),
                F.zeroifnull(F.max_by(F.get("words", matched_steps), depth)).alias(
                    "shared_words"
                ),
                F.max_by(F.get("prefixes", matched_steps), depth).alias("node"),
            )
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Add the role and text of each node's last turn from the trie's source ``turns``.

        Each shared prefix is stored once, and every conversation can be reconstructed by following
        parent links from ``ends``. Null roles and texts become empty strings; only the root has
        nulls. Identical turns are deduplicated before the shuffle, regardless of how many
        conversations contain them.
        """
        groups = OrderedGroups.of(self.digests, ["conv_id"], _TURN_ORDER)
        positions = groups.annotate(self.digests, depth=Position())[
            "conv_id", "depth", "digest"
        ]
        messages = turns.select(
            *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
        )
        texts = messages.distinct().withColumn(
            "digest", _turn_digest_column(turns)["digest"]
        )
        nodes_with_digest = self.nodes.join(positions, ["conv_id", "depth"], "left")
        return lookup(nodes_with_digest, texts, ["digest"]).select(
            *self.nodes.columns, "role", "text"
        )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    path_turns: int = PATH_TURNS,
) -> ConversationTrie:
    """Build a trie from rows with conv_id, turn, role and text; other columns are ignored.

    ``conversations`` may list additional conv_ids; those without turns belong only to the root.
    ``path_turns`` caps the number of turns per row and does not affect the result.

    Turns are sorted ascending, nulls first. Rows with the same turn number are all kept, including
    exact duplicates, and ordered by SHA-256. Null roles and texts are treated as empty, texts are
    compared in full, and rows with a null conv_id are ignored. With no conversations, the trie has
    no nodes, not even a root.
    """
    if path_turns < 1:
        raise ValueError("path_turns must be at least 1")
    digests, paths = _build_digests_and_paths(turns, conversations, path_turns)
    joins = TrieJoins.for_paths(paths)
    compacted = build_compacted_nodes(paths, joins)
    nodes = _compute_node_counts(compacted, paths, joins)
    return ConversationTrie(nodes, digests, paths, compacted, path_turns)


def _build_digests_and_paths(
    turns: DataFrame, conversations: DataFrame | None, path_turns: int
) -> tuple[DataFrame, DataFrame]:
    digests = materialize(_compute_turn_digests(turns))
    conv_ids = digests.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    paths = _build_paths(digests, path_turns).unionByName(
        _build_root_paths(conv_ids.distinct())
    )
    return digests, materialize(paths)


def _compute_node_counts(
    compacted: DataFrame, paths: DataFrame, joins: TrieJoins
) -> DataFrame:
    nodes = materialize(_with_children(compacted, joins))
    return _expand_nodes(materialize(_with_member_counts(nodes, paths, joins)), joins)


@dataclass(frozen=True)
class _RunningXor(Measure):
    """Cumulative bitwise XOR up to and including the current row."""

    value: Column

    def summary(self, position: Column) -> Column:
        return F.bit_xor(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.bit_xor(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def compute(self, row_window: WindowSpec, carry: Column) -> Column:
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            F.bit_xor(self.value).over(running_window).bitwiseXOR(F.zeroifnull(carry))
        )


def _compute_turn_digests(turns: DataFrame) -> DataFrame:
    return (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", _turn_digest_column(turns).alias("own"))
        .select(
            "conv_id", "turn", "own.*", F.monotonically_increasing_id().alias("serial")
        )
    )


def _turn_digest_column(turns: DataFrame) -> Column:
    return make_text_udf(turns.sparkSession, _digest_turns, _DIGEST_TYPE)(
        "text", "role"
    )


def _digest_turns(texts: pa.Array, roles: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    digests = []
    for role, (start, stop) in zip(
        roles.cast(pa.binary()).to_pylist(), pairwise(offsets.tolist())
    ):
        digest = hashlib.sha256(b"%d:%b" % (len(role or b""), role or b""))
        digest.update(data[start:stop])
        digests.append(digest.digest())
    fields = [pa.array(digests, pa.binary()), count_words(texts, NOT_WHITESPACE)]
    return pa.StructArray.from_arrays(fields, fields=list(_DIGEST_TYPE))


def _build_paths(digests: DataFrame, path_turns: int) -> DataFrame:
    """Split conversations into paths. A prefix hash is the XOR of its (depth, digest) hashes."""
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in ("first", "second")
    }
    running_xors = {half: _RunningXor(term) for half, term in turn_hashes.items()}
    step = F.struct(
        "depth",
        _encode_prefix_hash(*map(F.col, turn_hashes)).alias("prefix"),
        _encode_prefix_hash(
            *(F.col(half).bitwiseXOR(term) for half, term in turn_hashes.items())
        ).alias("parent"),
        "words",
        "n_words",
    )

    def collect_steps(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered = groups.annotate(df, depth=Position())
        base = F.col("depth") - 1 - F.pmod(F.col("depth") - 1, F.lit(path_turns))
        return (
            groups.annotate(numbered, words=RunningSum("n_words"), **running_xors)
            .groupBy("conv_id", base.alias("base"))
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        )

    groups = OrderedGroups.of(digests, ["conv_id"], _TURN_ORDER)
    first_step = F.col("steps")[0]
    return groups.run_steps(digests, collect_steps).select(
        "conv_id",
        "base",
        F.array_prepend("steps.prefix", first_step["parent"]).alias("prefixes"),
        F.array_prepend(
            "steps.words", first_step["words"] - first_step["n_words"]
        ).alias("words"),
    )


def _build_root_paths(conv_ids: DataFrame) -> DataFrame:
    """Build a null-to-root path per conversation so the root is counted like any other node."""
    zero = F.lit(0).cast("long")
    return conv_ids.select(
        "conv_id",
        (zero - 1).alias("base"),
        F.array(F.lit(None), _encode_prefix_hash(zero, zero)).alias("prefixes"),
        F.array(zero, zero).alias("words"),
    )


def _encode_prefix_hash(*halves: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _with_children(nodes: DataFrame, joins: TrieJoins) -> DataFrame:
    child_counts = nodes.groupBy(F.get("prefixes", 0).alias("extent")).agg(
        F.count("*").alias("below")
    )
    joined = nodes.withColumn("extent", extent()).join(
        joins.side(child_counts), "extent", "left"
    )
    return joined.withColumn("below", F.zeroifnull("below"))


def _with_member_counts(
    nodes: DataFrame, paths: DataFrame, joins: TrieJoins
) -> DataFrame:
    """Add aggregates over each node's *followers*: the members that did not create the node.

    A conversation matches existing nodes down to its exit point and creates every node after that.
    It therefore adds at most one leaf and saves exactly the words before its exit point.
    """
    created_nodes = nodes.select(
        "conv_id", F.col("base") + F.col("top"), F.get("words", 0), F.col("below") == 0
    )
    # A conversation that created no nodes matched in full, so it exits at its last turn.
    default_exits = paths.groupBy("conv_id").agg(
        F.max(F.col("base") + step_count()),
        F.max(F.element_at("words", -1)),
        F.lit(False),
    )
    exits = materialize(
        created_nodes.union(default_exits)
        .toDF("conv_id", "exit", "shared_words", "is_leaf")
        .groupBy("conv_id")
        .agg(
            F.min("exit").alias("exit"),
            F.min("shared_words").alias("shared_words"),
            F.count_if("is_leaf").alias("own_leaves"),
        )
    )
    matched_steps = F.least(
        F.greatest(F.col("exit") - F.col("base"), F.lit(0)), step_count()
    )
    follower_stats = (
        lookup(paths, joins.side(exits), ["conv_id"])
        .withColumn(
            "extent", F.explode(F.slice("prefixes", 2, matched_steps.cast("int")))
        )
        .groupBy("extent")
        .agg(
            F.count("*").alias("followers"),
            F.min("conv_id").alias("first_follower"),
            F.sum("shared_words").alias("followed_words"),
            F.sum("own_leaves").alias("followed_leaves"),
        )
    )
    joined = nodes.join(joins.side(follower_stats), "extent", "left")
    return lookup(
        joined, joins.side(exits.select("conv_id", "own_leaves")), ["conv_id"]
    ).select(
        F.least("conv_id", "first_follower").alias("conv_id"),
        (F.col("base") + F.col("top")).alias("top"),
        "prefixes",
        "words",
        "below",
        F.zeroifnull("followers").alias("followers"),
        F.zeroifnull("followed_words").alias("followed_words"),
        (F.col("own_leaves") + F.zeroifnull("followed_leaves")).alias("n_leaves"),
    )


def _expand_nodes(node_counts: DataFrame, joins: TrieJoins) -> DataFrame:
    """Explode each compacted node into one row per turn."""
    parents = node_counts.select(
        extent().alias("prefix"), F.col("conv_id").alias("above")
    )
    step, conv_id = F.col("step"), F.col("conv_id")
    preceding_words = F.get("words", step - 1)
    return (
        joins.by_prefix(node_counts.withColumn("prefix", F.get("prefixes", 0)), parents)
        .withColumn("step", F.explode(F.sequence(F.lit(1), step_count())))
        .select(
            F.get("prefixes", step).alias("node"),
            F.get("prefixes", step - 1).alias("parent"),
            (F.col("top") + step).alias("depth"),
            conv_id,
            F.when(step == 1, F.col("above"))
            .otherwise(conv_id)
            .alias("parent_conv_id"),
            (F.get("words", step) - preceding_words).alias("n_words"),
            (F.col("followers") + 1).alias("n_convs"),
            F.when(step == step_count(), F.col("below"))
            .otherwise(1)
            .alias("n_children"),
            "n_leaves",
            (F.col("followed_words") - F.col("followers") * preceding_words).alias(
                "saved_tokens"
            ),
        )
    )
