"""Generate and verify candidate pairs among shingle sets grouped by chosen-path trees.

Each set has an id, size, parity, shingles and an is_crowded flag, which is true if the trees left
it in an oversized node. Each link is an edge between two ids, ``a`` and ``b``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.llm.shingles import PARITY_WORDS
from careframe.operators.skew import broadcast_if_small, join_exploded, lookup
from careframe.sources.storage import materialize, materialize_with_count

_BLOCK_MEMBERS = 1000


class JaccardLinker:
    """Links sets whose Jaccard similarity is at least ``percent`` percent."""

    def __init__(self, sets: DataFrame, percent: int) -> None:
        self._percent = percent
        self._sets, count = materialize_with_count(sets)
        # Scale the row count: a profile is several times wider than the broadcast limit assumes.
        profiles = self._sets.select("id", _build_member_struct(reach=F.col("size")))
        self._profiles = broadcast_if_small(profiles, PARITY_WORDS * count)

    def links(self, leaves: DataFrame) -> DataFrame:
        """Return enough edges to connect similar sets within each leaf and across oversized nodes.

        Leaves are small, so all their pairs are compared. Sets from oversized nodes are regrouped
        and compared with their group's most typical member, the pivot, which connects duplicates
        in linear time. Only members that do not match the pivot are compared with the rest.
        """
        crowded_sets = self._sets.where("is_crowded")
        members = self._branch_by_rare_shingles(crowded_sets)
        pivot_pairs = self._screened(members.select("a", "b"))
        pivot_edges, count = materialize_with_count(
            self._confirmed(pivot_pairs, crowded_sets)
        )
        leaf_pairs = (
            leaves.select(F.explode("ids").alias("a"), "ids")
            .select("a", F.explode("ids").alias("b"))
            .where(F.col("a") < F.col("b"))
        )
        fallback_pairs = self._loose_pairs(
            members, broadcast_if_small(pivot_edges, count)
        )
        candidates = self._screened(leaf_pairs).union(fallback_pairs)
        return pivot_edges.union(self._confirmed(candidates, self._sets))

    def _branch_by_rare_shingles(self, crowded_sets: DataFrame) -> DataFrame:
        """Use prefix filtering to regroup sets that random tokens could not split, losing no links.

        With shingles ordered rarest first, the first one that two similar sets share must start a
        long enough suffix (``reach``) in both. So a set joins only its prefix shingles' nodes, and
        no boilerplate nodes if it has enough rare shingles (Xiao, Wang, Lin and Yu, WWW 2008).
        Returns each member ``b`` with its reach, and its node's pivot ``a`` and number of blocks.
        """
        postings = crowded_sets.select(
            "id", "size", F.explode("shingles").alias("node")
        )
        frequencies = broadcast_if_small(
            postings.groupBy("node").count().where(F.col("count") > 1)
        )
        set_window = Window.partitionBy("id")
        members = materialize(
            lookup(postings, frequencies, ["node"], "inner")
            .withColumn(
                "reach",
                F.row_number().over(set_window.orderBy(F.desc("count"), "node")),
            )
            .withColumn("typicality", F.sum("count").over(set_window) / F.col("size"))
            .where(100 * F.col("reach").cast("long") >= self._percent * F.col("size"))
            .drop("count")
        )
        nodes = members.groupBy("node").agg(
            F.max_by("id", "typicality").alias("a"),
            F.min("size").alias("smallest"),
            F.ceil((F.count("*") - 1) / _BLOCK_MEMBERS).alias("blocks"),
        )
        return (
            lookup(
                members,
                broadcast_if_small(nodes.where("blocks > 0")),
                ["node"],
                "inner",
            )
            .where(self._suffices(F.col("reach"), F.col("size") + F.col("smallest")))
            .select("node", "blocks", "a", F.col("id").alias("b"), "reach")
        )

    def _loose_pairs(self, members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
        """Return candidate pairs for members not linked to their pivot, joining block by block."""
        members = members.join(self._profiles.toDF("b", "y"), "b").withColumn(
            "y", F.col("y").withField("reach", F.col("reach"))
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        unmatched = (
            members.where(F.col("a") != F.col("b"))
            .join(pivot_edges, ["a", "b"], "left_anti")
            .select("node", F.col("y").alias("x"), block_ids.alias("block"))
        )
        bucketed = members.select(
            "node", "y", F.pmod(F.xxhash64("b"), "blocks").alias("block")
        )
        return self._plausible(join_exploded(unmatched, bucketed, ["node", "block"]))

    def _screened(self, pairs: DataFrame) -> DataFrame:
        for id_col, profile_col in (("b", "y"), ("a", "x")):
            pairs = pairs.join(self._profiles.toDF(id_col, profile_col), id_col)
        return self._plausible(pairs)

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the ids of the (``x``, ``y``) pairs not pruned by the reach or parity bounds."""
        total_size = F.col("x.size") + F.col("y.size")
        hamming_expr = " + ".join(
            f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        max_overlap = F.least(
            "x.reach", "y.reach", F.shiftright(total_size - F.expr(hamming_expr), 1)
        )
        candidates = pairs.where("x.id != y.id").where(
            self._suffices(max_overlap, total_size)
        )
        return candidates.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass an exact Jaccard check. Both ids must be in ``sets``.

        The pivot can be a skewed join key. It is joined last, when the rows are wide enough for
        adaptive query execution to detect the skewed partition and split it.
        """
        pairs = pairs.distinct()
        for id_col in "ba":
            pairs = pairs.join(
                sets.select("id", "shingles").toDF(id_col, f"{id_col}_set"), id_col
            )
        overlap = F.size(F.array_intersect("a_set", "b_set"))
        total_size = F.size("a_set").cast("long") + F.size("b_set")
        return pairs.where(self._suffices(overlap, total_size)).select("a", "b")

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return 100 * overlap.cast("long") >= self._percent * (total_size - overlap)


def _build_member_struct(reach: Column) -> Column:
    """Build a node member's struct, where ``reach`` is its maximum overlap with another member."""
    return F.struct("id", "size", "parity", reach.alias("reach"))
