"""Chosen Path trees for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of each tree. Each node uses its hash to sample an average of
1 / threshold MinHash positions, and routes its sets to child nodes keyed by their tokens at those
positions. Two sets at the similarity threshold therefore share one child per node on average and
tend to keep colliding, while dissimilar sets separate quickly. Multiple independent trees improve
recall by finding pairs that a single tree misses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.llm.shingles import NUM_MINHASHES, mix64
from careframe.llm.words import index_ranges, text_bytes
from careframe.llm.workers import map_batches
from careframe.sources.storage import materialize

_MEMBER_SCHEMA = pa.schema(dict.fromkeys(["node", "id", "salt", "weight"], pa.int64()))
_PATHS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for a forest of Chosen Path trees.

    Each set's paths are computed independently, so it can descend several levels before node sizes
    are counted again. ``descents`` gives the number of levels in each round. A node with at most
    ``leaf_size`` sets is a leaf.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 8
    descents: tuple[int, ...] = (4, 8)

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    def trees(self) -> int:
        """Return the tree count that meets ``recall`` at maximum depth for pairs at the threshold.

        Pairs that are more similar, or that share a shallower leaf, are missed far less often.
        """
        matches = np.arange(NUM_MINHASHES + 1)
        binom_coeffs = np.array([float(math.comb(NUM_MINHASHES, n)) for n in matches])
        match_pmf = (
            binom_coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (NUM_MINHASHES - matches)
        )
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(sum(self.descents)):
            child_miss_prob = 1 - matches / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = child_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_prob
            )
        num_trees = 1
        while match_pmf @ miss_prob**num_trees > 1 - self.recall:
            num_trees += 1
        return num_trees

    def grow(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign sets, given as id and minhashes columns, to tree nodes.

        Returns two DataFrames: the ``ids`` in each leaf with multiple sets, and the id of each set
        still in an oversized node at maximum depth, repeated once per such node.
        """
        signatures = signatures.select("id", "minhashes")
        frontier = signatures.withColumn(
            "nodes", F.sequence(F.lit(1).cast("long"), F.lit(self.trees()))
        )
        leaves = []
        for levels in self.descents:
            oversized_member_id = F.when(
                F.col("members") > self.leaf_size, F.col("id")
            ).alias("crowded_id")
            nodes = materialize(
                self._descend(frontier, levels)
                .withColumn(
                    "members", F.sum("weight").over(Window.partitionBy("node", "salt"))
                )
                .where(F.col("members") > 1)
                .groupBy("node", "salt", oversized_member_id)
                .agg(F.collect_list("id").alias("ids"))
            )
            leaves.append(nodes.where(F.col("crowded_id").isNull()).select("ids"))
            oversized_df = nodes.select("node", F.col("crowded_id").alias("id")).where(
                filled("id")
            )
            frontier = oversized_df.groupBy("id").agg(
                F.collect_list("node").alias("nodes")
            )
            frontier = signatures.join(frontier, "id")
        return reduce(DataFrame.union, leaves), oversized_df.select("id")

    def _descend(self, frontier: DataFrame, levels: int) -> DataFrame:
        """Return the nodes each set reaches by descending ``levels`` levels from its ``nodes``."""
        paths_per_set = self.trees() * self.threshold ** -sum(self.descents)
        chunk_size = math.ceil(_PATHS_PER_BATCH / paths_per_set)

        def traverse_paths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    tokens = (
                        text_bytes(chunk["minhashes"])[0]
                        .view(np.uint16)
                        .reshape(len(chunk), -1)
                    )
                    nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
                    row_indices = np.repeat(
                        np.arange(len(chunk)), chunk["nodes"].value_lengths().to_numpy()
                    )
                    for _ in range(levels):
                        nodes, row_indices = self._children(nodes, row_indices, tokens)
                    yield self._members(
                        nodes.view(np.int64), chunk["id"].to_numpy()[row_indices]
                    )

        return map_batches(frontier, traverse_paths, _MEMBER_SCHEMA)

    def _members(self, nodes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Build membership rows whose weights, summed by node and salt, identify oversized nodes.

        If a node is already oversized within this batch, one member stays unsalted so that its
        weight flags the node for members from other batches. The rest are salted to avoid skew,
        so even a very large node sends few rows to any one task.
        """
        _, first_indices, inverse, counts = np.unique_all(nodes)
        is_oversized = counts[inverse] > self.leaf_size
        salts = np.where(is_oversized, ids | 1, 0)
        salts[first_indices] = 0
        return pa.record_batch(
            [nodes, ids, salts, 1 + self.leaf_size * is_oversized], _MEMBER_SCHEMA
        )

    def _children(
        self, nodes: np.ndarray, row_indices: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        seeds = mix64(nodes)
        branch_counts = (1 / self.threshold + (seeds >> 32) / 2.0**32).astype(np.int64)
        branch_hashes = mix64(
            index_ranges(seeds.view(np.int64), branch_counts).view(np.uint64)
        )
        row_indices = np.repeat(row_indices, branch_counts)
        return (
            branch_hashes
            + tokens[row_indices, (branch_hashes % NUM_MINHASHES).astype(np.int64)],
            row_indices,
        )
