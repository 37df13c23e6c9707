"""Graph operators: connected components and resolution of successor chains of any length.

Both take a number of iterations logarithmic in the length of the longest chain, process only
unresolved nodes, and materialize each iteration to shared storage.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.sources.storage import materialize, materialize_with_count

_JUMPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of node ids.

    Returns node, component (its lowest node id) and component_size for each node that has an edge
    to another node.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours under a
    new pseudo-random order, which shrinks the graph by a constant factor on average (Bögeholz, Brand
    and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges, edge_count = materialize_with_count(_deduplicate_edges(edges.toDF("a", "b")))
    max_nodes, mappings = 2 * edge_count, []
    while edge_count or not mappings:
        mappings.append(
            materialize(_select_contraction_targets(edges, step=len(mappings)))
        )
        representatives = broadcast_if_small(mappings[-1], 2 * edge_count)
        edges, edge_count = materialize_with_count(
            _deduplicate_edges(_relabel_nodes(edges, representatives, "a", "b"))
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return _relabel_nodes(earlier, broadcast_if_small(later, max_nodes), "home")

    # Compose backwards from the last and smallest mapping, so the largest is joined only once.
    representatives = materialize(reduce(compose_mappings, reversed(mappings)))
    components = representatives.groupBy("home").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(
        representatives, broadcast_if_small(components, max_nodes), ["home"]
    ).drop("home")


def with_components(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add component and component_size to each row; an isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_column)
    return df.join(labels, node_column, "left").withColumns(
        {
            "component": F.coalesce("component", node_column),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def star_edges(df: DataFrame, node_column: str, *keys: str) -> DataFrame:
    """Return edges linking all nodes with equal, non-null ``keys`` to the lowest node among them."""
    members = df.where(filled(*keys))
    hubs = members.groupBy(*keys).agg(
        F.min(node_column).alias("_hub"), F.max(node_column).alias("_highest")
    )
    hubs = hubs.where(F.col("_hub") != F.col("_highest"))
    return lookup(members, hubs, keys, "inner").select("_hub", node_column)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find the end of each node's chain, given two non-null columns: a unique node and its successor.

    Returns node, chain_end and hops for each input node. The last two are null if the chain leads
    into a cycle.

    Each iteration uses pointer jumping to multiply the distance covered. If an iteration resolves
    no nodes, the rest must lead into cycles, because any longer acyclic chain would contain a node
    that resolves in that iteration.
    """
    initial_state = {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
    pointers = materialize(edges.toDF("node", "ahead").withColumns(initial_state))
    resolved_dfs = []
    while not (resolved_dfs and resolved_dfs[-1].isEmpty()):
        all_pointers = reduce(DataFrame.unionByName, resolved_dfs, pointers)
        for _ in range(_JUMPS_PER_STEP):
            pointers = _jump_pointers(pointers, all_pointers)
        pointers = materialize(pointers)
        resolved_dfs.append(pointers.where("ended"))
        pointers = pointers.where(~F.col("ended"))
    return reduce(DataFrame.unionByName, resolved_dfs, pointers).select(
        "node",
        F.when(F.col("ended"), F.col("ahead")).alias("chain_end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    next_pointers = all_pointers.toDF("ahead", "further", "more_hops", "then_ended")
    return lookup(pointers, next_pointers, ["ahead"]).select(
        "node",
        F.coalesce("further", "ahead").alias("ahead"),
        (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
        F.coalesce("then_ended", F.lit(True)).alias("ended"),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_contraction_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its representative ``home``: the lowest-ranked of itself and its neighbours.

    The first step ranks by node id, which resolves in one iteration the common case of a component
    whose nodes all link to its lowest node.
    """
    a_rank, b_rank = (
        F.xxhash64(endpoint, F.lit(step)) if step else F.col(endpoint)
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_rank <= b_rank, F.col("a")).otherwise(F.col("b")).alias("home"),
        F.least(a_rank, b_rank).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("home", "rank").alias("home"))


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives; unmapped nodes are unchanged."""
    for column in columns:
        joined_df = lookup(df, mapping.toDF(column, "_new_home"), [column])
        df = joined_df.withColumn(column, F.coalesce("_new_home", column)).drop(
            "_new_home"
        )
    return df
