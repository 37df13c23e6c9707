import random
from itertools import pairwise

from careframe.operators.graphs import connected_components, resolve_chains
from tests.support import to_multiset


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(-100, 100), 200)))
    star = [(999, leaf) for leaf in range(500, 800)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = [edge for edge in chain + star + random_edges if edge[0] != edge[1]]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]

    degenerate_edges = [(5000, 5000), (5001, None), *edges[:20]]
    edges_df = spark.createDataFrame(edges + degenerate_edges, "a long, b long")
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_chains_resolve_to_terminal_node_unless_they_reach_a_cycle(spark):
    rng = random.Random(0)
    successors = {node: node + 1 for node in range(150)}
    successors |= {node: rng.randrange(200, 304) for node in range(200, 300)}
    successors |= {400: 400, 401: 400} | {
        500 + step: 500 + (step + 1) % 16 for step in range(16)
    }

    def follow_chain(node):
        visited = []
        while node in successors:
            if node in visited:
                return None, None
            visited.append(node)
            node = successors[node]
        return node, len(visited)

    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    assert to_multiset(resolve_chains(edges_df)) == to_multiset(
        (node, *follow_chain(node)) for node in successors
    )
