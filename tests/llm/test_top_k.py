"""Tests for top-k search against a brute-force reference that sorts all scores."""

import math
import random

import pytest

from careframe.llm import queries, vector_grid
from careframe.llm.top_k import top_k_search
from careframe.llm.vector_grid import VectorGrid
from tests.llm.support import assert_matches_reference_sql, table
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.fixture
def scans(monkeypatch):
    """Record the result of each VectorGrid.scan call."""
    results, original_scan = [], VectorGrid.scan
    monkeypatch.setattr(
        VectorGrid,
        "scan",
        lambda *args: results.append(original_scan(*args)) or results[-1],
    )
    return results


def test_scan_count_is_independent_of_block_size_with_ties_and_edge_case_vectors(
    spark, monkeypatch, scans
):
    monkeypatch.setattr(vector_grid, "_TILE_ROWS", 64)
    rng, scan_counts = random.Random(0), []
    rows = [(n, rng.choices(range(-3, 4), k=rng.choice([2, 3, 3]))) for n in range(200)]
    rows += [(n, [3, 3, 3]) for n in [*range(-900, 0), -900]]
    rows += [(402, [2**40]), (300, []), (301, [1] * 9)]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [9, None, 9])]
    query_rows = rows[:5] + rows[200:202] + rows[-2:-1]

    candidates_df = (
        table(spark, VECTORS_SCHEMA, rows + invalid_rows)
        .selectExpr("*", "1 AS score")
        .repartition(3)
    )
    queries_df = table(
        spark, VECTORS_SCHEMA, query_rows + query_rows[:1] + invalid_rows
    ).selectExpr("*", "1 AS tie")
    for block_rows in (100, 2):
        result_df = top_k_search(queries_df, candidates_df, 4, block_rows=block_rows)
        assert to_multiset(result_df) == to_multiset(
            brute_force_top_k(query_rows, rows, 4)
        )
        assert scans[-1].groupBy("query_id").count().where("count >= 9 * 4").isEmpty()
        scan_counts.append(len(scans))
    assert scan_counts[1] == 2 * scan_counts[0]


def test_handles_closely_spaced_scores_and_heavily_duplicated_row(spark):
    rows = [(n, [10**9 + n // 2, 0]) for n in range(9000)] + [(7, [0, 1])] * 300
    query_rows = [(-1, [1, 0]), (-2, [0, 1]), (-3, [-1, -(10**10)])]
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, query_rows), table(spark, VECTORS_SCHEMA, rows), 1
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(query_rows, rows, 1))


def test_scores_beyond_double_precision_and_extreme_ids_are_exact(spark):
    rows = [(n, [2**30, n % 7]) for n in (*range(20), -(2**63), 2**63 - 1)]
    query_rows = [(99, [2**30, 1]), (98, [0, 0])]
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, query_rows),
        table(spark, VECTORS_SCHEMA, rows).coalesce(1),
        2,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(query_rows, rows, 2))


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(2, 3), (0, 3), (2, 0)])
def test_returns_all_candidates_when_fewer_than_k(spark, n_queries, n_candidates):
    rows = [(1, [5]), (2, [-7]), (3, [0])]
    query_rows = rows[:n_queries]
    candidate_rows = rows[:n_candidates]
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, query_rows),
        table(spark, VECTORS_SCHEMA, candidate_rows),
        10,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(query_rows, candidate_rows, 10)
    )


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    def search(k):
        vectors_df = table(
            spark, "vec_id long, vector array<double>", enumerate(vectors)
        )
        return to_multiset(
            top_k_search(vectors_df.where("vec_id = 0"), vectors_df, k, scale=1024)
        )

    vectors = [[1.0, 0.0], [2e6, 0.0], [0.5, 1e308], [-0.0001], [-3e38]]
    vectors += [[9.0, math.nan], [math.inf], [9.0, None]]
    assert search(3) == to_multiset(
        [(0, 1, 1, 2_097_152_000_000), (0, 2, 2, 2**19), (0, 3, 3, -1024)]
    )
    with pytest.raises(Exception, match="too large for a long"):
        search(4)


def test_sample_nearest_embeddings_match_reference_sql(spark, sample_source):
    assert_matches_reference_sql(
        spark, queries.nearest_embeddings, sample_source, "embeddings"
    )
