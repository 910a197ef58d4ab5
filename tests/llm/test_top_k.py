"""Tests that threshold-algorithm top-k search matches brute-force search."""

from random import Random

import duckdb
import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, fixture_data_dir
from tillhouse.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tillhouse.llm.top_k import quantize, threshold_top_k, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_nearest_vectors_matches_sql_on_fixture_data(spark):
    source = fixture_data_dir("sf0.001")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{source}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(NEAREST_VECTORS_SQL).fetchall()
    assert expected
    assert_rows_equal(nearest_vectors(spark, source), expected)


@pytest.mark.parametrize("largest", [2, 10**9])
def test_top_k_handles_ties_zeros_and_mixed_dimensions_across_blocks(skewed, largest):
    rng = Random(1)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 2, 4, 4, 4]))
            ],
        )
        for vec_id in range(-20, 40)
    ] + [(vec_id, [1, 1, 1, 1]) for vec_id in range(100, 130)]
    vectors = create_df(
        skewed, [*rows, *rows[:9], (None, [1]), (999, None)], VECTOR_SCHEMA
    )
    vectors = with_conflicting_columns(vectors)
    result = top_k(vectors.filter("vec_id % 3 = 0"), vectors, 5, block_rows=16)
    assert_rows_equal(
        result, brute_force_top_k([row for row in rows if row[0] % 3 == 0], rows, 5)
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors = create_df(spark, [(1, [2**62]), (2, [-(2**62)])], VECTOR_SCHEMA)
    assert_rows_equal(
        top_k(vectors, vectors, 5), [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))]
    )
    assert top_k(vectors, vectors.limit(0), 5).isEmpty()
    assert top_k(vectors.limit(0), vectors.limit(0), 5).isEmpty()


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf")],
    ]
    rows = list(enumerate([[0.5, -0.001], *invalid_vectors]))
    embeddings = create_df(spark, rows, "vec_id long, embedding array<float>")
    assert_rows_equal(quantize(embeddings), [(0, [128, -1])])


def test_threshold_top_k_stops_early_when_no_unseen_candidate_can_qualify():
    candidates = np.random.default_rng(1).integers(0, 10, (640, 8)).astype(float)
    candidates[[7, 300]] = 100
    top_indices, depths = threshold_top_k(np.ones((1, 8)), candidates, 2)
    assert (top_indices.tolist(), depths.tolist()) == ([[7, 300]], [10])
