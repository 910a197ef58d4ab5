"""Tests that community detection keeps the graph in blocks and is independent of block size."""

from random import Random

import numpy as np
from pyspark.sql.functions import lit, xxhash64

from tests.support import create_df, collect_sorted_rows, run_concurrently
from tillhouse.operators import communities
from tillhouse.operators.communities import find_communities


def edges_with_best_seller(spark):
    rng = Random(1)
    pairs = [
        (-hub, item)
        for hub in range(1, 91)
        for item in [1, *rng.sample(range(10 + hub % 6 * 5, 15 + hub % 6 * 5), 3)]
    ]
    edges = [
        edge for hub, item in pairs for edge in ((hub, 0, item, 1), (item, 1, hub, 1))
    ]
    return create_df(
        spark, edges, "node bigint, side int, neighbour bigint, weight int"
    )


def test_materializes_rows_per_block_and_result_is_independent_of_block_size(
    spark, monkeypatch
):
    row_counts = []
    original_weigh_moves = communities._weigh_moves

    def spy_weigh_moves(*args):
        outputs = original_weigh_moves(*args)
        row_counts.append(outputs[0].count())
        return outputs

    monkeypatch.setattr(communities, "_weigh_moves", spy_weigh_moves)
    edges = edges_with_best_seller(spark)
    # At 150 rows per block, 720 edges form five blocks; the best seller's 90 make it a hot key.
    futures = run_concurrently(
        lambda block_rows: collect_sorted_rows(find_communities(edges, block_rows)),
        [150, 1000],
    )
    assert futures[150].result() == futures[1000].result()
    assert len({community for _, community in futures[150].result()}) == 6
    assert max(row_counts) <= 2 * 5


def test_hash_to_uniform_matches_spark_xxhash64(spark):
    nodes = create_df(
        spark, [(0,), (1,), (-1,), (2**63 - 1,), (-(2**63),)], "node bigint"
    )
    for iteration in (0, 7):
        ids, expected = zip(
            *collect_sorted_rows(
                nodes, "node", xxhash64("node", lit(iteration)) / 2.0**64 + 0.5
            )
        )
        assert communities._hash_to_uniform(np.array(ids), iteration).tolist() == list(
            expected
        )


def test_graph_without_edges_has_no_communities(spark):
    assert find_communities(edges_with_best_seller(spark).limit(0)).isEmpty()
