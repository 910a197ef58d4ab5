"""Tests that basket analysis stays exact when baskets are too large to explode into pairs."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyarrow.dataset import dataset

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_export,
    local_path,
    query_rows,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse import read_snapshot
from tillhouse.definitions import load_sql_definitions
from tillhouse.operators import network as item_network
from tillhouse.operators.similarity import find_similar_baskets
from tillhouse.plans.baskets import affinity, network
from tillhouse.scratch import new_scratch_path, scratch_scope

SQL_DEFINITIONS = load_sql_definitions()
ANALYSES = {
    "products_bought_together": affinity.rank_partners,
    "frequent_product_sets": affinity.list_frequent_sets,
    "product_centrality": network.score_centrality,
}


def baskets_to_order_lines(baskets: list[list[int]]) -> list[tuple]:
    order_items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return [
        (line_id, order_id, product_id, 1)
        for line_id, (order_id, product_id) in enumerate(order_items)
    ]


@pytest.mark.parametrize("job", ANALYSES)
def test_analysis_matches_sql_with_bulk_baskets(spark, tmp_path, job):
    rng = Random(1)
    small = [rng.sample(range(25), rng.randint(1, 5)) for _ in range(150)]
    large = [rng.sample(range(60), rng.randint(9, 30)) for _ in range(9)]
    bulk_only = [list(range(100, 110))] * 5
    superset = list(range(200))
    largest = list(range(15, 300))
    lines = baskets_to_order_lines(
        [*small, *large, *bulk_only, superset, superset[50:], largest]
    )
    source = write_export(tmp_path, order_product=lines)
    baskets = affinity.build_order_baskets(
        read_snapshot(spark, source)["order_product"], 8
    )
    assert baskets.bulk_count == 17
    assert assert_matches_sql(ANALYSES[job](baskets), SQL_DEFINITIONS[job], source)


def test_full_catalog_order_is_not_exploded_into_pairs(spark, tmp_path):
    source = write_export(
        tmp_path,
        order_product=baskets_to_order_lines([list(range(100_000)), [1, 2], [-1, 2]]),
    )
    baskets = affinity.build_order_baskets(
        read_snapshot(spark, source)["order_product"]
    )
    partners = collect_sorted_rows(
        affinity.rank_partners(baskets), "product_id", "partner_id", "together"
    )
    assert partners == [(1, 2, 2), (2, 1, 2)]
    counts = Counter(
        count for _, count in collect_sorted_rows(baskets.partner_counts())
    )
    assert counts == {99_999: 99_999, 100_000: 1, 1: 1}


def test_largest_order_does_not_cause_quadratic_bulk_overlaps(spark, tmp_path):
    disjoint_baskets = [list(range(start, start + 10)) for start in range(0, 3000, 10)]
    source = write_export(
        tmp_path,
        order_product=baskets_to_order_lines([*disjoint_baskets, list(range(5, 3000))]),
    )
    baskets = affinity.build_order_baskets(
        read_snapshot(spark, source)["order_product"], 8
    )
    assert baskets.overlaps().count() < 2 * len(disjoint_baskets)
    counts = Counter(
        count for _, count in collect_sorted_rows(baskets.partner_counts())
    )
    assert counts == {9: 5, 2999: 5, 2994: 2990}


@pytest.mark.parametrize("job", ["products_bought_together", "product_centrality"])
def test_overlapping_bulk_orders_do_not_materialize_pairs(spark, tmp_path, job):
    rng = Random(1)
    lines = baskets_to_order_lines(
        [rng.sample(range(300), 120) for _ in range(20)] + [[1, 2], [2, 400]]
    )
    source = write_export(tmp_path, order_product=lines)
    with scratch_scope(spark):
        baskets = affinity.build_order_baskets(
            read_snapshot(spark, source)["order_product"], 8
        )
        assert assert_matches_sql(ANALYSES[job](baskets), SQL_DEFINITIONS[job], source)
        scratch_paths = local_path(new_scratch_path(spark)).parent.iterdir()
        assert max(dataset(path).count_rows() for path in scratch_paths) <= len(lines)


def test_page_rank_exchanges_scores_per_block_not_per_item(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    lines = baskets_to_order_lines(
        [rng.sample(range(200), size) for size in [3] * 90 + [20, 150]]
    )
    source = write_export(tmp_path, order_product=lines)
    baskets = affinity.build_order_baskets(
        read_snapshot(spark, source)["order_product"], 8
    )
    row_counts = []
    original_materialize = item_network.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(item_network, "materialize", spy_materialize)
    scores = item_network.page_rank(baskets, 20, network.DAMPING, block_rows=200)
    expected = query_rows(source, SQL_DEFINITIONS["product_centrality"])
    assert_rows_equal(scores, [(item, score) for item, _, score in expected])
    assert sum(count >= len(expected) for count in row_counts) == 3


def test_similar_orders_matches_sql_across_basket_sizes(skewed, tmp_path):
    rng = Random(1)

    def perturb_basket(basket: list[int]) -> list[int]:
        sampled_items = rng.sample(
            basket, len(basket) - rng.randint(0, len(basket) // 3)
        )
        return sampled_items + rng.sample(
            range(300), rng.randint(0, 1 + len(basket) // 4)
        )

    sizes = [3, 4, 4, 5, 6, 8, 10, 15, 20, 25, 30, 33, 36, 50, 120]
    base_baskets = [[0, *rng.sample(range(1, 300), size - 1)] for size in sizes]
    baskets = [
        perturb_basket(base) for base in base_baskets for _ in range(12)
    ] + base_baskets * 2
    source = write_export(tmp_path, order_product=baskets_to_order_lines(baskets))
    result = affinity.similar_orders_approx(skewed, source)
    assert (
        assert_matches_sql(result, SQL_DEFINITIONS["similar_orders_approx"], source)
        > 500
    )


def test_rejects_threshold_reachable_with_one_shared_item():
    with pytest.raises(ValueError, match="two shared items"):
        find_similar_baskets(None, Fraction(1, 4), min_size=4)


@pytest.mark.parametrize("sizes", [[4], range(3, 15)])
def test_recovers_planted_communities_despite_best_seller(spark, tmp_path, sizes):
    rng = Random(1)
    groups = [range(start, start + 25) for start in (100, 200, 300, 400)]
    baskets = [rng.sample(rng.choice(groups), rng.choice(sizes)) for _ in range(600)]
    baskets = [
        basket + [1] if i % 3 == 0 else basket for i, basket in enumerate(baskets)
    ]
    isolated_id, missing_id = 7, 8
    bulk_basket = [product for group in groups for product in group]
    source = write_export(
        tmp_path,
        order_product=baskets_to_order_lines(
            [*baskets, [isolated_id, missing_id], bulk_basket]
        ),
        products=[
            (i, f"Product {i}", Decimal(1)) for i in range(500) if i != missing_id
        ],
        category_product=[(i, i, 9) for i in groups[0][:10]],
    )
    result = network.product_communities(spark, source).collect()
    members = defaultdict(set)
    for row in result:
        members[row.community_id].add(row.product_id)
    actual = sorted(
        (group - {1} for group in members.values() if group != {1}), key=min
    )
    assert actual == [{isolated_id}, *map(set, groups)]
    categorized_row = next(row for row in result if row.product_id == 100)
    assert (categorized_row.closest_category_id, categorized_row.category_share) == (
        9,
        10 / categorized_row.community_size,
    )


def test_communities_have_high_modularity_on_fixture_data(spark):
    source = fixture_data_dir("sf0.01")
    labels = dict(
        collect_sorted_rows(
            network.product_communities(spark, source), "product_id", "community_id"
        )
    )
    edges = query_rows(
        source,
        """
        WITH b AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS size
                   FROM (SELECT DISTINCT order_id, product_id FROM order_product
                         WHERE product_id IN (SELECT p.id FROM products p)))
        SELECT x.product_id, y.product_id, sum(1 / (x.size - 1))
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2
        """,
    )
    volumes = Counter()
    for product, _, weight in edges:
        volumes[labels[product]] += weight
    internal_fraction = (
        sum(weight for a, b, weight in edges if labels[a] == labels[b])
        / volumes.total()
    )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_fraction - expected_fraction > 0.35
