"""Test the distributed operators against sequential loops, with hot keys split into many slices."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import ceil
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from tests.support import assert_rows_equal, create_df, local_path, collect_sorted_rows
from tillhouse.operators import claims as claiming, typos
from tillhouse.operators.claims import resolve_claims
from tillhouse.operators.components import connected_components
from tillhouse.operators.ordering import (
    exact_quantiles,
    with_preceding_aggregates,
    preceding_max,
    preceding_min,
    preceding_sum,
    with_position,
)
from tillhouse.operators.pruning import prune_by_key_ranges, prune_by_semi_join
from tillhouse.operators.sizes import choose_partition_count
from tillhouse.operators.skew import find_hot_keys, skew_join, tiled_join
from tillhouse.plans.catalog.upkeep import find_near_duplicates
from tillhouse.scratch import materialize

ROW_SCHEMA = "key string, id long, value long"


def generate_skewed_rows(count: int = 3000) -> list[tuple]:
    rng = Random(1)
    keys = ["hot"] * 150 + [None] * 75 + [f"k{i}" for i in range(225)]
    return [(rng.choice(keys), row_id, rng.randint(-9, 9)) for row_id in range(count)]


def max_partition_share(df) -> float:
    sizes = Counter(
        row[0] for row in collect_sorted_rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def wide(skewed):
    skewed.conf.set("spark.sql.shuffle.partitions", "16")
    return skewed


def test_only_small_dataframes_get_fewer_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    small_df = session.range(10)
    large_df = session.range(10**9)
    assert choose_partition_count(small_df) == session.sparkContext.defaultParallelism
    assert choose_partition_count(small_df, large_df) == 20000


def test_uniform_distribution_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed.range(5000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, how):
    fact_df = create_df(skewed, generate_skewed_rows(), ROW_SCHEMA)
    lookup_df = create_df(
        skewed, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, n long"
    )
    assert_rows_equal(
        skew_join(fact_df, lookup_df, "key", how),
        collect_sorted_rows(fact_df.join(lookup_df, "key", how)),
    )


def test_skew_join_distributes_hot_key_across_partitions(wide):
    fact_df = create_df(wide, generate_skewed_rows(), ROW_SCHEMA)
    lookup_df = fact_df.groupBy("key").count()
    assert max_partition_share(fact_df.join(lookup_df, "key", "left")) > 0.3
    assert max_partition_share(skew_join(fact_df, lookup_df, "key", "left")) < 0.15


def test_semi_join_pruning_requires_broadcastable_keys(skewed):
    df, keys_df = skewed.range(1000), skewed.range(3)
    assert prune_by_semi_join(df, keys_df, "id") is df
    skewed.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert_rows_equal(prune_by_semi_join(df, keys_df, "id"), [(0,), (1,), (2,)])


def test_batch_key_range_is_pushed_down_to_scan(skewed, tmp_path, capsys):
    skewed.range(1000).write.parquet(str(tmp_path / "history"))
    history = skewed.read.parquet(str(tmp_path / "history"))
    pruned_df = prune_by_key_ranges(
        history, create_df(skewed, [(997,), (None,), (995,)], "id long"), "id"
    )
    pruned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,995), LessThanOrEqual(id,997)" in capsys.readouterr().out
    )
    assert_rows_equal(pruned_df, [(995,), (996,), (997,)])
    assert prune_by_key_ranges(history, skewed.range(0), "id").isEmpty()


def test_old_and_unknown_keys_scan_only_matching_row_groups(skewed, tmp_path):
    path = tmp_path / "history.parquet"
    ids = pa.table({"id": range(200_000)})
    pq.write_table(ids, path, row_group_size=1000)
    history = skewed.read.parquet(str(path))
    keys = [(5,), (199_990,), (199_991,), (2**63 - 1,), (-(2**63),)]
    pruned_df = prune_by_key_ranges(history, create_df(skewed, keys, "id long"), "id")
    assert sorted(pruned_df.collect()) == keys[:3]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000

    skewed.conf.set("spark.sql.codegen.fallback", "false")
    sparse_keys = history.filter("id % 7 = 0").selectExpr("id * id AS id")
    assert (
        prune_by_key_ranges(history, sparse_keys, "id").join(sparse_keys, "id").count()
        == 64
    )


def test_tiled_join_distributes_hot_key_across_partitions(wide):
    left = wide.range(20_000).select(
        least("id", lit(3)).alias("key"), col("id").alias("a")
    )
    right = create_df(wide, [(3, 1), (3, 2), (0, 3), (9, 4)], "key long, b long")
    joined = tiled_join(left, right, "key")
    assert_rows_equal(joined, collect_sorted_rows(left.join(right, "key")))
    assert max_partition_share(joined) < 0.25


def test_preceding_aggregates_match_sequential_loop_and_distribute_hot_keys(wide):
    rows = generate_skewed_rows()
    result = with_preceding_aggregates(
        create_df(wide, rows, ROW_SCHEMA),
        ["key"],
        ["value", "id"],
        {"total": preceding_sum(col("value")), "latest": preceding_max(col("id"))},
        {"lowest_total": preceding_min(col("total"))},
    )
    preceding, expected = defaultdict(list), []
    for key, row_id, value in sorted(rows, key=lambda row: (row[2], row[1])):
        ids, values, totals = zip(*preceding[key]) if preceding[key] else ((), (), ())
        aggregates = sum(values), max(ids, default=None), min(totals, default=None)
        expected.append((key, row_id, value, *aggregates))
        preceding[key].append((row_id, value, sum(values)))
    assert_rows_equal(result, expected)
    assert max_partition_share(result) < 0.15


def test_preceding_aggregates_handle_high_partition_counts(skewed):
    skewed.conf.set("spark.sql.shuffle.partitions", "2000")
    skewed.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = skewed.range(100_000).withColumn("key", lit("hot"))
    steps = {"earlier": preceding_sum(lit(1))}, {
        "before": preceding_max(col("earlier"))
    }
    result = with_preceding_aggregates(df, ["key"], ["id"], *steps)
    assert (
        result.filter("earlier = id AND coalesce(before, -1) = id - 1").count()
        == 100_000
    )


@pytest.mark.parametrize("small", [False, True])
def test_with_position_numbers_rows_across_range_partitions(spark, wide, small):
    wide = spark if small else wide
    rows = sorted(generate_skewed_rows(), key=lambda row: (-row[2], row[1]))
    order_by = [desc("value"), "id"]
    result = with_position(
        create_df(wide, rows, ROW_SCHEMA),
        order_by,
        "n",
        after=10,
        running={"sum": "value"},
    )
    sums = accumulate(row[2] for row in rows)
    assert_rows_equal(
        result, [(*row, n, total) for n, (row, total) in enumerate(zip(rows, sums), 11)]
    )


def test_exact_quantiles(skewed):
    rows = generate_skewed_rows()
    probabilities = {"half": Fraction(1, 2), "most": Fraction(99, 100)}
    groups = defaultdict(list)
    for key, row_id, _ in rows:
        groups[key or ""].append(row_id)
    expected = []
    for key, ids in groups.items():
        quantiles = (ids[ceil(p * len(ids)) - 1] for p in probabilities.values())
        expected.append((key, len(ids), sum(ids) / len(ids), *quantiles))
    df = create_df(skewed, rows, ROW_SCHEMA).fillna("")
    assert_rows_equal(exact_quantiles(df, ["key"], "id", probabilities), expected)


def random_claims(seed: int) -> dict[int, set[int]]:
    rng = Random(seed)
    return {
        claimant: {rng.randrange(150) for _ in range(rng.randint(1, 3))}
        for claimant in range(200)
    }


@pytest.mark.parametrize(
    "claims",
    [
        pytest.param({i: {i, i + 1} for i in range(3001)}, id="one long chain"),
        pytest.param({i: {-1, i} for i in range(500)}, id="one item for all"),
        pytest.param(random_claims(1), id="random"),
    ],
)
def test_resolve_claims_matches_sequential_processing(skewed, claims):
    granted_items, expected = set(), []
    for claimant, items in claims.items():
        if not granted_items & items:
            granted_items |= items
            expected += [(claimant, str(item)) for item in items]
    rows = [
        (claimant, str(item)) for claimant, items in claims.items() for item in items
    ]
    granted = resolve_claims(
        create_df(skewed, rows, "claimant long, item string"), len(rows) // 5
    )
    assert_rows_equal(granted, expected)


def test_resolve_claims_distributes_large_claimant_across_tasks(skewed, monkeypatch):
    rows_per_file = []
    original_fn = claiming._unopposed_claims

    def spy(claims, ranges):
        result = materialize(original_fn(claims, ranges))
        rows_per_file.extend(
            pq.read_metadata(local_path(part)).num_rows for part in result.inputFiles()
        )
        return result

    monkeypatch.setattr(claiming, "_unopposed_claims", spy)
    claims = {
        1: [299],
        2: range(300),
        3: [0],
        4: range(1, 299),
        5: [150, 300],
        6: [300],
    }
    rows = [
        (claimant, str(item)) for claimant, items in claims.items() for item in items
    ]
    granted = resolve_claims(create_df(skewed, rows, "claimant long, item string"), 100)
    assert_rows_equal(granted, [row for row in rows if row[0] in (1, 3, 4, 6)])
    assert max(rows_per_file) < 150


def test_connected_components_of_long_path_star_and_pairs(skewed):
    path = Random(1).sample(range(1000), 1000)
    star = range(1000, 1500)
    pairs = [(i, i + 1) for i in range(2000, 2040, 2)]
    edges = [*pairwise(path), *((star[-1], leaf) for leaf in star[:-1]), *pairs]
    components = defaultdict(set)
    edges_df = create_df(
        skewed, [(str(a), str(b)) for a, b in edges], "a string, b string"
    )
    for node, component in collect_sorted_rows(
        connected_components(edges_df, edges_per_task=200)
    ):
        components[component].add(int(node))
    assert sorted(components.values(), key=min) == [
        set(path),
        set(star),
        *map(set, pairs),
    ]


def test_nodes_differing_only_after_nul_byte_are_not_merged(spark):
    edges = create_df(
        spark, [("a", "b"), ("a\0", "c"), ("a\0x", "d")], "a string, b string"
    )
    sizes = connected_components(edges).groupBy("component").count()
    assert collect_sorted_rows(sizes, "count") == [(2,)] * 3


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def with_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        inserted = rng.choice(["", "a", "B", "🌿"])
        num_removed = rng.randint(0, 1)
        text = text[:position] + inserted + text[position + num_removed :]
    return text


@pytest.mark.parametrize("crowded", [False, True])
def test_near_duplicates_match_brute_force(skewed, crowded):
    rng = Random(2)
    base_names = [
        "".join(rng.choices("abcdé 🌿", k=length)) for length in (*range(14), 30, 47)
    ]
    names = [with_typos(rng, base_name) for base_name in base_names for _ in range(14)]
    if crowded:
        suffixes = ("".join(rng.choices("abcdef", k=5)) for _ in range(90))
        names += [f"one template for all {suffix}" for suffix in suffixes]
    expected = [
        (a, b, name_a, name_b, distance)
        for (a, name_a), (b, name_b) in combinations(enumerate(names), 2)
        if (distance := edit_distance(name_a.lower(), name_b.lower())) <= 2
    ]
    products = create_df(skewed, list(enumerate(names)), "id long, name string")
    assert_rows_equal(find_near_duplicates(products), expected)


def test_deletion_variants_skip_common_prefix(spark, monkeypatch):
    variant_counts = []
    original_fn = typos._deletion_variants

    def spy(*args):
        variants = original_fn(*args)
        variant_counts.append(variants.count())
        return variants

    monkeypatch.setattr(typos, "_deletion_variants", spy)
    rng = Random(3)
    codes = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(100)]
    codes += [codes[0][1:], codes[1] + "xy", "x" + codes[2][1:-1] + "y"]
    names = [f"one long template {code}" for code in codes]
    duplicates = find_near_duplicates(
        create_df(spark, list(enumerate(names)), "id long, name string")
    )
    assert collect_sorted_rows(duplicates, "id_a", "id_b", "distance") == [
        (0, 100, 1),
        (1, 101, 2),
        (2, 102, 2),
    ]
    assert 0 < sum(variant_counts) < 80 * len(names)


def test_unshared_candidate_keys_are_pruned_before_shuffle(skewed):
    rng = Random(4)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30)) for _ in range(200)
    ]
    words.append(words[0][1:])
    texts = create_df(skewed, list(enumerate(words)), "id long, text string")
    assert set(
        collect_sorted_rows(typos._build_candidate_keys(texts, len(words)), "id")
    ) == {(0,), (200,)}
    segment_hashes = typos._hash_thirds(texts)
    plan = (
        typos._find_shared_keys(segment_hashes, 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(third" in plan
    assert segment_hashes.count() == 12 * len(words)


@pytest.mark.parametrize("common", [20, 10_000])
def test_near_duplicates_are_independent_of_segment_frequency_threshold(
    spark, monkeypatch, common
):
    monkeypatch.setattr(typos, "_COMMON_THIRD", common)
    rng = Random(5)
    names = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(200)]
    names += [with_typos(rng, "one garden rake") for _ in range(60)]
    expected = [
        (a, b, name_a, name_b, distance)
        for (a, name_a), (b, name_b) in combinations(enumerate(names), 2)
        if (distance := edit_distance(name_a.lower(), name_b.lower())) <= 2
    ]
    products = create_df(spark, list(enumerate(names)), "id long, name string")
    assert_rows_equal(find_near_duplicates(products), expected)


def test_near_duplicates_with_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "a"),
        (5, "Spade"),
        (5, "Spade"),
        (6, "spades"),
    ]
    products = create_df(spark, [*rows, (None, "Spada")], "id long, name string")
    duplicates = collect_sorted_rows(
        find_near_duplicates(products), "id_a", "id_b", "distance"
    )
    assert duplicates == [(3, 4, 1), (5, 6, 1), (5, 6, 1)]
    assert find_near_duplicates(products.limit(0)).isEmpty()
