"""Tests that meet-in-the-middle Hamming ball search finds the same groups as brute force."""

import re
from random import Random

import pytest
from xxhash import xxh64

from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    read_fixture_rows,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(nodes, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = {fp for _, fp in fingerprints}
    components = reference_components(nodes, brute_force_edges(nodes, 2))
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_matches_brute_force_on_fixture_data(spark):
    expected = brute_force_duplicate_groups(
        read_fixture_rows("documents", "doc_id", "text")
    )
    actual = near_duplicates(spark, fixture_data_dir("sf0.001"))
    assert_rows_equal(
        actual,
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )


def test_handles_edge_cases_hot_keys_and_transitive_duplicates(skewed):
    rng = Random(1)
    edit_chain = [random_text(rng, 600)]
    for _ in range(25):
        edit_chain.append(f"{edit_chain[-1]} {random_text(rng, 1)}")
    rows = edge_case_rows(
        *edit_chain, *["The same  TEXT again", "the same text\nagain"] * 20
    )
    expected = brute_force_duplicate_groups(rows)
    docs = create_corpus_df(skewed, rows)
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for *_, component_id in expected}) + 5
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [
            (doc_id, to_signed_int64(fp), component_id)
            for doc_id, fp, component_id in expected
        ],
    )

    deduplicated_df = drop_near_duplicates(docs, 3, 2)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_connect_all_fingerprints_within_hamming_distance(spark, distance):
    rng = Random(distance)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    bit_flips = (
        rng.sample([0, 1, 2, 30, 61, 62, 63], rng.randint(0, 4)) for _ in range(150)
    )
    nodes = {
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = create_df(spark, [(node,) for node in nodes], "fingerprint long")
    edges = collect_sorted_rows(find_fingerprint_edges(fingerprints_df, distance))
    all_edges = brute_force_edges(nodes, distance)
    assert len(set(edges)) == len(edges) and set(edges) <= set(all_edges)
    assert reference_components(nodes, edges) == reference_components(nodes, all_edges)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()
