"""Test SimHash fingerprints, the Gray-order index and near-duplicate grouping against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from curbsignal.llm.components import EDGE_SCHEMA, connected_components
from curbsignal.llm.gray_index import (
    GrayIndex,
    find_near_duplicate_edges,
    with_gray_rank,
)
from curbsignal.llm.simhash import fingerprint, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import create_df


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_expected_fingerprint(text: str, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def compute_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    unsigned = fingerprints.view(np.uint64)
    return list(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
            ).tolist(),
        )
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, about a third in one dense cluster and the rest in small clusters."""
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(count // 6 + 1)]
    fingerprints = set()
    while len(fingerprints) < count:
        if rng.random() < 1 / 3:
            centre, flipped_bits = centres[0], rng.sample(
                range(0, 64, 3), rng.randrange(6)
            )
        else:
            centre, flipped_bits = rng.choice(centres), rng.sample(
                range(64), rng.randrange(3)
            )
        fingerprints.add(
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
        )
    return np.array(sorted(fingerprints))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(length):
    for text in [*EDGE_CASE_TEXTS[1:], "a b c", "a b c d", "a" + " " * 600_000 + "b"]:
        assert fingerprint(text.encode(), length) == compute_expected_fingerprint(
            text, length
        )


def test_gray_rank_inverts_gray_code(spark):
    numbers = [0, 1, 2, 3, 4, 2**40, 2**63 - 1, 2**63, 2**64 - 1]
    codes = [to_signed_int64(number ^ number >> 1) for number in numbers]
    ranked_df = with_gray_rank(
        create_df(spark, "bits long", zip(codes)), F.col("bits")
    ).orderBy("rank")
    assert ranked_df.collect() == [
        (code, number - 2**63) for code, number in zip(codes, numbers)
    ]


@pytest.mark.parametrize("count", [1, 4, 5, 777])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_search_matches_brute_force_pairs(count, distance):
    fingerprints = generate_clustered_fingerprints(count)
    actual = [
        pair
        for batch in GrayIndex(fingerprints).search(fingerprints, distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == find_near_duplicate_pairs(fingerprints, distance)


def test_edges_across_index_pages_match_brute_force_components(spark):
    fingerprints = generate_clustered_fingerprints(1_500)
    edges = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), 2, page_size=100
    ).collect()
    expected = compute_connected_components(
        fingerprints.tolist(),
        fingerprints[find_near_duplicate_pairs(fingerprints, 2)].tolist(),
    )
    assert compute_connected_components(fingerprints.tolist(), edges) == expected


def test_finds_connected_components_spanning_multiple_tasks(spark):
    chain_nodes = random.Random(1).sample(range(-50, 50), 30)
    star_edges = [(500, n) for n in range(100, 160)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (7_000, 7_000),
        (900, 901),
        (901, 900),
    ]
    roots = connected_components(
        create_df(spark, EDGE_SCHEMA, edges), links_per_task=25
    ).collect()
    expected = compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text(1, 3_000).split()
    near_duplicates = [" ".join(words[5 * step :]) for step in range(40)]
    exact_duplicates = [generate_text(3, 50).upper()] * 40
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 50) for n in range(40)),
        *reversed(near_duplicates),
        *exact_duplicates,
    ]
    fingerprints = np.array([compute_expected_fingerprint(text) for text in texts])
    component_ids = compute_connected_components(
        range(len(texts)), find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))
    actual = near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(actual) == [
        (n, fingerprints[n], component_ids[n]) for n in range(len(texts))
    ]
