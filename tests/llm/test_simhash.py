import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from halocline.llm import jobs, simhash
from halocline.llm.components import connected_components
from halocline.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    near_duplicates,
    pivot_distances,
    spanning_links,
    candidate_pairs,
)
from tests.llm import samples
from tests.support.compare import read_rows, collect_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) & UINT64_MASK).bit_count() <= 4
    ]


def brute_force_clusters(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_ids
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def make_near_duplicates() -> list[str]:
    words = samples.generate_text(9, 600).split()
    return [
        " ".join([*words[:index], "edit", *words[index:]])
        for index in range(0, 600, 20)
    ]


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark, as_if_large):
    input_rows = samples.make_edge_case_rows(*make_near_duplicates())
    result = near_duplicates(
        samples.with_conflicting_columns(
            samples.create_df(spark, input_rows), "fingerprint"
        )
    ).collect()
    assert Counter(
        (doc_id, fingerprint & UINT64_MASK, component_id)
        for doc_id, fingerprint, component_id in result
    ) == brute_force_clusters(input_rows)
    assert (
        len({row.component_id for row in result})
        < len({row.fingerprint for row in result}) - 5
    )


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr("halocline.llm.simhash.PART_ROWS", 16)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(3, 6))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    edges = spanning_links(
        samples.create_df(spark, zip(signed_fingerprints), "fingerprint long")
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(
        signed_fingerprints, find_near_duplicate_pairs(signed_fingerprints)
    )


def test_comparison_count_scales_near_linearly_with_cluster_size(spark, monkeypatch):
    original_search = simhash._search
    comparison_counts = Counter()

    def search_spy(tiles_df, *args):
        comparison_counts[cluster_size] += tiles_df.selectExpr(
            "coalesce(sum(size(ones) * size(others)), 0)"
        ).first()[0]
        return original_search(tiles_df, *args)

    monkeypatch.setattr(simhash, "PART_ROWS", 64)
    monkeypatch.setattr(simhash, "_search", search_spy)
    rng = np.random.default_rng(1)
    base_weights = rng.normal(size=64)
    for cluster_size in (1000, 4000):
        bit_weights = base_weights + 0.15 * rng.normal(size=(cluster_size, 64))
        fingerprints = set(
            np.packbits(bit_weights > 0, axis=1).view(np.int64).ravel().tolist()
        )
        edges = spanning_links(
            samples.create_df(spark, zip(fingerprints), "fingerprint long")
        ).collect()
        assert find_connected_components(
            fingerprints, edges
        ) == find_connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        )
    assert comparison_counts[4000] < 6 * comparison_counts[1000]


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**12])
def test_near_duplicates_share_a_bucket_at_any_scale(count):
    masks = bucket_masks(count, 4)
    rng = random.Random(1)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives():
    fingerprints, pivots = np.split(
        np.random.default_rng(1).integers(0, UINT64_MASK, 532, np.uint64), [500]
    )
    left_indices, right_indices = candidate_pairs(
        pivot_distances(fingerprints, pivots),
        pivot_distances(fingerprints ^ 0b1111, pivots),
        4,
    )
    assert (left_indices == right_indices).sum() == 500 and len(left_indices) < 510


def test_connected_components_on_long_chain_and_star_graph(spark, as_if_large):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
    ]
    components_df = connected_components(
        samples.create_df(spark, edges, "one long, other long")
    )
    assert sorted(components_df.collect()) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 300), 500]
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (samples.generate_text(seed, 50) for seed in range(3))
    input_rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, " "),
    ]
    rows = collect_rows(
        drop_near_duplicates(
            samples.with_conflicting_columns(samples.create_df(spark, input_rows))
        )
    )
    samples.assert_conflicting_columns_preserved(rows)
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None)]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(expected)


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicates(samples.create_df(spark, []))) == []


def test_near_duplicate_groups_job_matches_brute_force(spark, small_dir):
    rows = jobs.near_duplicate_groups(spark, small_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    )
    assert (
        Counter(
            (doc_id, int(fingerprint, 16), component_id)
            for doc_id, fingerprint, component_id in rows
        )
        == expected
    )
