import random
from itertools import product

import numpy as np
import pytest
import xxhash

from skytally.llm import pigeonhole, queries
from skytally.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    to_bit_matrix,
    group_correlated_bits,
)
from skytally.llm.simhash import find_near_duplicates
from skytally.llm.tables import read_table
from skytally.sources.workspace import materialize, create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    words_of,
)


def simhash(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_components(documents):
    fingerprints = [simhash(text) for _, text in documents]
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in product(fingerprints, fingerprints)
            if (a ^ b).bit_count() <= 4
        ],
    )
    members = [
        (doc_id, value, roots[value])
        for (doc_id, _), value in zip(documents, fingerprints, strict=True)
    ]
    members_with_id = [
        (doc_id, root) for doc_id, _, root in members if doc_id is not None
    ]
    return [
        (
            i,
            value,
            min((j for j, other in members_with_id if other == root), default=None),
        )
        for i, value, root in members
    ]


def test_components_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rng = random.Random(6)
    original = generate_text(rng, 300, 9000)
    near_duplicates = [
        (i, f"{original} {generate_text(rng, rng.randrange(30))}") for i in range(60)
    ]
    documents = (
        edge_case_documents()
        + near_duplicates
        + [(100 + i, original.swapcase()) for i in range(30)]
    )
    actual = rows(find_near_duplicates(create_documents_df(spark, documents)))
    assert_same_rows(
        [(i, value % 2**64, root) for i, value, root in actual],
        expected_components(documents),
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = expected_components(
        rows(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    assert any(doc_id != root for doc_id, _, root in expected)
    expected_hex = [(doc_id, f"{value:016x}", root) for doc_id, value, root in expected]
    assert_same_rows(rows(queries.simhash_components(spark, sample_dir)), expected_hex)


def cluster_fingerprints(spark, fingerprints, distance, n_partitions, tile_side):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    df = create_local_dataframe(
        spark,
        np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist(),
        "fingerprint long",
    )
    plan = ProbePlan.fit(df, distance, n_partitions)
    min_by_component = {}
    components = pigeonhole.hamming_components(df, plan, materialize, tile_side).select(
        "fingerprint", "component"
    )
    sorted_rows = sorted(
        (value % 2**64, component) for value, component in rows(components)
    )
    return {
        value: min_by_component.setdefault(component, value)
        for value, component in sorted_rows
    }


@pytest.mark.parametrize(("distance", "n_partitions"), [(4, 5), (4, 2), (6, 3), (0, 2)])
def test_bit_partitioning_and_bucket_tiling_preserve_components(
    spark, distance, n_partitions
):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    perturbed = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints = sorted(
        perturbed | {centres[0] ^ rng.getrandbits(14) << 20 for _ in range(150)}
    )
    edges = [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if (a ^ b).bit_count() <= distance
    ]
    assert cluster_fingerprints(
        spark, fingerprints, distance, n_partitions, tile_side=8
    ) == reference_connected_components(fingerprints, edges)


def test_tiled_row_count_scales_roughly_linearly_with_near_duplicates(
    spark, monkeypatch
):
    original_links = pigeonhole._links
    tiled_row_counts = []
    totals = []

    def spy_on_links(tiled, distance):
        tiled_row_counts.append(tiled.count())
        return original_links(tiled, distance)

    monkeypatch.setattr(pigeonhole, "_links", spy_on_links)
    for n_fingerprints in (3000, 6000):
        # Only 14 bits vary, so all fingerprints fall into the same bucket in most bit partitions.
        fingerprints = random.Random(9).sample(range(2**14), n_fingerprints)
        assert set(
            cluster_fingerprints(spark, fingerprints, 4, 5, tile_side=64).values()
        ) == {min(fingerprints)}
        totals.append(sum(tiled_row_counts) - sum(totals))
    assert totals[1] < 2.5 * totals[0]


def test_thresholds_minimize_cost_subject_to_pigeonhole_constraint():
    costs = np.random.default_rng(8).exponential(size=(50, 3, 6)).cumsum(axis=2)
    valid = np.array(
        [
            choice
            for choice in product(range(-1, 5), repeat=3)
            if sum(choice) == 4 - 3 + 1
        ]
    )
    cheapest = valid[costs[:, np.arange(3), valid + 1].sum(axis=2).argmin(axis=1)]
    np.testing.assert_array_equal(allocate_thresholds(costs), cheapest)


def test_correlated_bits_share_a_partition():
    bits = to_bit_matrix(np.random.default_rng(9).integers(2**63, size=2000)).astype(
        float
    )
    bits[:, 4::4] = bits[:, :1]
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(np.concatenate(partitions)) == list(range(64))


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_documents_df(spark, []))) == []
