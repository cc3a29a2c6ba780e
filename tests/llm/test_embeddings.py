import math

import numpy as np
import pytest

from curbline.llm import buckets, jobs
from curbline.llm.embeddings import (
    CrossPolytopeLSH,
    hadamard,
    find_near_duplicate_vectors,
    sketch_radius,
)
from curbline.sources.local import inline_table
from tests.llm.support import with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, read_rows, collect_sorted_rows, settings


def table(spark, vectors, element_type="double"):
    rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(vectors)
    ]
    return inline_table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_deduplicate(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = np.arange(len(vectors))
    for _ in vectors:
        component_ids = np.where(adjacency, component_ids, len(component_ids)).min(
            axis=1
        )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == matrix


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_deduplicate(np.array([row["embedding"] for row in rows]))
    assert (
        collect_sorted_rows(jobs.near_duplicate_embeddings(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("length", [64, 100])
def test_finds_pairs_just_above_threshold_and_none_below(spark, length):
    a, orthogonal = l2_normalize(
        np.random.default_rng(length).normal(size=(2, 1500, length))
    )
    orthogonal = l2_normalize(
        orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(1500) < 1000, 0.950001, 0.949999)[:, None]
    vectors = np.vstack([a, cosine * a + np.sqrt(1 - cosine**2) * orthogonal])
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, vectors.tolist()))
    )
    n_links = np.array([row[1] for row in actual]).reshape(2, -1)
    assert n_links[0].tolist() == n_links[1].tolist() and n_links.max() == 1
    assert n_links[0, :1000].mean() >= 0.97 and not n_links[0, 1000:].any()


def test_counts_each_edge_once_in_dense_cluster_and_chain(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + 0.08 * rng.normal(size=(120, 32))
    angles = 0.18 * np.arange(15)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    vectors = np.vstack(
        [rng.normal(size=(50, 32)), cluster, cluster[[0] * 60], 3 * cluster[:5], chain]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_sorted_rows(
            find_near_duplicate_vectors(
                table(spark, vectors.tolist()), slice_members=20
            )
        )
    assert actual == brute_force_deduplicate(vectors)


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [(20, [1e300, 2e300]), (21, [1e-300, 2e-300]), (22, [1.0, 2.0, 0.0])]
    rows += [(23, [-1.0]), (23, [-1.0]), (None, [-2.0]), (None, [4.0])]
    vectors = with_conflicting_columns(
        table(spark, rows), "node", "n_links", "kept", "label"
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors)) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 2, 23, True)] * 2,
        (None, 0, None, False),
        (None, 2, 23, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(table(spark, [], "float")))
        == []
    )


def test_lsh_hash_and_table_counts_grow_with_vector_count():
    small_lsh, large_lsh = (
        CrossPolytopeLSH.sized(n, 64, 0.95, 0.99) for n in (10**4, 10**10)
    )
    assert (
        small_lsh.hashes < large_lsh.hashes
        and small_lsh.tables < large_lsh.tables < 100
    )


@pytest.mark.parametrize(("length", "filled"), [(3, 3), (64, 64), (64, 1), (768, 2)])
def test_sketches_accept_pairs_at_threshold_and_reject_distant_pairs(length, filled):
    rng = np.random.default_rng(length)
    lsh = CrossPolytopeLSH(1, 1)
    a, orthogonal = rng.normal(size=(2, 2000, length))
    a = l2_normalize(
        a * (rng.permuted(np.tile(np.arange(length), (2000, 1)), axis=1) < filled)
    )
    orthogonal = l2_normalize(
        orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
    )

    def compute_pass_rate(cosine):
        b = cosine * a + math.sqrt(1 - cosine**2) * orthogonal
        differing_bits = lsh.sketches(a) ^ lsh.sketches(b)
        return np.mean(
            np.bitwise_count(differing_bits).sum(axis=1) <= sketch_radius(0.95)
        )

    assert compute_pass_rate(0.95) == 1 and compute_pass_rate(0.3) < 0.01


def test_rehashing_one_vector_for_one_table_matches_batch_keys():
    lsh = CrossPolytopeLSH(5, 3)
    vectors = np.random.default_rng(1).normal(size=(40, 100))
    batch_keys = lsh.keys(vectors)
    for row, table_index in zip(range(40), list(range(5)) * 8, strict=True):
        single_keys = lsh.keys(vectors[[row]], slice(table_index, table_index + 1))
        assert single_keys.ravel().tolist() == batch_keys[row, table_index].tolist()


def test_filter_candidates_keeps_only_members_with_a_match(spark):
    def build_neighbor_predicate(rows):
        node_ids = rows["node"].to_numpy()
        return lambda a, b: abs(node_ids[a] - node_ids[b]) == 1

    rows = [
        (1, 7, True),
        (2, 7, False),
        (5, 7, True),
        (8, 7, False),
        (9, 7, False),
        (6, 8, True),
    ]
    members = inline_table(spark, rows, "node bigint, bucket bigint, at_home boolean")
    candidates = buckets.filter_candidates(
        buckets.assign_tiles(members), build_neighbor_predicate
    )
    assert collect_sorted_rows(candidates.select("node")) == [(1,), (2,)]
