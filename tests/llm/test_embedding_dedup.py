"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, reference_component_ids
from tests.support import to_sorted_tuples
from tickstrata.llm import queries
from tickstrata.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tickstrata.llm.quantiser import Quantiser


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_similarity_search(spark, vectors, **options):
    """Return the operator's per-row link counts and component ids, and the ground-truth adjacency matrix."""
    vectors_f32 = vectors.astype(np.float32)
    df = documents(
        spark,
        list(enumerate(vectors_f32.tolist())),
        "vec_id long, embedding array<float>",
    )
    actual = sorted(
        to_sorted_tuples(find_near_duplicate_vectors(df, 0.9, IndexSettings(**options)))
    )
    assert [row[0] for row in actual] == list(range(len(vectors)))
    assert all(kept == (vec_id == component) for vec_id, _, component, kept in actual)
    unit_vectors = normalize(vectors_f32.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return np.array([row[1] for row in actual]), [row[2] for row in actual], adjacency


@pytest.mark.parametrize(
    "spectrum", [np.ones(64), 0.93 ** np.arange(50)], ids=["even", "skewed"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, spectrum):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(4000, len(spectrum))) * spectrum)
    cosines = np.concatenate(
        [rng.uniform(0.90001, 0.91, 600), rng.uniform(0.89, 0.89999, 400)]
    )
    vectors = np.concatenate(
        [originals, rotate_vectors(originals[:1000], cosines, rng) * 7]
    )
    link_counts, _, adjacency = run_similarity_search(spark, vectors)
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.97 * adjacency.sum() >= 0.97 * 1200


def test_large_clusters_and_chains_are_counted_exactly_across_tiles(spark, as_if_huge):
    rng = np.random.default_rng(2)
    background = normalize(rng.normal(size=(200, 16)))
    cluster = rotate_vectors(
        np.repeat(background[:1], 150, axis=0), rng.uniform(0.93, 1, 150), rng
    )
    angles = np.arange(12) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    vectors = rng.permutation(
        np.concatenate([background, cluster, np.repeat(cluster[:2], 60, axis=0), chain])
    )
    link_counts, components, adjacency = run_similarity_search(
        spark, vectors, sample_values=16 * 60, tile_members=40, tile_queries=70
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    assert components == reference_component_ids(range(len(vectors)), adjacency)


def test_pairs_are_not_double_counted_when_cluster_spans_inverted_lists(spark):
    vectors = normalize(np.random.default_rng(3).normal(size=(1500, 5)))
    link_counts, components, adjacency = run_similarity_search(
        spark, vectors, tile_members=20
    )
    assert (
        (link_counts <= adjacency.sum(axis=1)).all()
        and link_counts.sum() >= 0.99 * adjacency.sum()
        and link_counts.sum() % 2 == 0
    )
    assert components == reference_component_ids(range(len(vectors)), adjacency)


@pytest.mark.parametrize(
    "noise", [0.012, 0.041], ids=["all linked", "about half linked"]
)
def test_high_recall_when_one_third_of_rows_are_near_duplicates(spark, noise):
    rng = np.random.default_rng(5)
    vectors = normalize(rng.normal(size=(4500, 64)))
    vectors[:1500] = vectors[0] + rng.normal(size=(1500, 64)) * noise
    link_counts, components, adjacency = run_similarity_search(spark, vectors)
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.99 * adjacency.sum() > 500_000
    assert components == reference_component_ids(range(len(vectors)), adjacency)


def test_target_recall_of_one_finds_every_pair(spark):
    link_counts, _, adjacency = run_similarity_search(
        spark, np.random.default_rng(6).normal(size=(3000, 9)), recall=1.0
    )
    assert (
        link_counts.tolist() == adjacency.sum(axis=1).tolist()
        and link_counts.sum() > 1000
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0.0]),
        (None, [1.0, -0.0]),
        (23, [-1.0, 0.0]),
    ]
    valid_rows += [
        (24, [1.0, 0.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (25, [2.0]),
        (26, [3.0]),
    ]
    df = documents(
        spark,
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, None]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, None)]
    expected += [
        (24, 1, 24, True),
        (24, 1, 24, True),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    for settings in (IndexSettings(), IndexSettings(sample_values=1)):
        assert Counter(
            to_sorted_tuples(find_near_duplicate_vectors(df, settings=settings))
        ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            documents(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )


def test_estimated_distances_are_within_quantisation_error_and_prune_most_pairs():
    vectors = normalize(np.random.default_rng(4).normal(size=(4000, 62))).astype(
        np.float32
    )
    quantiser = Quantiser.fit(vectors[:3000], lists=60, threshold=0.9, recall=0.99)
    list_ids, codes, errors = quantiser.encode(vectors)
    in_list = list_ids == 7
    query_vectors = vectors[3000:]
    estimated = quantiser.distances(7, codes[in_list], query_vectors)
    exact = np.linalg.norm(vectors[in_list][:, None] - query_vectors, axis=2)
    assert (np.abs(estimated - exact) <= errors[in_list][:, None] + 1e-3).all()
    assert (estimated - errors[in_list][:, None] < math.sqrt(0.2)).mean() < 0.01
    assert 1 < quantiser.probes(vectors, list_ids)[0].mean() < 20 and codes.shape == (
        4000,
        16,
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *sorted(
            to_sorted_tuples(
                queries.read_table(spark, sample_dir, "embeddings").drop("label")
            )
        )
    )
    adjacency = normalize(np.array(vectors)) @ normalize(np.array(vectors)).T >= 0.9
    actual = sorted(to_sorted_tuples(queries.embedding_duplicates(spark, sample_dir)))
    assert [row[:3] for row in actual] == list(
        zip(ids, adjacency.sum(axis=1) - 1, reference_component_ids(ids, adjacency))
    )
