"""Tests for recall measurement against brute-force pairwise cosine similarity."""

import math

import numpy as np

from tests.llm.corpus import documents
from tests.support import to_sorted_tuples
from tickstrata.llm.vector_recall import measure_recall
from tickstrata.sources.literal import literal_table

VECTORS = "vec_id long, embedding array<double>"
FOUND = "vec_id long, n_links long"


def test_counts_edges_exactly_across_tiles_and_detects_missed_edges(spark, as_if_huge):
    vectors = np.random.default_rng(1).normal(size=(600, 4))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edge_counts = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), VECTORS)
    half_retrieved_df = literal_table(
        spark, list(enumerate((edge_counts // 2).tolist())), FOUND
    )
    retrieved = (edge_counts[::5] // 2).sum()
    relevant = edge_counts[::5].sum()
    assert to_sorted_tuples(
        measure_recall(vectors_df, half_retrieved_df, query_every=5, tile_side=50)
    ) == [(120, retrieved, relevant, retrieved / relevant)]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_rows = [
        (0, None),
        (0, []),
        (0, [0.0, 0.0]),
        (0, [1.0, None]),
        (0, [1.0, math.nan]),
    ]
    valid_rows = [
        (100, [1.0, 0.0]),
        (100, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (200, [1.0, 0.0, 0.0]),
        (1, [1.0]),
    ]
    retrieved_df = literal_table(
        spark, [*[(0, 0)] * 5, (100, 2), (100, 2), (None, 2), (200, 0), (1, 0)], FOUND
    )
    assert to_sorted_tuples(
        measure_recall(
            documents(spark, [*invalid_rows, *valid_rows], VECTORS), retrieved_df
        )
    ) == [(8, 4, 4, 1)]


def test_empty_input_has_perfect_recall(spark):
    assert to_sorted_tuples(
        measure_recall(documents(spark, [], VECTORS), literal_table(spark, [], FOUND))
    ) == [(0, 0, 0, 1)]
