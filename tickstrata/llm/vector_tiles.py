"""Executor-side functions of :mod:`tickstrata.llm.embedding_dedup` that process one vector batch or tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstrata.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from tickstrata.llm.clusters import reduce_to_star_edges
from tickstrata.llm.quantiser import (
    ROUNDING_TOLERANCE,
    Quantiser,
    half_angle_cosine,
    cosine_to_distance,
    l2_normalize,
)

INDEX_SCHEMA = (
    "node long, copies long, dimensions int, home int, in_core boolean, lists array<int>, "
    "codes binary, error float, sketch binary, sketch_error float"
)
_QUERIES_PER_CHUNK = 512

Quantisers = dict[int, Quantiser]


def group_by_dimensions(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct ``vector`` length with its rows."""
    lengths = pc.list_value_length(table["vector"])
    for dimensions in lengths.unique().to_pylist():
        yield dimensions, table.filter(pc.equal(lengths, dimensions))


def to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each by a power of two.

    Scaling keeps squared values within floating-point range without changing cosine similarities.
    """
    values = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def index_vectors(
    batches: Iterator[pa.RecordBatch], quantisers: Quantisers, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Encode vectors as ``INDEX_SCHEMA`` rows.

    Each vector probes the index with its int8 ``sketch``. Both quantisation errors are exact, not estimated.
    """
    for dimensions, table in (
        group for batch in batches for group in group_by_dimensions(pa.table(batch))
    ):
        quantiser = _get_quantiser(quantisers, dimensions)
        exact_vectors = l2_normalize(to_scaled_matrix(table))
        unit_vectors = exact_vectors.astype(np.float32)
        row_offsets = np.arange(len(table) + 1)
        home_lists, codes, errors = quantiser.encode(unit_vectors)
        probe_counts, probed_lists = quantiser.probes(unit_vectors, home_lists)
        centroid_cosines = (
            exact_vectors
            * l2_normalize(quantiser.centroids[home_lists].astype(np.float64))
        ).sum(axis=1)
        sketches = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        )
        columns = {
            "dimensions": np.full(len(table), dimensions, np.int32),
            "home": home_lists,
            "in_core": centroid_cosines > half_angle_cosine(threshold) + 1e-9,
            "lists": pa.ListArray.from_arrays(
                sizes_to_offsets(probe_counts).astype(np.int32), probed_lists
            ),
            "codes": to_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            "error": errors,
            "sketch": to_binary_array(
                sketches.astype(np.int8).ravel(), row_offsets * dimensions
            ),
            "sketch_error": np.linalg.norm(
                l2_normalize(sketches) - unit_vectors, axis=1
            ),
        }
        yield from pa.table(
            {"node": table["node"], "copies": table["copies"], **columns}
        ).to_batches()


def shortlist_candidates(
    tile: pa.Table, quantisers: Quantisers, threshold: float
) -> pa.Table:
    """Keep the rows that form a candidate pair by approximate distance, allowing for both quantisation errors."""
    quantiser = _get_quantiser(quantisers, tile["dimensions"][0].as_py())
    list_id = tile["list"][0].as_py()
    members = np.flatnonzero(tile["is_member"])
    errors = tile["error"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    codes = _get_codes(tile, members)
    max_distances = (
        cosine_to_distance(threshold) + ROUNDING_TOLERANCE + errors[members, None]
    )
    for queries in _iter_query_chunks(tile):
        sketches = l2_normalize(
            _get_codes(tile, queries).view(np.int8).astype(np.float32)
        )
        in_range = (
            quantiser.distances(list_id, codes, sketches)
            <= max_distances + errors[queries]
        )
        in_range &= _build_pair_ownership_mask(tile, members, queries)
        is_candidate[members[in_range.any(axis=1)]] = is_candidate[
            queries[in_range.any(axis=0)]
        ] = True
    return tile.filter(is_candidate).drop_columns(["codes", "error"])


def rerank(tile: pa.Table, threshold: float) -> pa.Table:
    """Link candidates by exact cosine and return each linked ``node``'s ``partners`` count and star ``centre``."""
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    members = np.flatnonzero(tile["is_member"])
    vectors = to_scaled_matrix(tile)
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    partner_counts = np.zeros_like(nodes)
    centres = nodes.copy()
    leaves = roots = np.empty(0, np.int64)
    for queries in _iter_query_chunks(tile):
        cosines = (
            vectors[members]
            @ vectors[queries].T
            / np.outer(norms[members], norms[queries])
        )
        row, column = np.nonzero(
            (cosines >= threshold) & _build_pair_ownership_mask(tile, members, queries)
        )
        src, dst = members[row], queries[column]
        np.add.at(partner_counts, node_indices[src], copies[dst])
        np.add.at(partner_counts, node_indices[dst], copies[src])
        leaves, roots = reduce_to_star_edges(
            np.append(leaves, node_indices[src]), np.append(roots, node_indices[dst])
        )
    centres[leaves] = nodes[roots]
    return pa.table(
        {"node": nodes, "partners": partner_counts, "centre": centres}
    ).filter(partner_counts > 0)


def _get_quantiser(quantisers: Quantisers, dimensions: int) -> Quantiser:
    return quantisers.get(dimensions) or Quantiser.untrained(dimensions)


def _get_codes(tile: pa.Table, indices: np.ndarray) -> np.ndarray:
    return flatten_bytes(tile["codes"].take(indices).combine_chunks())[0].reshape(
        len(indices), -1
    )


def _iter_query_chunks(tile: pa.Table) -> Iterator[np.ndarray]:
    queries = np.flatnonzero(pc.invert(tile["is_member"]))
    return (
        queries[start : start + _QUERIES_PER_CHUNK]
        for start in range(0, len(queries), _QUERIES_PER_CHUNK)
    )


def _build_pair_ownership_mask(
    tile: pa.Table, members: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return a (member, query) mask of the pairs this tile should evaluate.

    A pair that also appears reversed in the query's home list is assigned to one tile to avoid double counting.
    """
    nodes = tile["node"].to_numpy()
    probed_lists = tile["lists"].take(members).combine_chunks()
    home_lists, query_home_indices = np.unique(
        tile["home"].take(queries), return_inverse=True
    )
    member_indices = probed_lists.value_parent_indices().to_numpy()
    list_ids = probed_lists.flatten().to_numpy()
    is_query_home = np.isin(list_ids, home_lists)
    probe_mask = np.zeros((len(members), len(home_lists)), bool)
    probe_mask[
        member_indices[is_query_home],
        np.searchsorted(home_lists, list_ids[is_query_home]),
    ] = True
    return ~probe_mask[:, query_home_indices] | (nodes[members, None] < nodes[queries])
