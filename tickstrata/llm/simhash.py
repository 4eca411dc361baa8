"""SimHash near-duplicate detection using single-wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs
by at most one bit. Distance 3 therefore needs two 32-bit segments, whereas exact matching would need four
16-bit segments and produce thousands of times as many false positives. The search has no false negatives:

1. Fingerprints are deduplicated, followed by their segments.
2. Each segment is indexed once per bit, with that bit as a wildcard, and the variants are equi-joined.
   A variant matches only two segments, so this join has no hot keys regardless of the data.
3. Fingerprints with equal or matched segments are compared in bounded-size tiles, which emit
   spanning star edges instead of all pairs.
4. A segment with too many fingerprints for tiling is *hot*. Its fingerprints and those of its matching
   segments are searched recursively on their remaining bits, so no bucket has quadratic cost.

Tables that grow with the corpus use sort-merge joins. Spark would otherwise estimate their size from compressed
files, ignoring the variants each row explodes into, and broadcast data a hundred times larger in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.llm.arrays import expand_counts, slice_by_size
from tickstrata.llm.clusters import reduce_to_star_edges, with_component_id
from tickstrata.llm.rows import document_id, document_text, row_key, replicate_rows
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 512
# A segment is hot if it exceeds MOST_BLOCKS blocks (each one side of a tile) and enough bits remain to split again.
MOST_BLOCKS, _FEWEST_BITS = 32, 12

_SHINGLES_PER_CHUNK = 1 << 15
_COMPARISONS_PER_CHUNK = 1 << 19
_MAX_BUFFERED_EDGES = 1 << 18
_LARGE_TILE_THRESHOLD = 1 << 12


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_words``
    words is treated as one shingle. Null text or text without words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all texts without words share a component.
    Rows with duplicate ids are each grouped by their own text. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, tile_side
    )
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` component, preserving all columns.

    Ties between rows with the same id are broken by a content hash.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, TILE_SIZE
    )
    min_id_df = components_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives_df = min_id_df.groupBy("component").agg(
        F.min("key").alias("key"), F.lit(1).alias("times")
    )
    return replicate_rows(documents, row_key("text"), representatives_df)


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Build edges (``node``, ``centre``) between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    root_scope_df = nodes_df.select(
        "node", F.lit(0).cast("long").alias("scope"), F.col("node").alias("bits")
    )
    return _search(root_scope_df, FINGERPRINT_BITS, max_distance, tile_side)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    fingerprint_expr = fingerprint(document_text(), shingle_words).alias("node")
    texts_df = repartition_small_scan(documents.select("doc_id", "text"))
    fingerprints_df = materialize(
        texts_df.select(document_id(), row_key("text").alias("key"), fingerprint_expr)
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    components_df = with_component_id(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance, tile_side)
    )
    return salted_join(
        fingerprints_df, components_df.hint("merge"), ["node"], "doc_id"
    ).withColumnRenamed("node", "fingerprint")


def _search(
    members: DataFrame, width: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Find edges between ``node`` fingerprints in each ``scope`` by segmenting the ``width`` bits remaining in ``bits``."""
    num_segments = max_distance // 2 + 1
    segment_exprs = [
        _extract_segment(low, high)
        for low, high in pairwise(
            width * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segments_df = members.select("node", F.inline(F.array(*segment_exprs)))
    remaining_width = width - width // num_segments
    sizes_df = segments_df.groupBy("segment").agg(F.count("*").alias("size"))
    sizes_df = materialize(
        sizes_df.withColumn("blocks", F.ceil(F.col("size") / tile_side).cast("int"))
    )
    pairs_df = _find_candidate_segment_pairs(sizes_df)
    if (
        remaining_width < max(_FEWEST_BITS, num_segments)
        or sizes_df.filter(F.col("blocks") > MOST_BLOCKS).isEmpty()
    ):
        return _compare_segment_pairs(
            segments_df, sizes_df, pairs_df, max_distance, tile_side
        )

    pairs_df = materialize(pairs_df)
    symmetric_pairs_df = pairs_df.union(
        pairs_df.select("other_segment", "other_blocks", "segment", "blocks")
    )
    scopes_df = symmetric_pairs_df.filter(
        F.col("other_blocks") > MOST_BLOCKS
    ).withColumn("scope", F.xxhash64("other_segment"))
    scopes_df = scopes_df.select("segment", "scope").distinct()
    hot_scope_members_df = materialize(
        salted_join(segments_df, scopes_df.hint("merge"), ["segment"], "node")
    )
    non_hot_pairs_df = pairs_df.filter(
        F.greatest("blocks", "other_blocks") <= MOST_BLOCKS
    )
    hot_edges_df = _search(
        hot_scope_members_df.drop("segment"), remaining_width, max_distance, tile_side
    )
    return _compare_segment_pairs(
        segments_df, sizes_df, non_hot_pairs_df, max_distance, tile_side
    ).union(hot_edges_df)


def _extract_segment(low: int, high: int) -> Column:
    """Return a struct of the ``segment`` in bit range [low, high), with its position and scope, and the remaining ``bits``."""
    bits = F.col("bits")
    value = F.shiftrightunsigned(
        F.shiftleft(bits, FINGERPRINT_BITS - high), FINGERPRINT_BITS - high + low
    )
    segment = F.struct(
        "scope",
        F.lit(low).alias("low"),
        F.lit(high - low).alias("width"),
        value.alias("value"),
    )
    upper_bits = (
        F.shiftleft(F.shiftrightunsigned(bits, high), low)
        if high < FINGERPRINT_BITS
        else F.lit(0)
    )
    return F.struct(
        segment.alias("segment"),
        bits.bitwiseAND((1 << low) - 1).bitwiseOR(upper_bits).alias("bits"),
    )


def _find_candidate_segment_pairs(sizes_df: DataFrame) -> DataFrame:
    """Return segment pairs that differ by exactly one bit, plus a self-pair for each segment with multiple fingerprints."""
    position_cols = ["scope", "low", "width"]
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants_df = sizes_df.select("segment.*", "blocks").withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    is_bit_set = F.col("value").bitwiseAND(wildcard_mask) != 0
    join_keys = [
        *position_cols,
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)).alias("rest"),
    ]
    bit_unset_df = variants_df.filter(~is_bit_set).select(*join_keys, "blocks")
    bit_set_df = variants_df.filter(is_bit_set).select(
        *join_keys, F.col("blocks").alias("other_blocks")
    )
    one_bit_pairs_df = bit_unset_df.join(
        bit_set_df.hint("merge"), ["rest", "wildcard", *position_cols]
    ).select(
        F.struct(*position_cols, F.col("rest").alias("value")).alias("segment"),
        "blocks",
        F.struct(
            *position_cols, F.col("rest").bitwiseOR(wildcard_mask).alias("value")
        ).alias("other_segment"),
        "other_blocks",
    )
    return one_bit_pairs_df.union(
        sizes_df.filter(F.col("size") > 1).select(
            "segment", "blocks", "segment", "blocks"
        )
    )


def _compare_segment_pairs(
    segments_df: DataFrame,
    sizes_df: DataFrame,
    pairs_df: DataFrame,
    max_distance: int,
    tile_side: int,
) -> DataFrame:
    """Find edges between the fingerprints of each segment pair, comparing one tile per pair of blocks."""
    multi_block_df = sizes_df.filter(F.col("blocks") > 1).select("segment", "blocks")
    blocks_df = (
        salted_join(segments_df, multi_block_df, ["segment"], "node", "left")
        .groupBy(
            "segment",
            F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
            .cast("int")
            .alias("block"),
        )
        .agg(F.collect_list("node").alias("nodes"))
    )
    other_blocks_df = blocks_df.toDF("other_segment", "other_block", "other_nodes")
    other_block_start = F.when(
        F.col("segment") == F.col("other_segment"), F.col("block")
    ).otherwise(0)
    return (
        pairs_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumn(
            "other_block",
            F.explode(F.sequence(other_block_start, F.col("other_blocks") - 1)),
        )
        .join(blocks_df.hint("merge"), ["segment", "block"])
        .join(other_blocks_df.hint("merge"), ["other_segment", "other_block"])
        .select("nodes", "other_nodes")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node long, centre long",
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += chunk.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for the candidate pairs within Hamming distance ``max_distance``.

    Edges are buffered and merged across batches because a component's tiles do not arrive together.
    """
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for left, right in _iter_candidate_pairs(batch):
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            edge_buffer.append(
                reduce_to_star_edges(
                    *(side[is_match] for side in np.broadcast_arrays(left, right))
                )
            )
            num_buffered += len(edge_buffer[-1][0])
            if num_buffered >= _MAX_BUFFERED_EDGES:
                yield _merge_stars(edge_buffer)
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _merge_stars(edge_buffer)


def _merge_stars(star_edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(reduce_to_star_edges(*map(np.concatenate, zip(*star_edges)))),
        names=["node", "centre"],
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints to compare: a broadcastable column and row per large tile, and batched flat pairs for small tiles."""
    heights, widths = (
        side.value_lengths().to_numpy().astype(np.int64) for side in tiles.columns
    )
    (left_nodes, left_offsets), (right_nodes, right_offsets) = (
        (side.values.to_numpy(), side.offsets.to_numpy()) for side in tiles.columns
    )
    is_large = heights * widths >= _LARGE_TILE_THRESHOLD
    for i in np.flatnonzero(is_large):
        yield left_nodes[left_offsets[i] : left_offsets[i + 1], None], right_nodes[
            right_offsets[i] : right_offsets[i + 1]
        ]
    pair_counts = np.where(is_large, 0, heights * widths)
    for chunk in slice_by_size(pair_counts, _COMPARISONS_PER_CHUNK):
        tile_idx, pair_idx = expand_counts(pair_counts[chunk])
        row_idx, col_idx = np.divmod(pair_idx, widths[chunk][tile_idx])
        yield left_nodes[left_offsets[chunk][tile_idx] + row_idx], right_nodes[
            right_offsets[chunk][tile_idx] + col_idx
        ]
