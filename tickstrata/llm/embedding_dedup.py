"""Detect near-duplicate embeddings using an inverted index of product-quantised residuals (IVF-PQ).

1. Deduplicate identical vectors, keeping a count of their copies.
2. Fit a quantiser on a bounded sample, then encode each vector and assign it to its nearest inverted
   list. Each vector probes as many lists as the target recall requires.
3. Partition each list and its query vectors into bounded tiles, shuffling codes rather than full vectors.
   Lookup tables prune the pairs in each tile, allowing for quantisation error so that no match is lost.
4. Fetch the full vectors of the remaining candidates and rerank by exact cosine similarity. Each tile returns
   match counts and star edges instead of all pairs, and the edges are merged into connected components.

A list's *core* is the set of vectors within half the threshold angle of its centroid. They all match each
other, so they are counted rather than compared, which keeps the cost of a large duplicate cluster linear.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.llm import vector_tiles
from tickstrata.llm.clusters import with_component_id
from tickstrata.llm.quantiser import (
    CODEWORDS,
    SAMPLES_PER_CENTROID,
    Quantiser,
    l2_normalize,
)
from tickstrata.llm.rows import hash_to_uniform
from tickstrata.llm.vector_tiles import Quantisers
from tickstrata.operators.matching import Lookup
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize

# Each list has two tile grids: core queries against non-core members, and all other queries against all members.
_GRID_KEYS = ["dimensions", "list", "for_core"]
_TILE_KEYS = [*_GRID_KEYS, "member_block", "query_block"]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the IVF-PQ index.

    ``recall`` is the target for pairs exactly at the threshold; closer pairs have higher recall, and 1 finds
    every pair. ``sample_values`` is an approximate cap on the scalar values used to fit the quantiser (by
    default, 250,000 vectors of 64 dimensions). ``tile_members`` and ``tile_queries`` are approximate caps on
    the member and query vectors per tile.
    """

    recall: float = 0.995
    sample_values: int = 16_000_000
    tile_members: int = 4096
    tile_queries: int = 8192


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Two ``embedding`` values match if their double-precision cosine similarity is at least ``threshold``. Vectors
    that are null, empty or zero, or contain a null, NaN or infinity, match nothing. Vectors of different
    dimensions never match each other. Duplicate rows are matched like any others and get identical results.
    ``component_id`` is null only if the component has no non-null ID. Extra columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors = prepare_vectors(embeddings)
    distinct_vectors = materialize(
        vectors.filter(F.isnotnull("vector"))
        .groupBy("vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "digest": _vector_hash()}
        )
    )
    edges = materialize(
        _search(
            distinct_vectors.select("node", "copies", "vector"), threshold, settings
        )
    )
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    cluster_labels = (
        with_component_id(distinct_vectors, edges)
        .join(match_counts, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            "component_id",
        )
    )
    digests = materialize(vectors.select("vec_id", _vector_hash().alias("digest")))
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(digests, cluster_labels, ["digest"], "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and the embedding as ``vector``, set to null unless it is a finite, non-zero vector."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), valid_vector.alias("vector")
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``vector`` for use as a join key."""
    hashes = [
        F.xxhash64(F.lit(seed), "vector").alias(f"half_{seed}") for seed in (1, 2)
    ]
    return F.when(F.isnotnull("vector"), F.struct(*hashes))


def _search(vectors: DataFrame, threshold: float, settings: IndexSettings) -> DataFrame:
    """Run the similarity search, returning one row per ``node`` for each tile or core in which it has matches.

    ``partners`` is the number of matching input rows, and ``centre`` is the target of the node's star edge.
    """
    quantisers = _fit_quantisers(vectors, threshold, settings)
    encode = partial(
        vector_tiles.index_vectors, quantisers=quantisers, threshold=threshold
    )
    index = materialize(vectors.mapInArrow(encode, vector_tiles.INDEX_SCHEMA))
    tiles = _assign_tiles(index, settings)
    candidate_schema = tiles.drop("codes", "error").schema
    return (
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: vector_tiles.shortlist_candidates(tile, quantisers, threshold),
            candidate_schema,
        )
        .join(vectors, "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: vector_tiles.rerank(tile, threshold),
            "node long, partners long, centre long",
        )
        .unionByName(_build_core_links(index))
    )


def _fit_quantisers(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> Quantisers:
    """Sample the vectors with the smallest hashes and fit one quantiser per dimensionality in the sample."""
    n_vectors, n_values = vectors.agg(F.count("*"), F.sum(F.size("vector"))).first()
    if not n_vectors:
        return {}
    n_lists = 2 * math.isqrt(n_vectors)
    sample_key = hash_to_uniform("vector")
    sample_size = max(
        1,
        min(
            SAMPLES_PER_CENTROID * max(n_lists, CODEWORDS),
            settings.sample_values * n_vectors // n_values,
        ),
    )
    sampled = (
        vectors.filter(sample_key < 2 * sample_size / n_vectors)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    samples_by_dim = {
        dim: l2_normalize(vector_tiles.to_scaled_matrix(rows))
        for dim, rows in vector_tiles.group_by_dimensions(sampled)
    }
    return {
        dim: Quantiser.fit(
            sample.astype(np.float32), n_lists, threshold, settings.recall
        )
        for dim, sample in samples_by_dim.items()
    }


def _assign_tiles(index: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate each vector as a member to one tile row of its list, and as a query to one column per probed list."""
    in_core = F.col("in_core")
    is_member = F.col("is_member")
    members = index.withColumns(
        {"is_member": F.lit(True), "list": F.col("home")}
    ).withColumn(
        "for_core",
        F.explode(F.when(in_core, F.lit([False])).otherwise(F.lit([False, True]))),
    )
    queries = index.withColumn("list", F.explode("lists")).withColumns(
        {
            "is_member": F.lit(False),
            "for_core": in_core & (F.col("list") == F.col("home")),
            "lists": F.lit(None),
            "codes": F.col("sketch"),
            "error": F.col("sketch_error"),
        }
    )
    entries = members.unionByName(queries)
    grid_sizes = entries.groupBy(*_GRID_KEYS).agg(
        F.ceil(F.count_if(is_member) / settings.tile_members).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / settings.tile_queries).alias("query_blocks"),
    )

    def assign_blocks(is_single_block: Column, n_blocks: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        return F.explode(F.when(is_single_block, hashed_block).otherwise(all_blocks))

    return (
        Lookup(
            grid_sizes.filter(F.least("member_blocks", "query_blocks") > 0), _GRID_KEYS
        )
        .join_to(entries, "node")
        .withColumn("member_block", assign_blocks(is_member, F.col("member_blocks")))
        .withColumn("query_block", assign_blocks(~is_member, F.col("query_blocks")))
        .select(*_TILE_KEYS, "is_member", "node", "home", "lists", "codes", "error")
    )


def _build_core_links(index: DataFrame) -> DataFrame:
    core_members = index.filter("in_core")
    list_keys = ["dimensions", "home"]
    cores = core_members.groupBy(*list_keys).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("centre")
    )
    joined = Lookup(cores, list_keys).join_to(core_members, "node")
    return joined.select(
        "node", (F.col("rows") - F.col("copies")).alias("partners"), "centre"
    )
