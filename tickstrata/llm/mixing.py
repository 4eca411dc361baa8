"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled into a stream, which is repeated until it reaches the source's target
and split into fixed-size blocks. Slot ``i`` of the schedule maps the ``i``-th van der Corput point to a
source through the cumulative weights and is assigned that source's next block. The first ``2 ** k`` points
cover every grid cell once, so each source gets exactly its allocated blocks, and any contiguous range of
the mix is within a few blocks of the target weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata.llm.rows import (
    WORD_PATTERN,
    document_id,
    row_key,
    replicate_rows,
    with_prefix_sum,
)
from tickstrata.sources.scratch import materialize

# Bucket the range join of points to source intervals into cells of 2 ** _CELL_BITS to avoid skew from large sources.
_CELL_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The total word budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed
    to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.share < 0
            or self.max_epochs < 1
            or self.block_words < 1
        ):
            raise ValueError(
                "a recipe needs weights and a share of at least 0, and epochs and blocks of at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and block assignments for a data mix.

    ``documents`` lists each input ``row`` with its ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    ``pieces`` defines the mix: each record places ``length`` words of a ``row``, beginning at word ``start``,
    at word ``offset`` of block ``position``, and identifies the source's ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return the documents with a ``taken`` column counting their words in the mix, including repeats."""
        word_counts_df = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(word_counts_df, "row", "left").fillna(0, "taken")


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of ``documents`` by ``source``. Each source contributes its target, rounded to a whole word.

    Null sources form one group. Null or empty text has size 0 and is never sampled, and long text spans
    multiple blocks. Duplicate rows and rows with a null or duplicate ID are treated as separate documents.
    The result is deterministic for the same rows and seed. Extra columns are ignored, and empty input
    produces an empty mix.
    """
    doc_sizes_df = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            row_key("source", "text").alias("key"),
            document_id(),
            F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    quotas_df = materialize(_plan_source_quotas(doc_sizes_df, config))
    hashed_df = doc_sizes_df.withColumn("draw", F.xxhash64(F.lit(config.seed), "key"))
    streams_df = with_prefix_sum(
        hashed_df,
        "origin",
        ["draw", "key"],
        F.col("size"),
        "stream_start",
        per_key=quotas_df,
    )
    doc_offsets_df = materialize(
        streams_df.withColumn("source", F.col("origin.source"))
    )
    pieces_df = _split_documents_by_block(doc_offsets_df, config).join(
        interleave_sources(quotas_df), ["first_block", "rank"]
    )
    return MixPlan(
        doc_offsets_df.select(
            "row", "key", "doc_id", "source", "size", "source_size", "target"
        ),
        pieces_df.select(
            "position", "offset", "row", "doc_id", "source", "epoch", "start", "length"
        ),
    )


def sample_documents(
    documents: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``documents``, unchanged, as many times as :func:`mix_sources` samples it.

    Documents are never truncated: the copy that crosses a source's target is included if at least half of
    it is sampled.
    """
    num_copies = F.round(F.try_divide("taken", "size")).cast("long")
    copy_counts_df = (
        mix_sources(documents, config)
        .taken()
        .groupBy("key")
        .agg(F.sum(num_copies).alias("times"))
    )
    return replicate_rows(documents, row_key("source", "text"), copy_counts_df)


def interleave_sources(quotas_df: DataFrame) -> DataFrame:
    """Interleave sources, each allocated ``blocks`` consecutive grid cells starting at ``first_block``.

    Returns one row per slot with its ``position`` in the mix, its source's ``first_block``, and its ``rank``
    among that source's slots. Points beyond the last source are skipped.
    """
    total_blocks = quotas_df.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    slot = F.col("id")
    point = F.col("point")
    low = F.col("first_block")
    high = F.col("first_block") + F.col("blocks")
    digits = [F.shiftright(slot, bit).bitwiseAND(1) for bit in range(num_bits)]

    def count_earlier_points_below(limit: Column) -> Column:
        """Count the earlier slots whose points are below ``limit``.

        Each set bit of the slot index corresponds to a run of earlier slots with evenly spaced points.
        """
        counts = []
        for bit, digit in enumerate(digits):
            spacing = 1 << (num_bits - bit)
            first_point = point.bitwiseAND(spacing // 2 - 1)
            counts.append(
                digit * F.shiftright(limit - first_point + spacing - 1, num_bits - bit)
            )
        return sum(counts)

    cells = F.sequence(
        F.shiftright(low, _CELL_BITS), F.shiftright(high - 1, _CELL_BITS)
    )
    intervals_df = quotas_df.filter(F.col("blocks") > 0).select(
        "first_block", "blocks", F.explode(cells).alias("cell")
    )
    return (
        quotas_df.sparkSession.range(1 << num_bits)
        .withColumn(
            "point",
            sum(
                F.shiftleft(digit, num_bits - 1 - bit)
                for bit, digit in enumerate(digits)
            ),
        )
        .withColumn("cell", F.shiftright(point, _CELL_BITS))
        .join(intervals_df, "cell")
        .filter((point >= low) & (point < high))
        .select(
            count_earlier_points_below(F.lit(total_blocks)).alias("position"),
            "first_block",
            (count_earlier_points_below(high) - count_earlier_points_below(low)).alias(
                "rank"
            ),
        )
    )


def _plan_source_quotas(doc_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, integer word quota and block range.

    The unpartitioned windows process only one row per source.
    """
    source = F.col("origin.source")
    weight = F.col("weight")
    size = F.col("source_size")
    name_window = Window.orderBy(source.asc_nulls_last())
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        ]
        configured_weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight_array = F.array(*[F.lit(float(value)) for value in config.weights])
        configured_weight = F.get(
            weight_array, (F.row_number().over(name_window) - 1) % len(config.weights)
        )

    # Water-filling: a source's level is the remaining words per unit of weight if all earlier sources hit their caps.
    # The true level is the maximum: no candidate exceeds it, and the first source below its cap attains it.
    cap = F.when(weight > 0, size * config.max_epochs).otherwise(0)
    saturation_window = Window.orderBy(F.try_divide(cap, weight), source).rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = Window.orderBy(F.try_divide(cap, weight).desc(), source.desc())
    remaining_budget = config.share * F.sum(size).over(Window.partitionBy()) - (
        F.sum(cap).over(saturation_window) - cap
    )
    level = F.try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    return (
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", configured_weight)
        .withColumn("level", level)
        .withColumn(
            "target", F.least(cap, weight * F.max("level").over(Window.partitionBy()))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_words))
        .withColumn("first_block", F.sum("blocks").over(name_window) - F.col("blocks"))
        .drop("weight", "level")
    )


def _split_documents_by_block(
    doc_offsets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Split documents at block boundaries. Each piece's ``rank`` is the index of its block within the source."""
    block_size = F.lit(config.block_words)
    doc_start = F.col("epoch") * F.col("source_size") + F.col("stream_start")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_start = F.col("rank") * block_size
    piece_start = F.greatest(doc_start, block_start)
    piece_end = F.least(doc_end, block_start + block_size)
    block_ranks = F.sequence(
        F.call_function("div", doc_start, block_size),
        F.call_function("div", doc_end - 1, block_size),
    )
    return (
        doc_offsets_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .filter(doc_start < doc_end)
        .withColumn("rank", F.explode(block_ranks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "start": piece_start - doc_start,
                "length": piece_end - piece_start,
            }
        )
    )
