"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into full context windows and a remainder. Only the histogram of piece lengths, at
most ``capacity`` counts, is collected to the driver. A subset-sum solver repeatedly finds the packing pattern
that best fills a window containing the longest remaining piece, and reuses it while enough pieces remain.
A piece's rank among those of the same length then determines its position, so token IDs are shuffled once.

See Gupta and Ho (1999), and Fleszar and Hindi, "New heuristics for one-dimensional bin-packing" (2002).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.llm.arrays import to_binary_array, slice_by_bytes, split_offsets
from tickstrata.llm.rows import document_id, document_text, with_prefix_sum
from tickstrata.llm.tokenizer import ID_TYPE, Encoder, Encoding
from tickstrata.operators.matching import Lookup
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize

CAPACITY = 2048
MAX_SLACK = 16


class PlacementRun(NamedTuple):
    """Placement of ``pieces`` equal-length pieces, starting at ``first_rank``, within the concatenated sequences.

    Pieces are assigned round-robin to ``windows`` positions, starting at token ``origin`` and spaced ``stride``
    tokens apart, so that duplicate pieces, which have adjacent ranks, go to different sequences.
    """

    length: int
    first_rank: int
    pieces: int
    windows: int
    origin: int
    stride: int


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign the pieces to training sequences.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. If the best packing
    pattern leaves more than ``max_slack`` tokens unused, its pieces are concatenated and split again, so only
    the last sequence can have more padding than that. With ``max_slack=capacity``, remainders are never split.

    Null or empty text yields one piece containing the end-of-text token. Duplicate rows and rows with a null
    or duplicate ID are treated as separate documents. Equal-length pieces are ordered by hash, so the result
    is deterministic for the same rows. Extra columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized_df = repartition_small_scan(
        documents.select(document_id(), document_text())
    ).mapInArrow(
        partial(_tokenize_and_split, encoding=encoding, capacity=capacity),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    pieces_df = materialize(
        tokenized_df.withColumn("draw", F.xxhash64(*tokenized_df.columns)),
        compression="zstd",
    )
    length_counts = dict(pieces_df.groupBy("length").count().collect())
    run_schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    run_lookup = Lookup(
        literal_table(
            documents.sparkSession,
            plan_runs(length_counts, capacity, max_slack),
            run_schema,
        ),
        ["length"],
    )
    ranked_df = with_prefix_sum(pieces_df, "length", ["draw"], F.lit(1), "rank")
    index_in_run = F.col("rank") - F.col("first_rank")
    window_index = index_in_run % F.col("windows")
    slot_index = F.call_function("div", index_in_run, F.col("windows"))
    placements_df = (
        run_lookup.join_to(ranked_df, "draw")
        .filter((index_in_run >= 0) & (index_in_run < F.col("pieces")))
        .withColumn(
            "position",
            F.col("origin")
            + window_index * F.col("stride")
            + slot_index * F.col("length"),
        )
    )
    return _split_at_sequence_ends(placements_df, capacity)


def build_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has the token ``ids``, their unpadded ``length``, and the pieces' ``offsets`` and ``doc_ids``.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    length = F.col("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity).cast("int")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.rpad(
            token_ids,
            padded_length * ID_TYPE.itemsize,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )


def find_best_window_fill(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that minimize slack in a window containing the longest available piece.

    ``reachable_sums`` is a bitset where bit ``n`` is set if a subset of the pieces seen so far totals ``n``
    tokens. The search tries long pieces first and stops at an exact fit, saving short pieces for small gaps.
    """
    lengths = sorted(length_counts, reverse=True)
    pattern = Counter(lengths[:1])
    remaining_capacity = capacity - lengths[0]
    reachable_sums = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length in lengths:
        if length > remaining_capacity:
            continue
        history.append((length, reachable_sums))
        available = min(
            length_counts[length] - pattern[length], remaining_capacity // length
        )
        step = 1
        while step := min(step, available):
            reachable_sums |= (reachable_sums << step * length) & capacity_mask
            available, step = available - step, 2 * step
        if reachable_sums >> remaining_capacity:
            break
    target_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def plan_runs(
    length_counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[PlacementRun]:
    """Plan the placement of all pieces in ``length_counts``.

    Each packing pattern nearly exhausts one length, so the plan's size scales with the capacity, not the corpus.
    """
    remaining_counts = dict(length_counts)
    placed_counts = Counter()
    runs = []
    end_offset = 0
    while remaining_counts:
        pattern = find_best_window_fill(remaining_counts, capacity)
        num_windows = min(
            remaining_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining_counts[length] -= count * num_windows
            if not remaining_counts[length]:
                del remaining_counts[length]
        if capacity - sum(pattern.elements()) <= max_slack:
            start_offset = end_offset
            end_offset = end_offset + num_windows * capacity
            for length, count in pattern.items():
                runs.append(
                    PlacementRun(
                        length,
                        placed_counts[length],
                        count * num_windows,
                        num_windows,
                        start_offset,
                        capacity,
                    )
                )
                placed_counts[length] += count * num_windows
                start_offset += count * length
    for length, count in sorted(
        (Counter(length_counts) - placed_counts).items(), reverse=True
    ):
        runs.append(
            PlacementRun(
                length, placed_counts[length], count, count, end_offset, length
            )
        )
        end_offset += count * length
    return runs


def _split_at_sequence_ends(placements_df: DataFrame, capacity: int) -> DataFrame:
    piece_start = F.col("position")
    piece_end = F.col("position") + F.col("length")
    sequence_length = F.lit(capacity)
    sequence_ids = F.sequence(
        F.call_function("div", piece_start, sequence_length),
        F.call_function("div", piece_end - 1, sequence_length),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    slice_start = F.greatest(piece_start, sequence_start)
    slice_end = F.least(piece_end, sequence_start + sequence_length)
    byte_offset, byte_length = (
        (num_tokens * ID_TYPE.itemsize).cast("int")
        for num_tokens in (slice_start - piece_start, slice_end - slice_start)
    )
    return placements_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + slice_start - piece_start).alias("start"),
        (slice_end - slice_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(encoding)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
            piece_offsets, doc_indices = split_offsets(doc_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(piece_offsets),
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )
