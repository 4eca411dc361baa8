"""Replay a stored table through a streaming job, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.sources.scratch import scratch_folder

DEFAULT_ARRIVALS = 3
# Small row groups let all cores read a batch in parallel, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(
    df: DataFrame, batch_id_col: Column, even_if_empty: Sequence[int] = ()
) -> Iterator[DataFrame]:
    """Replay ``df`` as a stream of batches, in ascending order of the integer ``batch_id_col``.

    Yields the stream after each batch that has rows or is listed in ``even_if_empty``, and at least once.
    The caller processes all available data each time, so the job stops and resumes from its checkpoint
    between batches, as it would on a schedule.
    """
    folder = scratch_folder(df.sparkSession)
    writer = (
        repartition_small_scan(df)
        .withColumn("arrival", batch_id_col)
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
    )
    writer.partitionBy("arrival").parquet(f"{folder.path}/waiting")
    folder.make("inbox")
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    stream_df = reader.parquet(f"{folder.path}/inbox")
    non_empty_batch_ids = {
        int(name.removeprefix("arrival=")) for name in folder.names("waiting")
    }
    for batch_id in sorted(non_empty_batch_ids.union(even_if_empty)) or [0]:
        if batch_id in non_empty_batch_ids:
            folder.move(f"waiting/arrival={batch_id}", f"inbox/{batch_id}")
        yield stream_df


def replay_in_time_order(
    df: DataFrame, time_col: Column, arrivals: int = DEFAULT_ARRIVALS
) -> Iterator[DataFrame]:
    """Replay ``df`` in roughly equal batches ordered by the numeric ``time_col``. Ties share a batch."""
    quantiles = [i / arrivals for i in range(arrivals)]
    boundaries = (
        df.agg(F.percentile_approx(time_col, quantiles, 100)).collect()[0][0] or []
    )
    return replay(
        df,
        sum(
            ((time_col > boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
        ),
    )
