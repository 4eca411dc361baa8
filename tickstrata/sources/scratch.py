"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickstrata.session import is_local
from tickstrata.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickstrata-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty shared folder that lasts until the enclosing :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, shared_root(spark))
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Nothing may read from them afterwards."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the copy is
    columnar and gives Spark accurate size statistics for join planning.
    """
    folder = scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
