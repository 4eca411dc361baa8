"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size, not with its diameter, and the number of edges never grows.
Joins are salted when a high-degree node has too many edges for one task. Edges use sort-merge joins
because their compressed size is a poor estimate of the memory needed to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata import tuning
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted from the result.
    """
    oriented_df = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lesser"),
    )
    edges_df = oriented_df.filter(F.col("node") != F.col("lesser"))
    while True:
        edges_df = materialize(edges_df.distinct())
        converged, is_skewed = _check_convergence_and_skew(edges_df)
        if converged:
            return edges_df.withColumnRenamed("lesser", "component")
        edges_df = _small_star(_large_star(edges_df, is_skewed), is_skewed)


def _with_min_neighbour(
    edges_df: DataFrame, join_key: str, salt_col: str, is_skewed: bool
) -> DataFrame:
    """Add ``least``, the minimum of the ``join_key`` node's smaller neighbours, or null if it has none."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("_end")).agg(
        F.min("lesser").alias("least")
    )
    min_neighbour_df = min_neighbour_df.withColumnRenamed("_end", join_key).hint(
        "merge"
    )
    return (
        salted_join(edges_df, min_neighbour_df, [join_key], salt_col, "left")
        if is_skewed
        else edges_df.join(min_neighbour_df, join_key, "left")
    )


def _large_star(edges_df: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = _with_min_neighbour(edges_df, "lesser", "node", is_skewed)
    return joined_df.select("node", F.coalesce("least", "lesser").alias("lesser"))


def _small_star(edges_df: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    joined_df = _with_min_neighbour(edges_df, "node", "lesser", is_skewed)
    return joined_df.select(new_src.alias("node"), F.col("least").alias("lesser"))


def _check_convergence_and_skew(edges_df: DataFrame) -> tuple[bool, bool]:
    """Return ``(converged, is_skewed)`` for the graph.

    It has converged when every node is a star centre or is connected only to a single centre. It is skewed
    when any node has too many edges for one task.
    """
    endpoints_df = edges_df.select(
        F.posexplode(F.array("lesser", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    unconverged_count, max_degree = degrees_df.agg(
        F.count_if((F.col("points_down") == 1) & (F.col("links") > 1)), F.max("links")
    ).first()
    return not unconverged_count, (max_degree or 0) > tuning.block_rows(
        edges_df.sparkSession
    )
