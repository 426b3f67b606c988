"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). Each iteration maps every node to the lowest-hashing node among itself and its neighbours,
then drops the resulting self-loops. The graph is expected to shrink by a constant factor per
iteration, so even a long chain takes only O(log n) iterations, each cheaper than the last.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import SizedFrame, materialize

# With a fixed hash seed, a high-degree node merges with all its neighbours within two iterations,
# so each seed is reused for several iterations.
_STEPS_PER_ORDERING = 6


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node`, `component` (its minimum node ID) and `component_size` for each linked node.

    `edges_df` must have two non-null columns of node IDs. Self-loops are ignored.
    """
    edges = materialize(_distinct_edges(edges_df.toDF("a", "b")), "edges")
    contractions = [_compute_contraction(edges, 0)]
    while edges.count:
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges.rows, "a", contractions[-1]), "b", contractions[-1]
        )
        edges = materialize(_distinct_edges(contracted_df), "edges")
        if edges.count:
            contractions.append(_compute_contraction(edges, len(contractions)))

    # Compose the mappings in reverse order so each join is no larger than that iteration's graph.
    node_mapping = contractions.pop()
    for contraction in reversed(contractions):
        node_mapping = SizedFrame(
            _relabel_nodes(contraction.rows, "target", node_mapping),
            contraction.size_bytes,
        )
    members = materialize(node_mapping.rows, "components")

    component_stats = members.reduced(
        lambda df: df.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
    )
    return join_many_to_one(members.rows, component_stats, ["target"], "inner").drop(
        "target"
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _compute_contraction(edges: SizedFrame, iteration: int) -> SizedFrame:
    """Map each `node` to its contraction `target`. The result has at most two rows per edge."""
    node_hash = partial(F.xxhash64, F.lit(iteration // _STEPS_PER_ORDERING))
    min_endpoint = F.when(node_hash("a") < node_hash("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges.rows.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("end")
    )
    targets_df = candidates_df.groupBy("node").agg(
        F.min_by("end", node_hash("end")).alias("target")
    )
    return SizedFrame(targets_df, 2 * edges.size_bytes)


def _relabel_nodes(df: DataFrame, column: str, node_mapping: SizedFrame) -> DataFrame:
    """Replace the nodes in `column` with their targets, leaving unmapped nodes unchanged."""
    targets = node_mapping.reduced(
        lambda mapping_df: mapping_df.select("node", "target").toDF(column, "_moved_to")
    )
    joined_df = join_many_to_one(df, targets, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_moved_to", column)).drop(
        "_moved_to"
    )
