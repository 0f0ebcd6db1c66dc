"""Distributed union-find on DataFrames, for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.relational import union_all
from castlake.operators.skew import HotKeys, skew_join
from castlake.runtime.scratch import keeps_only_result, materialize, save


@keeps_only_result
def union_find(links: DataFrame) -> DataFrame:
    """Find connected components. Returns each ``node`` and its ``root``, the component's minimum.

    Nodes are integers, and roots get no row of their own. Each iteration attaches every root to its
    smallest adjacent root, compresses paths, and relabels the edges with the new roots. The number
    of sets at least halves every two iterations. Every step is checkpointed to the shared folder,
    so losing an executor only requires recomputing part of one step.
    """
    forests = []
    checkpoint = save(_canonicalize_edges(links))
    while checkpoint.count:
        edges = checkpoint.rows
        forest = _compress_paths(edges.groupBy("node").agg(F.min("root").alias("root")))
        forests.append(forest)
        relabeled = _replace_with_parents(edges, "node", forest, HotKeys(edges, "node"))
        relabeled = _replace_with_parents(
            relabeled, "root", forest, HotKeys(edges, "root")
        )
        previous = checkpoint
        checkpoint = save(_canonicalize_edges(relabeled))
        previous.discard()
    if len(forests) > 1:
        return _compress_paths(union_all(forests))
    return forests[0] if forests else checkpoint.rows


def with_roots(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's node, using the result of :func:`union_find`."""
    joined = skew_join(df, forest.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn("root", F.coalesce("root", node_col))


def with_component_min(
    nodes: DataFrame, node_col: str, value_col: str, links: DataFrame
) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` over each row's connected component."""
    nodes_with_roots = materialize(with_roots(nodes, node_col, union_find(links)))
    components = nodes_with_roots.groupBy("root").agg(
        F.min(value_col).alias("least"), F.count("*").alias("size")
    )
    non_singletons = materialize(components.where(F.col("size") > 1).drop("size"))
    joined = skew_join(nodes_with_roots, non_singletons, "root", "left")
    return joined.withColumn("least", F.coalesce("least", value_col)).drop("root")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller, and deduplicate."""
    edges = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    return (
        edges.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("node", "root")
        .distinct()
    )


def _replace_with_parents(
    df: DataFrame, node_col: str, forest: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined = hot_keys.join(df, forest.toDF(node_col, "parent"), "left")
    return joined.withColumn(node_col, F.coalesce("parent", node_col)).select(
        *df.columns
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping pass halves the longest path."""
    checkpoint = save(forest)
    while checkpoint.metrics.get("moved", True):
        forest = checkpoint.rows.select("node", "root")
        with_previous_root = forest.withColumn("before", F.col("root"))
        compressed = _replace_with_parents(
            with_previous_root, "root", forest, HotKeys(forest, "root")
        )
        previous = checkpoint
        checkpoint = save(
            compressed, moved=F.count_if(F.col("root") != F.col("before"))
        )
        previous.discard()
    return checkpoint.rows.select("node", "root")
