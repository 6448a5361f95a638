"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from rostrum.operators.lookups import lookup_join
from rostrum.sources.scratch import stage


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star redirects each edge to its parent's minimum parent. Small-star connects each node
    and its other parents to the node's minimum parent.
    """
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star_edges = lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = lookup_join(
        large_star_edges, _get_min_parents(large_star_edges), ["node"], profile=edges
    )
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("has_parent")
    )
    return node_stats.filter("has_parent AND edges > 1").count() == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable id.

    Component roots are omitted from `node`. The number of iterations is polylogarithmic in the
    node count, the edge count never grows, and a node's neighbours are never collected in one task.
    """
    id_columns = pairs_df.columns
    edges = pairs_df.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("parent")
    )
    edges = stage(edges.filter("node != parent"), "edges")
    while not _is_star_forest(edges):
        edges = stage(_contract_stars(edges), "edges")
    return edges.withColumnRenamed("parent", "component")


def map_ids_to_components(
    df: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace ids in `column` with their `connected_components` label, keeping unmatched ids."""
    lookup_df = components.select(
        col("node").alias(column), col("component").alias("smallest")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("smallest", column)).drop("smallest")
