"""Connected components of an edge list, computed with Spark joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    when,
)

from hotzones.llm.tables import ScratchDir


def connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label documents with the minimum ID in their component, given edges `(doc_id, other_id)`.

    Returns `(doc_id, component_id)` for every document in `links` except the component roots.

    Each edge points to its smaller endpoint, and a node's parent is its smallest target. Each
    iteration redirects the parent edge to the grandparent (pointer jumping) and moves the node's
    other edges to the parent, which halves long chains. The edge count never increases. Edges are
    grouped by their larger endpoint to avoid skew from the many that point to a component's root.
    """
    nodes = _group_edges_by_max_node(
        links, col("doc_id"), col("other_id"), moved=lit(True)
    )
    while not (nodes := scratch.store(nodes)).filter("moved").isEmpty():
        edges = nodes.select("doc_id", "parent", explode("targets").alias("target"))
        is_parent_edge = col("target") == col("parent")
        nodes = _group_edges_by_max_node(
            edges.join(
                nodes.selectExpr("doc_id AS target", "parent AS above"),
                "target",
                "left",
            ),
            when(is_parent_edge, col("doc_id")).otherwise(col("parent")),
            coalesce("above", "target"),
            moved=~is_parent_edge | col("above").isNotNull(),
        )
    return nodes.select("doc_id", col("parent").alias("component_id"))


def with_component(df: DataFrame, components: DataFrame, join_key: str) -> DataFrame:
    """Add `component_id` for the document ID in `join_key`, defaulting to the document's own ID."""
    joined_df = df.join(
        components.withColumnRenamed("doc_id", join_key), join_key, "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", join_key))


def _group_edges_by_max_node(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    return (
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("doc_id"))
        .agg(collect_set(least(src, dst)).alias("targets"), F.max(moved).alias("moved"))
        .withColumn("parent", array_min("targets"))
    )
