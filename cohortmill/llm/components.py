"""Distributed connected components, without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.sources.workspace import materialize
from cohortmill.tally import ObservedMetrics


def connected_components(input_edges: DataFrame) -> SizedTable:
    """Map each non-root ``node`` to its ``component_id``, the smallest id in its component.

    ``input_edges`` has two id columns; self-loops and edges with a null endpoint are ignored.

    Each iteration makes a node's smallest neighbour its parent. Parent edges are redirected to the
    grandparent, and all other edges to the parents of their endpoints (Liu and Tarjan, 2019).
    Path lengths halve, the edge count never grows, and no adjacency list is ever collected.
    """
    edges = materialize(_orient_edges(input_edges))
    while True:
        parents = materialise(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.rename({"high": "low", "parent": "low_parent"})
        joined = lookup_join(edges, parents, ["high"], "left")
        joined = lookup_join(joined, low_parents, ["low"], "left", keys_from=edges)
        is_parent_edge = F.col("low") == F.col("parent")
        metrics = ObservedMetrics(
            moved=~is_parent_edge | F.col("low_parent").isNotNull()
        )
        updated_edges = metrics.watch(joined).select(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("low_parent", "low"),
        )
        edges = materialize(_orient_edges(updated_edges))
        if not metrics["moved"]:
            return parents.rename({"high": "node", "parent": "component_id"})


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
