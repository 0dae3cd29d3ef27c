"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

_BYTES_PER_PARENT = 48


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with ``component_id``, the smallest node in its component. That node itself is omitted.

    ``input_edges`` has the columns ``node`` and ``neighbour``. Direction, duplicates, self-loops and nulls are ignored.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and moves all
    other edges to the parents of their endpoints, until every component is a star. Path lengths halve per iteration
    and the edge count never grows. Edges are keyed by their larger endpoint, so a star's centre is never a hot key.
    """
    edges = _materialize_edges_with_parents(
        input_edges, F.col("node"), F.col("neighbour"), moved=F.lit(True)
    )
    while True:
        n_edges, n_moved = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not n_moved:
            return edges.select("node", F.col("parent").alias("component_id"))
        is_parent_edge = F.col("neighbour") == F.col("parent")
        parents = edges.filter(is_parent_edge).select(
            F.col("node").alias("neighbour"), F.col("parent").alias("onward")
        )
        edges = _materialize_edges_with_parents(
            lookup(
                edges, parents, ["neighbour"], table_bytes=n_edges * _BYTES_PER_PARENT
            ),
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("onward", "neighbour"),
            moved=~is_parent_edge | F.col("onward").isNotNull(),
        )


def _materialize_edges_with_parents(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Materialize the deduplicated edges, each keyed by its larger endpoint and with that endpoint's ``parent``."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    directed = edges.filter(src != dst).select(*endpoints, moved.alias("moved"))
    distinct = directed.groupBy("node", "neighbour").agg(F.max("moved").alias("moved"))
    return materialize(
        distinct.withColumn(
            "parent", F.min("neighbour").over(Window.partitionBy("node"))
        )
    )
