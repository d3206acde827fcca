"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from casetally.operators.joins import lookup_join
from casetally.sources.workspace import materialise


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. Root nodes are omitted.

    `pairs` has two columns of node ids. Small-star and large-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest. Neither adds edges or collects a node's neighbours
    in one place, and a chain converges in a number of iterations logarithmic in its length. Each
    iteration is materialised, so losing an executor recomputes at most one iteration.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("smaller")
    )
    edges = materialise(edges.filter(col("node") != col("smaller")).distinct())
    while not _is_star_forest(edges):
        edges = materialise(_large_star(materialise(_small_star(edges))).distinct())
    return edges.withColumnRenamed("smaller", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("smaller") == col("lowest"), col("node")).otherwise(
        col("smaller")
    )
    return lookup_join(edges, _get_min_neighbours(edges), "node").select(
        source.alias("node"), col("lowest").alias("smaller")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "smaller")
    return lookup_join(edges, min_neighbours, "smaller").select(
        "node", coalesce("lowest", "smaller").alias("smaller")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "smaller")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return nodes.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
