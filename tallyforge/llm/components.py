"""Connected components of similarity links, without enumerating all pairs in a component.

Each task compares two blocks of nodes and emits one row per linked node, with its link count and
the ``root`` of its local component. Spark then merges the local components into global ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import materialize
from tallyforge.operators.joins import lookup_join

LINK_STATS_SCHEMA = "node long, links long, root long"


class LinkAccumulator:
    """Track link counts and components for one task's ``nodes``, weighted by their ``copies``."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the given indices into ``nodes``. Add each pair only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def table(self) -> pa.Table:
        """Return linked nodes as ``LINK_STATS_SCHEMA``; a component's root is its minimum node."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        columns = {
            "node": self._nodes,
            "links": self._links,
            "root": min_nodes[self._roots],
        }
        return pa.table(columns).filter(self._links > 0)


def merge_link_stats(nodes: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Add ``n_links``, ``root`` and ``component_id`` to nodes with ``copies`` and a ``first_id``.

    Copies of a node count as linked to each other. ``component_id`` is the minimum ``first_id`` in
    the component, and ``root`` is its minimum ``node``.
    """
    link_stats = materialize(link_stats, "tallies")
    link_counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        connected_components(link_stats.select("node", "root")), "node", "left"
    )
    members = nodes.join(linked, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return (
        lookup_join(members, component_ids, ["root"])
        .withColumn("n_links", n_links)
        .drop("links")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the minimum node in its component.

    Root nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star, which takes few iterations even on long chains. The steps use only
    min aggregations and joins that adaptive execution can split, so components can be any size.
    """
    edges = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "node", "root"
    )
    while True:
        edges = materialize(edges.filter("node <> root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    not_converged = (F.count("*") > 1) & (F.min("root") < F.col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select("root", "least")
        .union(min_neighbours)
        .toDF("node", "root")
    )
