"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.staging import ScratchSpace, stage


def local_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component. Edges are (`left`, `right`) indices into the distinct `ids`."""
    sorted_ids, labels = np.unique(ids, return_inverse=True)
    left = labels[left]
    right = labels[right]
    roots = np.arange(len(sorted_ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return sorted_ids[roots[labels]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one smaller neighbour, and none if it also has a larger neighbour."""
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    return (
        endpoints.groupBy("node")
        .agg((F.sum("down") + F.max("up")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = edges.join(min_neighbours, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = scratch.stage(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    rewired = (
        edges.join(min_neighbours, "high")
        .filter("low > smallest")
        .select(F.col("low").alias("high"), "smallest")
    )
    return rewired.union(min_neighbours).withColumnRenamed("smallest", "low").distinct()


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (`node`, `component`) for each non-root node, where `component` is the root: the component's minimum id.

    `edges` has two id columns. Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) converge in few iterations, even on long chains. Neighbours of high-degree nodes are
    aggregated, never collected.
    """
    graph = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    graph = scratch.stage(graph.filter("high > low").distinct())
    while not _is_star_forest(graph):
        graph = scratch.stage(_small_star(scratch.stage(_large_star(graph)), scratch))
    return graph.toDF("node", "component")


def assign_clusters(
    members: DataFrame,
    representatives: DataFrame,
    links: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Cluster all members using links between their distinct contents, returning (`id`, `class_id`, `n_links`, `kept`).

    * `members`: (id, content).
    * `representatives`: (id, content, copies) for the minimum-id member of each content eligible for linking.
    * `links`: (id, root, links), where `links` counts members linked to representative `id`, and `root` is a
      representative in the same cluster.
    """
    members = members.toDF("id", "content")
    representatives = representatives.toDF("id", "content", "copies")
    links = links.toDF("id", "root", "links")
    components = connected_components(links.select("id", "root"), scratch).toDF(
        "id", "component"
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = representatives.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    clusters = clusters.selectExpr(
        "content",
        "coalesce(component, id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    result = members.join(
        scratch.stage(clusters.filter("n_links > 0")), "content", "left"
    )
    result = result.selectExpr(
        "id", "coalesce(class_id, id) AS class_id", "coalesce(n_links, 0) AS n_links"
    )
    return stage(
        result.withColumn("kept", F.col("id") == F.col("class_id")), "link-classes"
    )
