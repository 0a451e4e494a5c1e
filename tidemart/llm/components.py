"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.rows import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (long columns ``a``, ``b``) with its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every node's
    larger, then smaller, neighbours are tied to its smallest neighbour until the links no
    longer change; then each component is a star around its smallest node. A node's
    neighbours are never gathered: only their minimum is, and it is joined back.

    Returns ``node, component``; nodes without links to other nodes aren't returned.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = links.where("a <> b").select(larger, smaller).distinct().checkpoint()
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        stars = tied.select("x.a", "x.b").where("a <> b").distinct().checkpoint()
        state, before = _state(stars), state
        if state == before:
            break
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b").distinct())


def _state(stars: DataFrame) -> tuple:
    """Changes whenever the set of links does (but for a chance of 2^-64)."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links that one task has found to one per node: to the smallest node that it is connected to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = place[:len(a)], place[len(a):]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if (least == before).all():
            return nodes, nodes[least]
