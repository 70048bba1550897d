"""Connected components of links, found by rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a long, b long); component is the smallest id reached.

    Each round hangs the larger neighbours of a node, then the smaller ones, on the smallest
    neighbour, until every component is a star around its smallest id; the number of rounds
    grows with the logarithm of the longest path.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        stars = written(stars, "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = (small.select("a", F.col("m").alias("b"))
                 .union(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def spanning(i: np.ndarray, j: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """Of the links between places i and j, no more than are needed to join the components they join."""
    if not len(i):
        return []
    a, b = component[i], component[j]
    _, first = np.unique(np.minimum(a, b) * (component.max() + 1) + np.maximum(a, b), return_index=True)
    parent = list(range(component.max() + 1))

    def root(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    kept = []
    for x, y in zip(i[first].tolist(), j[first].tolist()):
        one, other = root(component[x]), root(component[y])
        if one != other:
            parent[one] = other
            kept.append((x, y))
    return kept
