"""Mini-batch k-means: nearest-centre assignment and the per-batch centre update.

Scoring compiles the centres (bounded by k x features) into column arithmetic.
A training step adds up counts and feature sums by cluster in each partition and
then over all of them, after which a centre
with count n that receives m rows with sum s becomes (n c + s) / (n + m).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.scoring import best_name, squared_distance_sql
from foldline.operators.common import collect_bounded

MAX_CLUSTERS = 100_000


class Centres:
    """Cluster numbers, centres and counts."""

    def __init__(self, clusters: list[int], centres: list[list[float]], counts: list[int]):
        order = sorted(range(len(clusters)), key=lambda i: clusters[i])
        self.clusters = [int(clusters[i]) for i in order]
        self.centres = [[float(v) for v in centres[i]] for i in order]
        self.counts = [int(counts[i]) for i in order]

    @classmethod
    def from_model_rows(cls, rows, use_counts: bool = True) -> "Centres":
        return cls([int(r["label"]) for r in rows], [r["weights"] for r in rows],
                   [int(r["n"]) if use_counts else 0 for r in rows])

    @classmethod
    def from_model(cls, model: DataFrame, use_counts: bool = True) -> "Centres":
        rows = collect_bounded(model.select("label", "n", "weights"), MAX_CLUSTERS, "centres")
        return cls.from_model_rows(rows, use_counts)

    def distances_sql(self, features: list[str]) -> list[str]:
        return [squared_distance_sql(features, centre) for centre in self.centres]

    def assign(self, features: list[str]) -> Column:
        """Nearest centre by squared Euclidean distance; ties to the lowest cluster."""
        return best_name(self.distances_sql(features), self.clusters, highest=False).cast("int")

    def rows(self) -> list[tuple]:
        return [(c, n, list(v)) for c, n, v in zip(self.clusters, self.counts, self.centres)]


def batch_sums(rows: DataFrame, features: list[str], centres: Centres) -> np.ndarray:
    """For each cluster, the number of rows assigned to it and their feature sums.

    The rows are added up in each partition, and the partitions' sums on the Spark driver, all in one
    stage: a step needs no shuffle. What a partition sends is one row of clusters times features numbers.
    The centres travel as data, so no step compiles a plan of its own.
    """
    cen = np.array(centres.centres, dtype=float).reshape(len(centres.clusters), len(features))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(cen), cen.shape[1] + 1))
        for pdf in batches:
            block = pdf.to_numpy(dtype=float)
            # Added feature by feature, left to right, as the column expression does.
            dist = sum((block[:, None, j] - cen[None, :, j]) ** 2 for j in range(cen.shape[1]))
            nearest = dist.argmin(axis=1)
            np.add.at(sums[:, 1:], nearest, block)
            sums[:, 0] += np.bincount(nearest, minlength=len(cen))
        if sums[:, 0].any():
            yield pd.DataFrame({"sums": [sums.ravel()]})

    found = rows.selectExpr(*(f"cast({c} as double) {c}" for c in features)).mapInPandas(run, "sums array<double>").collect()
    return np.sum([r["sums"] for r in found] or [np.zeros(cen.size + len(cen))], axis=0).reshape(len(cen), -1)


def kmeans_step(rows: DataFrame, features: list[str], centres: Centres) -> Centres:
    """One mini-batch step over ``rows`` (one batch)."""
    centre, count = [], []
    for old, n, (m, *sums) in zip(centres.centres, centres.counts, batch_sums(rows, features, centres)):
        centre.append([(n * c + s) / (n + m) for c, s in zip(old, sums)] if m else old)
        count.append(n + int(m))
    return Centres(centres.clusters, centre, count)


def seed_centres(rows: DataFrame, features: list[str], k: int = 8, seed: int = 42, repeat: bool = False) -> Centres:
    """Initial centres from one batch with Spark MLlib's seeded k-means|| init.

    The first batch must hold at least k distinct vectors; a smaller one is
    rejected so that seeding waits for the next batch, unless ``repeat`` allows
    equal centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = rows.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("v"))
    distinct = vecs.select(F.col("v").cast("string")).distinct().limit(k).count()
    if distinct < k and not repeat:
        raise ValueError(f"need at least {k} distinct rows to seed {k} centres, got {distinct}")
    model = KMeans(k=k, seed=seed, featuresCol="v", initMode="k-means||", maxIter=1).fit(vecs)
    found = [list(map(float, c)) for c in model.clusterCenters()]
    centres = [found[i % len(found)] for i in range(k)]
    return Centres(list(range(len(centres))), centres, [0] * len(centres))
