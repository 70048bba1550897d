"""Batch-by-batch training loops over materialized, batch-partitioned rows.

Learners that depend on the order of batches (SGD, passive-aggressive,
mini-batch k-means) apply one batch per step. The rows are first written once
as a table partitioned by batch_id, which cuts the lineage (the feed decoder
and joins run once) and lets every step read only its own batch through
partition pruning. Each step is a distributed job whose result is the model
parameters, bounded by classes (or clusters) x features.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.common import collect_bounded
from foldline.operators.kmeans import Centres, kmeans_step
from foldline.operators.linear import LinearParams, linear_pass, shard_rows, sharded_pass

MAX_BATCHES = 10_000_000


class BatchTable:
    """Rows written once, partitioned by batch_id, read back one batch at a time."""

    def __init__(self, spark: SparkSession, rows: DataFrame, path: str,
                 shards: int | None = None, order_columns: list[str] | None = None):
        """With ``shards``, :meth:`batch` lays each batch out in shards in visit order,
        whatever the layout of the files."""
        self.spark = spark
        self.path = path
        self.shards, self.order_columns = shards, order_columns
        # Few files per batch: as many as its size asks for, not one for each task that has some of its rows.
        rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(path)
        self.table = spark.read.parquet(path)

    def batch_ids(self) -> list[int]:
        rows = collect_bounded(self.table.select("batch_id").distinct(), MAX_BATCHES, "batch ids")
        return sorted(int(r[0]) for r in rows)

    def batch(self, batch_id: int) -> DataFrame:
        rows = self.table.where(F.col("batch_id") == batch_id)
        return shard_rows(rows, self.shards, self.order_columns) if self.shards else rows

    def where(self, cond) -> DataFrame:
        return self.table.where(cond)


def train_linear_batches(batches: BatchTable, batch_ids: list[int], features: list[str],
                         starts: dict[str, LinearParams], shards: int,
                         order_columns: list[str]) -> dict[str, LinearParams]:
    """Apply the batches in ascending order, one sharded pass per batch."""
    params = dict(starts)
    for b in sorted(batch_ids):
        if batches.shards == shards:
            params = sharded_pass(batches.batch(b), features, params, shards)
        else:
            params = linear_pass(batches.batch(b), features, params, shards, order_columns)
    return params


def train_kmeans_batches(batches: BatchTable, batch_ids: list[int], features: list[str],
                         centres: Centres) -> Centres:
    """Apply the batches in ascending order, one distributed step per batch."""
    for b in sorted(batch_ids):
        centres = kmeans_step(batches.batch(b), features, centres)
    return centres


def train_kmeans(spark: SparkSession, rows: DataFrame, features: list[str], centres: Centres,
                 path: str) -> Centres:
    """Mini-batch k-means over the batches of ``rows`` in ascending order."""
    table = BatchTable(spark, rows, path)
    return train_kmeans_batches(table, table.batch_ids(), features, centres)


def scratch(base: str, name: str) -> str:
    return os.path.join(base, name)
