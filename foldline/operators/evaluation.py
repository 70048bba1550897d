"""Accuracy series, unweighted means, confusion counts and cluster purity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_accuracy(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """n, n_correct and accuracy per ``keys`` (e.g. model, batch_id).

    ``predictions`` has label and prediction; a row is correct when they are
    exactly equal.
    """
    return (predictions.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def with_mean(series: DataFrame, value: str, by: list[str], out: str) -> DataFrame:
    """Add ``out``, the unweighted mean of ``value`` over each ``by`` group.

    The mean of batch accuracies is not the pooled accuracy: one batch with 1
    of 1 correct and one with 1 of 3 give 2/3, not 1/2.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return series.withColumn(out, F.avg(value).over(w))


def confusion(predictions: DataFrame, keys: list[str]) -> DataFrame:
    return (predictions.groupBy(*keys, F.col("label").alias("actual"),
                                F.col("prediction").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("rows")))


def purity(assigned: DataFrame, keys: list[str]) -> DataFrame:
    """n and purity per ``keys``: per cluster the count of its most frequent label,
    summed over clusters and divided by n (cluster 0 = a, a, b and cluster 1 =
    b, b give 0.8)."""
    counts = assigned.groupBy(*keys, "cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    per_cluster = counts.groupBy(*keys, "cluster").agg(F.max("c").alias("top"), F.sum("c").alias("m"))
    return (per_cluster.groupBy(*keys)
            .agg(F.sum("m").alias("n"), F.sum("top").alias("_top"))
            .withColumn("purity", F.col("_top") / F.col("n")).drop("_top"))
