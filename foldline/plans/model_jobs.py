"""Jobs over stored models: saving, loading, listing, scoring and evaluating."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.operators import evaluation, features
from foldline.operators.models import linear_scores_long, load_scorers, pattern_scores_long, predictions_long
from foldline.runtime import run_dir
from foldline.schemas import CLASSIFIERS, FULL_FEATURES, REDUCED_FEATURES
from foldline.sources.model_store import ModelStore, latest_complete, version_listing
from foldline.sources.tables import read_table


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_complete(read_table(spark, tables_dir, "model_store"),
                           read_table(spark, tables_dir, "model_commits"))


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every model version of model_store as one unit with a commit record."""
    store = ModelStore(spark, run_dir(spark, "model_save"))
    return store.write(read_table(spark, tables_dir, "model_store"))


def model_load_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest completely written version of every model and feature set."""
    return _latest(spark, tables_dir)


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version with its size, completeness, rows seen and load status."""
    return version_listing(read_table(spark, tables_dir, "model_store"),
                           read_table(spark, tables_dir, "model_commits"))


def _usable_queries(spark, tables_dir, feature_set="reduced"):
    queries = read_table(spark, tables_dir, "incident_queries")
    return features.usable_records(queries, read_table(spark, tables_dir, "code_book"), feature_set,
                                   require_label=False)


def score_query_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category predicted for every usable unlabelled record by each of the
    three latest stored reduced-feature classifiers."""
    scorers = load_scorers(_latest(spark, tables_dir), "reduced", CLASSIFIERS, len(REDUCED_FEATURES))
    rows = _usable_queries(spark, tables_dir)
    return predictions_long(rows, scorers, REDUCED_FEATURES, ["query_id"]) \
        .select("query_id", "model", F.col("prediction").alias("category"))


def score_query_table_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category predicted for every unlabelled record usable with the full
    features (dates, coordinates not NaN, exact codes) by each of the three latest
    stored full-feature classifiers."""
    scorers = load_scorers(_latest(spark, tables_dir), "full", CLASSIFIERS, len(FULL_FEATURES))
    rows = _usable_queries(spark, tables_dir, "full")
    return predictions_long(rows, scorers, FULL_FEATURES, ["query_id"]) \
        .select("query_id", "model", F.col("prediction").alias("category"))


def nb_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes joint log-likelihood of every class for every usable record."""
    nb = load_scorers(_latest(spark, tables_dir), "reduced", ["bernoulli_nb"],
                      len(REDUCED_FEATURES))["bernoulli_nb"]
    rows = _usable_queries(spark, tables_dir)
    return pattern_scores_long(rows, nb, REDUCED_FEATURES, ["query_id"])


def linear_decision_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """w.x + b of every class under the stored SGD and passive-aggressive models."""
    scorers = load_scorers(_latest(spark, tables_dir), "reduced", ["sgd", "passive_aggressive"],
                           len(REDUCED_FEATURES))
    return linear_scores_long(_usable_queries(spark, tables_dir), scorers, REDUCED_FEATURES, ["query_id"])


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store predictions as their own table keyed by (query_id, model), then join
    them back to the unencoded unlabelled records by query_id."""
    path = os.path.join(run_dir(spark, "attach_predictions"), "predictions")
    score_query_table(spark, tables_dir).write.parquet(path)
    predictions = spark.read.parquet(path)
    queries = read_table(spark, tables_dir, "incident_queries")
    return predictions.join(queries, "query_id", "inner").select(
        "query_id", "model", "dates", "day_of_week", "pd_district", "address", "x", "y", "category")


def _history_predictions(spark, tables_dir):
    scorers = load_scorers(_latest(spark, tables_dir), "reduced", CLASSIFIERS, len(REDUCED_FEATURES))
    rows = features.usable_records(read_table(spark, tables_dir, "incident_reports"),
                                   read_table(spark, tables_dir, "code_book"), "reduced")
    return predictions_long(rows, scorers, REDUCED_FEATURES, ["batch_id", "label"])


def model_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored classifier: accuracy on every history batch and the unweighted mean."""
    acc = evaluation.batch_accuracy(_history_predictions(spark, tables_dir), ["model", "batch_id"])
    return evaluation.with_mean(acc, "accuracy", ["model"], "mean_accuracy") \
        .select("model", "batch_id", "n", "n_correct", "accuracy", "mean_accuracy")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored classifier: counts of each (actual, predicted) category pair."""
    return evaluation.confusion(_history_predictions(spark, tables_dir), ["model"])


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored cluster: size, mean member and most frequent category with its share."""
    centres = load_scorers(_latest(spark, tables_dir), "full", ["kmeans"], len(FULL_FEATURES))["kmeans"]
    rows = features.usable_records(read_table(spark, tables_dir, "incident_reports"),
                                   read_table(spark, tables_dir, "code_book"), "full",
                                   require_label=False)
    assigned = rows.select(centres.assign(FULL_FEATURES).alias("cluster"), "category",
                           *[F.col(c).cast("double").alias(c) for c in FULL_FEATURES])
    # One scan: counts and feature sums per (cluster, category), a table of
    # clusters x categories rows, from which sizes, means and the top category follow.
    cells = assigned.groupBy("cluster", "category").agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(c).alias(f"_s{j}") for j, c in enumerate(FULL_FEATURES)])
    stats = cells.groupBy("cluster").agg(
        F.sum("_c").alias("n"), *[F.sum(f"_s{j}").alias(f"_t{j}") for j in range(len(FULL_FEATURES))])
    stats = stats.select("cluster", "n", F.array(*[F.col(f"_t{j}") / F.col("n")
                                                   for j in range(len(FULL_FEATURES))]).alias("mean"))
    best = Window.partitionBy("cluster").orderBy(F.col("_c").desc(), F.col("category").asc())
    tops = (cells.where(F.col("category").isNotNull()).select("cluster", "category", "_c")
            .withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1))
    return stats.join(tops, "cluster", "left").select(
        "cluster", "n", "mean", F.col("category").alias("top_category"),
        (F.col("_c") / F.col("n")).alias("top_share"))
