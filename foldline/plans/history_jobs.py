"""Jobs over the labelled history (incident_reports) and the code book."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.dates import date_part_columns
from foldline.operators import encoding, features, profiling
from foldline.runtime import run_dir
from foldline.schemas import FULL_FEATURES, PROFILE_FEATURES, REDUCED_FEATURES
from foldline.sources.tables import read_table


def _reports(spark, tables_dir):
    return read_table(spark, tables_dir, "incident_reports")


def _book(spark, tables_dir):
    return read_table(spark, tables_dir, "code_book")


def features_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the six reduced features of every usable history row."""
    return features.reduced_features(_reports(spark, tables_dir), _book(spark, tables_dir))


def features_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the nine full features of every usable history row."""
    return features.full_features(_reports(spark, tables_dir), _book(spark, tables_dir))


def address_dictionary(reports: DataFrame) -> DataFrame:
    """(value, code): addresses ranked from 1 in byte order of their text."""
    return encoding.fit_dictionaries(reports, ["address"], start=1).select("value", "code")


def features_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten profiling features, with the address coded by its byte-order rank."""
    reports = _reports(spark, tables_dir)
    return features.profile_features(reports, _book(spark, tables_dir), address_dictionary(reports))


def feature_vector_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced features packed as ARRAY<DOUBLE> in weight order."""
    rows = features.reduced_features(_reports(spark, tables_dir), _book(spark, tables_dir))
    return rows.select("batch_id", "label", features.feature_vector(REDUCED_FEATURES).alias("features"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, hour and minute of each incident time, as wall-clock time."""
    reports = _reports(spark, tables_dir)
    return reports.select("batch_id", "dates", *[c.alias(n) for n, c in
                                                 date_part_columns(F.col("dates")).items()])


def encode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and district codes; fails on any non-null value without a code."""
    reports = _reports(spark, tables_dir).select("batch_id", "day_of_week", "pd_district")
    return encoding.encode_strict(reports, _book(spark, tables_dir)) \
        .select("batch_id", "day_of_week", "pd_district", "dow", "district")


def encode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and district codes; values without a code get NULL."""
    reports = _reports(spark, tables_dir).select("batch_id", "day_of_week", "pd_district")
    return encoding.encode_lenient(reports, _book(spark, tables_dir)) \
        .select("batch_id", "day_of_week", "pd_district", F.col("dow").cast("int"),
                F.col("district").cast("int"))


def unseen_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values in the record tables that the code book lacks, with their row counts."""
    book = _book(spark, tables_dir)
    reports = encoding.unseen_values(_reports(spark, tables_dir), book, "incident_reports",
                                     ["category", "day_of_week", "pd_district"])
    queries = encoding.unseen_values(read_table(spark, tables_dir, "incident_queries"), book,
                                     "incident_queries", ["day_of_week", "pd_district"])
    return reports.unionByName(queries)


def reports_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every history row unfit for training with its reason; valid rows go to
    a clean table and rejected ones to a quarantine table."""
    out = run_dir(spark, "reports_quarantine")
    marked = features.mark_rejects(_reports(spark, tables_dir), _book(spark, tables_dir)).persist()
    try:
        marked.where(F.col("reject_reason").isNull()).write.parquet(os.path.join(out, "clean"))
        marked.where(F.col("reject_reason").isNotNull()).write.parquet(os.path.join(out, "quarantine"))
    finally:
        marked.unpersist()
    return (spark.read.parquet(os.path.join(out, "clean"))
            .unionByName(spark.read.parquet(os.path.join(out, "quarantine"))))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row, repeats included, with a unique 64-bit row_id.

    Ids come from ``monotonically_increasing_id`` and are materialized once by
    writing the keyed table, so rereading it gives every row the same id.
    """
    out = os.path.join(run_dir(spark, "assign_row_ids"), "keyed")
    _reports(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id()) \
        .write.parquet(out)
    return spark.read.parquet(out)


def class_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (batch, category) with the category's share of the batch."""
    return profiling.class_counts(_reports(spark, tables_dir))


def top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty addresses with the most history rows, and their shares."""
    return profiling.top_values(_reports(spark, tables_dir), "address", 20)


def address_cardinality_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses per batch and overall (HyperLogLog++)."""
    return profiling.distinct_estimate(_reports(spark, tables_dir), "address")


def batch_feature_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of each full feature within every batch."""
    rows = features.full_features(_reports(spark, tables_dir), _book(spark, tables_dir))
    return profiling.batch_variance_long(rows, FULL_FEATURES)


def variance_select(spark: SparkSession, tables_dir: str, low: float = 1.0, high: float = 100.0,
                    split: int = 48) -> DataFrame:
    """Full features over the training batches with their variance and whether
    they survive pruning (low < variance <= high)."""
    rows = features.full_features(_reports(spark, tables_dir), _book(spark, tables_dir))
    return profiling.variance_selection(rows.where(F.col("batch_id") < split), FULL_FEATURES, low, high)


def class_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared classes with their 1-based byte-order position."""
    return encoding.class_list(_book(spark, tables_dir))




def feature_f_scores(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The ten profile features ranked by how well they tell the categories apart, and the ``k`` best of them."""
    reports = _reports(spark, tables_dir)
    rows = features.profile_features(reports, _book(spark, tables_dir), address_dictionary(reports), require_label=True)
    return profiling.f_scores(rows, PROFILE_FEATURES, "label", k)
