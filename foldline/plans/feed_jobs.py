"""Jobs over the raw labelled and unlabelled feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldline.operators.feed_counts import feed_counts
from foldline.runtime import run_dir
from foldline.sources import feed
from foldline.sources.tables import read_table


def _decoded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return feed.decode_feed(feed.dedupe_lines(read_table(spark, tables_dir, name)))


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every labelled feed line, values in written order as text."""
    return feed.envelope_rows(_decoded(spark, tables_dir, "train_feed"))


def bind_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled feed records bound to the typed nine-column schema."""
    return feed.bind_labelled(_decoded(spark, tables_dir, "train_feed"))


def bind_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid unlabelled feed records bound to the typed seven-column schema."""
    return feed.bind_unlabelled(_decoded(spark, tables_dir, "score_feed"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected lines and records (with reasons) to a quarantine table and
    the valid records to a clean table; return the quarantine table."""
    out = run_dir(spark, "quarantine_bad_records")
    decoded = _decoded(spark, tables_dir, "train_feed").persist()
    try:
        feed.labelled_rejects(decoded).write.parquet(os.path.join(out, "quarantine"))
        feed.bind_labelled(decoded).write.parquet(os.path.join(out, "clean"))
    finally:
        decoded.unpersist()
    return spark.read.parquet(os.path.join(out, "quarantine"))


def feed_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines, blank lines, empty objects, broken lines, records, valid
    records and records usable for training on the reduced features."""
    decoded = _decoded(spark, tables_dir, "train_feed")
    book = read_table(spark, tables_dir, "code_book")
    return feed_counts(decoded, book).drop("unknown_labels")


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered payload split into its newline-separated pieces."""
    return feed.split_payloads(feed.dedupe_lines(read_table(spark, tables_dir, "train_feed")))

