"""Jobs that fit, store and load code dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldline.operators import encoding
from foldline.runtime import run_dir
from foldline.sources.dictionary_store import DictionaryStore
from foldline.sources.tables import read_table


def build_code_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit category, address, weekday and district dictionaries (codes from 1 in
    byte order) on the labelled history and store them in place of earlier ones."""
    reports = read_table(spark, tables_dir, "incident_reports")
    fitted = encoding.fit_dictionaries(reports, ["category", "address", "day_of_week", "pd_district"], 1)
    store = DictionaryStore(spark, run_dir(spark, "code_dictionaries"))
    store.save(fitted)
    return store.load()


def dictionary_fit_zero_based(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, district and address dictionaries in one pass, codes from 0."""
    reports = read_table(spark, tables_dir, "incident_reports")
    return encoding.fit_dictionaries(reports, ["day_of_week", "pd_district", "address"], 0)


def dictionary_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the code book as the current dictionaries and read them back."""
    store = DictionaryStore(spark, run_dir(spark, "dictionary_save"))
    store.save(read_table(spark, tables_dir, "code_book"))
    return store.load()


def dictionary_load(spark: SparkSession, tables_dir: str, feature: str = "pd_district") -> DataFrame:
    """The stored (value, code) dictionary of one feature."""
    return encoding.feature_dictionary(read_table(spark, tables_dir, "code_book"), feature)
