"""Code dictionaries: fitting, storing, loading and encoding by exact match.

A dictionary is a table (feature, value, code). Codes follow the byte order of
the values' UTF-8 text, with case and white space significant, so fitting is a
distinct, a range partitioning and a dense numbering, never a driver-side sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.operators.common import bounded_broadcast, dense_rank_within


def distinct_feature_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null (feature, value) pairs of the given string columns."""
    pairs = [df.select(F.lit(c).alias("feature"), F.col(c).alias("value")).where(F.col(c).isNotNull())
             for c in columns]
    return reduce(DataFrame.unionByName, pairs).distinct()


def fit_dictionaries(df: DataFrame, columns: list[str], start: int = 1) -> DataFrame:
    """Dictionaries for ``columns``: distinct non-null values coded from ``start``."""
    return dense_rank_within(distinct_feature_values(df, columns), "feature", "value", start)


def feature_dictionary(dictionaries: DataFrame, feature: str) -> DataFrame:
    """(value, code) rows of one feature."""
    return dictionaries.where(F.col("feature") == feature).select("value", "code")


def class_list(dictionaries: DataFrame) -> DataFrame:
    """The declared classes: category values with their 1-based byte-order position."""
    cats = feature_dictionary(dictionaries, "category").select(F.col("value").alias("label")).distinct()
    return dense_rank_within(cats.withColumn("_g", F.lit(0)), "_g", "label", 1) \
        .select("label", F.col("code").alias("position"))


def attach_code(df: DataFrame, dictionaries: DataFrame, feature: str, column: str,
                code_column: str, how: str = "left") -> DataFrame:
    """Add ``code_column``, the code of ``column`` by exact match, via a join.

    ``how='left'`` keeps every row (unknown and NULL values get NULL codes);
    ``how='inner'`` keeps only rows whose value has a code. The dictionary is
    broadcast when its size is checked to be small.
    """
    d = feature_dictionary(dictionaries, feature).select(
        F.col("value").alias(f"_{code_column}_value"), F.col("code").alias(code_column))
    d = bounded_broadcast(d)
    return (df.join(d, df[column] == d[f"_{code_column}_value"], how)
            .drop(f"_{code_column}_value"))


def keep_known(df: DataFrame, dictionaries: DataFrame, feature: str, column: str) -> DataFrame:
    """Rows whose ``column`` value is a value of ``feature`` in the dictionary."""
    d = bounded_broadcast(feature_dictionary(dictionaries, feature).select(F.col("value").alias("_known")))
    return df.join(d, df[column] == d["_known"], "left_semi")


def encode_lenient(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Codes of day_of_week and pd_district as dow and district; unknown gives NULL."""
    out = attach_code(df, dictionaries, "day_of_week", "day_of_week", "dow")
    return attach_code(out, dictionaries, "pd_district", "pd_district", "district")


def encode_strict(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """As :func:`encode_lenient`, but a non-null value without a code fails the job.

    The failure is raised inside the plan (``raise_error``), so it surfaces as
    soon as the offending row is evaluated and names the column and the value.
    """
    out = encode_lenient(df, dictionaries)

    def checked(code: Column, column: str) -> Column:
        return F.when(F.col(column).isNotNull() & code.isNull(),
                      F.raise_error(F.concat(F.lit(f"unknown {column} value: '"), F.col(column), F.lit("'")))
                      ).otherwise(code).cast("int")

    return out.withColumn("dow", checked(F.col("dow"), "day_of_week")) \
              .withColumn("district", checked(F.col("district"), "pd_district"))


def unseen_values(records: DataFrame, dictionaries: DataFrame, source: str,
                  features: list[str]) -> DataFrame:
    """(source, feature, value, rows) for non-null values without a code."""
    parts = []
    for feature in features:
        d = bounded_broadcast(feature_dictionary(dictionaries, feature).select(F.col("value").alias("_known")))
        vals = records.where(F.col(feature).isNotNull()).select(F.col(feature).alias("value"))
        unknown = vals.join(d, vals["value"] == d["_known"], "left_anti")
        parts.append(unknown.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(source).alias("source"), F.lit(feature).alias("feature"),
                             "value", "rows"))
    return reduce(DataFrame.unionByName, parts)
