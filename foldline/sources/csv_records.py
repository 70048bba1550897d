"""Incident records in CSV files, with a declared schema.

Every value is read as the text that it is; binding and validation are those of the JSON feed. A row
with too few or too many values is kept whole in a column of its own. Quoted values may hold commas,
doubled quotes and line breaks, and an unquoted empty value is null. Files with line breaks in
values can't be split, so each is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.sources.feed import OBJECT

BROKEN = "broken_row"
# What a missing value is called inside the reader: a code point that no text may hold, so that "" stays a value.
MISSING = "\uFDD0"
FORMAT = {"nullValue": MISSING, "header": True, "multiLine": True, "lineSep": "\n", "escape": '"',
          "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "columnPruning": False,
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The rows of the CSV files at ``path`` as text columns ``fields``, and ``broken_row`` for rows that don't fit them."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*fields, BROKEN)])
    return spark.read.options(**FORMAT).schema(schema).csv(path)


def as_feed_records(rows: DataFrame, fields: list[str]) -> DataFrame:
    """``rows`` in the form of decoded feed records, which the feed's binding and quarantine take.

    CSV rows have no batch or place; these columns are null. ``value`` is the text of the row.
    """
    none = lambda kind: F.lit(None).cast(kind)
    text = F.to_csv(F.struct(*fields), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return rows.select(
        none("long").alias("batch_id"), none("long").alias("line_no"), F.coalesce(BROKEN, text).alias("value"),
        F.lit(OBJECT).alias("line_kind"), none("int").alias("pos"), F.lit(True).alias("is_record"),
        F.when(F.col(BROKEN).isNull(), F.array(*fields)).otherwise(F.array().cast("array<string>")).alias("vals"))
