"""Read the incident tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldline.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir``; known tables get their declared schema.

    A declared schema keeps types stable (timestamps stay wall-clock
    TIMESTAMP_NTZ whatever the session time zone) and lets the Parquet scan
    prune columns and push filters down.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
