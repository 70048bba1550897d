"""Versioned storage of code dictionaries.

Each save writes a complete new version (partitioned by feature) and then
appends one commit row naming it; readers follow the newest commit. A reader
therefore sees either the old or the new dictionaries as a whole, and saving
twice never doubles the rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.schemas import CODE_BOOK_SCHEMA

COMMIT_SCHEMA = T.StructType([T.StructField("dict_version", T.StringType()),
                              T.StructField("committed_at", T.TimestampNTZType()),
                              T.StructField("seq", T.LongType())])


class DictionaryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def save(self, dictionaries: DataFrame) -> str:
        version = uuid.uuid4().hex
        (dictionaries.select("feature", "value", "code").write.partitionBy("feature")
         .parquet(os.path.join(self.root, "versions", version)))
        seq = self._last_seq() + 1
        commit = self.spark.createDataFrame([(version, seq)], "dict_version string, seq long") \
            .withColumn("committed_at", F.localtimestamp())
        commit.select(*COMMIT_SCHEMA.fieldNames()).coalesce(1).write.mode("append") \
            .parquet(os.path.join(self.root, "commits"))
        return version

    def _commits(self) -> DataFrame | None:
        path = os.path.join(self.root, "commits")
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def _last_seq(self) -> int:
        commits = self._commits()
        if commits is None:
            return 0
        row = commits.agg(F.max("seq")).collect()[0][0]
        return int(row or 0)

    def current_version(self) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        rows = commits.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0]["dict_version"] if rows else None

    def load(self, feature: str | None = None) -> DataFrame:
        """The current dictionaries, or one feature's (value, code) rows."""
        version = self.current_version()
        if version is None:
            df = self.spark.createDataFrame([], CODE_BOOK_SCHEMA)
        else:
            df = self.spark.read.schema(CODE_BOOK_SCHEMA).parquet(os.path.join(self.root, "versions", version))
        if feature is None:
            return df.select("feature", "value", "code")
        return df.where(F.col("feature") == feature).select("value", "code")
