"""Versioned model storage with commit records.

Parameters are stored one row per class (or cluster), tagged with the attempt
(store write) that produced them; an append-only commit log names, for every
version, the attempt it commits and its row count. A version is visible only
through its commit, which is written after all of its parameter rows, so
readers never see a partial or mixed version, and rewriting a version adds a
newer commit that replaces the old one.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.operators.common import collect_bounded
from foldline.schemas import MODEL_COMMITS_SCHEMA, MODEL_STORE_SCHEMA
from foldline.sources.small_files import append_rows, exists

GROUP = ["version", "model", "feature_set"]
PARAMS_SCHEMA = T.StructType([*MODEL_STORE_SCHEMA.fields, T.StructField("attempt", T.StringType())])
COMMITS_SCHEMA = T.StructType([*MODEL_COMMITS_SCHEMA.fields, T.StructField("attempt", T.StringType()),
                               T.StructField("seq", T.LongType()), T.StructField("error", T.StringType()),
                               T.StructField("shards", T.IntegerType())])
LOG_SCHEMA = T.StructType([*PARAMS_SCHEMA.fields, *(f for f in COMMITS_SCHEMA.fields if f.name not in PARAMS_SCHEMA.names)])
MAX_MODEL_KINDS = 100_000
MAX_VERSIONS = 10_000_000


def complete_versions(store: DataFrame, commits: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    """(keys..., n_rows, rows_seen) of versions whose commit matches their stored rows."""
    sizes = store.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    return (commits.join(sizes, keys, "inner")
            .where(F.col("n_rows") == F.col("_stored"))
            .select(*keys, "n_rows", "rows_seen"))


def latest_complete(store: DataFrame, commits: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    """Every stored row of the highest complete version of each (model, feature_set)."""
    complete = complete_versions(store, commits, keys)
    newest = Window.partitionBy("model", "feature_set").orderBy(F.col("version").desc())
    chosen = (complete.withColumn("_r", F.row_number().over(newest))
              .where(F.col("_r") == 1).select(*keys))
    return store.join(chosen, keys, "left_semi")


def version_listing(store: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per stored version: size, completeness, rows_seen and whether loaders use it."""
    sizes = store.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"))
    c = commits.select(*GROUP, F.col("n_rows").alias("_committed"), "rows_seen")
    out = sizes.join(c, GROUP, "left")
    out = out.withColumn("complete", F.coalesce(F.col("_committed") == F.col("n_rows"), F.lit(False)))
    top = F.max(F.when(F.col("complete"), F.col("version"))).over(Window.partitionBy("model", "feature_set"))
    return out.select("model", "feature_set", "version", F.col("n_rows").cast("long"), "complete",
                      "rows_seen", F.coalesce(F.col("version") == top, F.lit(False)).alias("latest"))


class ModelStore:
    """A model store rooted at ``root`` (a shared, durable folder).

    ``log`` holds two kinds of rows. Parameter rows, one per class or cluster, carry the
    attempt (one store write) that produced them. Commit rows have no label; they name the
    attempt of a (version, model, feature_set), its number of rows and the training rows
    seen. A commit with an ``error`` says that the model failed on that batch and kept
    its earlier state. Readers only follow commits, so a version is visible whole or not at all,
    and rewriting a version replaces it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "log")

    def write(self, rows: DataFrame) -> DataFrame:
        """Store every (version, model, feature_set) group of ``rows`` as one unit.

        ``rows`` has the model_store columns (rows_seen optional). Returns the
        commit rows written: version, model, feature_set, n_rows.
        """
        attempt = uuid.uuid4().hex
        self._append(rows.select(*MODEL_STORE_SCHEMA.names).withColumn("attempt", F.lit(attempt)))
        seen = F.max("rows_seen") if "rows_seen" in rows.columns else F.lit(None).cast("long")
        commits = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("int").alias("n_rows"), seen.alias("rows_seen"))
        self._append(commits.withColumns({"attempt": F.lit(attempt), "committed_at": F.localtimestamp(),
                                          "seq": F.lit(time.time_ns())}).coalesce(1))
        return self._commit_log().where(F.col("attempt") == attempt).select(*GROUP, "n_rows")

    def _append(self, rows: DataFrame) -> None:
        missing = {f.name: F.lit(None).cast(f.dataType) for f in LOG_SCHEMA if f.name not in rows.columns}
        rows.withColumns(missing).select(*LOG_SCHEMA.names).write.mode("append").parquet(self.path)

    def write_params(self, version: int, model: str, feature_set: str, params: list[tuple],
                     rows_seen: int | None) -> None:
        """Store one version from (label, n, positives, weights, intercept) tuples."""
        self.write_many([(version, model, feature_set, params, rows_seen)])

    def write_many(self, versions: list[tuple], shards: int | None = None) -> None:
        """Store (version, model, feature_set, params, rows_seen[, error]) versions in a single write.

        ``shards`` is the number of shards that the models are averaged over, if they are.

        Parameters are bounded by classes (or clusters) per version, so they are on the Spark driver
        already. With an error, ``params`` must be empty: the model keeps its earlier version.
        """
        attempt, seq, now = uuid.uuid4().hex, time.time_ns(), datetime.now()
        log = []
        for version, model, feature_set, params, rows_seen, *error in versions:
            key = {"version": int(version), "model": model, "feature_set": feature_set, "attempt": attempt}
            log += [key | dict(zip(("label", "n", "positives", "weights", "intercept"), p)) | {"saved_at": now} for p in params]
            log.append(key | {"n_rows": len(params), "rows_seen": rows_seen, "committed_at": now, "seq": seq,
                              "error": error[0] if error else None, "shards": shards})
        if log:
            append_rows(self.spark, self.path, [tuple(map(row.get, LOG_SCHEMA.names)) for row in log], LOG_SCHEMA)

    def _log(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def _params(self) -> DataFrame:
        return self._log().where("label is not null").select(*PARAMS_SCHEMA.names)

    def _commit_log(self) -> DataFrame:
        return self._log().where("n_rows is not null").select(*COMMITS_SCHEMA.names)

    def commits(self) -> DataFrame:
        """The newest commit of every stored version."""
        newest = Window.partitionBy(*GROUP).orderBy(F.col("seq").desc())
        return (self._commit_log().where("error is null").withColumn("_r", F.row_number().over(newest))
                .where(F.col("_r") == 1).drop("_r", "error", "shards"))

    def failures(self) -> DataFrame:
        """(version, model, feature_set, error) of the batches that a model failed on."""
        return self._commit_log().where("error is not null").select(*GROUP, "error").distinct()

    def stored(self) -> DataFrame:
        """Rows of committed attempts only."""
        return self._params().join(self.commits().select(*GROUP, "attempt"), GROUP + ["attempt"], "left_semi")

    def latest(self, model: str | None = None, feature_set: str | None = None) -> DataFrame:
        """Rows of the version committed last for each (model, feature_set).

        That need not be the highest one: batches may be delivered out of order.
        """
        commits = self.commits()
        if model is not None:
            commits = commits.where(F.col("model") == model)
        if feature_set is not None:
            commits = commits.where(F.col("feature_set") == feature_set)
        newest = Window.partitionBy("model", "feature_set").orderBy(F.col("seq").desc(), F.col("version").desc())
        chosen = collect_bounded(commits.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1),
                                 MAX_MODEL_KINDS, "model kinds")
        wanted = reduce(Column.__or__, [
            (F.col("model") == r["model"]) & (F.col("feature_set") == r["feature_set"])
            & (F.col("version") == r["version"]) & (F.col("attempt") == r["attempt"]) for r in chosen], F.lit(False))
        return self._params().where(wanted).select(*MODEL_STORE_SCHEMA.names)

    def latest_commit(self, model: str, feature_set: str):
        """The newest commit row of (model, feature_set), or None."""
        return (self.commits().where((F.col("model") == model) & (F.col("feature_set") == feature_set))
                .orderBy(F.col("seq").desc(), F.col("version").desc()).first())

    def shards(self, feature_set: str) -> int | None:
        """The number of shards that the models of ``feature_set`` were last trained with."""
        row = self._commit_log().where(F.col("feature_set") == feature_set).orderBy(F.col("seq").desc()).first()
        return row["shards"] if row else None

    def versions(self, model: str, feature_set: str) -> set[int]:
        """The batches that a model has been given, those it failed on included."""
        rows = (self._commit_log().where((F.col("model") == model) & (F.col("feature_set") == feature_set))
                .select("version").distinct())
        return {int(r[0]) for r in collect_bounded(rows, MAX_VERSIONS, "versions")}
