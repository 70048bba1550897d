"""Streaming jobs over the labelled and unlabelled feeds.

Every job reads a feed as a stream with the declared schema, applies each feed
batch once (see :mod:`foldline.streaming.runner`) and commits per batch:
trainers commit a model version per batch to their model store; scorers,
evaluators and profilers write batch partitions of an output table with a
ledger. A stopped job restarts from its query checkpoint and its last commit.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.operators import evaluation, features
from foldline.operators.common import bounded_broadcast, collect_bounded, dense_rank_within
from foldline.operators.encoding import feature_dictionary, fit_dictionaries
from foldline.operators.feed_counts import feed_counts
from foldline.operators.kmeans import Centres, kmeans_step, seed_centres
from foldline.operators.learners import NB, LearnedBatch, Learner, passes
from foldline.operators.linear import PA, SGD, LinearParams, shard_rows
from foldline.operators.models import load_scorers, predictions_long, scorers_from_rows, version_accuracy
from foldline.operators.naive_bayes import NaiveBayesScorer, bit_pattern, class_counts
from foldline.operators.profiling import batch_variance_wide
from foldline.runtime import run_dir
from foldline.schemas import CLASSIFIERS, FULL_FEATURES, PROFILE_FEATURES, REDUCED_FEATURES
from foldline.sources import feed
from foldline.sources.model_store import ModelStore, complete_versions, latest_complete
from foldline.sources.tables import read_table, table_path
from foldline.streaming.arrivals import FeedSource
from foldline.streaming.runner import BatchSink, StagedBatches, append_stream, run_feed_job

FEED_ORDER = ["batch_id", "line_no", "pos"]
# Shards of every batch for SGD and PA. The model depends on it, so it never follows the data.
DEFAULT_SHARDS = 8


@dataclass
class JobPaths:
    checkpoint: str
    staging: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "JobPaths":
        base = run_dir(spark, job)
        return cls(os.path.join(base, "checkpoint"), os.path.join(base, "staging"),
                   os.path.join(base, "output"))


def _cols(feature_set: str) -> list[str]:
    return list(REDUCED_FEATURES if feature_set == "reduced" else FULL_FEATURES)


def labelled_rows(decoded: DataFrame, book: DataFrame, feature_set: str,
                  require_label: bool = True) -> DataFrame:
    """Valid labelled records usable for ``feature_set``, with their features."""
    return features.usable_records(feed.bind_labelled(decoded), book, feature_set, require_label)


def unlabelled_rows(decoded: DataFrame, book: DataFrame, feature_set: str) -> DataFrame:
    return features.usable_records(feed.bind_unlabelled(decoded), book, feature_set, require_label=False)


def _class_list(book: DataFrame) -> list[str]:
    rows = collect_bounded(feature_dictionary(book, "category"), 100_000, "class list")
    return [r["value"] for r in rows]


# ---------------------------------------------------------------- training


class ClassifierTrainer:
    """Classifiers trained together on one feature set, batch by batch.

    The learners see the same rows and are independent. Every feed batch gets
    its own model version (version = batch id) for every learner, committed for all of them at
    once before the next batch begins. A learner that fails on a batch keeps its state; the error
    is stored with the batch, and the learner goes on with the next one. State is
    loaded from the store once per run and then kept in memory. Class counts for all
    batches at hand come from one grouped aggregation; the order-dependent linear learners take one
    sharded pass per batch. The number of shards is part of a model, so a store can only be
    resumed with the one that it was begun with.
    """

    def __init__(self, spark: SparkSession, store: ModelStore, book: DataFrame, feature_set: str,
                 learners: list[str], shards: int = DEFAULT_SHARDS, wrap: Callable[[Learner], Learner] = lambda x: x):
        """``wrap`` may replace each learner by one that does more."""
        self.spark, self.store, self.book = spark, store, book
        self.feature_set, self.shards = feature_set, shards
        self.cols = _cols(feature_set)
        self.labels = _class_list(book)
        self.names, self.wrap = learners, wrap
        self._applied: set[int] | None = None
        self._learners: list[Learner] | None = None

    def applied(self) -> set[int]:
        if self._applied is None:
            self._applied = self.store.versions(self.names[0], self.feature_set)
        return self._applied

    @property
    def learners(self) -> list[Learner]:
        """The learners after the last commit."""
        if self._learners is None:
            stored = collect_bounded(self.store.latest(feature_set=self.feature_set), 1_000_000, "models") if self.applied() else []
            before = self.store.shards(self.feature_set) if stored else None
            if before not in (None, self.shards):
                raise ValueError(f"these models were begun with {before} shards, not {self.shards}")
            fresh = [Learner.fresh(name, self.labels, len(self.cols)) for name in self.names]
            self._learners = [self.wrap(x.resumed([r for r in stored if r["model"] == x.name])) for x in fresh]
        return self._learners

    def took(self, learner: Learner, batch_ids: list[int]) -> None:
        """Go on from ``learner``, whose versions for ``batch_ids`` the caller has committed."""
        self._learners = [learner]
        self.applied().update(batch_ids)

    def batch_counts(self, rows: DataFrame) -> dict[int, list]:
        counts = collect_bounded(class_counts(rows, self.cols, keys=("batch_id",)), 10_000_000, "class counts")
        out: dict[int, list] = {}
        for r in counts:
            out.setdefault(int(r["batch_id"]), []).append(r)
        return out

    def apply(self, staged: StagedBatches) -> None:
        rows = labelled_rows(staged.all(), self.book, self.feature_set) \
            .select(*FEED_ORDER, "label", *self.cols)
        linear = any(x.linear is not None for x in self.learners)
        rows = shard_rows(rows, self.shards, FEED_ORDER).persist() if linear else rows
        try:
            counts = self.batch_counts(rows)
            for b in staged.in_time():
                self.learn(LearnedBatch(b, counts.get(b, [])), rows)
        finally:
            if linear:
                rows.unpersist()

    def learn(self, batch: LearnedBatch, rows: DataFrame) -> None:
        """Give ``batch`` to every learner and commit what they make of it; without training rows nothing changes."""
        after, versions = list(self.learners), []
        if batch.counts:
            batch.passes = passes(rows.where(F.col("batch_id") == batch.batch_id), self.cols, after, self.shards)
        for i, learner in enumerate(self.learners):
            error = None
            if batch.counts:
                try:
                    after[i] = learner.learn(batch)
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
            versions.append((batch.batch_id, learner.name, self.feature_set, [] if error else after[i].rows(), after[i].seen, error))
        self.store.write_many(versions, self.shards)
        self.applied().add(batch.batch_id)
        self._learners = after


class KMeansTrainer:
    """Mini-batch k-means over one feature set, one step per feed batch."""

    def __init__(self, spark: SparkSession, store: ModelStore, book: DataFrame, seeds: Centres,
                 feature_set: str = "full", labelled: bool = True):
        self.spark, self.store, self.book, self.seeds = spark, store, book, seeds
        self.labelled = labelled
        self.feature_set = feature_set
        self.cols = _cols(feature_set)
        self._applied: set[int] | None = None
        self._memory = None

    def applied(self) -> set[int]:
        if self._applied is None:
            self._applied = self.store.versions("kmeans", self.feature_set)
        return self._applied

    def apply(self, staged: StagedBatches) -> None:
        if self._memory is None:
            latest = collect_bounded(self.store.latest("kmeans", self.feature_set), 100_000, "centres")
            c = self.store.latest_commit("kmeans", self.feature_set)
            self._memory = (Centres.from_model_rows(latest) if latest else self.seeds,
                            int(c["rows_seen"] or 0) if c is not None else 0)
        centres, seen = self._memory
        usable = (labelled_rows(staged.all(), self.book, self.feature_set, require_label=False) if self.labelled
                  else unlabelled_rows(staged.all(), self.book, self.feature_set))
        rows = usable.select("batch_id", *self.cols).persist()
        try:
            for b in staged.batch_ids:
                before = sum(centres.counts)
                centres = kmeans_step(rows.where(F.col("batch_id") == b), self.cols, centres)
                seen += sum(centres.counts) - before
                self.store.write_many([(b, "kmeans", self.feature_set,
                                        [(str(c), n, None, v, None) for c, n, v in centres.rows()], seen)])
                self.applied().add(b)
        finally:
            rows.unpersist()
        self._memory = (centres, seen)


def with_quarantine(spark: SparkSession, paths: JobPaths, rejects, apply):
    """``apply`` preceded by storing what ``rejects`` finds in the decoded lines of each batch."""
    sink = quarantine(spark, paths)

    def both(staged: StagedBatches) -> None:
        sink.write(rejects(staged.all()), staged.batch_ids)
        apply(staged)

    return both


def quarantine(spark: SparkSession, paths: JobPaths) -> BatchSink:
    """The lines and records that a job set aside, with the reason."""
    return BatchSink(spark, os.path.join(paths.output, "quarantine"),
                     _schema("batch_id long, line_no long, pos int, reason string, raw string"))


def train_stream(spark: SparkSession, source: str | FeedSource, book: DataFrame, feature_set: str, learners: list[str],
                 paths: JobPaths, max_batches: int | None = None, shards: int = DEFAULT_SHARDS,
                 interval: str | None = None, limit: float | None = None,
                 wrap: Callable[[Learner], Learner] = lambda x: x) -> tuple[ModelStore, bool]:
    """Train ``learners`` from the labelled feed at ``source``; returns the store and whether the
    source was drained (False when stopped after ``max_batches`` or ``limit`` seconds)."""
    store = ModelStore(spark, paths.output)
    trainer = ClassifierTrainer(spark, store, book, feature_set, learners, shards, wrap)
    drained = run_feed_job(spark, source, paths.checkpoint, paths.staging, trainer.applied,
                           with_quarantine(spark, paths, feed.labelled_rejects, trainer.apply), max_batches=max_batches,
                           processing_time=interval, timeout=limit)
    return store, drained


def _train(spark, tables_dir, job, feature_set, learners, max_batches=None, paths=None):
    paths = paths or JobPaths.fresh(spark, job)
    store, drained = train_stream(spark, table_path(tables_dir, "train_feed"),
                                  read_table(spark, tables_dir, "code_book"), feature_set, learners, paths,
                                  max_batches)
    return store, paths, drained


def _nb_result(store: ModelStore, feature_set: str) -> DataFrame:
    return store.latest(NB, feature_set).select("label", "n", "positives")


def _linear_result(store: ModelStore, name: str, feature_set: str) -> DataFrame:
    return store.latest(name, feature_set).select("label", "weights", "intercept")


def stream_train_nb_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on the reduced features, committed after every feed batch."""
    return _nb_result(_train(spark, tables_dir, "stream_train_nb_reduced", "reduced", [NB])[0], "reduced")


def stream_train_nb_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on the full features, committed after every feed batch."""
    return _nb_result(_train(spark, tables_dir, "stream_train_nb_full", "full", [NB])[0], "full")


def stream_train_sgd_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest SGD on the reduced features, committed after every feed batch."""
    return _linear_result(_train(spark, tables_dir, "stream_train_sgd_reduced", "reduced", [SGD])[0],
                          SGD, "reduced")


def stream_train_sgd_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest SGD on the full features, committed after every feed batch."""
    return _linear_result(_train(spark, tables_dir, "stream_train_sgd_full", "full", [SGD])[0], SGD, "full")


def stream_train_pa_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest passive-aggressive on the reduced features, committed after every batch."""
    return _linear_result(_train(spark, tables_dir, "stream_train_pa_reduced", "reduced", [PA])[0],
                          PA, "reduced")


def stream_train_pa_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest passive-aggressive on the full features, committed after every batch."""
    return _linear_result(_train(spark, tables_dir, "stream_train_pa_full", "full", [PA])[0], PA, "full")


def stream_train_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes, passive-aggressive and SGD on the reduced features, all three
    committed as one version after every feed batch."""
    store = _train(spark, tables_dir, "stream_train_classifiers", "reduced", CLASSIFIERS)[0]
    return store.latest(feature_set="reduced").select("model", "label", "n", "positives", "weights",
                                                      "intercept")


def train_text_folder(spark: SparkSession, folder: str, book: DataFrame, paths: JobPaths, files_per_trigger: int = 4,
                      max_batches: int | None = None) -> tuple[DataFrame, bool]:
    """The three classifiers trained from a folder of text files that arrive over time, as they stood after each batch.

    A micro-batch takes at most ``files_per_trigger`` files. See :mod:`foldline.streaming.arrivals` for their
    names; a batch waits until all of its files are there. Returns a row per model and class for every
    batch with training rows, and whether no complete batch is left.
    """
    store, drained = train_stream(spark, FeedSource(folder, text=True, files_per_trigger=files_per_trigger), book, "reduced",
                                  CLASSIFIERS, paths, max_batches)
    before = F.lag("rows_seen", 1, 0).over(Window.partitionBy("model").orderBy("version"))
    trained = store.commits().withColumn("before", before).where("rows_seen > before").select("version", "model")
    return store.stored().join(trained, ["version", "model"]).select(
        F.col("version").alias("batch_id"), "model", "label", "n", "positives", "weights", "intercept"), drained


def restart_train_stream(spark: SparkSession, tables_dir: str, stop_every: int = 7) -> DataFrame:
    """The naive Bayes training stream stopped every ``stop_every`` feed batches and
    restarted from its checkpoint and last committed version until drained."""
    paths = JobPaths.fresh(spark, "restart_train_stream")
    while True:
        store, _, drained = _train(spark, tables_dir, "restart_train_stream", "reduced", [NB],
                                   max_batches=stop_every, paths=paths)
        if drained:
            return _nb_result(store, "reduced")


def timed_training_sessions(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                            limit: float = 240.0) -> DataFrame:
    """The three classifiers trained in sessions that start a micro-batch every ``interval``
    and end after ``limit`` seconds, each going on from the last; one row per feed batch."""
    paths = JobPaths.fresh(spark, "timed_training_sessions")
    source, book = table_path(tables_dir, "train_feed"), read_table(spark, tables_dir, "code_book")
    sessions: dict[int, int] = {}
    session, drained = 0, False
    while not drained:
        session += 1
        store, drained = train_stream(spark, source, book, "reduced", CLASSIFIERS, paths, interval=interval, limit=limit)
        for b in store.versions(NB, "reduced"):
            sessions.setdefault(b, session)
    commits = store.commits().where((F.col("model") == NB) & (F.col("feature_set") == "reduced"))
    totals = {int(r["version"]): int(r["rows_seen"]) for r in collect_bounded(commits, 1_000_000, "commits")}
    rows, before = [], 0
    for b in sorted(totals):
        rows.append((b, sessions[b], totals[b] - before, totals[b]))
        before = totals[b]
    trained = spark.createDataFrame(rows, "batch_id long, session int, rows long, total_rows long")
    lines = read_table(spark, tables_dir, "train_feed").groupBy("batch_id").agg(F.countDistinct("line_no").alias("lines"))
    return lines.join(F.broadcast(trained), "batch_id").select("batch_id", "session", "lines", "rows", "total_rows")


def _seeds(spark: SparkSession, tables_dir: str, feature_set: str = "full") -> Centres:
    store = read_table(spark, tables_dir, "model_store")
    rows = collect_bounded(store.where((F.col("model") == "kmeans") & (F.col("feature_set") == feature_set)
                                       & (F.col("version") == 0)), 100_000, "seed centres")
    return Centres.from_model_rows(rows, use_counts=False)


def _train_kmeans(spark: SparkSession, tables_dir: str, job: str, feature_set: str) -> DataFrame:
    paths = JobPaths.fresh(spark, job)
    store = ModelStore(spark, paths.output)
    trainer = KMeansTrainer(spark, store, read_table(spark, tables_dir, "code_book"),
                            _seeds(spark, tables_dir, feature_set), feature_set)
    run_feed_job(spark, table_path(tables_dir, "train_feed"), paths.checkpoint, paths.staging,
                 trainer.applied, with_quarantine(spark, paths, feed.labelled_rejects, trainer.apply))
    return store.latest("kmeans", feature_set).select(F.col("label").cast("int").alias("cluster"), "n",
                                                      F.col("weights").alias("centre"))


def stream_train_kmeans_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mini-batch k-means over the full features from the stored seed centres,
    committed after every feed batch."""
    return _train_kmeans(spark, tables_dir, "stream_train_kmeans_full", "full")


def stream_train_kmeans_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mini-batch k-means over the reduced features from the stored reduced-feature
    seed centres, committed after every feed batch."""
    return _train_kmeans(spark, tables_dir, "stream_train_kmeans_reduced", "reduced")


def cluster_score_feed(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """``k`` clusters learned from the unlabelled feed itself, and how many of its records each one gets.

    The starting centres come from the first batch with at least ``k`` usable records, or from all
    records if there is none. They are stored as the version before the first batch. The table
    ``assigned`` holds every record's key and final cluster. A feed without usable records has no clusters.
    """
    paths = JobPaths.fresh(spark, "cluster_score_feed")
    book = read_table(spark, tables_dir, "code_book")
    lines = feed.dedupe_lines(read_table(spark, tables_dir, "score_feed"))
    rows = unlabelled_rows(feed.decode_feed(lines), book, "full").select(*FEED_ORDER, "id", *FULL_FEATURES)
    rows.write.parquet(os.path.join(paths.output, "records"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(paths.output, "records"))
    schema = "cluster int, seed array<double>, n long, centre array<double>, members long"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    first = rows.groupBy("batch_id").count().where(F.col("count") >= k).agg(F.min("batch_id")).first()[0]
    seeds = seed_centres(rows if first is None else rows.where(F.col("batch_id") == first), FULL_FEATURES, k, repeat=True)

    store = ModelStore(spark, os.path.join(paths.output, "models"))
    store.write_many([(-1, "kmeans", "full", [(str(c), n, None, v, None) for c, n, v in seeds.rows()], 0)])
    trainer = KMeansTrainer(spark, store, book, seeds, labelled=False)
    run_feed_job(spark, table_path(tables_dir, "score_feed"), paths.checkpoint, paths.staging, trainer.applied,
                 with_quarantine(spark, paths, feed.unlabelled_rejects, trainer.apply))
    final = Centres.from_model(store.latest("kmeans", "full"))
    assigned = os.path.join(paths.output, "assigned")
    rows.select(*FEED_ORDER, "id", final.assign(FULL_FEATURES).alias("cluster")).write.parquet(assigned)
    members = spark.read.parquet(assigned).groupBy("cluster").agg(F.count("*").alias("members"))
    learned = spark.createDataFrame([(c, s, n, v) for (c, _, s), (_, n, v) in zip(seeds.rows(), final.rows())],
                                    "cluster int, seed array<double>, n long, centre array<double>")
    return learned.join(members, "cluster", "left").fillna(0, ["members"])


# ---------------------------------------------------------------- output streams


def _sink_job(spark, tables_dir, job, feed_name, schema, make_rows, rejects=None, in_turn=False):
    """Run a stream whose feed batches become rows of an output table.

    With ``rejects``, the lines and records that it finds are stored apart. With ``in_turn``, every
    batch is written and committed before the next one begins, else all that are complete together.
    """
    paths = JobPaths.fresh(spark, job)
    sink = BatchSink(spark, paths.output, schema)

    def apply(staged: StagedBatches) -> None:
        for part in staged.each() if in_turn else [staged]:
            sink.write(make_rows(part), part.batch_ids)

    run_feed_job(spark, table_path(tables_dir, feed_name), paths.checkpoint, paths.staging,
                 sink.applied, with_quarantine(spark, paths, rejects, apply) if rejects else apply)
    return sink.read()


def _scoring_job(spark: SparkSession, tables_dir: str, job: str, rows: Callable[[DataFrame], DataFrame], model_keys: list[str] = []) -> DataFrame:
    """Run ``rows`` over the decoded unlabelled feed as an append stream, and read its output table."""
    paths = JobPaths.fresh(spark, job)
    return append_stream(spark, table_path(tables_dir, "score_feed"), rows, paths.checkpoint, paths.output, [*FEED_ORDER, *model_keys])


def _schema(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def feed_replay_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feed read as a stream; every (batch_id, line_no) delivered once."""
    schema = _schema("batch_id long, line_no long, value string")

    def rows(staged: StagedBatches) -> DataFrame:
        return staged.all().where(F.col("pos").isNull() | (F.col("pos") == 0)) \
            .select("batch_id", "line_no", "value")

    return _sink_job(spark, tables_dir, "feed_replay_dedupe", "train_feed", schema, rows, in_turn=True)


def _frozen(spark, tables_dir, feature_set, models):
    latest = latest_complete(read_table(spark, tables_dir, "model_store"),
                             read_table(spark, tables_dir, "model_commits"))
    return load_scorers(latest, feature_set, models, len(_cols(feature_set)))


def stream_score_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unlabelled feed scored by the three frozen reduced-feature classifiers."""
    book = read_table(spark, tables_dir, "code_book")
    scorers = _frozen(spark, tables_dir, "reduced", CLASSIFIERS)
    keep = ["batch_id", "line_no", "pos", "id", "day_of_week", "pd_district", "month", "day", "hour", "minute"]

    def rows(decoded: DataFrame) -> DataFrame:
        found = predictions_long(unlabelled_rows(decoded, book, "reduced"), scorers, REDUCED_FEATURES, keep)
        return found.select(*keep[:3], "model", *keep[3:], F.col("prediction").alias("category"))

    return _scoring_job(spark, tables_dir, "stream_score_classifiers", rows, ["model"])


def stream_score_full_features(spark: SparkSession, tables_dir: str, model: str = NB) -> DataFrame:
    """The unlabelled feed scored by one frozen full-feature classifier, keeping place and year."""
    book = read_table(spark, tables_dir, "code_book")
    scorer = _frozen(spark, tables_dir, "full", [model])[model]
    keep = ["batch_id", "line_no", "pos", "id", "day_of_week", "pd_district", "address", "x", "y",
            "year", "month", "day", "hour", "minute"]

    def rows(decoded: DataFrame) -> DataFrame:
        return unlabelled_rows(decoded, book, "full").select(*keep, scorer.predict(FULL_FEATURES).alias("category"))

    return _scoring_job(spark, tables_dir, "stream_score_full_features", rows)


def _metrics_schema():
    return _schema("model string, batch_id long, n long, n_correct long, accuracy double")


def _evaluate(spark, tables_dir, job, feature_set, models):
    book = read_table(spark, tables_dir, "code_book")
    scorers = _frozen(spark, tables_dir, feature_set, models)
    cols = _cols(feature_set)

    def rows(staged: StagedBatches) -> DataFrame:
        usable = labelled_rows(staged.all(), book, feature_set)
        preds = predictions_long(usable, scorers, cols, ["batch_id", "label"])
        return evaluation.batch_accuracy(preds, ["model", "batch_id"])

    metrics = _sink_job(spark, tables_dir, job, "train_feed", _metrics_schema(), rows)
    return evaluation.with_mean(metrics, "accuracy", ["model"], "mean_accuracy") \
        .select("model", "batch_id", "n", "n_correct", "accuracy", "mean_accuracy")


def stream_evaluate_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch accuracy of the three frozen classifiers over the labelled feed,
    with each model's unweighted mean batch accuracy."""
    return _evaluate(spark, tables_dir, "stream_evaluate_classifiers", "reduced", CLASSIFIERS)


def stream_evaluate_one_model(spark: SparkSession, tables_dir: str, model: str = SGD) -> DataFrame:
    """Per-batch accuracy of one frozen full-feature classifier, with its mean."""
    return _evaluate(spark, tables_dir, "stream_evaluate_one_model", "full", [model])


def stream_cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable unlabelled feed record assigned to its nearest stored centre."""
    book = read_table(spark, tables_dir, "code_book")
    centres = _frozen(spark, tables_dir, "full", ["kmeans"])["kmeans"]

    def rows(decoded: DataFrame) -> DataFrame:
        return unlabelled_rows(decoded, book, "full").select(*FEED_ORDER, "id", centres.assign(FULL_FEATURES).alias("cluster"))

    return _scoring_job(spark, tables_dir, "stream_cluster_assign", rows)


def stream_cluster_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch purity of the stored clusters against the labels of the labelled feed."""
    book = read_table(spark, tables_dir, "code_book")
    centres = _frozen(spark, tables_dir, "full", ["kmeans"])["kmeans"]
    schema = _schema("batch_id long, n long, purity double")

    def rows(staged: StagedBatches) -> DataFrame:
        usable = labelled_rows(staged.all(), book, "full")
        assigned = usable.select("batch_id", "label",
                                 centres.assign(FULL_FEATURES).alias("cluster"))
        return evaluation.purity(assigned, ["batch_id"])

    out = _sink_job(spark, tables_dir, "stream_cluster_purity", "train_feed", schema, rows)
    return evaluation.with_mean(out, "purity", [], "mean_purity")


def stream_variance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch, the sample variance of each of the ten profile features."""
    book = read_table(spark, tables_dir, "code_book")
    reports = read_table(spark, tables_dir, "incident_reports")
    paths_base = run_dir(spark, "stream_variance_profile_addresses")
    fit_dictionaries(reports, ["address"], 1).select("value", "code").write.parquet(paths_base)
    addresses = spark.read.parquet(paths_base)
    schema = _schema("batch_id long, n long, " + ", ".join(f"var_{c} double" for c in PROFILE_FEATURES))

    def rows(staged: StagedBatches) -> DataFrame:
        bound = feed.bind_labelled(staged.all())
        usable = features.profile_features(bound, book, addresses)
        return batch_variance_wide(usable, PROFILE_FEATURES)

    return _sink_job(spark, tables_dir, "stream_variance_profile", "train_feed", schema, rows, in_turn=True)


def stream_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the three-model training stream does with each feed batch, per learner.

    A batch with training rows is applied, whatever else it holds; one that holds only lines and
    records to set aside is rejected, and one with neither is empty.
    """
    book = read_table(spark, tables_dir, "code_book")
    schema = _schema("batch_id long, model string, status string, rows long, set_aside long, unknown_labels long")

    def rows(staged: StagedBatches) -> DataFrame:
        n, aside = F.col("usable_records"), F.col("records") - F.col("usable_records") + F.col("bad_lines")
        status = F.when(n > 0, "applied").when(aside > 0, "rejected").otherwise("empty")
        return feed_counts(staged.all(), book).select(
            "batch_id", F.explode(F.array(*map(F.lit, CLASSIFIERS))).alias("model"), status.alias("status"),
            n.alias("rows"), aside.alias("set_aside"), "unknown_labels")

    return _sink_job(spark, tables_dir, "stream_batch_guard", "train_feed", schema, rows)


def train_then_score_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable record of the unlabelled feed with the category that each of three classifiers
    predicts, after these have been trained on the whole labelled feed.

    Without any training rows naive Bayes predicts nothing.
    """
    book = read_table(spark, tables_dir, "code_book")
    store = _train(spark, tables_dir, "train_then_score_feeds", "reduced", CLASSIFIERS)[0]
    scorers = {m: LinearParams.zeros(_class_list(book), len(REDUCED_FEATURES)) for m in (PA, SGD)}
    scorers |= load_scorers(store.latest(feature_set="reduced"), "reduced", CLASSIFIERS, len(REDUCED_FEATURES))
    trained = store.latest(NB, "reduced").where("n > 0").limit(1).count() > 0
    schema = _schema("batch_id long, line_no long, pos int, id long, "
                     + ", ".join(f"{m} string" for m in CLASSIFIERS))

    def rows(staged: StagedBatches) -> DataFrame:
        return unlabelled_rows(staged.all(), book, "reduced").select(*FEED_ORDER, "id", *[
            (scorers[m].predict(REDUCED_FEATURES) if m != NB or trained else F.lit(None).cast("string")).alias(m)
            for m in CLASSIFIERS])

    return _sink_job(spark, tables_dir, "score_after_training", "score_feed", schema, rows, feed.unlabelled_rejects)


def preview_sink(spark: SparkSession, tables_dir: str, rows_per_batch: int = 20,
                 show: Callable[[str], None] = partial(print, file=sys.stderr)) -> DataFrame:
    """The first rows of each feed batch's features and predictions, in delivery order, and its variances.

    They are shown on the console, by ``show``, and kept in a preview table: one row per batch,
    kind and place, with the values as JSON.
    """
    book = read_table(spark, tables_dir, "code_book")
    scorers = _frozen(spark, tables_dir, "reduced", CLASSIFIERS)
    schema = _schema("batch_id long, kind string, place int, row string")
    sink = BatchSink(spark, os.path.join((paths := JobPaths.fresh(spark, "preview_sink")).output, "rows"), schema)

    def preview(rows: DataFrame, kind: str, order: list[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("batch_id").orderBy(*order))
        return (rows.withColumn("place", place).where(F.col("place") <= rows_per_batch)
                .select("batch_id", F.lit(kind).alias("kind"), "place", F.to_json(F.struct(*rows.columns[1:])).alias("row")))

    def apply(staged: StagedBatches) -> None:
        usable = labelled_rows(staged.all(), book, "reduced").select(*FEED_ORDER, "label", *REDUCED_FEATURES).persist()
        predicted = usable.select(*FEED_ORDER, *[scorers[m].predict(REDUCED_FEATURES).alias(m) for m in sorted(scorers)])
        sink.write(preview(usable, "features", FEED_ORDER[1:]).union(preview(predicted, "predictions", FEED_ORDER[1:]))
                   .union(preview(batch_variance_wide(usable, REDUCED_FEATURES), "variances", ["n"])), staged.batch_ids)
        usable.unpersist()
        shown = sink.read().where(F.col("batch_id").isin(staged.batch_ids)).orderBy("batch_id", "kind", "place")
        title = None
        for r in shown.toLocalIterator():
            if title != (title := f"batch {r.batch_id}, {r.kind}"):
                show(title)
            show(f"  {r.row}")

    run_feed_job(spark, table_path(tables_dir, "train_feed"), paths.checkpoint, paths.staging, sink.applied, apply)
    return sink.read()


def grow_dictionaries(spark: SparkSession, source: str | FeedSource, paths: JobPaths, max_batches: int | None = None) -> tuple[DataFrame, bool]:
    """Code dictionaries of four features that follow the labelled feed at ``source``.

    Values that a batch brings get the next codes, in byte order, and a code never changes. So codes follow the
    order of first batch and value, and the new values of all batches at hand are numbered in one job; each batch
    is then committed by itself. Returns feature, value, code, first_batch and rows (the valid records with
    that value), and whether the source was drained.
    """
    sink = BatchSink(spark, paths.output, _schema("batch_id long, feature string, value string, code int, rows long"))

    def apply(staged: StagedBatches) -> None:
        names = ["category", "address", "day_of_week", "pd_district"]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names])).alias("p")
        counts = (feed.bind_labelled(staged.all()).select("batch_id", pairs).groupBy("batch_id", "p.feature", "p.value")
                  .agg(F.count("*").alias("rows")).persist())
        known = sink.read().where("code is not null").select("feature", "value", "code")
        fresh = (counts.groupBy("feature", "value").agg(F.min("batch_id").alias("batch_id"))
                 .join(known, ["feature", "value"], "left_anti").select("feature", F.struct("batch_id", "value").alias("first")))
        last = known.groupBy("feature").agg(F.max("code").alias("last"))
        coded = dense_rank_within(fresh, "feature", "first", 1).join(last, "feature", "left").select(
            "feature", "first.value", "first.batch_id", (F.col("code") + F.coalesce("last", F.lit(0))).alias("code"))
        sink.write(counts.join(coded, ["batch_id", "feature", "value"], "left"), staged.batch_ids)
        counts.unpersist()

    drained = run_feed_job(spark, source, paths.checkpoint, paths.staging, sink.applied,
                           with_quarantine(spark, paths, feed.labelled_rejects, apply), max_batches)
    first = F.min(F.when(F.col("code").isNotNull(), F.col("batch_id")))
    return sink.read().groupBy("feature", "value").agg(F.max("code").alias("code"), first.alias("first_batch"),
                                                       F.sum("rows").alias("rows")), drained


def stream_grow_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionaries that the labelled feed has grown by its end."""
    return grow_dictionaries(spark, table_path(tables_dir, "train_feed"), JobPaths.fresh(spark, "stream_grow_dictionaries"))[0]


def best_model_score_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unlabelled feed scored by the stored classifier version that predicts the labelled feed best.

    Every complete version of every classifier is compared by its mean batch accuracy on the same rows; the
    table ``candidates`` keeps them all. Scores within 1e-9 tie: the highest version wins, then the first model and
    feature set. Without training rows nothing is scored.
    """
    paths, book = JobPaths.fresh(spark, "best_model_score_feed"), read_table(spark, tables_dir, "code_book")
    store, commits = read_table(spark, tables_dir, "model_store"), read_table(spark, tables_dir, "model_commits")
    key = ["version", "model", "feature_set"]
    rows = collect_bounded(store.where(F.col("model").isin(CLASSIFIERS)).join(complete_versions(store, commits), key, "left_semi"),
                           1_000_000, "stored models")
    models: dict[tuple, list] = {}
    for r in rows:
        if r["positives"] is not None or r["weights"] is not None:
            models.setdefault(tuple(r[c] for c in key), []).append(r)
    scorers = {k: scorers_from_rows(mine, len(_cols(k[2])))[k[1]] for k, mine in sorted(models.items())}
    sink = BatchSink(spark, os.path.join(paths.output, "accuracy"),
                     _schema("version long, model string, feature_set string, batch_id long, n long, n_correct long, accuracy double"))

    def compare(staged: StagedBatches) -> None:
        if scorers:
            found = version_accuracy(labelled_rows(staged.all(), book, "full"), scorers, {s: _cols(s) for s in ("reduced", "full")})
            sink.write(found, staged.batch_ids)

    run_feed_job(spark, table_path(tables_dir, "train_feed"), os.path.join(paths.checkpoint, "labelled"), paths.staging, sink.applied, compare)
    candidates = os.path.join(paths.output, "candidates")
    sink.read().groupBy(*key).agg(F.avg("accuracy").alias("mean_accuracy")).write.parquet(candidates)
    found = collect_bounded(spark.read.parquet(candidates), 1_000_000, "candidates")
    schema = "batch_id long, line_no long, pos int, id long, category string, model string, feature_set string, version long, mean_accuracy double"
    if not found:
        return spark.createDataFrame([], schema)
    top = max(r.mean_accuracy for r in found)
    best = min((r for r in found if r.mean_accuracy >= top - 1e-9), key=lambda r: (-r.version, r.model, r.feature_set))
    scorer = scorers[best.version, best.model, best.feature_set]

    def score(decoded: DataFrame) -> DataFrame:
        return unlabelled_rows(decoded, book, best.feature_set).select(
            *FEED_ORDER, "id", scorer.predict(_cols(best.feature_set)).alias("category"), F.lit(best.model).alias("model"),
            F.lit(best.feature_set).alias("feature_set"), F.lit(best.version).cast("long").alias("version"), F.lit(best.mean_accuracy).alias("mean_accuracy"))

    return append_stream(spark, table_path(tables_dir, "score_feed"), score, os.path.join(paths.checkpoint, "unlabelled"),
                         os.path.join(paths.output, "scored"), FEED_ORDER)


def prequential_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test then train: each feed batch is scored by naive Bayes trained on all earlier
    batches and then added to it; model and metrics are committed per batch."""
    paths = JobPaths.fresh(spark, "prequential_accuracy")
    book = read_table(spark, tables_dir, "code_book")
    store = ModelStore(spark, os.path.join(paths.output, "models"))
    sink = BatchSink(spark, os.path.join(paths.output, "metrics"),
                     _schema("batch_id long, n long, n_correct long, accuracy double"))
    trainer = ClassifierTrainer(spark, store, book, "reduced", [NB])

    def apply(staged: StagedBatches) -> None:
        usable = labelled_rows(staged.all(), book, "reduced").select("batch_id", "label", *REDUCED_FEATURES).persist()
        counts = trainer.batch_counts(usable)
        model, winners, versions = trainer.learners[0], [], []
        for b in staged.batch_ids:
            if model.seen and counts.get(b):
                scorer = NaiveBayesScorer([{"label": k, "n": n, "positives": p} for k, n, p, _, _ in model.rows()])
                winners.append((b, scorer.pattern_winners(len(REDUCED_FEATURES))))
            model = model.learn(LearnedBatch(b, counts.get(b, [])))
            versions.append((b, NB, "reduced", model.rows(), model.seen))
        # The model before each batch, as data: one row of 2^k winners per batch,
        # joined on batch_id, so all batches are scored in one job.
        table = spark.createDataFrame(winners, "batch_id long, _winners array<string>")
        rows = usable.select("batch_id", "label", bit_pattern(REDUCED_FEATURES).alias("_z"))
        preds = rows.join(bounded_broadcast(table), "batch_id").select(
            "batch_id", "label", F.element_at("_winners", F.col("_z") + 1).alias("prediction"))
        sink.write(evaluation.batch_accuracy(preds, ["batch_id"]), staged.batch_ids)
        store.write_many(versions)
        usable.unpersist()
        trainer.took(model, staged.batch_ids)

    run_feed_job(spark, table_path(tables_dir, "train_feed"), paths.checkpoint, paths.staging,
                 trainer.applied, apply)
    return sink.read().select("batch_id", "n", "n_correct", "accuracy")
