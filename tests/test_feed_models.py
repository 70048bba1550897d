"""Jobs that learn from a feed: what they set aside, resuming after a failure, clusters and fresh models."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from foldline.operators.models import scorers_from_rows
from foldline.plans.feed_jobs import bind_unlabelled
from foldline.plans.training_jobs import feed_training_rows, seeded_kmeans_purity
from foldline.schemas import CLASSIFIERS, FULL_FEATURES, REDUCED_FEATURES
from foldline.sources.model_store import ModelStore
from foldline.sources.tables import read_table
from foldline.streaming import jobs
from test_streaming import _book, _feed_rows, _landing, _paths


def _trained(batches, centres):
    """Centres and counts after mini-batch k-means over the given arrays, in order."""
    centres, counts = np.array(centres, float), np.zeros(len(centres))
    for rows in batches:
        nearest = ((rows[:, None] - centres) ** 2).sum(2).argmin(1)
        for c in set(nearest):
            mine = rows[nearest == c]
            centres[c] = (counts[c] * centres[c] + mine.sum(0)) / (counts[c] + len(mine))
            counts[c] += len(mine)
    return centres, counts


def _by_batch(rows):
    return [group[FULL_FEATURES].to_numpy(float) for _, group in rows.groupby("batch_id", sort=True)]


def test_batch_guard_reports_what_each_batch_held(spark, scratch):
    # Feed lines made up for the test.
    record = lambda category, day="Friday": ["2020-01-03 10:00:00", category, "made up", day, "PARK", "NONE", "1 TEST ST", 1.5, 2.5]
    line = lambda *records: json.dumps({str(i): dict(enumerate(r)) if isinstance(r, list) else r for i, r in enumerate(records)})
    lines = [(0, 0, line(record("THEFT"), record("OTHER"), "text")), (0, 1, "not json"), (1, 0, "{}"), (1, 1, " "),
             (2, 0, line(record("THEFT", "fri"))), (3, 0, line(record("FRAUD")))]
    spark.createDataFrame(lines, "batch_id long, line_no long, value string").write.parquet(f"{scratch}/train_feed.parquet")
    _book(spark).write.parquet(f"{scratch}/code_book.parquet")
    found = {tuple(r) for r in jobs.stream_batch_guard(spark, scratch).collect()}
    assert found == {(b, m, *rest) for m in CLASSIFIERS for b, *rest in [
        (0, "applied", 1, 3, 1), (1, "empty", 0, 0, 0), (2, "rejected", 0, 1, 0), (3, "applied", 1, 0, 0)]}


def test_failure_between_batches_keeps_earlier_versions_and_resumes(spark, scratch, monkeypatch):
    rows = _feed_rows(4)
    source, paths = _landing(spark, scratch, rows, range(4)), _paths(scratch, "broken")
    train = lambda paths: jobs.train_stream(spark, source, _book(spark), "reduced", CLASSIFIERS, paths)[0]
    model = lambda store: {(r.model, r.label): (r.n, r.positives, r.weights, r.intercept) for r in store.latest(feature_set="reduced").collect()}
    write = ModelStore.write_many

    def failing(self, versions, shards):
        if versions[0][0] == 2:
            raise OSError("disk lost")
        write(self, versions, shards)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk lost"):
        patched.setattr(ModelStore, "write_many", failing)
        train(paths)
    assert ModelStore(spark, paths.output).versions("sgd", "reduced") == {0, 1}
    assert model(train(paths)) == model(train(_paths(scratch, "whole")))
    aside = jobs.quarantine(spark, paths).read().collect()
    assert sorted((r.batch_id, r.line_no, r.reason) for r in aside) == [(b, 99, "not_json") for b in range(4)]


def test_clusters_of_the_unlabelled_feed_follow_from_their_seeds(spark):
    folder = tables_dir("sf0.001")
    found = sorted(jobs.cluster_score_feed(spark, folder).collect())
    records = jobs.features.usable_records(bind_unlabelled(spark, folder), read_table(spark, folder, "code_book"), "full", False)
    batches = _by_batch(records.select("batch_id", *FULL_FEATURES).toPandas())
    centres, counts = _trained(batches, [r.seed for r in found])
    nearest = ((np.concatenate(batches)[:, None] - centres) ** 2).sum(2).argmin(1)
    first = next(b for b in batches if len(b) >= 8)
    assert [r.cluster for r in found] == list(range(8))
    assert all((first.min(0) - 1e-9 <= r.seed).all() and (r.seed <= first.max(0) + 1e-9).all() for r in found)
    assert [r.n for r in found] == counts.tolist()
    np.testing.assert_allclose([r.centre for r in found], centres, rtol=1e-9)
    assert [r.members for r in found] == np.bincount(nearest, minlength=8).tolist()


def test_held_out_purity_of_both_sets_of_seeds(spark):
    folder = tables_dir("sf0.001")
    found = sorted(seeded_kmeans_purity(spark, folder).collect())
    rows = feed_training_rows(spark, folder, "full", require_label=False).select("batch_id", "category", *FULL_FEATURES).toPandas()
    stored = read_table(spark, folder, "model_store").where("model = 'kmeans' and feature_set = 'full' and version = 0")
    seeds = {"stored": [r.weights for r in sorted(stored.collect(), key=lambda r: int(r.label))], "seeded": found[0].seeds}
    classes = {r.value for r in read_table(spark, folder, "code_book").where("feature = 'category'").collect()}
    test = rows[(rows.batch_id >= 48) & rows.category.isin(classes)]
    for name, start in seeds.items():
        centres, _ = _trained(_by_batch(rows[rows.batch_id < 48]), start)
        expected = {}
        for b, group in test.groupby("batch_id"):
            nearest = ((group[FULL_FEATURES].to_numpy(float)[:, None] - centres) ** 2).sum(2).argmin(1)
            expected[b] = sum(max(Counter(group.category[nearest == c]).values()) for c in set(nearest)) / len(group)
        assert {r.batch_id: r[f"{name}_purity"] for r in found} == pytest.approx(expected)
        assert found[0][f"mean_{name}"] == pytest.approx(np.mean(list(expected.values())))


def test_unlabelled_feed_is_scored_by_models_fresh_from_the_labelled_one(spark):
    folder = tables_dir("sf0.001")
    found = jobs.train_then_score_feeds(spark, folder)
    book = read_table(spark, folder, "code_book")
    model = scorers_from_rows(jobs.stream_train_nb_reduced(spark, folder).withColumn("model", F.lit("bernoulli_nb")).collect(), 6)
    usable = jobs.features.usable_records(bind_unlabelled(spark, folder), book, "reduced", False)
    expected = usable.select("batch_id", "line_no", "pos", "id", model["bernoulli_nb"].predict(REDUCED_FEATURES))
    assert sorted(map(tuple, found.select("batch_id", "line_no", "pos", "id", "bernoulli_nb").collect())) == sorted(map(tuple, expected.collect()))
    classes = {r.value for r in book.where("feature = 'category'").collect()}
    assert {c for r in found.select("passive_aggressive", "sgd").distinct().collect() for c in r} <= classes
