"""Jobs that describe a feed or choose a model by it, against plain Python over the small tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import tables_dir
from foldline.operators.profiling import f_scores
from foldline.plans.feed_jobs import bind_labelled
from foldline.plans.training_jobs import feed_training_rows
from foldline.schemas import CLASSIFIERS, REDUCED_FEATURES
from foldline.sources.tables import read_table, table_path
from foldline.streaming import jobs
from foldline.streaming.jobs import JobPaths

SMALL = tables_dir("sf0.001")
FEATURES = ["category", "address", "day_of_week", "pd_district"]


def test_f_scores_of_constant_and_missing_features(spark):
    rows = [("a", 1.0, 5.0, 3.0), ("a", 2.0, 5.0, 3.0), ("b", 4.0, 6.0, 3.0), ("b", 5.0, 6.0, 3.0)]
    table = spark.createDataFrame(rows, "label string, f double, apart double, flat double")
    found = [tuple(r) for r in f_scores(table, ["flat", "f", "apart"], "label", 2).orderBy("rank").collect()]
    assert found == [("apart", float("inf"), 1, True), ("f", pytest.approx(18.0), 2, True), ("flat", None, 3, False)]
    one = f_scores(table.where("label = 'a'"), ["f", "apart"], "label", 2).orderBy("rank").collect()
    assert [tuple(r) for r in one] == [("f", None, 1, False), ("apart", None, 2, False)]
    assert len(f_scores(table.limit(0), ["f"], "label", 2).collect()) <= 1


def test_dictionaries_grow_batch_by_batch_and_codes_never_change(spark, scratch):
    wanted, rows = {}, Counter()
    for r in bind_labelled(spark, SMALL).orderBy("batch_id").toLocalIterator():
        for f in FEATURES:
            rows[f, r[f]] += 1
            wanted.setdefault((f, r[f]), r.batch_id)
    codes, last = {}, defaultdict(int)
    for (f, v), b in sorted(wanted.items(), key=lambda x: (x[0][0], x[1], x[0][1].encode())):
        last[f] += 1
        codes[f, v] = (last[f], b, rows[f, v])
    paths = JobPaths(*(os.path.join(scratch, n) for n in ("ck", "staging", "out")))
    early, drained = jobs.grow_dictionaries(spark, table_path(SMALL, "train_feed"), paths, max_batches=25)
    early = {(r.feature, r.value): (r.code, r.first_batch) for r in early.collect()}
    assert not drained and early == {k: v[:2] for k, v in codes.items() if k in early} and len(early) < len(codes)
    whole, drained = jobs.grow_dictionaries(spark, table_path(SMALL, "train_feed"), paths)
    assert drained
    assert {(r.feature, r.value): (r.code, r.first_batch, r.rows) for r in whole.collect()} == codes


def test_previews_show_features_predictions_and_variances(spark):
    shown = []
    found = jobs.preview_sink(spark, SMALL, rows_per_batch=3, show=shown.append).collect()
    rows = defaultdict(list)
    for r in feed_training_rows(spark, SMALL, "reduced").orderBy("batch_id", "line_no", "pos").collect():
        rows[r.batch_id].append(r)
    by_kind = defaultdict(dict)
    for r in found:
        by_kind[r.kind][r.batch_id, r.place] = json.loads(r.row)
    places = {(b, n) for b, own in rows.items() for n in range(1, min(3, len(own)) + 1)}
    assert set(by_kind["features"]) == set(by_kind["predictions"]) == places
    for b, n in places:
        assert {c: rows[b][n - 1][c] for c in ["line_no", "pos", "label", *REDUCED_FEATURES]} == by_kind["features"][b, n]
        assert set(CLASSIFIERS) < set(by_kind["predictions"][b, n])
    for b, own in rows.items():
        variance = by_kind["variances"][b, 1].get("var_minute")
        assert variance == (pytest.approx(np.var([r.minute for r in own], ddof=1)) if len(own) > 1 else None)
    assert len(shown) == len(found) + 3 * len(rows)


def test_the_best_stored_version_scores_the_unlabelled_feed(spark):
    found = jobs.best_model_score_feed(spark, SMALL).collect()
    assert len({(r.batch_id, r.line_no, r.pos) for r in found}) == len(found) > 0
    (model, feature_set, version, mean), = {(r.model, r.feature_set, r.version, r.mean_accuracy) for r in found}
    stored = read_table(spark, SMALL, "model_store").where(f"feature_set = '{feature_set}'")
    rows = feed_training_rows(spark, SMALL, "full").persist()
    means = {}
    for v in range(6):
        scorers = jobs.load_scorers(stored.where(f"version = {v}"), feature_set, CLASSIFIERS, len(jobs._cols(feature_set)))
        for name, scorer in scorers.items():
            hits = defaultdict(list)
            for r in rows.select("batch_id", "label", scorer.predict(jobs._cols(feature_set)).alias("p")).collect():
                hits[r.batch_id].append(r.label == r.p)
            means[name, v] = np.mean([np.mean(h) for h in hits.values()])
    means.pop(("sgd", 5), None) if feature_set == "reduced" else None  # cut off before its commit
    assert means[model, version] == pytest.approx(mean) == pytest.approx(max(means.values()))


def test_scores_are_appended_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "feed")
    book = read_table(spark, SMALL, "code_book")
    score = lambda decoded: jobs.unlabelled_rows(decoded, book, "reduced").select("batch_id", "line_no", "pos", "id")
    run = lambda name: jobs.append_stream(spark, source, score, os.path.join(scratch, name + "-ck"), os.path.join(scratch, name), ["batch_id", "line_no", "pos"])
    lines = read_table(spark, SMALL, "score_feed")
    for half in ("batch_id < 30", "batch_id >= 26"):
        lines.where(half).write.mode("append").parquet(source)
        stopped = run("stopped")
    whole = sorted(tuple(r) for r in run("whole").collect())
    assert sorted(tuple(r) for r in stopped.collect()) == whole and len(whole) > 0


def test_each_line_of_the_feed_is_delivered_once(spark):
    found = Counter(map(tuple, jobs.feed_replay_dedupe(spark, SMALL).collect()))
    lines = {(r.batch_id, r.line_no, r.value) for r in read_table(spark, SMALL, "train_feed").collect()}
    assert found == Counter(lines)


def test_variances_and_accuracies_by_batch(spark):
    rows = defaultdict(list)
    for r in feed_training_rows(spark, SMALL, "full", require_label=False).where("address is not null").collect():
        rows[r.batch_id].append(r)
    known = {r.address for r in read_table(spark, SMALL, "incident_reports").select("address").distinct().collect()}
    for r in jobs.stream_variance_profile(spark, SMALL).collect():
        own = [x for x in rows.pop(r.batch_id) if x.address in known]
        assert r.n == len(own)
        for name in ("dow", "x", "minute"):
            assert r[f"var_{name}"] == (pytest.approx(np.var([x[name] for x in own], ddof=1)) if len(own) > 1 else None)
    assert not any(x.address in known for own in rows.values() for x in own)
    labelled = Counter(r.batch_id for r in feed_training_rows(spark, SMALL, "reduced").collect())
    found = jobs.stream_evaluate_classifiers(spark, SMALL).collect()
    assert {(r.model, r.batch_id): r.n for r in found} == {(m, b): n for m in CLASSIFIERS for b, n in labelled.items()}
    for model in CLASSIFIERS:
        mine = [r for r in found if r.model == model]
        assert mine[0].mean_accuracy == pytest.approx(np.mean([r.n_correct / r.n for r in mine]))
