"""Streams: exactly-once batches, restarts and agreement with batch training.

The feed lines below are made up for the tests.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldline.operators.naive_bayes import nb_train
from foldline.sources import feed
from foldline.operators.features import usable_records
from foldline.operators.learners import Learner
from foldline.schemas import CLASSIFIERS, REDUCED_FEATURES
from foldline.streaming.jobs import NB, JobPaths, quarantine, timed_training_sessions, train_stream, train_text_folder
from foldline.streaming.arrivals import Arrivals, FeedSource
from foldline.streaming.runner import BatchSink, run_feed_job

DAYS = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]
DISTRICTS = ["CENTRAL", "MISSION", "PARK"]
CLASSES = ["ARSON", "FRAUD", "THEFT"]


def _book(spark):
    rows = [("day_of_week", v, i + 1) for i, v in enumerate(DAYS)]
    rows += [("pd_district", v, i + 1) for i, v in enumerate(DISTRICTS)]
    rows += [("category", v, i + 1) for i, v in enumerate(CLASSES)]
    return spark.createDataFrame(rows, "feature string, value string, code int")


def _feed_rows(batches: int, seed: int = 7):
    rng = np.random.default_rng(seed)
    rows = []
    for b in range(batches):
        for line in range(12):
            records = {}
            for pos in range(int(rng.integers(1, 3))):
                records[str(pos)] = {
                    "f0": f"2020-0{1 + b % 9}-{10 + line:02d} {int(rng.integers(0, 24)):02d}:{int(rng.choice([0, 30, 17])):02d}:00",
                    "f1": str(rng.choice(CLASSES + ["OTHER"])), "f2": "made up", "f3": str(rng.choice(DAYS + ["fri"])),
                    "f4": str(rng.choice(DISTRICTS)), "f5": "NONE", "f6": "1 TEST ST",
                    "f7": float(rng.normal()), "f8": float(rng.normal())}
            rows.append((b, line, json.dumps(records)))
        rows.append((b, 99, "not json"))
    return rows


def _landing(spark, scratch, rows, order):
    """Write one Parquet file per delivery, in delivery order."""
    folder = os.path.join(scratch, "landing")
    for i, b in enumerate(order):
        part = [r for r in rows if r[0] == b]
        (spark.createDataFrame(part, "batch_id long, line_no long, value string").coalesce(1)
         .write.parquet(os.path.join(scratch, f"tmp{i}")))
        src = [f for f in os.listdir(os.path.join(scratch, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.link(os.path.join(scratch, f"tmp{i}", src), os.path.join(folder, f"delivery-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"delivery-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def _paths(scratch, name):
    base = os.path.join(scratch, name)
    return JobPaths(os.path.join(base, "ck"), os.path.join(base, "staging"), os.path.join(base, "out"))


def _model(store):
    return {r.label: (r.n, list(r.positives)) for r in store.latest(NB, "reduced").collect()}


def _batch_model(spark, rows):
    lines = spark.createDataFrame(rows, "batch_id long, line_no long, value string")
    bound = feed.bind_labelled(feed.decode_feed(feed.dedupe_lines(lines)))
    usable = usable_records(bound, _book(spark), "reduced")
    classes = spark.createDataFrame([(c,) for c in CLASSES], "label string")
    return {r.label: (r.n, list(r.positives)) for r in nb_train(usable, REDUCED_FEATURES, classes).collect()}


def test_stream_equals_batch_and_replay_is_applied_once(spark, scratch):
    rows = _feed_rows(5)
    source = _landing(spark, scratch, rows, [0, 1, 2, 1, 3, 4])
    store, drained = train_stream(spark, source, _book(spark), "reduced", [NB], _paths(scratch, "a"))
    assert drained
    assert _model(store) == _batch_model(spark, rows)
    assert store.versions(NB, "reduced") == {0, 1, 2, 3, 4}


def test_batches_spread_over_files_in_any_order_lose_no_line(spark, scratch):
    rows = _feed_rows(5)
    source = os.path.join(scratch, "spread")
    # Later batches come first, and the lines of every batch lie in two files.
    for own in ([r for r in rows[::-1] if r[1] % 2 == k] for k in (0, 1)):
        spark.createDataFrame(own, "batch_id long, line_no long, value string").coalesce(1).write.mode("append").parquet(source)
    store, drained = train_stream(spark, source, _book(spark), "reduced", [NB], _paths(scratch, "spread_job"))
    assert drained
    assert _model(store) == _batch_model(spark, rows)


def test_later_deliveries_of_earlier_batches_count_and_late_lines_are_kept(spark, scratch):
    rows = _feed_rows(4)
    source, paths = os.path.join(scratch, "in_turn"), _paths(scratch, "in_turn_job")
    first = [r for r in rows if r[0] >= 2 and r[:2] != (2, 5)]
    for delivery in (first, [r for r in rows if r not in first] + first[:3]):
        (spark.createDataFrame(delivery, "batch_id long, line_no long, value string").coalesce(1)
         .write.mode("append").parquet(source))
        store, _ = train_stream(spark, source, _book(spark), "reduced", [NB], paths)
    assert _model(store) == _batch_model(spark, [r for r in rows if r[:2] != (2, 5)])
    for _ in range(2):  # the same line once more is no new late line
        (spark.createDataFrame([r for r in rows if r[:2] == (2, 5)], "batch_id long, line_no long, value string").coalesce(1)
         .write.mode("append").parquet(source))
        train_stream(spark, source, _book(spark), "reduced", [NB], paths)
    late = Arrivals(spark, FeedSource(source), paths.staging).late().collect()
    assert [(r.batch_id, r.line_no) for r in late] == [(2, 5)]


def test_restart_equals_unbroken_run(spark, scratch):
    rows = _feed_rows(6, seed=9)
    source = _landing(spark, scratch, rows, list(range(6)))
    unbroken, _ = train_stream(spark, source, _book(spark), "reduced", [NB], _paths(scratch, "whole"))
    paths = _paths(scratch, "stopped")
    runs = 0
    while True:
        runs += 1
        stopped, drained = train_stream(spark, source, _book(spark), "reduced", [NB], paths, max_batches=2)
        if drained:
            break
    assert runs > 2
    assert _model(stopped) == _model(unbroken)


def test_batch_sink_replaces_replayed_batches(spark, scratch):
    sink = BatchSink(spark, os.path.join(scratch, "sink"), spark.createDataFrame([], "batch_id long, v long").schema)
    df = spark.createDataFrame([(1, 10), (2, 20)], "batch_id long, v long")
    sink.write(df, [1, 2])
    sink.write(df.where(F.col("batch_id") == 1), [1])
    assert sorted(tuple(r) for r in sink.read().collect()) == [(1, 10), (2, 20)]
    assert sink.applied() == {1, 2}


def test_single_file_source_is_one_delivery(spark, scratch):
    rows = _feed_rows(3, seed=2)
    path = os.path.join(scratch, "feed.parquet")
    spark.createDataFrame(rows, "batch_id long, line_no long, value string").coalesce(1).write.parquet(
        os.path.join(scratch, "feed_dir"))
    src = [f for f in os.listdir(os.path.join(scratch, "feed_dir")) if f.endswith(".parquet")][0]
    os.link(os.path.join(scratch, "feed_dir", src), path)
    seen = []
    paths = _paths(scratch, "single")
    run_feed_job(spark, path, paths.checkpoint, paths.staging, lambda: set(seen),
                 lambda staged: seen.extend(staged.batch_ids))
    assert seen == [0, 1, 2]


def test_timed_sessions_end_between_batches_and_lose_none(spark, scratch):
    rows = _feed_rows(4)
    (spark.createDataFrame(rows, "batch_id long, line_no long, value string").coalesce(1)
     .write.parquet(os.path.join(scratch, "train_feed.parquet")))
    _book(spark).write.parquet(os.path.join(scratch, "code_book.parquet"))
    short = sorted(timed_training_sessions(spark, scratch, limit=0.01).collect())
    whole = sorted(timed_training_sessions(spark, scratch).collect())
    assert [r.session for r in short] == [1, 2, 3, 4]
    assert [r.session for r in whole] == [1, 1, 1, 1]
    assert [(r.batch_id, r.lines, r.rows, r.total_rows) for r in short] == [
        (r.batch_id, r.lines, r.rows, r.total_rows) for r in whole]
    assert short[-1].total_rows == sum(n for n, _ in _batch_model(spark, rows).values())


def _states(df):
    return {(r.batch_id, r.model, r.label): (r.n, r.positives, r.weights, r.intercept) for r in df.collect()}


def _text_landing(scratch, rows, parts=2):
    """The lines of each batch in text files, without their numbers; the last part of batch 1 is empty."""
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    for b in sorted({r[0] for r in rows}):
        lines = [r[2] for r in rows if r[0] == b]
        cut = len(lines) if b == 1 else len(lines) // 2
        for part, own in enumerate((lines[:cut], lines[cut:]), 1):
            path = os.path.join(folder, f"{b}-{part}-of-{parts}.txt")
            with open(path, "w") as f:
                f.writelines(line + "\n" for line in own)
            os.utime(path, (1_000_000 + 10 * b + part,) * 2)
    return folder


def test_text_files_taken_a_few_at_a_time_give_the_models_of_the_parquet_feed(spark, scratch):
    rows = [(b, n, v) for b in range(5) for n, (_, _, v) in enumerate(r for r in _feed_rows(5) if r[0] == b)]
    folder = _text_landing(scratch, rows)
    store, _ = train_stream(spark, _landing(spark, scratch, rows, range(5)), _book(spark), "reduced", CLASSIFIERS, _paths(scratch, "parquet"))
    wanted = {(r.version, r.model, r.label): (r.n, r.positives, r.weights, r.intercept) for r in store.stored().collect()}
    # One file of batch 3 is missing at first, so it and batch 4 wait.
    missing = os.path.join(folder, "3-2-of-2.txt")
    os.rename(missing, os.path.join(scratch, "later"))
    paths = _paths(scratch, "text")
    first, drained = train_text_folder(spark, folder, _book(spark), paths, files_per_trigger=3, max_batches=2)
    assert not drained and {k[0] for k in _states(first)} == {0, 1}
    waiting, _ = train_text_folder(spark, folder, _book(spark), paths, files_per_trigger=3)
    assert {k[0] for k in _states(waiting)} == {0, 1, 2}
    os.rename(os.path.join(scratch, "later"), missing)
    whole, drained = train_text_folder(spark, folder, _book(spark), paths, files_per_trigger=3)
    assert drained and _states(whole) == wanted
    aside = quarantine(spark, paths).read().collect()
    assert sorted((r.batch_id, r.line_no) for r in aside) == [(b, 12) for b in range(5)]


def test_twenty_files_in_several_micro_batches_give_the_same_model(spark, scratch):
    rows = _feed_rows(5, seed=4)
    folder = os.path.join(scratch, "twenty")
    spark.createDataFrame(rows, "batch_id long, line_no long, value string").repartition(20).write.parquet(folder)
    paths = _paths(scratch, "paced")
    paced, drained = train_stream(spark, FeedSource(folder, files_per_trigger=7), _book(spark), "reduced", [NB], paths)
    assert drained and len(os.listdir(os.path.join(paths.checkpoint, "commits"))) >= 3
    assert _model(paced) == _batch_model(spark, rows)


@dataclass(frozen=True)
class _Failing(Learner):
    def learn(self, batch):
        if batch.batch_id == 2:
            raise ValueError("made up for the test")
        return super().learn(batch)


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_a_failing_learner_keeps_its_state_and_disturbs_no_other(spark, scratch, model):
    rows = _feed_rows(4)
    source = _landing(spark, scratch, rows, range(4))
    state = lambda store: {(r.model, r.label): (r.n, r.positives, r.weights, r.intercept) for r in store.latest().collect()}
    store, drained = train_stream(spark, source, _book(spark), "reduced", CLASSIFIERS, _paths(scratch, "failing"),
                                  wrap=lambda x: _Failing(**vars(x)) if x.name == model else x)
    whole, _ = train_stream(spark, source, _book(spark), "reduced", CLASSIFIERS, _paths(scratch, "undisturbed"))
    shorter = os.path.join(scratch, "without")
    os.makedirs(shorter)
    without, _ = train_stream(spark, _landing(spark, shorter, [r for r in rows if r[0] != 2], [0, 1, 3]), _book(spark), "reduced",
                              CLASSIFIERS, _paths(scratch, "shorter"))
    assert drained
    assert [(r.version, r.model, r.error) for r in store.failures().collect()] == [(2, model, "ValueError: made up for the test")]
    found, undisturbed, skipped = state(store), state(whole), state(without)
    assert found == {k: skipped[k] if k[0] == model else undisturbed[k] for k in undisturbed}


def test_a_store_is_only_resumed_with_its_own_number_of_shards(spark, scratch):
    rows = _feed_rows(3)
    source, paths = _landing(spark, scratch, rows, range(3)), _paths(scratch, "shards")
    train_stream(spark, source, _book(spark), "reduced", ["sgd"], paths, max_batches=1, shards=3)
    with pytest.raises(ValueError, match="begun with 3 shards, not 8"):
        train_stream(spark, source, _book(spark), "reduced", ["sgd"], paths)
    assert train_stream(spark, source, _book(spark), "reduced", ["sgd"], paths, shards=3)[1]
