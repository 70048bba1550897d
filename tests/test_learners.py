"""Learner update rules, scoring and evaluation on small hand-checked cases."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldline.functions.scoring import first_best
from foldline.operators import evaluation
from foldline.operators.kmeans import Centres, kmeans_step
from foldline.operators.linear import PA, SGD, LinearParams, linear_pass, pa_step, sgd_step, shard_rows
from foldline.operators.models import linear_scores_long, pattern_scores_long, version_accuracy
from foldline.operators.naive_bayes import NaiveBayesScorer, nb_train
from foldline.operators.profiling import batch_variance_long


def _rows(spark, data, k):
    cols = ", ".join(f"f{i} double" for i in range(k))
    return spark.createDataFrame(data, f"batch_id long, label string, {cols}")


def test_naive_bayes_uses_unsmoothed_prior(spark):
    rows = _rows(spark, [(0, "a", 1.0, 0.0), (0, "a", 1.0, 1.0), (0, "a", 1.0, 1.0), (0, "b", 1.0, 0.0)], 2)
    classes = spark.createDataFrame([("a",), ("b",), ("c",)], "label string")
    model = {r.label: r for r in nb_train(rows, ["f0", "f1"], classes).collect()}
    assert (model["a"].n, list(model["a"].positives)) == (3, [3, 2])
    assert (model["c"].n, list(model["c"].positives)) == (0, [0, 0])
    scorer = NaiveBayesScorer(list(model.values()))
    probe = spark.createDataFrame([(0.0, 0.0)], "f0 double, f1 double")
    cols = ["f0", "f1"]
    got = probe.select(scorer.predict(cols).alias("p"), *[s.alias(f"s{i}") for i, s in
                                                          enumerate(scorer.scores(cols))]).collect()[0]
    assert got.p == "a"
    assert math.isclose(math.exp(got.s0), 0.75 * 0.2 * 0.4, rel_tol=1e-12)
    assert math.isclose(math.exp(got.s1), 0.25 * (1 / 3) * (2 / 3), rel_tol=1e-12)
    assert got.s2 is None


def test_naive_bayes_does_not_depend_on_batching(spark):
    rng = np.random.default_rng(3)
    data = [(int(rng.integers(0, 4)), str(rng.choice(["x", "y", "z"])), float(rng.integers(0, 3)),
             float(rng.integers(0, 2))) for _ in range(200)]
    rows = _rows(spark, data, 2)
    classes = spark.createDataFrame([("x",), ("y",), ("z",)], "label string")
    whole = {r.label: (r.n, list(r.positives)) for r in nb_train(rows, ["f0", "f1"], classes).collect()}
    model = None
    for b in range(4):
        model = nb_train(rows.where(F.col("batch_id") == b), ["f0", "f1"], classes, model)
        model = spark.createDataFrame(model.collect(), model.schema)
    folded = {r.label: (r.n, list(r.positives)) for r in model.collect()}
    assert whole == folded


def test_pattern_lookup_equals_score_argmax(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in ["b", "a", "é", "Z", "ab"]:
        n = int(rng.integers(0, 30))
        rows.append({"label": label, "n": n, "positives": [int(rng.integers(0, n + 1)) for _ in range(4)]})
    rows[0]["n"], rows[0]["positives"] = 0, [0, 0, 0, 0]
    scorer = NaiveBayesScorer(rows)
    data = spark.createDataFrame([tuple(float(v) for v in rng.integers(-1, 2, 4)) for _ in range(300)],
                                 "a double, b double, c double, d double")
    cols = list("abcd")
    out = data.select(scorer.predict(cols).alias("x"), first_best(scorer.scores(cols), scorer.labels).alias("y"))
    assert out.where(~F.col("x").eqNullSafe(F.col("y"))).count() == 0


def test_passive_aggressive_and_sgd_golden_steps():
    w, b = np.zeros((1, 2)), np.zeros(1)
    pa_step(w, b, np.array([1.0, 2.0]), np.array([1.0]))
    assert np.allclose(w, [[0.2, 0.4]]) and np.allclose(b, [0.2])
    pa_step(w, b, np.array([2.0, 0.0]), np.array([-1.0]))
    assert np.allclose(w, [[-0.6, 0.4]]) and np.allclose(b, [-0.2])
    before = w.copy()
    pa_step(w, b, np.array([0.0, 0.0]), np.array([1.0]))
    assert np.array_equal(w, before)
    w, b = np.zeros((1, 2)), np.zeros(1)
    sgd_step(w, b, np.array([1.0, 2.0]), np.array([1.0]), 1)
    assert np.allclose(w, [[10.0, 20.0]]) and np.allclose(b, [10.0])
    sgd_step(w, b, np.array([2.0, 0.0]), np.array([-1.0]), 2)
    assert np.allclose(w, [[-9.990010, 19.980020]], atol=1e-6) and np.allclose(b, [0.009990], atol=1e-6)


def _sequential(rows, labels, k, learner):
    """Brute-force one-vs-rest pass in plain Python loops."""
    w = [[0.0] * k for _ in labels]
    b = [0.0] * len(labels)
    for t, (label, x) in enumerate(rows, start=1):
        for c, name in enumerate(labels):
            y = 1.0 if name == label else -1.0
            m = y * (sum(wi * xi for wi, xi in zip(w[c], x)) + b[c])
            if learner == SGD:
                eta = 1.0 / (1e-4 * (1000.0 + t - 1))
                w[c] = [wi * (1 - eta * 1e-4) for wi in w[c]]
                if m <= 1:
                    w[c] = [wi + eta * y * xi for wi, xi in zip(w[c], x)]
                    b[c] += eta * y
            else:
                norm2 = sum(xi * xi for xi in x)
                if norm2 == 0:
                    continue
                tau = min(1.0, max(0.0, 1 - m) / norm2)
                w[c] = [wi + tau * y * xi for wi, xi in zip(w[c], x)]
                b[c] += tau * y
    return w, b


@pytest.mark.parametrize("learner", [SGD, PA])
def test_one_shard_pass_equals_sequential_rule(spark, learner):
    rng = np.random.default_rng(11)
    data = [(0, str(rng.choice(["p", "q", "r"])), float(rng.integers(0, 5)), float(rng.normal()), float(i))
            for i in range(120)]
    df = spark.createDataFrame(data, "batch_id long, label string, f0 double, f1 double, seq double")
    start = {learner: LinearParams.zeros(["p", "q", "r"], 2)}
    got = linear_pass(df, ["f0", "f1"], start, 1, ["seq"])[learner]
    ordered = [(r[1], [r[2], r[3]]) for r in sorted(data, key=lambda r: r[4])]
    w, b = _sequential(ordered, got.labels, 2, learner)
    assert np.allclose(got.weights, w, rtol=1e-9, atol=1e-9)
    assert np.allclose(got.intercepts, b, rtol=1e-9, atol=1e-9)
    assert got.t == 120


@pytest.mark.parametrize("shards", [1, 4, 200])
def test_sharded_pass_is_weighted_mean_of_shards(spark, shards):
    data = [("p" if i % 2 else "q", float(i % 7), float(i % 3), float(i)) for i in range(400)]
    df = spark.createDataFrame(data, "label string, f0 double, f1 double, seq double")
    begun = LinearParams(["p", "q"], np.array([[0.5, -1.0], [0.0, 2.0]]), np.array([0.1, 0.2]), 7)
    got = linear_pass(df, ["f0", "f1"], {SGD: begun, PA: begun}, shards, ["seq"])
    by_shard = {}
    for r in sorted(shard_rows(df, shards, ["seq"]).collect(), key=lambda r: r.seq):
        by_shard.setdefault(r["_shard"], []).append(r)
    for name, step in ((SGD, lambda w, b, x, y, t: sgd_step(w, b, x, y, t)), (PA, lambda w, b, x, y, t: pa_step(w, b, x, y))):
        mean_w, mean_b = np.zeros((2, 2)), np.zeros(2)
        for rows in by_shard.values():
            w, b = begun.weights.copy(), begun.intercepts.copy()
            for t, r in enumerate(rows, begun.t + 1):
                step(w, b, np.array([r.f0, r.f1]), np.array([1.0, -1.0] if r.label == "p" else [-1.0, 1.0]), t)
            mean_w += w * len(rows) / len(data)
            mean_b += b * len(rows) / len(data)
        np.testing.assert_allclose(got[name].weights, mean_w, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got[name].intercepts, mean_b, rtol=1e-9, atol=1e-9)
        assert got[name].t == begun.t + len(data)


def test_kmeans_golden_steps(spark):
    centres = Centres([0, 1], [[0.0], [10.0]], [0, 0])
    first = spark.createDataFrame([(1.0,), (3.0,), (9.0,)], "x double")
    centres = kmeans_step(first, ["x"], centres)
    assert centres.centres == [[2.0], [9.0]] and centres.counts == [2, 1]
    second = spark.createDataFrame([(5.0,), (11.0,)], "x double")
    centres = kmeans_step(second, ["x"], centres)
    assert centres.centres == [[3.0], [10.0]] and centres.counts == [3, 2]


def test_kmeans_ties_go_to_lowest_cluster(spark):
    centres = Centres([3, 1], [[4.0], [0.0]], [0, 0])
    out = spark.createDataFrame([(2.0,)], "x double").select(centres.assign(["x"]).alias("c")).collect()
    assert out[0].c == 1


def test_mean_accuracy_is_unweighted(spark):
    preds = spark.createDataFrame([(0, "a", "a"), (1, "a", "a"), (1, "b", "a"), (1, "c", "a")],
                                  "batch_id long, label string, prediction string")
    acc = evaluation.with_mean(evaluation.batch_accuracy(preds, ["batch_id"]), "accuracy", [], "mean")
    assert {round(r["mean"], 12) for r in acc.collect()} == {round(2 / 3, 12)}


def test_batch_variance_is_sample_variance(spark):
    rows = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 1.0)], "batch_id long, v double")
    out = {r.batch_id: r.variance for r in batch_variance_long(rows, ["v"]).collect()}
    assert out == {0: 2.0, 1: None}


def test_purity(spark):
    df = spark.createDataFrame([(0, 0, "a"), (0, 0, "a"), (0, 0, "b"), (0, 1, "b"), (0, 1, "b")],
                               "batch_id long, cluster int, label string")
    out = evaluation.purity(df, ["batch_id"]).collect()[0]
    assert out.n == 5 and out.purity == pytest.approx(0.8)


def test_many_shards_average_on_cluster_equals_collected(spark):
    from foldline.operators import linear as lin

    data = [(0, "p" if i % 3 else "q", float(i % 7), float(i % 5), float(i)) for i in range(300)]
    df = spark.createDataFrame(data, "batch_id long, label string, f0 double, f1 double, seq double")
    start = {SGD: LinearParams.zeros(["p", "q"], 2)}
    many = lin.COLLECT_SHARDS + 6
    sharded = lin.shard_rows(df, many, ["seq"])
    on_cluster = lin.sharded_pass(sharded, ["f0", "f1"], start, many)[SGD]
    saved = lin.COLLECT_SHARDS
    try:
        lin.COLLECT_SHARDS = many
        collected = lin.sharded_pass(sharded, ["f0", "f1"], start, many)[SGD]
    finally:
        lin.COLLECT_SHARDS = saved
    assert np.allclose(on_cluster.weights, collected.weights, rtol=1e-9, atol=1e-12)
    assert np.allclose(on_cluster.intercepts, collected.intercepts, rtol=1e-9, atol=1e-12)
    assert on_cluster.t == collected.t == 300


def test_sharded_training_does_not_depend_on_the_file_layout(spark, scratch):
    from foldline.operators.training import BatchTable, train_linear_batches

    rng = np.random.default_rng(21)
    data = [(int(b), str(rng.choice(["p", "q", "r"])), float(rng.integers(0, 5)), float(rng.normal()), float(i))
            for i, b in enumerate(rng.integers(0, 3, 400))]
    df = spark.createDataFrame(data, "batch_id long, label string, f0 double, f1 double, seq double")
    trained = []
    for name, rows in [("one", df.orderBy(F.desc("seq")).coalesce(1)), ("many", df.repartition(7))]:
        table = BatchTable(spark, rows, f"{scratch}/{name}", 8, ["seq"])
        start = {SGD: LinearParams.zeros(["p", "q", "r"], 2)}
        trained.append(train_linear_batches(table, [0, 1, 2], ["f0", "f1"], start, 8, ["seq"])[SGD])
    assert np.allclose(trained[0].weights, trained[1].weights, rtol=1e-12, atol=1e-12)
    assert trained[0].t == trained[1].t == 400


def test_kmeans_step_moves_centres_to_weighted_means(spark):
    rng = np.random.default_rng(8)
    rows = np.column_stack([rng.normal(size=400), rng.integers(0, 4, 400)])
    start = Centres([0, 1, 2], [[0.0, 0.0], [1.0, 2.0], [-1.0, 3.0]], [0, 5, 0])
    step = kmeans_step(spark.createDataFrame(rows.tolist(), "a double, b double").repartition(5), ["a", "b"], start)
    centres = np.array(start.centres)
    nearest = ((rows[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    for k, n in enumerate(start.counts):
        own = rows[nearest == k]
        assert step.counts[k] == n + len(own)
        assert np.allclose(step.centres[k], (n * centres[k] + own.sum(0)) / (n + len(own)))


def _models(classes, k, seed):
    rng = np.random.default_rng(seed)
    labels = [f"c{i:03}" for i in range(classes)]
    counts = [{"label": label, "n": int(n), "positives": rng.integers(0, n + 1, k).tolist()} for label, n in zip(labels, rng.integers(0, 30, classes))]
    return LinearParams(labels, rng.integers(-3, 4, (classes, k)) / 2, rng.integers(-3, 4, classes) / 2), NaiveBayesScorer(counts)


def test_many_versions_are_evaluated_in_one_pass_as_by_their_expressions(spark):
    sets = {"reduced": ["f0", "f1"], "full": ["f0", "f1", "f2"]}
    scorers = {(v, model, s): p for s, cols in sets.items() for v in range(5) for model, p in zip((SGD, "bernoulli_nb"), _models(4, len(cols), v))}
    rng = np.random.default_rng(1)
    rows = _rows(spark, [(int(b), f"c00{c}", *map(float, x)) for b, c, *x in rng.integers(0, 4, (300, 5)) - [0, 0, 1, 1, 1]], 3)
    found = version_accuracy(rows, scorers, sets)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    expected = set()
    for key, p in scorers.items():
        accuracy = evaluation.batch_accuracy(rows.select("batch_id", "label", p.predict(sets[key[2]]).alias("prediction")), ["batch_id"])
        expected |= {(*key, *r) for r in accuracy.collect()}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) == 80


def test_class_scores_need_no_code_for_each_class(spark, capsys):
    linear, bayes = _models(200, 3, 7)
    cols = ["f0", "f1", "f2"]
    rows = _rows(spark, [(i, "c000", i - 1.0, 2.0 - i, float(i % 2)) for i in range(4)], 3)
    out = linear_scores_long(rows, {SGD: linear}, cols, ["batch_id"])
    for p, found in ((linear, out), (bayes, pattern_scores_long(rows, bayes, cols, ["batch_id"]))):
        expected = {(r[0], label, s) for r in rows.select("batch_id", F.array(*p.scores(cols))).collect() for label, s in zip(p.labels, r[1])}
        assert {(r.batch_id, r.label, r.score) for r in found.collect()} == expected
    out.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM doesn't compile methods of more than 8000 bytes.
    assert sizes and max(sizes) < 8000
