"""One-versus-rest linear classifiers trained by SGD (hinge loss, L2) or PA-I.

Both update rules are sequential over rows. A pass over a set of rows is a
sorted ``mapInPandas``: rows stream through the task in Arrow batches in a
fixed order, so memory stays bounded by the batch size however many rows a
shard holds. At scale a batch is split into shards by a hash of the row's
content; every shard starts from the same weights and its result is averaged
with the others by shard size (iterative parameter mixing). One shard is the
exact sequential rule.

Scoring compiles the weights into column arithmetic (w.x + b per class).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.scoring import best_name, byte_order, linear_sql

SGD, PA = "sgd", "passive_aggressive"


class LinearParams:
    """Weights (classes x features), intercepts and the SGD row counter."""

    def __init__(self, labels: list[str], weights: np.ndarray, intercepts: np.ndarray, t: int = 0):
        self.labels = labels
        self.weights = weights
        self.intercepts = intercepts
        self.t = t

    @classmethod
    def zeros(cls, labels: list[str], k: int) -> "LinearParams":
        labels = byte_order(labels)
        return cls(labels, np.zeros((len(labels), k)), np.zeros(len(labels)), 0)

    @classmethod
    def from_rows(cls, rows, labels: list[str], k: int, t: int = 0) -> "LinearParams":
        """Start from stored rows; a declared class missing there starts at zeros."""
        p = cls.zeros(labels, k)
        index = {label: i for i, label in enumerate(p.labels)}
        for r in rows:
            i = index.get(r["label"])
            if i is not None and r["weights"] is not None:
                p.weights[i] = np.asarray(r["weights"], dtype=float)
                p.intercepts[i] = float(r["intercept"] or 0.0)
        p.t = t
        return p

    def rows(self) -> list[tuple]:
        return [(label, [float(v) for v in self.weights[i]], float(self.intercepts[i]))
                for i, label in enumerate(self.labels)]

    def scores_sql(self, features: list[str]) -> list[str]:
        return [linear_sql(features, self.weights[i], self.intercepts[i]) for i in range(len(self.labels))]

    def scores(self, features: list[str]) -> list[Column]:
        """w.x + b of every class, in label order."""
        return [F.expr(s) for s in self.scores_sql(features)]

    def predict(self, features: list[str]) -> Column:
        """Label of the highest w.x + b; ties go to the first label in byte order."""
        return best_name(self.scores_sql(features), self.labels)

    def winners(self, x: np.ndarray) -> np.ndarray:
        """As :meth:`predict`, for the rows of an array, with the same order of summation."""
        scores = x[:, :1] * self.weights[:, 0]
        for j in range(1, x.shape[1]):
            scores += x[:, j:j + 1] * self.weights[:, j]
        scores += self.intercepts
        return np.array(self.labels, dtype=object)[scores.argmax(axis=1)]


def sgd_step(w: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, t: int,
             alpha: float = 1e-4) -> None:
    """One row of one-vs-rest hinge-loss SGD with L2, in place; ``t`` is 1-based.

    m = y (w.x + b); w <- w (1 - eta alpha); where m <= 1, w += eta y x and
    b += eta y, with eta = 1 / (alpha (1000 + t - 1)).
    """
    eta = 1.0 / (alpha * (1000.0 + t - 1))
    margin = w.dot(x)
    margin += b
    margin *= y
    w *= (1.0 - eta * alpha)
    coef = (margin <= 1.0) * y
    coef *= eta
    w += coef[:, None] * x
    b += coef


def pa_step(w: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, c: float = 1.0) -> None:
    """One row of one-vs-rest PA-I, in place; a zero vector is skipped.

    tau = min(C, max(0, 1 - y (w.x + b)) / |x|^2); w += tau y x; b += tau y.
    """
    norm2 = float(x.dot(x))
    if norm2 == 0.0:
        return
    coef = w.dot(x)
    coef += b
    coef *= y
    np.subtract(1.0, coef, coef)
    np.maximum(coef, 0.0, coef)
    coef /= norm2
    np.minimum(coef, c, coef)
    coef *= y
    w += coef[:, None] * x
    b += coef


# Of each learner and shard: its rows, and its weights and intercepts, each times the number of rows.
PASS_SCHEMA = "learner string, shard int, rows long, sums array<double>"


def _make_pass(starts: dict[str, LinearParams], features: list[str], alpha: float, c: float):
    """Build the per-partition function of a pass for the learners in ``starts``."""

    names = list(starts)
    labels = starts[names[0]].labels if names else []
    for p in starts.values():
        if p.labels != labels:
            raise ValueError("learners of one pass must share their class list")
    index = {label: i for i, label in enumerate(labels)}
    targets = 2.0 * np.eye(len(labels)) - 1.0  # row i: +1 for class i, -1 elsewhere

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[int, dict] = {}
        for pdf in batches:
            xs = pdf[features].to_numpy(dtype=float)
            shards = pdf["_shard"].to_numpy()
            ys = pdf["label"].map(index).to_numpy()
            for x, shard, yi in zip(xs, shards, ys):
                st = states.get(shard)
                if st is None:
                    st = {"rows": 0, "models": {name: (starts[name].weights.copy(), starts[name].intercepts.copy(),
                                                       starts[name].t) for name in names}}
                    states[shard] = st
                st["rows"] += 1
                y = targets[int(yi)]
                for name, (w, b, t0) in st["models"].items():
                    if name == SGD:
                        sgd_step(w, b, x, y, t0 + st["rows"], alpha)
                    else:
                        pa_step(w, b, x, y, c)
        out = [(name, int(shard), st["rows"], np.append(w, b) * st["rows"])
               for shard, st in states.items() for name, (w, b, _) in st["models"].items()]
        yield pd.DataFrame(out, columns=["learner", "shard", "rows", "sums"])

    return run


def row_order(columns: list[str]) -> list[Column]:
    """Ascending order by the given columns, NULLs first (Spark's default)."""
    return [F.col(c).asc_nulls_first() for c in columns]


COLLECT_SHARDS = 64


def shard_rows(rows: DataFrame, shards: int, order_columns: list[str]) -> DataFrame:
    """Assign rows to ``shards`` by a hash of ``order_columns``, co-locate each shard
    and order it by those columns (one shuffle, reusable for many passes)."""
    keyed = rows.withColumn("_shard", F.pmod(F.xxhash64(*order_columns), F.lit(shards)).cast("int")
                            if shards > 1 else F.lit(0))
    return (keyed.repartitionById(shards, F.col("_shard"))
            .sortWithinPartitions("_shard", *row_order(order_columns)))


def linear_pass(rows: DataFrame, features: list[str], starts: dict[str, LinearParams],
                shards: int, order_columns: list[str], alpha: float = 1e-4,
                c: float = 1.0) -> dict[str, LinearParams]:
    """Apply one pass of each learner in ``starts`` to ``rows``; return new params.

    ``rows`` has label and the feature columns. Rows are assigned to ``shards``
    by a hash of ``order_columns`` and visited within a shard in ascending
    order of those columns. Shard results are averaged by shard size; the SGD
    row counter advances by the number of rows.
    """
    return sharded_pass(shard_rows(rows, shards, order_columns), features, starts, shards, alpha, c)


def sharded_pass(sharded: DataFrame, features: list[str], starts: dict[str, LinearParams],
                 shards: int, alpha: float = 1e-4, c: float = 1.0) -> dict[str, LinearParams]:
    """One pass over rows already laid out by :func:`shard_rows` (a filter of such a
    layout keeps it): a single stage, then shard results averaged by shard size."""
    passed = sharded.select("_shard", "label", *features).mapInPandas(
        _make_pass(starts, features, alpha, c), PASS_SCHEMA)
    groups = shards
    while groups > COLLECT_SHARDS:
        # Many shards are added up in a tree, so that few results reach the Spark driver.
        groups = -(-groups // COLLECT_SHARDS)
        passed = (passed.withColumn("shard", F.col("shard") % groups).groupBy("shard", "learner")
                  .applyInPandas(_added, PASS_SCHEMA))
    found = sorted(passed.collect(), key=lambda r: r["shard"])
    out = dict(starts)
    for name, p in starts.items():
        mine = [r for r in found if r["learner"] == name]
        if mine:
            n = sum(r["rows"] for r in mine)
            mean = np.sum([r["sums"] for r in mine], axis=0) / n
            out[name] = LinearParams(p.labels, mean[:p.weights.size].reshape(p.weights.shape), mean[p.weights.size:], p.t + n)
    return out


def _added(results: pd.DataFrame) -> pd.DataFrame:
    """The results of several shards as one, added in a fixed order."""
    order = sorted(range(len(results)), key=lambda i: (results["rows"].iloc[i], tuple(results["sums"].iloc[i][:8])))
    return pd.DataFrame({"learner": results["learner"].iloc[:1], "shard": results["shard"].iloc[:1], "rows": [results["rows"].sum()],
                         "sums": [np.sum([results["sums"].iloc[i] for i in order], axis=0)]})
