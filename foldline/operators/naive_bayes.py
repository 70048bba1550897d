"""Bernoulli naive Bayes with additive counts.

The model is one row per class: label, n (rows of the class) and positives
(per feature, rows of the class whose feature is above the threshold). Counts
add, so training is a grouped aggregation with map-side partial sums and the
result is exact however rows are batched or partitioned. Scoring compiles the
counts (bounded by classes x features) into column arithmetic, so it is a
projection inside whole-stage code generation, with no join and no Python.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.scoring import byte_order, first_best, sql_column, sql_double
from foldline.operators.common import collect_bounded

MAX_CLASSES = 100_000


def class_counts(rows: DataFrame, features: list[str], threshold: float = 0.0,
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., label, n, p0..pk) counts of a set of training rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count(F.when(F.col(c) > threshold, 1)).alias(f"p{i}") for i, c in enumerate(features)]
    return rows.groupBy(*keys, "label").agg(*aggs)


def counts_from_model(model: DataFrame, k: int) -> DataFrame:
    """Stored (label, n, positives) as (label, n, p0..pk)."""
    return model.select("label", "n", *[F.get(F.col("positives"), F.lit(i)).alias(f"p{i}") for i in range(k)])


def add_counts(parts: list[DataFrame], classes: DataFrame, k: int) -> DataFrame:
    """Sum count tables and give every declared class a row (zeros if unseen)."""
    zeros = classes.select("label", F.lit(0).cast("long").alias("n"),
                           *[F.lit(0).cast("long").alias(f"p{i}") for i in range(k)])
    total = reduce(DataFrame.unionByName, [zeros] + parts)
    total = total.join(classes.select("label"), "label", "left_semi")
    summed = total.groupBy("label").agg(F.sum("n").cast("long").alias("n"),
                                        *[F.sum(f"p{i}").cast("long").alias(f"p{i}") for i in range(k)])
    return summed.select("label", "n", F.array(*[F.col(f"p{i}") for i in range(k)]).alias("positives"))


def nb_train(rows: DataFrame, features: list[str], classes: DataFrame,
             start: DataFrame | None = None, threshold: float = 0.0) -> DataFrame:
    """Counts of ``rows``, added to the ``start`` model, over the declared classes."""
    k = len(features)
    parts = [class_counts(rows, features, threshold)]
    if start is not None:
        parts.append(counts_from_model(start, k))
    return add_counts(parts, classes, k)


def bit_pattern(features: list[str], threshold: float = 0.0) -> Column:
    """INT whose bit j is set when feature j is above ``threshold``."""
    bits = " + ".join(f"(CASE WHEN {sql_column(x)} > {sql_double(threshold)} THEN {1 << j} ELSE 0 END)"
                      for j, x in enumerate(features))
    return F.expr(f"CAST({bits} AS INT)")


class NaiveBayesScorer:
    """Joint log-likelihood of each class as column expressions.

    score_c = ln(n_c / N) + sum_j [z_j ln p_cj + (1 - z_j) ln(1 - p_cj)],
    p_cj = (positives_cj + alpha) / (n_c + 2 alpha), z_j = [x_j > threshold].
    A class with n_c = 0 gets a NULL score and never wins.
    """

    def __init__(self, model_rows, alpha: float = 1.0, threshold: float = 0.0):
        rows = {r["label"]: (int(r["n"]), [int(p) for p in r["positives"]]) for r in model_rows}
        self.labels = byte_order(rows)
        self.total = sum(n for n, _ in rows.values())
        self.params = {}
        for label in self.labels:
            n, pos = rows[label]
            if n == 0 or self.total == 0:
                self.params[label] = None
                continue
            probs = [(p + alpha) / (n + 2 * alpha) for p in pos]
            self.params[label] = (math.log(n / self.total),
                                  [math.log(p) for p in probs], [math.log(1 - p) for p in probs])
        self.threshold = threshold
        self._winners: np.ndarray | None = None

    @classmethod
    def from_model(cls, model: DataFrame, **kw) -> "NaiveBayesScorer":
        return cls(collect_bounded(model.select("label", "n", "positives"), MAX_CLASSES, "model"), **kw)

    def score_sql(self, label: str, features: list[str]) -> str:
        p = self.params[label]
        if p is None:
            return "CAST(NULL AS DOUBLE)"
        prior, log_p, log_q = p
        expr = sql_double(prior)
        for x, a, b in zip(features, log_p, log_q):
            expr = (f"({expr} + CASE WHEN {sql_column(x)} > {sql_double(self.threshold)} "
                    f"THEN {sql_double(a)} ELSE {sql_double(b)} END)")
        return expr

    def scores(self, features: list[str]) -> list[Column]:
        """Joint log-likelihood of every class, in label order (NULL when n = 0)."""
        return [F.expr(self.score_sql(label, features)) for label in self.labels]

    def pattern_scores(self, k: int) -> list[list[float | None]]:
        """The scores of every class, in label order, for every bit pattern z (bit j = feature j above threshold).

        Scores depend on the row only through z, so all of them are precomputed here with the same arithmetic and
        summation order as :meth:`scores`.
        """
        out = []
        for pattern in range(1 << k):
            scores: list[float | None] = []
            for p in map(self.params.get, self.labels):
                total = None
                if p is not None:
                    total, log_p, log_q = p
                    for j in range(k):
                        total = total + (log_p[j] if pattern >> j & 1 else log_q[j])
                scores.append(total)
            out.append(scores)
        return out

    def pattern_winners(self, k: int) -> list[str | None]:
        """The winning class of every bit pattern; ties go to the first label in byte order."""
        winners = []
        for scores in self.pattern_scores(k):
            best = max((s for s in scores if s is not None), default=None)
            winners.append(None if best is None else self.labels[scores.index(best)])
        return winners

    def winners(self, x: np.ndarray) -> np.ndarray:
        """As :meth:`predict`, for the rows of an array of at most 16 features."""
        if self._winners is None:
            self._winners = np.array(self.pattern_winners(x.shape[1]), dtype=object)
        # As in SQL, NaN is above every number.
        return self._winners[~(x <= self.threshold) @ (1 << np.arange(x.shape[1]))]

    def predict(self, features: list[str]) -> Column:
        """Predicted class: one array lookup by bit pattern (for up to 16 features),
        else the argmax over per-class score expressions."""
        k = len(features)
        if k > 16:
            return first_best(self.scores(features), self.labels)
        winners = F.lit(self.pattern_winners(k)).cast("array<string>")
        return F.element_at(winners, bit_pattern(features, self.threshold) + 1)
