"""The classifiers of a training stream, each with its own state.

A learner takes in one feed batch at a time and returns its state after it. One that fails on a
batch raises an error, and its caller keeps the state from before; the others don't notice.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from foldline.operators.linear import PA, SGD, LinearParams, sharded_pass

NB = "bernoulli_nb"


@dataclass
class LearnedBatch:
    """What a feed batch holds for the learners: its class counts, and the linear learners' results or errors."""

    batch_id: int
    counts: list
    passes: dict[str, LinearParams | Exception] = field(default_factory=dict)


@dataclass(frozen=True)
class Learner:
    """One classifier: the rows it has learned from, by class, and its parameters."""

    name: str
    sizes: dict[str, int]
    positives: dict[str, list[int]] | None = None
    linear: LinearParams | None = None

    @classmethod
    def fresh(cls, name: str, labels: list[str], k: int) -> Learner:
        if name not in (NB, SGD, PA):
            raise ValueError(f"unknown learner {name}")
        return cls(name, dict.fromkeys(labels, 0), {label: [0] * k for label in labels} if name == NB else None,
                   None if name == NB else LinearParams.zeros(labels, k))

    def resumed(self, rows: list) -> Learner:
        """With the parameters of stored model rows; a class missing there starts at zero."""
        known = {r["label"]: r for r in rows if r["label"] in self.sizes}
        sizes = self.sizes | {label: int(r["n"] or 0) for label, r in known.items()}
        if self.name == NB:
            return replace(self, sizes=sizes, positives=self.positives | {label: list(r["positives"]) for label, r in known.items()})
        k = self.linear.weights.shape[1]
        return replace(self, sizes=sizes, linear=LinearParams.from_rows(rows, list(self.sizes), k, sum(sizes.values())))

    @property
    def seen(self) -> int:
        return sum(self.sizes.values())

    def learn(self, batch: LearnedBatch) -> Learner:
        """The learner after ``batch``; raises an error if it can't learn from it."""
        added = {r["label"]: r for r in batch.counts if r["label"] in self.sizes}
        sizes = self.sizes | {label: self.sizes[label] + int(r["n"]) for label, r in added.items()}
        if self.name == NB:
            return replace(self, sizes=sizes, positives=self.positives | {
                label: [p + int(r[f"p{i}"]) for i, p in enumerate(self.positives[label])] for label, r in added.items()})
        result = batch.passes[self.name]
        if isinstance(result, Exception):
            raise result
        return replace(self, sizes=sizes, linear=result)

    def rows(self) -> list[tuple]:
        """(label, n, positives, weights, intercept) of every class."""
        if self.name == NB:
            return [(label, n, self.positives[label], None, None) for label, n in sorted(self.sizes.items())]
        return [(label, self.sizes[label], None, w, b) for label, w, b in self.linear.rows()]


def passes(rows: DataFrame, features: list[str], learners: list[Learner], shards: int) -> dict[str, LinearParams | Exception]:
    """The result of one pass of each linear learner over ``rows``, or the error that it raised.

    All of them take one scan together. Only if one fails, each is given a scan of its own.
    """
    starts = {x.name: x.linear for x in learners if x.linear is not None}
    try:
        return sharded_pass(rows, features, starts, shards) if starts else {}
    except PythonException as error:
        if len(starts) == 1:
            return dict.fromkeys(starts, error)
        return {k: v for x in learners if x.linear is not None for k, v in passes(rows, features, [x], shards).items()}
