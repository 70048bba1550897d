"""Turn stored model rows into scorers and score feature rows with them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.operators.common import collect_bounded
from foldline.operators.kmeans import Centres
from foldline.operators.linear import LinearParams
from foldline.operators.naive_bayes import NaiveBayesScorer, bit_pattern

MAX_MODEL_ROWS = 1_000_000


def scorers_from_rows(rows, feature_count: int) -> dict:
    """Scorers by model name from stored rows of one feature set."""
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    out = {}
    for name, mine in by_model.items():
        if name == "bernoulli_nb":
            out[name] = NaiveBayesScorer(mine)
        elif name in ("sgd", "passive_aggressive"):
            out[name] = LinearParams.from_rows(mine, [r["label"] for r in mine], feature_count)
        elif name == "kmeans":
            out[name] = Centres.from_model_rows(mine)
    return out


def load_scorers(latest: DataFrame, feature_set: str, models: list[str], feature_count: int) -> dict:
    """Scorers of the given models from loaded (latest complete) model rows."""
    rows = collect_bounded(
        latest.where((F.col("feature_set") == feature_set) & F.col("model").isin(models))
        .select("model", "label", "n", "positives", "weights", "intercept"),
        MAX_MODEL_ROWS, "stored models")
    return scorers_from_rows(rows, feature_count)


def predictions_long(df: DataFrame, scorers: dict, features: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, model) with ``prediction``; no voting between models."""
    cols = features
    names = sorted(scorers)
    wide = df.select(*keep, *[scorers[n].predict(cols).alias(f"_pred_{i}") for i, n in enumerate(names)])
    stacked = F.stack(F.lit(len(names)), *[x for i, n in enumerate(names)
                                            for x in (F.lit(n), F.col(f"_pred_{i}"))])
    return wide.select(*keep, stacked.alias("model", "prediction"))


def version_accuracy(rows: DataFrame, scorers: dict[tuple, NaiveBayesScorer | LinearParams], columns: dict[str, list[str]]) -> DataFrame:
    """n, n_correct and accuracy of many stored versions on every batch of ``rows``.

    ``scorers`` are keyed by (version, model, feature_set), ``columns`` are the features of each set. Each row is read once
    for all versions, whose parameters travel as data: as expressions, they would need a plan and a scan for each version.
    """
    keys = list(scorers)
    used = sorted({c for _, _, s in keys for c in columns[s]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            label = pdf["label"].to_numpy(dtype=object)
            blocks = {s: pdf[columns[s]].to_numpy(dtype=float) for s in {k[2] for k in keys}}
            right = pd.DataFrame({i: scorers[k].winners(blocks[k[2]]) == label for i, k in enumerate(keys)})
            grouped = right.groupby(pdf["batch_id"].to_numpy())
            sizes, hits = grouped.size(), grouped.sum()
            for i, (version, model, feature_set) in enumerate(keys):
                yield pd.DataFrame({"version": version, "model": model, "feature_set": feature_set, "batch_id": sizes.index,
                                    "n": sizes.to_numpy(), "n_correct": hits[i].to_numpy()})

    key = ["version", "model", "feature_set", "batch_id"]
    found = rows.select("batch_id", "label", *[F.col(c).cast("double").alias(c) for c in used]).mapInPandas(
        run, "version long, model string, feature_set string, batch_id long, n long, n_correct long")
    return (found.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def linear_scores_long(df: DataFrame, scorers: dict[str, LinearParams], features: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, model, class) with ``score``, w.x + b summed from left to right.

    The weights of every class are data that each row is joined with, so the generated code is as short for many classes
    as for one. Code with all the weights in it grows past what the JVM compiles, and is then interpreted.
    """
    names = [f"_w{i}" for i in range(len(features))]
    classes = F.array(*[F.struct(*map(F.lit, (model, label, *w, b))) for model, p in sorted(scorers.items()) for label, w, b in p.rows()])
    fields = ", ".join(["model: string", "label: string", *(f"{n}: double" for n in names), "_b: double"])
    terms = [F.col(c).cast("double") * F.col(n) for c, n in zip(features, names)]
    return df.select(*keep, *features, F.inline(classes.cast(f"array<struct<{fields}>>"))).select(
        "model", *keep, "label", (reduce(Column.__add__, terms) + F.col("_b")).alias("score"))


def pattern_scores_long(df: DataFrame, scorer: NaiveBayesScorer, features: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, class) with the naive Bayes ``score``, looked up by the row's bit pattern."""
    table = df.sparkSession.createDataFrame(
        [(z, label, score) for z, scores in enumerate(scorer.pattern_scores(len(features))) for label, score in zip(scorer.labels, scores)],
        "_z int, label string, score double")
    return df.select(*keep, bit_pattern(features, scorer.threshold).alias("_z")).join(F.broadcast(table), "_z").select(*keep, "label", "score")
