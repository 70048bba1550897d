"""Toxicity by multiple-instance learning: documents carry labels, sentences get scores.

A sentence is toxic with probability sigmoid(bias + weights of its words), and a
document is toxic if any sentence is: 1 - prod(1 - p), the noisy-or. Only sentences with a
word that the model knows count; the others say nothing, and any small chance given to each
would add up over a long document. The weights are fitted to document labels alone; the
sentence scores then say where the offence is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.tables import written

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = "\"'()[]{}<>|,;:*_-#"
SCORE_TYPE = "score double, offending array<struct<start: int, end: int, score: double>>"


@dataclass
class ToxicityModel:
    """Weights by word feature, and the bias of a sentence that has any of them."""

    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    """A word, and its first four, five and six letters, which its inflected forms share."""
    w = word.lower().strip(EDGES)
    return [w, *(f"{w[:n]}*" for n in (4, 5, 6) if len(w) > n)] if w else []


def sample_labelled(labelled: DataFrame, max_documents: int) -> DataFrame:
    """About ``max_documents`` rows of (text, label), drawn by a hash of the text; all if fewer."""
    n = labelled.count()
    share = min(1.0, max_documents / max(n, 1))
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))


def telling_features(sample: DataFrame, least_ratio: float = 30.0) -> list[str]:
    """Features found in toxic documents of (text, label) more often than chance allows.

    ``least_ratio`` bounds the likelihood-ratio statistic; at 30, about one in ten million
    features without meaning passes, so the rare words of a few toxic documents stay out.
    """

    def counted(frames):
        for pdf in frames:
            seen: dict[str, list[float]] = {}
            for text, label in zip(pdf["text"], pdf["label"]):
                for f in {f for w in set((text or "").split()) for f in features(w)}:
                    n = seen.setdefault(f, [0, 0.0])
                    n[0] += 1
                    n[1] += label
            yield pd.DataFrame({"feature": list(seen), "n": [n[0] for n in seen.values()],
                                "hits": [n[1] for n in seen.values()]})

    rate = sample.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return []
    surprise = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0)
    counts = (sample.mapInPandas(counted, "feature string, n long, hits double")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
              .where(F.col("hits") > F.col("n") * rate)
              .where(2 * (surprise(F.col("hits"), rate) + surprise(F.col("n") - F.col("hits"), 1 - rate)) > least_ratio))
    return sorted(row["feature"] for row in counts.select("feature").collect())


def _fit(frames, names: dict[str, int], epochs: int, rate: float):
    """Adam on the noisy-or likelihood of the documents in ``frames``; yields the model's row.

    Sentences without any of ``names`` are left out, and so are documents that have no others.
    """
    slots, sentence_of, document_of, labels = [], [], [], []
    for pdf in frames:
        for text, label in zip(pdf["text"], pdf["label"]):
            before = len(document_of)
            for sentence in SENTENCE.findall(text or ""):
                found = [names[f] for w in set(sentence.split()) for f in features(w) if f in names]
                if found:
                    slots.extend(found)
                    sentence_of.extend([len(document_of)] * len(found))
                    document_of.append(len(labels))
            if len(document_of) > before:
                labels.append(label)
    y, d = np.array(labels, np.float64), np.array(document_of, np.int64)
    slot, s = np.array(slots, np.int64), np.array(sentence_of, np.int64)
    # The last parameter is the bias.
    w = np.append(np.zeros(len(names)), -4.0)
    m, v, decay = np.zeros(len(w)), np.zeros(len(w)), np.append(np.full(len(names), 0.3), 0.0)
    for t in range(1, epochs + 1):
        z = np.clip(w[-1] + np.bincount(s, w[slot], len(d)), -30, 30)
        clean = np.bincount(d, -np.logaddexp(0, z), len(y))
        # A sentence's pull on its score: up in toxic documents not yet explained, down in clean ones.
        pull = np.where(y > 0, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), -1.0)
        g = pull[d] / (1 + np.exp(-z))
        g = np.append(np.bincount(slot, g[s], len(names)), g.sum()) - decay * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w += rate * np.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t) * m / (np.sqrt(v) + 1e-8)
    yield pd.DataFrame({"weights": [w.tolist()]})


def fit_toxicity(labelled: DataFrame, max_documents: int = 20_000, epochs: int = 120,
                 rate: float = 0.15) -> ToxicityModel:
    """Fit to rows of (text, label 0 or 1); rows with another label are left out.

    About ``max_documents`` rows at most are used. The sentence model is fitted in one task,
    which holds only the telling features of those rows. If one label is missing, nothing
    is learned and every text scores low.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("double").alias("label"))
    sample = written(sample_labelled(rows, max_documents), "toxicity")
    names = telling_features(sample)
    if not names:
        return ToxicityModel({}, -10.0)
    numbered = {f: i for i, f in enumerate(names)}
    row = sample.repartition(1).mapInPandas(lambda frames: _fit(frames, numbered, epochs, rate),
                                            "weights array<double>").first()
    return ToxicityModel(dict(zip(names, row["weights"])), row["weights"][-1])


class _WordWeights(dict):
    """The weights of each word's known features, looked up once; empty for most words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[float, ...]:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = tuple(self.weights[f] for f in features(word) if f in self.weights)
        return value


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The struct (score, offending) of a text: its toxicity from 0 to 1 and the sentences
    that score at least 0.5, by character offsets. A text without known words scores 0, null included."""

    @F.pandas_udf(SCORE_TYPE)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = _WordWeights(model.weights)
        for batch in batches:
            scores, places = [], []
            for t in batch:
                spans, sums = [], []
                for m in SENTENCE.finditer(t or ""):
                    # A word counts once a sentence, as in the fit.
                    known = list(filter(None, map(weight.__getitem__, set(m[0].split()))))
                    if known:
                        spans.append(m.span())
                        sums.append(sum(map(sum, known)))
                z = np.clip(np.array(sums, np.float64) + model.bias, -30, 30)
                scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())))
                places.append([{"start": spans[i][0], "end": spans[i][1], "score": float(1 / (1 + np.exp(-z[i])))}
                               for i in np.flatnonzero(z >= 0)])
            yield pd.DataFrame({"score": scores, "offending": places})

    return scored(text)
