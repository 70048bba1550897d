"""Language-model scores by deleted interpolation of word unigrams and bigrams.

A token's probability mixes the maximum-likelihood estimates of its bigram and unigram with a
uniform one. The weights depend on how often the word before it occurs. They are learned by
expectation-maximisation on counts from which each training token in turn is held out.

Documents are counted in blocks, which send their n-grams, dealt into buckets, to be added up.
The counts come back to each block once, and are then kept for every token in place of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.blocks import QUESTION, by_bucket, packed_blocks, restored, squeezed, unpacked
from foldline.llm.tables import written
from foldline.llm.text import gram_hashes, texts_of, word_hashes

CONTEXTS = 48
UNIGRAM = np.uint64(1 << 63)
# Steps per factor of two in which the statistics for the weights are gathered.
STEPS = 8
NEVER = -(1 << 20)


# Text whose n-grams are added up in one bucket.
BUCKET_BYTES = 32 << 20
COUNTED = ("doc_ids array<long>, learn array<boolean>, sizes array<long>, words binary, pairs binary, learned long, types long, "
           "seen array<struct<context: long, pair: long, word: long, n: long>>")


class _Tokens:
    """The tokens of a block's documents, end to end, with their n-gram keys.

    Every document ends in a token of its own, which is also what comes before its first word.
    """

    def __init__(self, rows: bytes):
        self.docs = unpacked(rows)
        end = word_hashes([b" "])
        parts = [word_hashes(t.lower().split()) for t in texts_of(self.docs)]
        self.sizes = np.array([len(p) + 1 for p in parts], np.int64)
        hashes = np.concatenate([end, *(p for part in parts for p in (part, end))])
        self.words = hashes[1:] | UNIGRAM
        self.pairs = gram_hashes(hashes, 2) & ~UNIGRAM
        self.learned = np.repeat(self.docs["learn"].to_numpy().astype(bool), self.sizes)


def _asked(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each block, in ascending order for each bucket, with their training counts."""
    for batch in batches:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            tokens = _Tokens(rows.as_py())
            keys = np.unique(np.concatenate([tokens.words, tokens.pairs]))
            used, n = np.unique(np.concatenate([tokens.words[tokens.learned], tokens.pairs[tokens.learned]]), return_counts=True)
            counts = np.zeros(len(keys), np.int64)
            counts[np.searchsorted(keys, used)] = n
            for bucket, at in enumerate(by_bucket(keys, buckets)):
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bucket], pa.int64()), pa.array([block], pa.int64()),
                         pa.array([squeezed(np.diff(keys[at], prepend=np.uint64(0)))], pa.binary()),
                         pa.array([squeezed(counts[at])], pa.binary())], names=["bucket", "block", "keys", "extra"])


def _answered(table: pa.Table) -> pa.Table:
    """For each key that a block sent to a bucket, twice its training count in all blocks, plus 1 for one of those that have it in training text."""
    keys = [np.cumsum(restored(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    counts = np.concatenate([restored(c.as_py(), np.int64) for c in table["extra"]])
    sizes = [len(k) for k in keys]
    distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(group, counts, len(distinct)).astype(np.int64)[group] * 2
    used = np.flatnonzero(counts > 0)
    total[used[np.unique(group[used], return_index=True)[1]]] += 1
    return pa.table([table["block"], table["bucket"], pa.array([squeezed(t) for t in np.split(total, np.cumsum(sizes)[:-1])], pa.binary())],
                    names=["block", "bucket", "answer"])


def _context(count: np.ndarray) -> np.ndarray:
    """The bucket of contexts seen ``count`` times: 0, 1, 2 to 3, 4 to 7 and so on."""
    return np.minimum(np.frexp(np.maximum(count, 0).astype(float))[1], CONTEXTS - 1)


def _before(word: np.ndarray) -> np.ndarray:
    """The count of what comes before each token, from the tokens' own; before the first is an end, as at the last."""
    return np.roll(word, 1)


def _steps(value: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(value > 0, np.rint(STEPS * np.log2(value)), NEVER).astype(np.int64)


def mixture_weights(context: np.ndarray, pair: np.ndarray, word: np.ndarray, uniform: float, n: np.ndarray,
                    rounds: int = 200) -> np.ndarray:
    """Weights (bigram, unigram, uniform) for each context bucket, by expectation-maximisation.

    The arrays hold, for ``n`` held-out tokens each, the bucket and the two estimates. A bucket
    without tokens takes the weights of the one below it.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    parts = np.stack([pair, word, np.full(len(n), uniform)], 1)
    seen = np.bincount(context, n, CONTEXTS)
    for _ in range(rounds):
        share = weights[context] * parts
        share *= (n / share.sum(1))[:, None]
        for k in range(3):
            weights[:, k] = np.bincount(context, share[:, k], CONTEXTS) / np.maximum(seen, 1e-300)
    for c in range(CONTEXTS):
        if not seen[c]:
            weights[c] = weights[c - 1] if c else (0, 0.5, 0.5)
    weights = np.maximum(weights, 1e-9)
    return weights / weights.sum(1, keepdims=True)


def lm_scores(docs: DataFrame) -> DataFrame:
    """Score documents of (doc_id, text, learn) by a model of those where ``learn`` is true.

    Returns doc_id, learn, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one unigrams) and score (by the mixture). A null text
    is empty and has only its end token; a null ``learn`` counts as false.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    buckets = max(32, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES))
    blocks = written(packed_blocks(docs), "texts")

    answers = (blocks.mapInArrow(lambda batches: _asked(batches, buckets), QUESTION)
               .groupBy("bucket").applyInArrow(_answered, "block long, bucket long, answer binary"))

    def count(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(block["rows"][0].as_py())
        keys, place = np.unique(np.concatenate([tokens.words, tokens.pairs]), return_inverse=True)
        both, places = np.zeros(len(keys), np.int64), by_bucket(keys, buckets)
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["answer"]):
            both[places[bucket]] = restored(data.as_py(), np.int64)
        new = int((both[keys >= UNIGRAM] & 1).sum())
        word, pair = np.split(both[place] >> 1, 2)
        at = tokens.learned
        before = _before(word)[at] - 1
        # The statistics of a training token leave that token out.
        rows = np.stack([_context(before), _steps((pair[at] - 1) / np.maximum(before, 1)), _steps(word[at] - 1)], 1)
        distinct, n = np.unique(rows, axis=0, return_counts=True)
        seen = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (*distinct.T, n)], names=["context", "pair", "word", "n"])
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.table([whole(tokens.docs[c].combine_chunks()) for c in ("doc_id", "learn")] + [
            whole(pa.array(tokens.sizes)), pa.array([squeezed(word)], pa.binary()), pa.array([squeezed(pair)], pa.binary()),
            pa.array([int(at.sum())], pa.int64()), pa.array([new], pa.int64()), whole(seen)],
            names=["doc_ids", "learn", "sizes", "words", "pairs", "learned", "types", "seen"])

    counted = written(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, COUNTED), "counts")
    n_train, types = (int(v or 0) for v in counted.agg(F.sum("learned"), F.sum("types")).first())
    seen = (counted.select(F.inline("seen")).groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).toPandas().astype("int64"))
    estimate = lambda steps: np.where(steps == NEVER, 0.0, 2.0 ** (np.maximum(steps, -10_000) / STEPS))
    weights = mixture_weights(seen.context.to_numpy(), np.minimum(estimate(seen["pair"].to_numpy()), 1),
                              estimate(seen.word.to_numpy()) / max(n_train - 1, 1), 1 / (types + 1), seen.n.to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                whole = lambda name: batch[name][i].values
                sizes = whole("sizes").to_numpy()
                word, pair = (restored(batch[c][i].as_py(), np.int64).astype(float) for c in ("words", "pairs"))
                before = _before(word)
                w = weights[_context(before)]
                mixed = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(n_train, 1) + w[:, 2] / (types + 1)
                starts = np.cumsum(sizes) - sizes
                added = lambda values: pa.array(np.add.reduceat(values, starts))
                yield pa.RecordBatch.from_arrays(
                    [whole("doc_ids"), whole("learn"), pa.array(sizes), added((word > 0).astype(np.int64)),
                     pa.array(np.full(len(starts), n_train)), added(np.log10((word + 1) / (n_train + types + 1))), added(np.log10(mixed))],
                    names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("doc_ids", "learn", "sizes", "words", "pairs").mapInArrow(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
