"""Benchmark passages in training documents, found by a set of hashed word windows.

The words of the benchmark items are numbered, and every window of them is hashed into one
sorted array that goes to all tasks. Documents are scanned once: their windows are looked up
by hash, and each hit is verified word by word. What is found can be cut out, or the whole
document dropped. Words are lower-case runs of letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.llm.tables import written
from foldline.llm.text import PRIME, mixed, texts_of

# Bytes of words as they are, capital letters in lower case, and a space for all others.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
FOUND = "n_words long, runs array<struct<first: long, last: long>>, items array<string>"


@dataclass
class Windows:
    """All windows of one length, in order of their hash, as places in the numbered words of the items."""

    length: int
    keys: np.ndarray
    places: np.ndarray


@dataclass
class WindowIndex:
    numbers: dict[bytes, int]
    words: np.ndarray
    item_of: np.ndarray
    items: list[str | None]
    seed: int
    windows: list[Windows]


def numbered(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word of a text; 0 for words without one."""
    words = text.translate(LETTERS).split()
    return np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words))


def _hashes(words: np.ndarray, places: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of the ``length`` words from each of ``places``."""
    out = np.full(len(places), seed, np.uint64)
    for j in range(length):
        out = out * PRIME + words[places + j].astype(np.uint64)
    return mixed(out)


def window_index(items: list[tuple[str | None, bytes]], window: int) -> WindowIndex:
    """The windows of (id, text) items: ``window`` words each, or the whole item if it has fewer."""
    numbers: dict[bytes, int] = {}
    texts = []
    for _, text in items:
        words = text.translate(LETTERS).split()
        texts.append(np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int32, len(words)))
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.concatenate([*texts, np.zeros(0, np.int32)])
    item_of = np.repeat(np.arange(len(items)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    own = np.minimum(np.repeat(sizes, sizes), window)
    seed = 0
    while True:
        found, clash = [], False
        for length in np.unique(own).tolist():
            places = np.flatnonzero((own == length) & (left >= length))
            keys = _hashes(words, places, length, seed)
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            equal = np.flatnonzero(keys[1:] == keys[:-1])
            span = np.arange(length)
            clash |= bool((words[places[equal][:, None] + span] != words[places[equal + 1][:, None] + span]).any())
            found.append(Windows(length, keys, places))
        if not clash:  # else two different windows share a hash
            return WindowIndex(numbers, words, item_of, [i for i, _ in items], seed, found)
        seed += 1


def _scan(index: WindowIndex, texts: list[bytes]) -> tuple[list[int], list[list], list[list]]:
    """For each text its number of words, the runs of words found in windows, and the items of these windows."""
    parts = [numbered(t, index.numbers) for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    # A 0 between texts keeps windows from spanning two of them.
    words = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.int32))])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    unknown = np.concatenate([[0], np.cumsum(words == 0)])
    cover, seen = np.zeros(len(words) + 1, np.int64), []
    for w in index.windows:
        if len(words) < w.length:
            continue
        at = np.flatnonzero(unknown[w.length:] == unknown[:-w.length])
        keys = _hashes(words, at, w.length, index.seed)
        low = np.searchsorted(w.keys, keys)
        hit = w.keys[np.minimum(low, len(w.keys) - 1)] == keys
        at, low, span = at[hit], low[hit], np.arange(w.length)
        same = (words[at[:, None] + span] == index.words[w.places[low][:, None] + span]).all(1)
        at, low = at[same], low[same]
        np.add.at(cover, at, 1)
        np.subtract.at(cover, at + w.length, 1)
        pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, low], 1), axis=0)
        for doc, first in pairs.tolist():
            last = np.searchsorted(w.keys, w.keys[first], "right")
            seen.append((doc, index.item_of[w.places[first:last]]))
    runs: list[list] = [[] for _ in texts]
    items: list[list] = [[] for _ in texts]
    edges = np.flatnonzero(np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0))
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        doc = int(np.searchsorted(starts, first, "right")) - 1
        runs[doc].append({"first": first - int(starts[doc]), "last": end - 1 - int(starts[doc])})
    found: dict[int, set] = {}
    for doc, numbers in seen:
        found.setdefault(doc, set()).update(numbers.tolist())
    for doc, numbers in found.items():
        items[doc] = sorted({index.items[n] for n in numbers} - {None})
    return sizes.tolist(), runs, items


def _found(text: Column, index: WindowIndex) -> Column:
    """The struct FOUND of a text: its number of words, and what it has of the items in ``index``."""

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for start in range(0, len(batch), 500):
                texts = texts_of(pa.record_batch([batch.slice(start, 500)], names=["text"]))
                for column, values in zip(out, _scan(index, texts)):
                    column += values
            run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
            yield pa.StructArray.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.list_(run)),
                                              pa.array(out[2], pa.list_(pa.string()))], names=["n_words", "runs", "items"])

    return scan(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``passages``: what each text has of the texts of ``benchmark`` (item_id, text).

    ``passages`` holds ``n_words``; ``runs``, the first and last place of each run of words that
    lies inside an occurrence of an item's window; and ``items``, the sorted ids, as text, of the items
    whose windows occur. A window is ``window`` consecutive words of an item, or all of them if
    there are fewer. Null texts have no words, and items without words no window. Items without
    an id mark words but aren't named. A column of ``docs`` named ``passages`` is replaced.

    The windows of at most ``most_bytes`` of item texts (or one longer item) are sent to the
    tasks at once. A larger benchmark is cut into parts of that size and the documents are scanned
    once for each.
    """
    docs = docs.drop("passages")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // (most_bytes // 2)) if size > most_bytes else 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    indexes = (window_index([(r.item, r.text.encode()) for r in items.where(part == n).collect()], window) for n in range(parts))
    if parts == 1:
        return docs.withColumn("passages", _found(F.col("text"), next(indexes)))
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "documents")
    found = [written(rows.select("id", _found(F.col("row.text"), index).alias("found")), "passages") for index in indexes]
    merged = (reduce(DataFrame.union, found).groupBy("id").agg(
        F.max("found.n_words").alias("n_words"), F.flatten(F.collect_list("found.runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")))
    # Runs of different parts may overlap: each one keeps the words after those before it.
    joined = F.expr("""aggregate(array_sort(runs), cast(array() as array<struct<first: bigint, last: bigint>>), (done, run) ->
        if(size(done) > 0 and run.last <= element_at(done, -1).last, done, concat(done, array(named_struct(
            'first', if(size(done) > 0, greatest(run.first, element_at(done, -1).last + 1), run.first), 'last', run.last)))))""")
    return rows.join(merged.select("id", F.struct("n_words", joined.alias("runs"), "items").alias("passages")), "id").select(
        "row.*", "passages")


def words_found(passages: Column) -> Column:
    """How many words the runs of ``passages`` hold."""
    return F.aggregate(passages["runs"], F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist()):
        if text is not None and found:
            starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
            ends = [0] + [starts[r["last"] + 1] for r in found]
            text = b"".join(text[a:starts[r["first"]]] for a, r in zip(ends, found)) + text[ends[-1]:]
        out.append(text)
    return pa.array(out, pa.large_binary()).cast(texts.type)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without the benchmark passages in their texts, or, with ``whole``, without the documents that have any.

    A passage goes with what follows it up to the next word. Other texts stay as they are, null included.
    """
    found = find_passages(docs, benchmark, window)
    if whole:
        return found.where(F.size("passages.runs") == 0).select(docs.columns)
    cut = F.when(F.size("passages.runs") > 0, _without(F.col("text"), F.col("passages.runs"))).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(docs.columns)
