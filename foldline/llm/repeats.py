"""Removal of passages that repeat across or within documents, by anchors and windows.

Winnowing picks anchors: in every window of ``window`` words, the run of SEED words with
the smallest hash. Equal windows have equal anchors at the same place, so a window can only
repeat where its anchor does. Each window whose anchor occurs in more than one block of
documents is looked up by its own hash; windows within a block are compared there. The
union of the windows that start earlier elsewhere is the maximal repeat, and it is cut from
every place but the first.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from foldline.llm.blocks import QUESTION, answered, in_blocks, picked, questions
from foldline.llm.text import gram_hashes, texts_of, word_hashes

SEED = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class _Words:
    """The words of a block's documents in order of doc_id, end to end, and the windows over them."""

    def __init__(self, table: pa.Table, window: int):
        self.texts = texts_of(table)
        last = (1 << 62) + (table["_block"][0].as_py() if table.num_rows else 0)
        ids = [last if i is None else i for i in table["doc_id"].to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda k: (ids[k], self.texts[k]))
        words = [self.texts[k].split() for k in self.order]
        self.counts = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(self.counts)
        self.hashes = word_hashes([w for one in words for w in one])
        # A window may start wherever its document has enough words left.
        left = np.repeat(ends, self.counts) - np.arange(len(self.hashes))
        self.starts = np.flatnonzero(left >= window)
        self.windows = gram_hashes(self.hashes, window)[self.starts]
        self.documents = np.repeat(np.array([ids[k] for k in self.order], np.int64), self.counts)[self.starts]
        seeds = gram_hashes(self.hashes, SEED)
        anchors = seeds[self.starts]
        for j in range(1, window - SEED + 1):
            np.minimum(anchors, seeds[self.starts + j], out=anchors)
        self.anchors = anchors


def cut_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated words cut from ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words of its document that also start
    earlier: in a document with a smaller doc_id, or further up in the same one. All windows
    are judged on the texts as given. White space stays with the word before it; a text
    that repeats nothing is unchanged, null included. Rows with one doc_id are ordered by
    text; rows without doc_id come last. Columns of ``docs`` named like the two counts are replaced.
    """
    if window < SEED:
        raise ValueError(f"window must be at least {SEED} words")
    docs = docs.drop("n_words", "n_removed")
    blocked, buckets = in_blocks(docs)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    names = docs.columns

    def ask_anchors(table: pa.Table) -> pa.Table:
        return questions(table["_block"][0].as_py(), np.unique(_Words(table, window).anchors), buckets)

    def elsewhere(group: np.ndarray, n: int, extra: bytes) -> np.ndarray:
        return np.bincount(group, minlength=n)[group] > 1

    def ask_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return questions(0, np.empty(0, np.uint64), buckets)
        words = _Words(table, window)
        at = np.flatnonzero(np.isin(words.anchors, picked(shared)))
        keys, first = np.unique(words.windows[at], return_index=True)
        return questions(table["_block"][0].as_py(), keys, buckets, words.documents[at[first]])

    def has_earlier(group: np.ndarray, n: int, extra: bytes) -> np.ndarray:
        document = np.frombuffer(extra, np.int64)
        first = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(first, group, document)
        return document > first[group]

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words = _Words(table, window)
        again = np.ones(len(words.windows), bool)
        again[np.unique(words.windows, return_index=True)[1]] = False
        repeat = words.starts[again | np.isin(words.windows, picked(earlier))]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, repeat, 1)
        np.subtract.at(cover, repeat + window, 1)
        removed = np.cumsum(cover[:-1]) > 0
        texts, gone = table["text"].to_pylist(), [0] * table.num_rows
        n_words = [0] * table.num_rows
        at = 0
        for k, n in zip(words.order, words.counts.tolist()):
            mask = removed[at:at + n]
            n_words[k], gone[k] = n, int(mask.sum())
            if gone[k]:
                texts[k] = _without(words.texts[k], mask).decode()
            at += n
        columns = [pa.array(texts, table["text"].type) if c == "text" else table[c] for c in names]
        return pa.table([*columns, pa.array(n_words, pa.int64()), pa.array(gone, pa.int64())],
                        names=[*names, "n_words", "n_removed"])

    plain = blocked.select("doc_id", "text", "_block").groupBy("_block")
    shared = answered(plain.applyInArrow(ask_anchors, QUESTION), elsewhere, pick=True)
    windows = plain.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, QUESTION)
    earlier = answered(windows, has_earlier, pick=True)
    return blocked.groupBy("_block").cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the marked words and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    kept = [text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(kept)
