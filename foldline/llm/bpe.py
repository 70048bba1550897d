"""Byte-level BPE encoding and decoding.

Texts are gathered into blocks. The distinct pre-tokens of a block are encoded together: each
step merges, in every pre-token at once, the first of the adjacent pairs whose merged token has
the lowest rank. Long pre-tokens, which would take many steps, keep their pairs in a heap.
Decoding concatenates the byte pieces of the ids. The encoded pre-tokens are then put together
for each text.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldline.llm.pretokens import PATTERN, chunks, read_ranks, text_blocks

NO_MERGE = 2**31 - 1
# Pre-tokens of more bytes are merged one by one.
LONG = 64
# Pre-tokens that are merged together: few enough for their arrays to stay in the processor's cache.
TOGETHER = 8_000
# Text of a block. Larger ones share more pre-tokens and take more memory.
BLOCK_BYTES = 12 << 20


def merge_table(ranks: dict[bytes, int], seed: int = 0) -> dict[str, np.ndarray]:
    """The rank map over pairs of tokens, for lookup by position.

    The pair (a, b) merges into ``merged[start[a] + b]`` if ``owner`` is a at that place. The
    id after the last one has no pairs.
    """
    by_left: dict[int, list[tuple[int, int]]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                by_left.setdefault(a, []).append((b, rank))
    n = max(ranks.values()) + 1
    room = 4 * sum(map(len, by_left.values())) + 16
    owner, merged = np.full(room + n + 1, -1, np.int32), np.zeros(room + n + 1, np.int32)
    start, rng = np.zeros(n + 1, np.int32), np.random.default_rng(seed)
    for a, pairs in sorted(by_left.items(), key=lambda item: -len(item[1])):
        right = np.array([b for b, _ in pairs])
        while (owner[right + (at := int(rng.integers(room)))] >= 0).any():
            pass
        start[a] = at
        owner[right + at], merged[right + at] = a, [r for _, r in pairs]
    return {"start": start, "owner": owner, "merged": merged}


class Merges:
    """Ranked merges of byte strings, and the bytes of each id."""

    def __init__(self, ranks: dict[bytes, int], table: dict[str, np.ndarray]):
        self.ranks = ranks
        self.start, self.owner, self.merged = table["start"], table["owner"], table["merged"]
        self.mark = len(self.start) - 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = [b""] * self.mark
        self.names = [str(i) for i in range(self.mark)]
        for token, rank in ranks.items():
            self.pieces[rank] = token

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merged token."""
        at = self.start[a] + b
        return np.where(self.owner[at] == a, self.merged[at], NO_MERGE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word. One that is a token itself has that id, whatever its merges give."""
        out = [None if (rank := self.ranks.get(w)) is None else [rank] for w in words]
        order = sorted((i for i, ids in enumerate(out) if ids is None), key=lambda i: len(words[i]))
        short = [i for i in order if len(words[i]) <= LONG]
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            for i, ids in zip(part, self._together([words[i] for i in part])):
                out[i] = ids
        for i in order[len(short):]:
            out[i] = self._alone(words[i])
        return out

    def _together(self, words: list[bytes]) -> list[list[int]]:
        """The ids of words of similar length, one to a row of an array; a mark that never merges fills it up."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max()) + 1
        ids = np.full((len(words), width), self.mark, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        done, rows = ids, np.arange(len(words))
        pairs = self.ranks_of(ids[:, :-1], ids[:, 1:])
        places = np.arange(width)
        while True:
            at = pairs.argmin(axis=1)
            lowest = pairs[np.arange(len(at)), at]
            go = lowest < NO_MERGE
            if not go.all():
                done[rows[~go], :ids.shape[1]] = ids[~go]
                done[rows[~go], ids.shape[1]:] = self.mark
                rows, ids, pairs, at, lowest = rows[go], ids[go], pairs[go], at[go], lowest[go]
            if not len(rows):
                break
            # Each row gets shorter by one id: what follows the merged pair moves up.
            n, width = np.arange(len(rows)), ids.shape[1] - 1
            later = places[:width] > at[:, None]
            ids = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[n, at] = lowest
            pairs = np.where(later[:, :-1], pairs[:, 1:], pairs[:, :-1])
            for changed in (at, np.maximum(at - 1, 0)):
                pairs[n, changed] = self.ranks_of(ids[n, changed], ids[n, changed + 1])
        left = (done != self.mark).sum(axis=1).tolist()
        return [row[:size] for row, size in zip(done.tolist(), left)]

    def _alone(self, word: bytes) -> list[int]:
        """The ids of one word, in time that hardly grows faster than its length."""
        start, owner, merged = self.start, self.owner, self.merged
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self.ranks_of(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i), int(ids[i]), int(ids[i + 1])) for i in np.flatnonzero(first < NO_MERGE)]
        heapq.heapify(heap)
        ids = ids.tolist()
        following, previous = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            # Of pairs that have changed since, another entry tells.
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = rank, -1
            k = following[i] = following[j]
            if k < len(ids):
                previous[k] = i
            for left, right in ((previous[i], i), (i, k)):
                if left >= 0 and right < len(ids):
                    at = start[ids[left]] + ids[right]
                    if owner[at] == ids[left]:
                        heapq.heappush(heap, (int(merged[at]), left, ids[left], ids[right]))
        return [t for t in ids if t >= 0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.pieces[i] for i in ids])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each row's (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The digests are of the decimal ids joined by commas, and of the bytes that the ids decode
    to. A null text counts as empty: no ids. Special tokens are ordinary text.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def digested(batches):
        merges = Merges(*shared.value)
        for batch in batches:
            for doc_ids, texts in text_blocks(batch, BLOCK_BYTES):
                encoded = _Chunks(merges, set().union(*map(chunks, texts)))
                out = []
                for doc_id, text in zip(doc_ids, texts):
                    parts = [encoded[c] for c in chunks(text)]
                    ids = ",".join([p[0] for p in parts])
                    out.append((doc_id, ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                                hashlib.sha256(b"".join([p[1] for p in parts])).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


class _Chunks(dict):
    """Ids, as text, and decoded bytes by chunk, put together from those of its pre-tokens."""

    def __init__(self, merges: Merges, parts: set[str]):
        split = {c: words for c in parts if (words := PATTERN.findall(c)) != [c]}
        words = list((parts - split.keys()).union(*split.values()))
        for word, ids in zip(words, merges.encode([w.encode() for w in words])):
            self[word] = (",".join([merges.names[i] for i in ids]), merges.decode(ids))
        for chunk, own in split.items():
            found = [self[w] for w in own]
            self[chunk] = (",".join([f[0] for f in found]), b"".join([f[1] for f in found]))
