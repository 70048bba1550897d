"""Packing tokenized documents into sequences of a fixed length.

Pieces of documents are dealt to groups of bounded size. In each group, several islands
run a grouping genetic algorithm on the same pieces and hand their best packing to the
next island between epochs; the best packing of a group is kept. Pieces of one length are
interchangeable, so the search sees lengths only and the pieces are joined to it afterwards.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.tables import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Documents are tokenized in blocks of about this size: each distinct word of a block is looked up once.
BLOCK_BYTES = 16 << 20

# Byte-level models write bytes as letters: printable ones of Latin-1 as they are, the others from U+0100 on.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class _Recent:
    """What was computed for keys asked for lately, up to about twice ``most`` of them."""

    def __init__(self, most: int):
        self.most = most
        self.now: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def missing(self, keys: Iterable[bytes]) -> list[bytes]:
        """Those of ``keys`` to compute and add to ``now``, which then has all of them."""
        if len(self.now) > self.most:
            self.now, self.before = {}, self.now
        new = [k for k in keys if k not in self.now]
        if self.before:
            self.now.update([(k, self.before[k]) for k in new if k in self.before])
            new = [k for k in new if k not in self.now]
        return new


class _ChunkIds:
    """Token ids of text between white space, as packed 32-bit integers.

    The tokenizer drops white space and never joins tokens across it, so a text's ids are
    those of its chunks in order. Chunks that differ in final punctuation or in the case of
    plain letters share the work.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.chunks, self.parts = _Recent(500_000), _Recent(400_000)

    def of(self, chunks: list[bytes]) -> np.ndarray:
        """The ids of each of ``chunks``, which are distinct."""
        new = self.chunks.missing(chunks)
        bodies, ends = [], []
        for c in new:
            # The tokenizer always splits punctuation from a plain letter before it.
            body = c.rstrip(b".,;:!?")
            cut = len(body) if body[-1:].isalpha() else len(c)
            bodies.append(c[:cut].lower())
            ends.append(c[cut:])
        self._encode(self.parts.missing({*bodies, *ends}))
        parts, known = self.parts.now, self.chunks.now
        known.update(zip(new, [parts[body] + parts[end] for body, end in zip(bodies, ends)]))
        found = np.empty(len(chunks), object)
        found[:] = [known[c] for c in chunks]
        return found

    def _encode(self, parts: list[bytes], together: int = 100) -> None:
        """Encode ``parts``: words of lower-case letters by the model itself, all others by the whole tokenizer.

        Many of the others are put in one text, which is told apart again by where its tokens start.
        """
        tokenize, known, others = self.tokenizer.model.tokenize, self.parts.now, []
        for p in parts:
            word = p.decode()
            if word.isalpha() and (p.isascii() or word == unicodedata.normalize("NFC", word).lower()):
                letters = word if p.isascii() else p.decode("latin-1").translate(BYTE_LETTERS)
                known[p] = array("I", [t.id for t in tokenize(letters)]).tobytes()
            else:
                others.append(p)
        groups = [others[at:at + together] for at in range(0, len(others), together)]
        texts = [[p.decode() for p in g] for g in groups]
        for group, words, found in zip(groups, texts, self.tokenizer.encode_batch([" ".join(t) for t in texts], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.cumsum([0, *(len(w) + 1 for w in words)])
            cuts = (4 * np.searchsorted([a for a, _ in found.offsets], starts)).tolist()
            known.update((p, ids[a:b]) for p, a, b in zip(group, cuts, cuts[1:]))


@lru_cache(1)
def _chunk_ids(path: str) -> _ChunkIds:
    """The ids known so far, kept for all tasks of a Python worker."""
    return _ChunkIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: a document's ids and ``end_id``, cut where longer than ``capacity``."""

    def cut(batches):
        ids, end = _chunk_ids(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            size = -(-batch.num_rows // (1 + batch.nbytes // BLOCK_BYTES)) or 1
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
                coded = words.flatten().dictionary_encode()
                found = ids.of(coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
                places, cuts = coded.indices.to_numpy(), words.offsets.to_pylist()
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), cuts, cuts[1:]):
                    data = b"".join([*found[places[a:b]], end])
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        one = data[at:at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(one) // 4, zlib.crc32(one)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Bins:
    """Open bins by the room left in them; a bin is a list of items, which are indexes of lengths."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()):
        self.lengths, self.capacity = lengths, capacity
        self.by_room: dict[int, list[list[int]]] = {}
        for b in bins:
            self.by_room.setdefault(capacity - sum(lengths[i] for i in b), []).append(b)
        self.rooms = sorted(self.by_room)

    def put(self, items: list[int], room: int) -> None:
        if room not in self.by_room:
            self.by_room[room] = []
            insort(self.rooms, room)
        self.by_room[room].append(items)

    def fit(self, items: list[int]) -> None:
        """Put each item, in the order given, where it leaves the least room."""
        for i in items:
            size = self.lengths[i]
            at = bisect_left(self.rooms, size)
            if at == len(self.rooms):
                self.put([i], self.capacity - size)
                continue
            room = self.rooms[at]
            same = self.by_room[room]
            chosen = same.pop()
            if not same:
                del self.by_room[room], self.rooms[at]
            self.put([*chosen, i], room - size)

    def all(self) -> list[list[int]]:
        """Every bin, the fullest first."""
        return [b for room in self.rooms for b in self.by_room[room]]


def _fitness(packing: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    return -len(packing), sum(sum(lengths[i] for i in b) ** 2 for b in packing)


def _crossed(a: list[list[int]], b: list[list[int]], lengths: list[int], capacity: int, rng) -> list[list[int]]:
    """``a`` with some of the fullest bins of ``b``: bins of ``a`` that share an item with
    them are emptied, and what those held besides is fitted in again, longest first."""
    full = b[:max(1, len(b) // 2)]
    injected = [full[k] for k in rng.choice(len(full), max(1, len(full) // 8), replace=False)]
    taken = {i for one in injected for i in one}
    kept, displaced = [], []
    for one in a:
        if taken.isdisjoint(one):
            kept.append(one)
        else:
            displaced.extend(i for i in one if i not in taken)
    bins = _Bins(lengths, capacity, kept + injected)
    bins.fit(sorted(displaced))
    return bins.all()


def evolve(lengths: list[int], capacity: int, packings: list[list[list[int]]], generations: int,
           population: int, seed: int) -> list[list[int]]:
    """The best packing found of items with ``lengths``, which descend, starting from ``packings``.

    Ends early once no packing can use fewer bins.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    group = sorted(packings, key=lambda p: _fitness(p, lengths), reverse=True)
    while len(group) < population and not (group and len(group[0]) <= least):
        # The first newcomer is best-fit decreasing; the others take the items slightly out of order.
        noise = 1 + (0.1 * rng.random(len(lengths)) if group else np.zeros(len(lengths)))
        bins = _Bins(lengths, capacity)
        bins.fit(np.argsort(-np.array(lengths) * noise, kind="stable").tolist())
        group.append(bins.all())
        group.sort(key=lambda p: _fitness(p, lengths), reverse=True)
    for _ in range(generations):
        if len(group[0]) <= least:
            break
        a, b = rng.choice(len(group), 2, replace=False)
        group.append(_crossed(group[min(a, b)], group[max(a, b)], lengths, capacity, rng))
        group = sorted(group, key=lambda p: _fitness(p, lengths), reverse=True)[:population]
    return group[0]


def pack(pieces: DataFrame, capacity: int, group_size: int = 8_000, islands: int = 3, epochs: int = 2,
         generations: int = 12, population: int = 4) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in that sequence.

    Needs a column ``length`` from 1 to ``capacity``; other columns are kept. Full pieces
    are sequences of their own. No rows give no rows.
    """
    keyed = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    open_ones = keyed.where(F.col("length") < capacity)
    groups = max(1, -(-open_ones.count() // group_size))
    dealt = open_ones.withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(groups)))

    def epoch(number: int):
        def run(frames):
            for pdf in frames:
                out = []
                for row in pdf.itertuples():
                    lengths = row.lengths.tolist()
                    known = [_unpacked(p) for p in (row.best, row.immigrant) if p is not None]
                    best = evolve(lengths, capacity, known, generations, population,
                                  row.group * 1000 + row.island * 10 + number)
                    out.append((row.group, row.island, lengths, _packed(best), len(best)))
                yield pd.DataFrame(out, columns=["group", "island", "lengths", "best", "n_bins"])
        return run

    state = (dealt.groupBy(F.col("_group").alias("group"))
             .agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("best", F.lit(None).cast("binary")).withColumn("immigrant", F.lit(None).cast("binary")))
    for number in range(epochs):
        state = written(state.repartition("group", "island").mapInPandas(
            epoch(number), "group long, island int, lengths array<long>, best binary, n_bins long"), "islands")
        if number + 1 == epochs:
            break
        elite = state.select("group", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                             F.col("best").alias("immigrant"))
        state = state.join(elite, ["group", "island"])

    def places(frames):
        for pdf in frames:
            for row in pdf.itertuples():
                rows = [(i, b, int(o)) for b, one in enumerate(_unpacked(row.best))
                        for i, o in zip(one, np.cumsum([0, *(row.lengths[i] for i in one[:-1])]))]
                yield pd.DataFrame(rows, columns=["_item", "_bin", "offset"]).assign(_group=row.group)

    slots = (state.groupBy("group").agg(F.min_by(F.struct("best", "lengths"), F.struct("n_bins", "island")).alias("p"))
             .select("group", "p.best", "p.lengths")
             .mapInPandas(places, "_item long, _bin long, offset long, _group long"))
    order = Window.partitionBy("_group").orderBy(F.desc("length"), "_piece")
    packed = (dealt.withColumn("_item", (F.row_number().over(order) - 1).cast("long"))
              .join(slots, ["_group", "_item"])
              .withColumn("sequence_id", F.shiftleft(F.col("_group") + 1, 32) + F.col("_bin")))
    full = keyed.where(F.col("length") >= capacity).select(
        *pieces.columns, (-F.col("_piece") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select(*pieces.columns, "sequence_id", "offset").unionByName(full)


def _packed(bins: list[list[int]]) -> bytes:
    """The bins one after another, each item as a 32-bit integer; negative ones end a bin."""
    return np.array([~i if k == len(b) - 1 else i for b in bins for k, i in enumerate(b)], "<i4").tobytes()


def _unpacked(data: bytes) -> list[list[int]]:
    flat = np.frombuffer(data, "<i4")
    ends = np.flatnonzero(flat < 0) + 1
    return [b.tolist() for b in np.split(np.where(flat < 0, ~flat, flat), ends[:-1])]
