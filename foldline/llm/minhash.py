"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Each document's shingle hashes fall into buckets; a bucket keeps its smallest hash as a
leading-zero count and a few mantissa bits. Bands of these registers find candidates, an
estimate from all registers drops most wrong ones, and the full shingle sets decide.

Documents with equal sets are handled as one. Within a band only links that can join two
components matter, so a large group of copies is compared with a few of its members, not
in all pairs; the last step compares all that are still apart, inside the tasks, and emits
only links that join components, so none of them is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.components import connected_components, spanning
from foldline.llm.tables import written
from foldline.llm.text import PRIME, gram_hashes, mixed, texts_of, word_hashes

BANDS, ROWS = 24, 4
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
EMPTY = 0xFFFF


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lowered.

    A shorter text counts as one run; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(found), min(words, len(found))))


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """For each bucket, the smallest hash in it as leading zeros and mantissa; EMPTY without one."""
    least = np.full(BUCKETS, 1 << 48, np.uint64)
    np.minimum.at(least, (shingles % np.uint64(BUCKETS)).astype(np.intp), shingles >> np.uint64(16))
    mantissa, exponent = np.frexp(least.astype(np.float64))
    packed = ((48 - exponent) << MANTISSA_BITS) + ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    return np.where(least == 1 << 48, EMPTY, packed).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A key for each band of registers; an empty register borrows from the next one that is not."""
    used = np.flatnonzero(registers != EMPTY)
    if not len(used):
        return np.empty(0, np.int64)
    after = used[np.searchsorted(used, np.arange(BUCKETS)) % len(used)]
    bands = registers[after].astype(np.uint16).reshape(BANDS, ROWS).view(np.uint64).ravel()
    return np.unique(mixed(bands + PRIME * np.arange(1, BANDS + 1, dtype=np.uint64))).view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                s = shingle_set(text, words)
                r = registers_of(s)
                rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), r.tobytes(), band_keys(r)))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_shingles", "set_key", "registers", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            found = [shingle_set(t, words).view(np.int64) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def may_reach(least: float):
    """Whether two register columns allow a Jaccard similarity of ``least``.

    Registers can agree by chance; that share is taken off the estimate. Five standard
    deviations are allowed for, which few shared buckets make wide.
    """

    @F.pandas_udf("boolean")
    def decided(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint16).reshape(-1, BUCKETS) for c in (a, b))
        used = np.maximum(((x != EMPTY) | (y != EMPTY)).sum(1), 1)
        equal = ((x == y) & (x != EMPTY)).sum(1) / used
        chance = 2.0 ** -MANTISSA_BITS
        estimate = (equal - chance) / (1 - chance)
        return pd.Series(estimate >= least - 5 * np.sqrt(least * (1 - least) / used))

    return decided


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, star_rounds: int = 2) -> DataFrame:
    """Each row's (doc_id, n_shingles, component_id, kept).

    Documents are linked if their shingle sets (see ``shingle_set``) share at least
    ``percent`` hundredths of their union. ``component_id`` is the smallest doc_id reached by
    links and ``kept`` marks that document. Null and empty texts are linked with nothing; rows
    with one doc_id count as one document; a null doc_id is its own null component and is kept.
    """
    sketches = written(_sketched(docs, words), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last"))
    single = (linkable.join(classes.select("id", F.col("set_key").alias("of")),
                            (F.col("doc_id") == F.col("id")) & (F.col("set_key") == F.col("of")), "left_semi")
              .dropDuplicates(["doc_id", "set_key"]))
    bands = single.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = written(bands.join(shared.select("band"), "band").distinct(), "bands")
    ids = shared.select(F.col("id").alias("doc_id")).distinct()
    registers = single.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "registers")
    sets = written(_sets(docs.join(ids, "doc_id", "left_semi"), words), "sets")

    # Classes that hold the same doc_id twice, or several documents, are links without a comparison.
    links = (linkable.join(classes.where("id < last"), "set_key").where("doc_id > id")
             .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    near = None
    for number in range(star_rounds + 1):
        if near is None:
            labelled = shared.withColumn("component", F.col("id"))
        else:
            labelled = (shared.join(connected_components(near), "id", "left")
                        .withColumn("component", F.coalesce("component", "id")))
        apart = labelled.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(number))).alias("centre"))
        apart = labelled.join(apart.where("low < high"), "band")
        if number < star_rounds:
            pairs = apart.where("component != centre.component").select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
            found = _confirmed(pairs.distinct(), registers, sets, percent)
        else:
            found = _joining(apart.select("band", "id", "component"), sets, percent)
        near = written(found if near is None else near.union(found), "links")

    reached = connected_components(near.union(links))
    return (sketches.join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirmed(pairs: DataFrame, registers: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    likely = (pairs.join(registers.select(F.col("id").alias("a"), F.col("registers").alias("ra")), "a")
              .join(registers.select(F.col("id").alias("b"), F.col("registers").alias("rb")), "b")
              .where(may_reach(percent / 100)("ra", "rb")).select("a", "b"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b").distinct())


def _joining(apart: DataFrame, sets: DataFrame, percent: int, most_rows: int = 1500, most_shingles: int = 2_000_000) -> DataFrame:
    """Links between the components that meet in a band, enough of them to join what is linked.

    All members of a band are compared. A large band is cut into parts of bounded size, and
    each task compares two of them, so only the links found leave it.
    """
    sized = written(apart.join(sets.select(F.col("doc_id").alias("id"), "shingles"), "id"), "apart")
    parts = sized.groupBy("band").agg(F.greatest(
        F.ceil(F.count("*") / most_rows), F.ceil(F.sum(F.size("shingles")) / most_shingles)).cast("int").alias("parts"))
    dealt = (sized.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                     "id", "component", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        ids, component = table["id"].to_numpy(), np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        i, j = np.nonzero(np.triu(linked_pairs(table["shingles"].to_pylist(), percent), 1))
        links = spanning(i, j, component)
        return pa.table({"a": pa.array(ids[[i for i, _ in links]], pa.int64()), "b": pa.array(ids[[j for _, j in links]], pa.int64())})

    return dealt.groupBy("band", "one", "two").applyInArrow(compare, "a long, b long")


def linked_pairs(sets: list[list[int]], percent: int) -> np.ndarray:
    """A matrix: which of the sets share at least ``percent`` hundredths of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate([np.asarray(s, np.int64) for s in sets]), return_inverse=True, return_counts=True)
    # What only one set holds adds nothing to an intersection.
    common = np.flatnonzero(count > 1)
    number = np.full(len(count), -1)
    number[common] = np.arange(len(common))
    owner, column = owner[number[column] >= 0], number[column[number[column] >= 0]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(common), 2048):
        lo, hi = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        both += has @ has.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
