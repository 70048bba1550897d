"""Blocks of documents that ask a question about each of their keys.

Counting n-grams one row per key is slow. Instead, documents are grouped into blocks of a
few MB; a block sends its distinct keys, packed and dealt into buckets by key, and each
bucket answers every block that asked, key by key in the order sent. A key that is frequent
everywhere is sent once a block, so no bucket grows hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20
QUESTION = "bucket long, block long, keys binary, extra binary"
ANSWER = "block long, bucket long, answer binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a column ``_block``, and the number of buckets for their keys.

    Rows of one doc_id share a block; rows without one are dealt by their text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(32, -(-size // BLOCK_BYTES))
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    return docs.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks))), max(32, -(-size // BUCKET_BYTES))


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the rows that lie together in ``docs``: (block, rows), one row each, compressed.

    The numbers are only good for one run, so write the blocks before using them twice.
    """

    def packed(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(parts).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                          names=["block", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                parts.append(batch.slice(start, 100))
                size += parts[-1].nbytes
                if size >= BLOCK_BYTES:
                    yield packed(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield packed(number, parts)

    return docs.mapInArrow(run, "block long, rows binary")


def unpacked(rows: bytes) -> pa.Table:
    """The rows of one of the ``packed_blocks``."""
    return pa.ipc.open_stream(rows).read_all()


def squeezed(values: np.ndarray) -> bytes:
    """An array in few bytes: those of equal weight side by side, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def restored(data: bytes, kind: type) -> np.ndarray:
    """The array that was ``squeezed``."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """For each bucket, the places in ``keys`` of the keys that belong to it."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def questions(block: int, keys: np.ndarray, buckets: int, extra: np.ndarray | None = None) -> pa.Table:
    """One row per bucket that any of ``keys`` (distinct) belongs to; ``extra`` goes with the keys."""
    rows = [(b, block, keys[at].tobytes(), None if extra is None else extra[at].tobytes())
            for b, at in enumerate(by_bucket(keys, buckets)) if len(at)]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["bucket", "block", "keys", "extra"])


def answered(asked: DataFrame, answer: Callable[[np.ndarray, int, bytes], np.ndarray], pick: bool = False) -> DataFrame:
    """The answers to ``questions``, by block.

    ``answer(group, n, extra)`` gets, for all keys of a bucket, the number of its distinct
    key (equal keys share one), how many distinct ones there are, and the extra bytes; it
    returns one value per key. With ``pick`` the values are true or false, and a block gets
    back those of its keys for which they are true.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
        values = answer(group, len(distinct), b"".join(e or b"" for e in table["extra"].to_pylist()))
        parts = np.split(values, np.cumsum([len(k) for k in keys])[:-1])
        if pick:
            parts = [k[p] for k, p in zip(keys, parts)]
        return pa.table([table["block"], table["bucket"], pa.array([p.tobytes() for p in parts], pa.binary())],
                        names=["block", "bucket", "answer"])

    return asked.groupBy("bucket").applyInArrow(run, ANSWER)


def picked(answers: pa.Table) -> np.ndarray:
    """The keys a block got back."""
    return np.frombuffer(b"".join(answers["answer"].to_pylist()), np.uint64)


def in_order(keys: np.ndarray, buckets: int, answers: pa.Table, kind: type) -> np.ndarray:
    """The answers a block got, one for each of the ``keys`` it sent."""
    out = np.zeros(len(keys), kind)
    places = by_bucket(keys, buckets)
    for bucket, data in zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist()):
        out[places[bucket]] = np.frombuffer(data, kind)
    return out
