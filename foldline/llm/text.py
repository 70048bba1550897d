"""Words, word hashes and fold marks shared by the text operators.

A word is a run of characters other than space and the control characters
tab to carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = np.uint64(0x9E3779B97F4A7C15)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in batch.column(name).cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of combined hashes, so that any slice of them can serve as a key."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive hashes, in order; none if there are fewer."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    m = len(hashes) - n + 1
    out = hashes[:m].copy()
    for j in range(1, n):
        out *= PRIME
        out += hashes[j:j + m]
    return mixed(out)


def id_remainder(doc_id: str, modulus: int) -> Column:
    """The CRC-32 of a document's id, written in decimal, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(-1)).cast("int")
