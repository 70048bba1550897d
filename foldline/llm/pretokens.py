"""Pre-tokens: the units that a byte-level tokenizer encodes one by one."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import regex

# The split pattern that byte-level rank files are used with; \s in it means Unicode white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PATTERN = regex.compile(SPLIT)
INNER_SPACE = re.compile(r"\s \s")


def chunks(text: str) -> list[str]:
    """Parts of ``text`` that can be split into pre-tokens apart from each other.

    Cutting before single spaces is safe and gives parts that repeat often; a space amid
    other white space belongs to a longer pre-token, so such texts are split at once.
    """
    if INNER_SPACE.search(text):
        return PATTERN.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + c for c in rest)] if first else [" " + c for c in rest]


def text_blocks(batch: pa.RecordBatch, most_bytes: int = 6 << 20) -> Iterator[tuple[list, list[str]]]:
    """The doc_ids and texts of a batch (null: empty), in groups of about ``most_bytes``.

    A larger group shares more pre-tokens, but all of it is in memory several times over.
    """
    ids, texts, size = [], [], 0
    for start in range(0, batch.num_rows, 100):
        part = batch.slice(start, 100)
        ids += part.column("doc_id").to_pylist()
        texts += [t or "" for t in part.column("text").to_pylist()]
        size += part.column("text").nbytes
        if size >= most_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
