"""Hard negatives: rows of other labels that score almost as high as an anchor's own positives.

Both searches are threshold joins by inner product. Of every candidate, the leading dimensions
that can't lift it to the threshold, by their norm, are left out of the inverted index. The
partial scores of the rest are added up, candidates whose remaining norms are too small are
pruned, and the left-out dimensions are added for those that stay. The threshold starts high and is
lowered for the anchors whose windows of wanted scores aren't full yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.lattice import as_matrix
from foldline.llm.tables import written

STEP = 8
BATCH = 128
FOUND = "anchor long, place int, row long, vec_id long, score long"
ANY = 2**62


def leading_norms(vectors: np.ndarray) -> np.ndarray:
    """For each row, the norm of its first 0, STEP, 2 * STEP ... dimensions."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.hstack([np.zeros((len(vectors), 1)), np.cumsum(squares, axis=1)]))


def matches(queries: np.ndarray, norms: np.ndarray, least: np.ndarray, rows: np.ndarray, row_norms: np.ndarray,
            allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of the allowed rows that score at least its ``least``.

    All numbers must be whole, so that sums are exact.
    """
    # Even the best query can't bring a row to the threshold with these leading dimensions alone.
    omitted = (row_norms * norms.max(0) < least.min()).sum(1) - 1 if least.min() > 0 else np.zeros(len(rows), int)
    order = np.argsort(omitted, kind="stable")
    omitted, indexed = omitted[order], rows[order]
    scores = np.zeros((len(queries), len(rows)), rows.dtype)
    parts = [slice(at, at + STEP) for at in range(0, rows.shape[1], STEP)]
    for n, part in enumerate(parts):
        postings = np.searchsorted(omitted, n, "right")
        scores[:, :postings] += queries[:, part] @ indexed[:postings, part].T
    reach = norms[:, omitted] * row_norms[order, omitted]
    # Scores are whole, so half a point makes up for rounded norms.
    competing = (scores + reach >= least[:, None] - 0.5) & allowed[:, order]
    out = []
    for q, alive in enumerate(competing):
        at = np.flatnonzero(alive)
        score = scores[q, at]
        for n in range(omitted[at].max(initial=0) - 1, -1, -1):
            late = omitted[at] > n
            score[late] += indexed[at[late], parts[n]] @ queries[q, parts[n]]
            left = np.minimum(omitted[at], n)
            stay = score + norms[q, left] * row_norms[order[at], left] >= least[q] - 0.5
            at, score = at[stay], score[stay]
        sure = score >= least[q]
        out.append((order[at[sure]], score[sure].astype(np.int64)))
    return out


def fill_windows(queries: np.ndarray, windows: list[np.ndarray], rows: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
                 k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each query and each of its windows (lowest, highest score), the ``k`` best rows inside: places and scores."""
    norms, row_norms = leading_norms(queries), leading_norms(rows)
    best = norms[:, -1] * row_norms[:, -1].max(initial=0)
    low = np.maximum([w[:, 0].min(initial=ANY) for w in windows], -best - 1)
    high = np.minimum([w[:, 1].max(initial=-ANY) for w in windows], best)
    out: list = [[(np.empty(0, int), np.empty(0, np.int64))] * len(w) for w in windows]
    unfilled = np.flatnonzero(low <= high)
    for share in (0.8, 0.5, 0.0):
        if not len(unfilled):
            break
        now, least = unfilled, (low + share * (high - low))[unfilled]
        unfilled = []
        for q, (at, score), bar in zip(now, matches(queries[now], norms[now], least, rows, row_norms, allowed[now]), least):
            ranked = np.lexsort((at, ids[at], -score))
            at, score = at[ranked], score[ranked]
            for n, (lowest, highest) in enumerate(windows[q].tolist()):
                first = np.searchsorted(-score, -highest)
                end = min(first + k, np.searchsorted(-score, -lowest, "right"))
                out[q][n] = (at[first:end], score[first:end])
                if end - first < k and bar > lowest and share:
                    unfilled.append(q)
        unfilled = np.unique(np.array(unfilled, int))
    return out


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, anchor_block: int, row_block: int) -> DataFrame:
    """For each window of each of ``anchors`` (row, terms, label, windows), the ``k`` best rows in it.

    Anchors and rows are dealt into blocks, every pair of blocks is searched by one task, and the best
    of all blocks are merged.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    blocks, groups = max(1, -(-n_rows // row_block)), max(1, -(-n_anchors // anchor_block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            q, v = as_matrix(left["terms"]), as_matrix(right["terms"])
            width = max(q.shape[1], v.shape[1], 1)
            q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
            if np.linalg.norm(q, axis=1).max() * np.linalg.norm(v, axis=1).max() < 2**24:
                q, v = q.astype(np.float32), v.astype(np.float32)  # still exact, and twice as fast
            numbers, ids, labels = (right[c].to_numpy() for c in ("row", "vec_id", "code"))
            anchor, label = left["row"].to_numpy(), left["code"].to_numpy()
            windows = [np.array(w, np.int64).reshape(-1, 2) for w in left["windows"].to_pylist()]
            for start in range(0, len(q), BATCH):
                part = slice(start, start + BATCH)
                allowed = ((label[part, None] == labels) == same_label) & (anchor[part, None] != numbers)
                for a, found in zip(anchor[part], fill_windows(q[part], windows[part], v, allowed, ids, k)):
                    for place, (at, score) in enumerate(found):
                        out.append((np.full(len(at), a), np.full(len(at), place), numbers[at], ids[at], score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 5
        return pa.table([pa.array(c, pa.int32() if n == "place" else pa.int64()) for c, n in zip(columns, ("anchor", "place", "row", "vec_id", "score"))],
                        names=["anchor", "place", "row", "vec_id", "score"])

    found = asked.groupBy("group", "block").cogroup(dealt.groupBy("group", "block")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   anchor_block: int = 8_192, row_block: int = 32_768) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors' best positives.

    ``vectors`` has vec_id, label and ``terms``, an array of whole numbers; rows with a null among the three take
    no part, and shorter arrays are filled up with 0. ``is_anchor`` is a condition on vec_id. Scores are inner
    products with the anchor; higher ones come first, then smaller vec_ids. An anchor's positives are its
    ``positives`` best other rows of its label. For each, the best ``negatives`` rows of other labels are
    returned that score at most as high, and at least ``least_percent`` of it. Rows that share a
    vec_id are separate.
    """
    rows = written(vectors.where("terms is not null and vec_id is not null and label is not null").select(
        "vec_id", "terms", F.xxhash64("label").alias("code"), F.monotonically_increasing_id().alias("row")), "vectors")
    anchors = rows.where(is_anchor)
    whole = F.array(F.array(F.lit(-ANY), F.lit(ANY)))
    best = written(_search(rows, anchors.withColumn("windows", whole), True, positives, anchor_block, row_block), "positives")
    ranked = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    windows = F.transform("positives", lambda p: F.array(
        F.ceil(p["score"].cast("decimal(20,0)") * least_percent / 100).cast("long"), p["score"]))
    asked = written(anchors.join(ranked.select(F.col("anchor").alias("row"), windows.alias("windows")), "row"), "anchors")
    found = _search(rows, asked, False, negatives, anchor_block, row_block)
    return (found.select("anchor", (F.col("place") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best.select("anchor", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "nth"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
