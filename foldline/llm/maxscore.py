"""Exact top-k search by inner product, with MaxScore pruning.

A query's terms are its components; the posting list of a term is that component of every
candidate. Each contribution has a lower and an upper bound, so a term can lift a score by
their distance at most. Terms that even together can't lift a candidate over the k-th best
score are non-essential. The essential postings are traversed in full; the others are probed
only for candidates that can still compete. Queries and candidates are cut into blocks of
bounded size, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.lattice import as_matrix
from foldline.llm.tables import written

BATCH = 128


def best_of_block(queries: np.ndarray, query_rows: np.ndarray, postings: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its ``k`` best candidates, ties to the smaller id.

    ``postings`` has a row per term and a column per candidate; a candidate whose row number
    is the query's own is left out. All numbers must be whole, so that sums are exact.
    """
    low, high = postings.min(1), postings.max(1)
    lift = np.abs(queries) * (high - low)
    order = np.argsort(-lift.mean(0))
    base = np.minimum(queries * low, queries * high).sum(1)
    # What the terms from each place on can add, at most, to a score that has the lowest of them.
    rest = np.hstack([np.cumsum(lift[:, order][:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1))])
    lowest = np.minimum(queries * low, queries * high)[:, order]
    left_low = np.hstack([np.cumsum(lowest[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1))])
    sample = min(postings.shape[1], max(2048, 4 * k))
    first = queries @ postings[:, :sample]
    first[query_rows[:, None] == rows[None, :sample]] = -np.inf
    bar = np.partition(first, sample - k, axis=1)[:, sample - k] if sample > k else np.full(len(queries), -np.inf)
    essential = min(len(order), max(1, int((rest >= (bar - base)[:, None]).sum(1).max())))
    head, tail = order[:essential], order[essential:]
    scores = queries[:, head] @ postings[head]
    competing = scores + (left_low + rest)[:, [essential]] >= bar[:, None]
    competing &= query_rows[:, None] != rows[None]
    out = []
    for q, alive in enumerate(competing):
        at = np.flatnonzero(alive)
        score = scores[q, at]
        for start in range(0, len(tail), 8):
            terms = tail[start:start + 8]
            score = score + queries[q, terms] @ postings[np.ix_(terms, at)]
            place = essential + min(start + 8, len(tail))
            keep = score + left_low[q, place] + rest[q, place] >= bar[q]
            at, score = at[keep], score[keep]
        if len(at) > k:
            least = np.partition(score, len(at) - k)[len(at) - k]
            at, score = at[score >= least], score[score >= least]
        best = np.lexsort((ids[at], -score))[:k]
        out.append((at[best], score[best]))
    return out


def top_matches(vectors: DataFrame, is_query: str, k: int, query_block: int = 8_192, row_block: int = 32_768) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each query row.

    ``vectors`` has vec_id and ``terms``, an array of whole numbers; a null array takes no part and
    shorter ones are filled up with 0. ``is_query`` is a condition on vec_id. Ties go to the
    smaller vec_id. A row isn't its own match; rows that share a vec_id are separate.
    """
    rows = written(vectors.where("terms is not null and vec_id is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    blocks, groups = max(1, -(-n_rows // row_block)), max(1, -(-n_queries // query_block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            q, v = as_matrix(left["terms"]), as_matrix(right["terms"])
            width = max(q.shape[1], v.shape[1])
            q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
            postings, ids, numbers = np.ascontiguousarray(v.T), right["vec_id"].to_numpy(), right["row"].to_numpy()
            query_ids, query_rows = left["vec_id"].to_numpy(), left["row"].to_numpy()
            for start in range(0, len(q), BATCH):
                part = slice(start, start + BATCH)
                for n, (at, score) in enumerate(best_of_block(q[part], query_rows[part], postings, numbers, ids, k), start):
                    out.append((np.full(len(at), query_rows[n]), np.full(len(at), query_ids[n]), ids[at], numbers[at], score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["asked", "query_id", "vec_id", "row", "score"])

    found = asked.groupBy("group", "block").cogroup(dealt.groupBy("group", "block")).applyInArrow(
        search, "asked long, query_id long, vec_id long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
