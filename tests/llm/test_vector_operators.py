"""Vector operators against brute-force versions on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from foldline.llm.lattice import cell_keys, near_duplicate_vectors
from foldline.llm.maxscore import top_matches


def test_top_matches_equal_those_of_all_scores(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-6, 7, (3000, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None)]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    found = {}
    for r in top_matches(table, "vec_id % 100 = 0", k=7, query_block=10, row_block=900).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 100))
    for query, best in found.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:7]
        assert best == {k: (i, scores[i]) for k, i in enumerate(order, 1)}


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "vec_id long, terms array<long>")
    assert [tuple(r) for r in top_matches(table, "vec_id = 0", k=20).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert top_matches(table.limit(0), "vec_id = 0", k=20).count() == 0


def test_vector_groups_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((20, 32))
    near = centres[draw.integers(0, 20, 300)] + 0.2 * draw.standard_normal((300, 32))
    vectors = np.vstack([near, near[:9], 2 * near[:4], np.zeros((1, 32))])
    labels = [int(i) for i in draw.integers(0, 2, len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(900, None, 1), (901, [math.nan] * 32, 1), (902, near[0].tolist(), None), (903, [None] * 32, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table, 0.93, most_rows=40).collect()}
    with np.errstate(invalid="ignore"):
        unit = np.nan_to_num(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.minimum(group, np.where(linked, group[None], len(vectors)).min(1))
    expected = {i: (int(linked[i].sum()), int(group[i]), group[i] == i) for i in range(len(vectors))}
    assert found == expected | {i: (0, i, True) for i in (900, 901, 902, 903)}
    assert near_duplicate_vectors(table.limit(0), 0.93).count() == 0


@pytest.mark.parametrize("cosine", [0.93, 0.96])
def test_close_vectors_meet_in_a_cell(cosine):
    draw = np.random.default_rng(2)
    a, b = draw.standard_normal((2, 500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(500, bool)
    for table in range(8):
        x, y = cell_keys(a, table, 1.6), cell_keys(b, table, 1.6)
        met |= (x == y[:, :1]).any(1) | (y == x[:, :1]).any(1)
    assert met.mean() > 0.99


def test_rows_without_a_vector_stay_when_they_share_an_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.1], 0), (2, [0.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(
        [(1, 1, 1, True), (2, 1, 1, False), (1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)], key=key)
