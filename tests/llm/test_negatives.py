"""Hard negatives against a comparison of all rows; the vectors are made up."""

from __future__ import annotations

import random

import pytest

from foldline.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, terms array<long>, row string, score double"


def vectors(size: int):
    draw = random.Random(size)
    centres = [[draw.randint(-size, size) for _ in range(21)] for _ in range(5)]
    rows = []
    for i in range(420):
        centre = centres[draw.randrange(5)]
        rows.append((i, draw.choice([0, 0, 0, 1, 2]), [x + draw.randint(-size // 2, size // 2) for x in centre]))
    rows += [(7, 0, rows[7][2]), (500, 3, rows[1][2]), (510, 4, [0] * 21), (520, 0, [5, 6]), (530, None, rows[1][2]), (540, 0, None), (None, 0, rows[1][2])]
    return rows + rows[20:25]


def brute_force(rows, positives, negatives, percent):
    rows = [r for r in rows if None not in r]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, (anchor, label, terms) in enumerate(rows):
        if anchor % 10 == 0:
            scored = sorted(((-dot(terms, t), v, own == label) for j, (v, own, t) in enumerate(rows) if j != i))
            for p, positive, _ in [s for s in scored if s[2]][:positives]:
                hard = [s for s in scored if not s[2] and percent * -p <= 100 * -s[0] <= 100 * -p]
                out += [(anchor, positive, n, v, -p, -s) for n, (s, v, _) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,blocks", [(100, (8192, 32768)), (100, (13, 90)), (10**6, (50, 200)), (2, (8192, 32768))])
def test_negatives_equal_a_comparison_of_all_rows(spark, size, blocks):
    rows = vectors(size)
    table = spark.createDataFrame([(*r, "other", 1.0) for r in rows], SCHEMA)
    for percent in (80, 35):
        found = hard_negatives(table, "vec_id % 10 = 0", 5, 4, percent, *blocks)
        assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5, 4, percent)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
