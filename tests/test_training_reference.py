"""Store-resuming learners against plain-Python loops over the sf0.001 tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from compare import tables_dir
from foldline.plans import training_jobs

LATEST = """
WITH sizes AS (SELECT version, model, feature_set, count(*) AS stored FROM '{d}/model_store.parquet' GROUP BY ALL),
complete AS (SELECT c.version, c.model, c.feature_set, c.rows_seen FROM '{d}/model_commits.parquet' c
             JOIN sizes s USING (version, model, feature_set) WHERE c.n_rows = s.stored),
chosen AS (SELECT * FROM complete WHERE model = '{m}' AND feature_set = '{fs}' ORDER BY version DESC LIMIT 1)
SELECT m.label, m.n, m.weights, m.intercept, c.version, c.rows_seen
FROM '{d}/model_store.parquet' m JOIN chosen c USING (version, model, feature_set)
"""

ROWS = """
SELECT r.batch_id, r.dates, r.category, r.descript, r.day_of_week, r.pd_district, r.resolution, r.address,
       r.x, r.y, d.code AS dow, p.code AS district
FROM '{d}/incident_reports.parquet' r
JOIN '{d}/code_book.parquet' d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
JOIN '{d}/code_book.parquet' p ON p.feature = 'pd_district' AND p.value = r.pd_district
WHERE r.dates IS NOT NULL
"""


def _classes(d):
    return sorted((r[0] for r in duckdb.sql(
        f"SELECT value FROM '{d}/code_book.parquet' WHERE feature = 'category'").fetchall()),
        key=lambda s: s.encode("utf-8"))


def _key(v):
    """Spark's ascending order: NULL first, text by bytes, NaN above every number."""
    if v is None:
        return (0,)
    if isinstance(v, str):
        return (1, v.encode("utf-8"))
    if isinstance(v, float) and math.isnan(v):
        return (2,)
    return (1, v)


def test_kmeans_resume_matches_loop(spark):
    d = tables_dir("sf0.001")
    model = duckdb.sql(LATEST.format(d=d, m="kmeans", fs="full")).fetchall()
    version = model[0][4]
    centres = {int(r[0]): (int(r[1]), list(r[2])) for r in model}
    rows = [r for r in duckdb.sql(ROWS.format(d=d)).fetchall()
            if r[0] > version and r[8] is not None and r[9] is not None
            and not math.isnan(r[8]) and not math.isnan(r[9])]
    for b in sorted({r[0] for r in rows}):
        sums = {c: [0, [0.0] * 9] for c in centres}
        for r in rows:
            if r[0] != b:
                continue
            x = [r[10], r[11], r[8], r[9], r[1].year, r[1].month, r[1].day, r[1].hour, r[1].minute]
            best, best_c = None, None
            for c in sorted(centres):
                dist = 0.0
                for xj, cj in zip(x, centres[c][1]):
                    dist = dist + (xj - cj) * (xj - cj)
                if best is None or dist < best:
                    best, best_c = dist, c
            sums[best_c][0] += 1
            sums[best_c][1] = [s + xj for s, xj in zip(sums[best_c][1], x)]
        for c, (m, s) in sums.items():
            if m:
                n, cen = centres[c]
                centres[c] = (n + m, [(n * cj + sj) / (n + m) for cj, sj in zip(cen, s)])
    got = {r.cluster: (r.n, list(r.centre)) for r in training_jobs.kmeans_resume_from_store(spark, d).collect()}
    assert set(got) == set(centres)
    for c in centres:
        assert got[c][0] == centres[c][0]
        assert got[c][1] == pytest.approx(centres[c][1], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("learner", ["sgd", "passive_aggressive"])
def test_resume_one_batch_matches_sequential_loop(spark, learner):
    d = tables_dir("sf0.001")
    classes = _classes(d)
    model = duckdb.sql(LATEST.format(d=d, m=learner, fs="reduced")).fetchall()
    version, t = model[0][4], int(model[0][5] or 0)
    w = {c: [0.0] * 6 for c in classes}
    b = {c: 0.0 for c in classes}
    for r in model:
        if r[0] in w:
            w[r[0]], b[r[0]] = list(r[2]), r[3]
    rows = [r for r in duckdb.sql(ROWS.format(d=d)).fetchall() if r[0] == version + 1 and r[2] in w]
    rows.sort(key=lambda r: tuple(_key(v) for v in r[1:10]))
    for r in rows:
        x = [r[10], r[11], r[1].month, r[1].day, r[1].hour, r[1].minute]
        t += 1
        for c in classes:
            y = 1.0 if c == r[2] else -1.0
            m = y * (sum(wi * xi for wi, xi in zip(w[c], x)) + b[c])
            if learner == "sgd":
                eta = 1.0 / (1e-4 * (1000.0 + t - 1))
                w[c] = [wi * (1 - eta * 1e-4) for wi in w[c]]
                if m <= 1:
                    w[c] = [wi + eta * y * xi for wi, xi in zip(w[c], x)]
                    b[c] += eta * y
            else:
                tau = min(1.0, max(0.0, 1 - m) / sum(xi * xi for xi in x))
                w[c] = [wi + tau * y * xi for wi, xi in zip(w[c], x)]
                b[c] += tau * y
    job = training_jobs.sgd_resume_one_batch if learner == "sgd" else training_jobs.pa_resume_one_batch
    got = {r.label: (list(r.weights), r.intercept) for r in job(spark, d).collect()}
    assert set(got) == set(classes)
    for c in classes:
        assert got[c][0] == pytest.approx(w[c], rel=1e-7, abs=1e-9)
        assert got[c][1] == pytest.approx(b[c], rel=1e-7, abs=1e-9)
