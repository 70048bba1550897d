"""Feed jobs against a plain-Python reading of the same feed at sf0.001."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

from compare import multiset
from compare import tables_dir
from foldline.plans import feed_jobs

DATE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


class _Obj(list):
    pass


def _reject(text):
    raise ValueError(text)


def _lines(name):
    rows = duckdb.sql(f"SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, value "
                      f"FROM '{tables_dir('sf0.001')}/{name}.parquet'").fetchall()
    return rows


def _date(text):
    if not isinstance(text, str) or not DATE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _double(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _records(value):
    """(kind, [members]) with members as lists of text values or None for non-objects."""
    if value.strip(" \t\n\r\x0b\x0c") == "":
        return "blank", []
    try:
        obj = json.loads(value, object_pairs_hook=_Obj, parse_float=str, parse_int=str, parse_constant=_reject)
    except ValueError:
        return "not_json", []
    if not isinstance(obj, _Obj):
        return "not_json", []
    if not obj:
        return "empty", []
    out = []
    for _, m in obj:
        out.append([v if v is None or isinstance(v, str) else json.dumps(v) for _, v in m]
                   if isinstance(m, _Obj) else None)
    return "object", out


def _valid_labelled(vals):
    return (vals is not None and len(vals) == 9 and all(v is not None for v in vals)
            and _date(vals[0]) is not None and _double(vals[7]) is not None and _double(vals[8]) is not None)


def test_bind_labelled_matches_reference(spark):
    expected = []
    for b, n, value in _lines("train_feed"):
        kind, members = _records(value)
        for pos, vals in enumerate(members):
            if _valid_labelled(vals):
                x, y = _double(vals[7]), _double(vals[8])
                expected.append((b, n, pos, _date(vals[0]), *vals[1:7],
                                 "nan" if math.isnan(x) else x, "nan" if math.isnan(y) else y))
    got = feed_jobs.bind_labelled(spark, tables_dir("sf0.001")).collect()
    assert multiset(got) == multiset(expected)


def test_feed_validation_report_matches_reference(spark):
    codes = dict(((f, v), c) for f, v, c in duckdb.sql(
        f"SELECT feature, value, code FROM '{tables_dir('sf0.001')}/code_book.parquet'").fetchall())
    report = {}
    for b, n, value in _lines("train_feed"):
        r = report.setdefault(b, [0] * 7)
        kind, members = _records(value)
        r[0] += 1
        r[1] += kind == "blank"
        r[2] += kind == "empty"
        r[3] += kind == "not_json"
        r[4] += len(members)
        for vals in members:
            if _valid_labelled(vals):
                r[5] += 1
                if (("day_of_week", vals[3]) in codes and ("pd_district", vals[4]) in codes
                        and ("category", vals[1]) in codes):
                    r[6] += 1
    expected = [(b, *r) for b, r in report.items()]
    got = feed_jobs.feed_validation_report(spark, tables_dir("sf0.001")).collect()
    assert multiset(got) == multiset(expected)


def _usable_reduced(codes, vals):
    if not _valid_labelled(vals):
        return None
    if not (("day_of_week", vals[3]) in codes and ("pd_district", vals[4]) in codes
            and ("category", vals[1]) in codes):
        return None
    d = _date(vals[0])
    return vals[1], [codes[("day_of_week", vals[3])], codes[("pd_district", vals[4])], d.month, d.day,
                     d.hour, d.minute]


def _nb_predict(model, x):
    total = sum(n for n, _ in model.values())
    best, best_label = None, None
    for label in sorted(model, key=lambda s: s.encode("utf-8")):
        n, pos = model[label]
        if n == 0:
            continue
        score = math.log(n / total)
        for xj, pj in zip(x, pos):
            p = (pj + 1) / (n + 2)
            score += math.log(p) if xj > 0 else math.log(1 - p)
        if best is None or score > best:
            best, best_label = score, label
    return best_label


def test_prequential_and_stream_nb_match_reference(spark):
    from foldline.streaming import jobs

    codes = dict(((f, v), c) for f, v, c in duckdb.sql(
        f"SELECT feature, value, code FROM '{tables_dir('sf0.001')}/code_book.parquet'").fetchall())
    classes = [v for (f, v) in codes if f == "category"]
    by_batch = {}
    for b, n, value in _lines("train_feed"):
        for vals in _records(value)[1]:
            row = _usable_reduced(codes, vals)
            if row:
                by_batch.setdefault(b, []).append(row)
    model = {c: [0, [0] * 6] for c in classes}
    expected = []
    for b in sorted(by_batch):
        rows = by_batch[b]
        if sum(v[0] for v in model.values()) > 0:
            correct = sum(_nb_predict(model, x) == label for label, x in rows)
            expected.append((b, len(rows), correct, correct / len(rows)))
        for label, x in rows:
            model[label][0] += 1
            model[label][1] = [p + (xj > 0) for p, xj in zip(model[label][1], x)]
    got = jobs.prequential_accuracy(spark, tables_dir("sf0.001")).collect()
    assert multiset(got) == multiset(expected)
    trained = jobs.stream_train_nb_reduced(spark, tables_dir("sf0.001")).collect()
    assert {r.label: (r.n, list(r.positives)) for r in trained} == {k: (v[0], v[1]) for k, v in model.items()}
