"""CSV records: values survive exactly and rows that don't fit are set aside. All records are made up."""

from __future__ import annotations

import csv
import os

from foldline.plans.csv_jobs import train_and_predict
from foldline.schemas import LABELLED_FIELDS, UNLABELLED_FIELDS
from foldline.sources.csv_records import read_records

ODD = ['a, "quoted" word', "two\nlines", " outer spaces ", "", 'ends in "', "\t", "é\\n", "a\r\nb", "NULL"]


def _write(path, fields, rows):
    with open(path, "w", newline="") as f:
        f.write(",".join(fields) + "\n")
        for row in rows:
            f.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")


def test_odd_text_is_read_as_written_and_broken_rows_are_kept(spark, scratch):
    path = os.path.join(scratch, "odd.csv")
    rows = [[v] * 6 + [None] for v in ODD]
    _write(path, UNLABELLED_FIELDS, rows + [["too", "few"], ["x"] * 7 + [None]])
    found = read_records(spark, path, UNLABELLED_FIELDS)
    whole = [[r[c] for c in UNLABELLED_FIELDS] for r in found.where("broken_row is null").collect()]
    assert whole == rows
    assert [r.broken_row.strip() for r in found.where("broken_row is not null").collect()] == [
        '"too","few"', ",".join(['"x"'] * 7) + ","]
    assert [r.id for r in found.where("broken_row is null").select("id").collect()] == [r[0] for r in rows]


def test_training_and_predictions_from_csv(spark, scratch):
    record = lambda category, hour, day="Friday": [f"2020-01-03 {hour:02d}:10:00", category, "made\nup", day, " PARK", "", "1, TEST ST", "1.5", "NaN"]
    labelled = [record("Theft", 5), record("Theft", 5), record("Theft", 0), record("Arson", 0), record("Arson", 0, "fri"), record("Arson", 0)]
    bad = [record("Theft", 5)[:8], [*record("Theft", 5), None], [*record("Theft", 5)[:8], None], record("Theft", 99)]
    ask = lambda i, hour, day: [str(i), f"2021-02-03 {hour:02d}:10:00", day, " PARK", "x", "1", "2"]
    paths = [os.path.join(scratch, name) for name in ("labelled.csv", "asked.csv", "output")]
    _write(paths[0], LABELLED_FIELDS, labelled + bad)
    _write(paths[1], UNLABELLED_FIELDS, [ask(1, 7, "Friday"), ask(2, 0, "fri"), ask(2, 0, "fri"), ask(3, 1, "friday"), ask("x", 1, "fri")])
    found = sorted(tuple(r) for r in train_and_predict(spark, *paths).collect())
    assert found == [(1, 1, 1, "Theft"), (2, 2, 1, "Arson"), (2, 2, 1, "Arson"), (3, None, 1, None)]
    aside = spark.read.parquet(os.path.join(paths[2], "quarantine")).collect()
    assert sorted((r.source, r.reason) for r in aside) == [
        ("labelled", "arity"), ("labelled", "arity"), ("labelled", "bad_date"), ("labelled", "null_value"), ("unlabelled", "bad_id")]
    parsed = [next(csv.reader([r.text])) for r in aside if r.reason == "bad_id"]
    assert parsed == [ask("x", 1, "fri")]
