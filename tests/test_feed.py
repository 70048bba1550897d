"""Decoding, binding, quarantine and splitting of raw feed lines.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldline.functions.values import bigint_from_text, datetime_from_text, double_from_text
from foldline.operators.encoding import encode_strict
from foldline.sources import feed
from foldline.sources.feed import decode_line

GOOD = {"f0": "2014-03-07 18:05:00", "f1": "VANDALISM", "f2": "BROKEN WINDOW, SHOP", "f3": "Friday",
        "f4": "MISSION", "f5": "NONE", "f6": "1 EXAMPLE ST", "f7": -122.41, "f8": "37.76"}


def _lines(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "batch_id long, line_no long, value string")


def test_decode_line_kinds_and_exact_text():
    assert feed.decode_line("   ")[0] == feed.BLANK
    assert feed.decode_line("{}")[0] == feed.EMPTY
    assert feed.decode_line("[1, 2]")[0] == feed.NOT_JSON
    assert feed.decode_line('{"a": {"x": 1}} trailing')[0] == feed.NOT_JSON
    assert feed.decode_line('{"a": {"x": NaN}}')[0] == feed.NOT_JSON
    kind, members = feed.decode_line('{"a": {"x": 1.50, "y": "s\\u00d8", "z": null, "w": 1E5}, '
                                     '"a": "plain", "b": {"q": true}}')
    assert kind == feed.OBJECT
    assert members == [(True, ["1.50", "sØ", None, "1E5"]), (False, None), (True, ["true"])]


def test_envelope_rows_keep_repeated_keys_in_order(spark):
    line = '{"k": %s, "k": %s}' % (json.dumps(GOOD), json.dumps(dict(GOOD, f1="ARSON")))
    out = feed.envelope_rows(feed.decode_feed(_lines(spark, [line, "", "{}", "oops"]))).orderBy(
        "line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.ok, r.n_values) for r in out] == [(0, 0, True, 9), (0, 1, True, 9),
                                                                   (3, None, False, None)]
    assert out[1].vals[1] == "ARSON"


def test_bind_labelled_validity_rules(spark):
    bad_date = dict(GOOD, f0="2021-02-30 25:61:00")
    us_date = dict(GOOD, f0="07/03/2021 6:05 PM")
    nan_x = dict(GOOD, f7="NaN")
    text_x = dict(GOOD, f7="west")
    short = {k: v for k, v in GOOD.items() if k != "f8"}
    with_null = dict(GOOD, f2=None)
    values = [json.dumps({"0": r}) for r in [GOOD, bad_date, us_date, nan_x, text_x, short, with_null]]
    values.append('{"0": "record unavailable"}')
    decoded = feed.decode_feed(_lines(spark, values))
    bound = feed.bind_labelled(decoded).orderBy("line_no").collect()
    assert [r.line_no for r in bound] == [0, 3]
    assert bound[0].dates == dt.datetime(2014, 3, 7, 18, 5)
    assert bound[0].x == -122.41 and bound[0].y == 37.76
    reasons = {r.line_no: r.reason for r in feed.labelled_rejects(decoded).collect()}
    assert reasons == {1: "bad_date", 2: "bad_date", 4: "bad_number", 5: "arity", 6: "null_value",
                       7: "not_record"}


def test_bind_unlabelled_keeps_caller_id(spark):
    rec = {"Id": "17", "Dates": "2015-03-08 02:30:00", "DayOfWeek": "Sunday", "PdDistrict": "MISSION",
           "Address": "1 EXAMPLE ST", "X": -122.41, "Y": 37.76}
    float_id = dict(rec, Id=17.5)
    values = [json.dumps({"0": rec}), json.dumps({"0": float_id})]
    out = feed.bind_unlabelled(feed.decode_feed(_lines(spark, values))).collect()
    assert len(out) == 1 and out[0].id == 17 and out[0].dates.hour == 2


def test_split_payloads_keeps_empty_pieces(spark):
    df = _lines(spark, ["a\nb\r\n", "", "plain"])
    out = sorted((r.line_no, r.piece, r.text) for r in feed.split_payloads(df).collect())
    assert out == [(0, 0, "a"), (0, 1, "b\r"), (0, 2, ""), (1, 0, ""), (2, 0, "plain")]


def test_dedupe_lines_drops_copies(spark):
    df = spark.createDataFrame([(1, 0, "x"), (1, 0, "x"), (1, 1, "y")], "batch_id long, line_no long, value string")
    assert feed.dedupe_lines(df).count() == 2


def test_odd_escapes_and_nested_numbers_are_decoded():
    # Made-up corrupted text: half of a surrogate pair, and numbers inside a list.
    kind, members = decode_line('{"a": {"0": "x\\ud800y", "1": [1.50, 2, "z"], "2": 1E5, "3": {"k": 0.10}}}')
    assert members == [(True, ["x\ufffdy", '[1.50,2,"z"]', "1E5", '{"k":0.10}'])]


def test_values_with_trailing_text_are_not_accepted(spark):
    rows = [("2021-02-03 04:05:06", "12", "1.5"), ("2021-02-03 04:05:06\n", "12\n", "1.5d"), ("", "", "12F")]
    df = spark.createDataFrame(rows, "d string, n string, x string")
    found = df.select(datetime_from_text(F.col("d")).isNotNull(), bigint_from_text(F.col("n")), double_from_text(F.col("x")))
    assert [tuple(r) for r in found.collect()] == [(True, 12, 1.5), (False, None, None), (False, None, None)]


def test_strict_encoding_codes_known_values_and_names_an_unknown_one(spark):
    book = spark.createDataFrame([("day_of_week", "Friday", 1), ("pd_district", "PARK", 1)], "feature string, value string, code int")
    frame = lambda day: spark.createDataFrame([(day, "PARK"), (None, None)], "day_of_week string, pd_district string")
    coded = encode_strict(frame("Friday"), book).select("dow", "district").collect()
    assert sorted(coded, key=str) == [(1, 1), (None, None)]
    with pytest.raises(Exception, match="unknown day_of_week value: 'Friday '"):
        encode_strict(frame("Friday "), book).collect()


def test_records_of_long_lines_are_handed_on_in_pieces():
    # Made up for the test: one line with many records, between two short ones.
    line = json.dumps({str(i): {"a": i, "b": "x"} for i in range(5000)})
    lines = pa.RecordBatch.from_pydict({"batch_id": [1, 1, 1], "line_no": [0, 1, 2], "value": ["", line, "{}"]})
    pieces = list(feed._decode_batches(iter([lines])))
    assert max(p.column("value").nbytes for p in pieces) < 2 * feed.PIECE_TEXT
    rows = pa.Table.from_batches(pieces).to_pylist()
    assert [r["line_kind"] for r in rows] == ["blank"] + ["object"] * 5000 + ["empty"]
    assert [(r["pos"], r["vals"]) for r in rows[1:-1]] == [(i, [str(i), "x"]) for i in range(5000)]
