"""Raw JSON feeds: line dedupe, envelope decoding and positional binding.

A feed row is one delivered text line. A line is a JSON object whose members
are records; a record is a JSON object whose values bind to a schema by
position. Key names at both levels carry no meaning and outer keys may
repeat, so decoding must keep every member in written order.

Spark's ``from_json`` cannot serve here: it rewrites number text (``1.50``
becomes ``1.5``), accepts trailing garbage after an object and cannot tell a
string member from an object member. Decoding therefore runs Python's ``json``
module with exact-number hooks inside ``mapInArrow``: Arrow batches, one pass,
on the executors. Everything after decoding (validation, casts, binding,
counting) is built-in Spark expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.functions.values import bigint_from_text, datetime_from_text, double_from_text
from foldline.schemas import LABELLED_FIELDS, UNLABELLED_FIELDS

# Line kinds produced by the decoder.
BLANK, NOT_JSON, EMPTY, OBJECT = "blank", "not_json", "empty", "object"

DECODED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("line_kind", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("is_record", T.BooleanType()),
    T.StructField("vals", T.ArrayType(T.StringType())),
])

# Decoded rows are handed on when they hold this many characters of lines, or are this many.
PIECE_TEXT, PIECE_ROWS = 2_000_000, 2_000

_HALF_PAIR = re.compile("[\ud800-\udfff]")
_JSON_WHITESPACE = " \t\n\r\x0b\x0c"


class _Number(str):
    """A number as it was written."""


class _Members(list):
    """Members of a JSON object as (key, value) pairs, repeats kept."""


def _reject_constant(text: str):
    raise ValueError(f"not JSON: {text}")


def _as_text(value) -> str | None:
    if value is None:
        return None
    text = str(value) if isinstance(value, str) else _json(value)
    # An escape may name half of a surrogate pair, which no encoded text can hold.
    return _HALF_PAIR.sub("\ufffd", text)


def _json(value) -> str:
    """Compact JSON text with numbers as written and repeated keys kept."""
    if isinstance(value, _Members):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def decode_line(text: str | None):
    """Kind of one line and its members as (is_record, values) pairs."""
    if text is None or text.strip(_JSON_WHITESPACE) == "":
        return BLANK, []
    try:
        parsed = json.loads(text, object_pairs_hook=_Members, parse_float=_Number,
                            parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NOT_JSON, []
    if not isinstance(parsed, _Members):
        return NOT_JSON, []
    if not parsed:
        return EMPTY, []
    members = []
    for _, member in parsed:
        if isinstance(member, _Members):
            members.append((True, [_as_text(v) for _, v in member]))
        else:
            members.append((False, None))
    return OBJECT, members


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded lines, handed on in pieces of bounded size: each record has its whole line beside it."""
    arrow_schema = pa.schema([
        ("batch_id", pa.int64()), ("line_no", pa.int64()), ("value", pa.string()),
        ("line_kind", pa.string()), ("pos", pa.int32()), ("is_record", pa.bool_()),
        ("vals", pa.list_(pa.string())),
    ])

    def piece(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    rows, size = [], 0
    for batch in batches:
        for line in zip(*(batch.column(n) for n in ("batch_id", "line_no", "value"))):
            b, n, v = (x.as_py() for x in line)
            kind, members = decode_line(v)
            for pos, (ok, vals) in enumerate(members) if kind == OBJECT else [(None, (None, None))]:
                rows.append((b, n, v, kind, pos, ok, vals))
                size += len(v or "")
                if size >= PIECE_TEXT or len(rows) >= PIECE_ROWS:
                    yield piece(rows)
                    rows, size = [], 0
    if rows:
        yield piece(rows)


def dedupe_lines(feed: DataFrame) -> DataFrame:
    """Keep one row per (batch_id, line_no); rows sharing that key are copies."""
    return feed.dropDuplicates(["batch_id", "line_no"])


def decode_feed(lines: DataFrame) -> DataFrame:
    """One row per member of each line (one row for a line that has none).

    Columns: batch_id, line_no, value (the whole line), line_kind ('blank',
    'not_json', 'empty' or 'object'), pos (0-based member position), is_record
    (the member is an object) and vals (its values in written order as text:
    strings unescaped, numbers exactly as written, JSON null as NULL).
    """
    return lines.select("batch_id", "line_no", "value").mapInArrow(_decode_batches, DECODED_SCHEMA)


def envelope_rows(decoded: DataFrame) -> DataFrame:
    """Members of decoded lines: blank and empty lines give no row."""
    return (decoded.where(F.col("line_kind").isin(OBJECT, NOT_JSON))
            .select("batch_id", "line_no", "pos",
                    F.coalesce(F.col("is_record"), F.lit(False)).alias("ok"),
                    F.when(F.col("is_record"), F.size("vals")).cast("int").alias("n_values"),
                    F.col("vals")))


def _at(vals: Column, i: int) -> Column:
    """Value ``i`` (0-based) of a record, NULL when the record is shorter.

    Filters may be evaluated in any order, so a plain index could run on a
    record of the wrong arity before its arity check rejects it.
    """
    return F.get(vals, F.lit(i))


def _has_null(vals: Column) -> Column:
    return F.exists(vals, lambda v: v.isNull())


def labelled_record_problem(vals: Column, is_record: Column) -> Column:
    """First reason a decoded member is not a valid labelled record, else NULL."""
    return (F.when(~is_record, F.lit("not_record"))
            .when(F.size(vals) != len(LABELLED_FIELDS), F.lit("arity"))
            .when(_has_null(vals), F.lit("null_value"))
            .when(datetime_from_text(_at(vals, 0)).isNull(), F.lit("bad_date"))
            .when(double_from_text(_at(vals, 7)).isNull() | double_from_text(_at(vals, 8)).isNull(),
                  F.lit("bad_number")))


def unlabelled_record_problem(vals: Column, is_record: Column) -> Column:
    """First reason a decoded member is not a valid unlabelled record, else NULL."""
    return (F.when(~is_record, F.lit("not_record"))
            .when(F.size(vals) != len(UNLABELLED_FIELDS), F.lit("arity"))
            .when(_has_null(vals), F.lit("null_value"))
            .when(bigint_from_text(_at(vals, 0)).isNull(), F.lit("bad_id"))
            .when(datetime_from_text(_at(vals, 1)).isNull(), F.lit("bad_date"))
            .when(double_from_text(_at(vals, 5)).isNull() | double_from_text(_at(vals, 6)).isNull(),
                  F.lit("bad_number")))


def bind_labelled(decoded: DataFrame) -> DataFrame:
    """Valid labelled records bound by position to the typed incident schema."""
    v = F.col("vals")
    valid = decoded.where((F.col("line_kind") == OBJECT)
                          & labelled_record_problem(v, F.col("is_record")).isNull())
    return valid.select(
        "batch_id", "line_no", "pos",
        datetime_from_text(_at(v, 0)).alias("dates"),
        _at(v, 1).alias("category"), _at(v, 2).alias("descript"), _at(v, 3).alias("day_of_week"),
        _at(v, 4).alias("pd_district"), _at(v, 5).alias("resolution"), _at(v, 6).alias("address"),
        double_from_text(_at(v, 7)).alias("x"), double_from_text(_at(v, 8)).alias("y"),
    )


def bind_unlabelled(decoded: DataFrame) -> DataFrame:
    """Valid unlabelled records bound by position, keeping the caller's id."""
    v = F.col("vals")
    valid = decoded.where((F.col("line_kind") == OBJECT)
                          & unlabelled_record_problem(v, F.col("is_record")).isNull())
    return valid.select(
        "batch_id", "line_no", "pos",
        bigint_from_text(_at(v, 0)).alias("id"),
        datetime_from_text(_at(v, 1)).alias("dates"),
        _at(v, 2).alias("day_of_week"), _at(v, 3).alias("pd_district"), _at(v, 4).alias("address"),
        double_from_text(_at(v, 5)).alias("x"), double_from_text(_at(v, 6)).alias("y"),
    )


def labelled_rejects(decoded: DataFrame) -> DataFrame:
    """Every line or labelled record that cannot be bound, with its reason."""
    return _rejects(decoded, labelled_record_problem(F.col("vals"), F.col("is_record")))


def unlabelled_rejects(decoded: DataFrame) -> DataFrame:
    """Every line or unlabelled record that cannot be bound, with its reason."""
    return _rejects(decoded, unlabelled_record_problem(F.col("vals"), F.col("is_record")))


def _rejects(decoded: DataFrame, problem: Column) -> DataFrame:
    reason = F.when(F.col("line_kind") != OBJECT, F.col("line_kind")).otherwise(problem)
    return (decoded.select("batch_id", "line_no", "pos", reason.alias("reason"),
                           F.col("value").alias("raw"))
            .where(F.col("reason").isNotNull()))


def split_payloads(lines: DataFrame) -> DataFrame:
    """Split each value on the newline character into numbered pieces.

    A carriage return stays part of the text; empty pieces are kept, so a
    value without a newline is one piece and an empty value one empty piece.
    """
    return lines.select("batch_id", "line_no",
                        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("piece", "text")
                        ).select("batch_id", "line_no", F.col("piece").cast("int"), "text")
