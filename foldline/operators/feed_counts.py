"""What a labelled feed holds, counted by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators import encoding
from foldline.sources import feed


def feed_counts(decoded: DataFrame, book: DataFrame) -> DataFrame:
    """Per batch: lines, blank lines, empty objects, broken lines, records, valid records, those
    usable for training on the reduced features, and those only kept from it by an unknown category.

    One pass over the decoded feed: every record is bound leniently, its codes
    and class are looked up through broadcast joins, and a single grouped
    aggregation counts all categories.
    """
    problem = feed.labelled_record_problem(F.col("vals"), F.col("is_record"))
    valid = (F.col("line_kind") == feed.OBJECT) & problem.isNull()
    v = F.col("vals")
    rows = decoded.select(
        "batch_id", "line_kind", "pos", valid.alias("_valid"),
        F.when(valid, F.get(v, F.lit(0))).alias("_dates"), F.when(valid, F.get(v, F.lit(1))).alias("_category"),
        F.when(valid, F.get(v, F.lit(3))).alias("_dow"), F.when(valid, F.get(v, F.lit(4))).alias("_district"))
    rows = encoding.attach_code(rows, book, "day_of_week", "_dow", "_dow_code")
    rows = encoding.attach_code(rows, book, "pd_district", "_district", "_district_code")
    rows = encoding.attach_code(rows, book, "category", "_category", "_class_code")
    coded = (F.col("_valid") & F.col("_dates").isNotNull() & F.col("_dow_code").isNotNull()
             & F.col("_district_code").isNotNull())
    usable = coded & F.col("_class_code").isNotNull()
    kind = F.col("line_kind")
    return rows.groupBy("batch_id").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("lines"),
        F.count(F.when(kind == feed.BLANK, 1)).alias("blank_lines"),
        F.count(F.when(kind == feed.EMPTY, 1)).alias("empty_objects"),
        F.count(F.when(kind == feed.NOT_JSON, 1)).alias("bad_lines"),
        F.count(F.when(kind == feed.OBJECT, 1)).alias("records"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid_records"),
        F.count(F.when(usable, 1)).alias("usable_records"),
        F.count(F.when(coded & F.col("_class_code").isNull(), 1)).alias("unknown_labels"),
    )
