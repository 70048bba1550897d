"""Declared schemas of the incident tables and the feature sets."""

from pyspark.sql import types as T

REPORTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("pd_district", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

QUERIES_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("pd_district", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

CODE_BOOK_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

MODEL_STORE_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("positives", T.ArrayType(T.LongType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

MODEL_COMMITS_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("rows_seen", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "incident_reports": REPORTS_SCHEMA,
    "incident_queries": QUERIES_SCHEMA,
    "train_feed": FEED_SCHEMA,
    "score_feed": FEED_SCHEMA,
    "code_book": CODE_BOOK_SCHEMA,
    "model_store": MODEL_STORE_SCHEMA,
    "model_commits": MODEL_COMMITS_SCHEMA,
}

# Field order of a labelled record on the wire: Dates, Category, Descript,
# DayOfWeek, PdDistrict, Resolution, Address, X, Y.
LABELLED_FIELDS = ["dates", "category", "descript", "day_of_week", "pd_district",
                   "resolution", "address", "x", "y"]
# Field order of an unlabelled record on the wire: Id, Dates, DayOfWeek,
# PdDistrict, Address, X, Y.
UNLABELLED_FIELDS = ["id", "dates", "day_of_week", "pd_district", "address", "x", "y"]

# Feature sets, in the order of the learners' weights.
REDUCED_FEATURES = ["dow", "district", "month", "day", "hour", "minute"]
FULL_FEATURES = ["dow", "district", "x", "y", "year", "month", "day", "hour", "minute"]
PROFILE_FEATURES = ["dow", "district", "addr", "x", "y", "year", "month", "day", "hour", "minute"]
FEATURE_SETS = {"reduced": REDUCED_FEATURES, "full": FULL_FEATURES}

CLASSIFIERS = ["bernoulli_nb", "passive_aggressive", "sgd"]
