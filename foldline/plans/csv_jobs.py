"""Train and predict from CSV files alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.common import collect_bounded
from foldline.operators.encoding import encode_lenient, feature_dictionary, fit_dictionaries
from foldline.operators.features import usable_records, with_date_parts
from foldline.operators.naive_bayes import NaiveBayesScorer, nb_train
from foldline.schemas import LABELLED_FIELDS, REDUCED_FEATURES, UNLABELLED_FIELDS
from foldline.sources import feed
from foldline.sources.csv_records import as_feed_records, read_records
from foldline.sources.dictionary_store import DictionaryStore
from foldline.sources.model_store import ModelStore


def train_and_predict(spark: SparkSession, labelled: str, unlabelled: str, output: str) -> DataFrame:
    """The category of every valid unlabelled record, by naive Bayes trained on the labelled ones.

    Both arguments name CSV files. The dictionaries come from the valid labelled records. They are stored in
    ``output`` with the model; rows that aren't valid go to its table ``quarantine``, with the reason and
    their text. Returns id, dow and district (null without a code) and category (null if either is).
    """
    history = as_feed_records(read_records(spark, labelled, LABELLED_FIELDS), LABELLED_FIELDS)
    asked = as_feed_records(read_records(spark, unlabelled, UNLABELLED_FIELDS), UNLABELLED_FIELDS)
    for source, rejects in (("labelled", feed.labelled_rejects(history)), ("unlabelled", feed.unlabelled_rejects(asked))):
        (rejects.select(F.lit(source).alias("source"), "reason", F.col("raw").alias("text"))
         .write.mode("append").parquet(os.path.join(output, "quarantine")))
    records = feed.bind_labelled(history)
    store = DictionaryStore(spark, os.path.join(output, "dictionaries"))
    store.save(fit_dictionaries(records, ["category", "day_of_week", "pd_district"]))
    book = store.load()
    classes = feature_dictionary(book, "category").select(F.col("value").alias("label"))
    model = collect_bounded(nb_train(usable_records(records, book, "reduced"), REDUCED_FEATURES, classes), 100_000, "classes")
    ModelStore(spark, os.path.join(output, "models")).write_params(
        0, "bernoulli_nb", "reduced", [(r["label"], r["n"], r["positives"], None, None) for r in model], sum(r["n"] for r in model))
    coded = with_date_parts(encode_lenient(feed.bind_unlabelled(asked), book))
    category = NaiveBayesScorer(model).predict(REDUCED_FEATURES) if model else F.lit(None).cast("string")
    return coded.select("id", F.col("dow").cast("int").alias("dow"), F.col("district").cast("int").alias("district"),
                        F.when(F.col("dow").isNotNull() & F.col("district").isNotNull(), category).alias("category"))
