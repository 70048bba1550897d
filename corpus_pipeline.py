"""The training-text pipeline: clean documents, packed into sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), where docs has
the columns of the documents table, and returns a DataFrame; every step but the last
returns the documents that it keeps, with their columns. ``run`` writes each step's result
to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.minhash import near_duplicates
from foldline.llm.packing import pack, tokenized_pieces
from foldline.llm.queries import labelled_toxicity_model
from foldline.llm.repeats import cut_repeats
from foldline.llm.tables import documents, written
from foldline.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model, fitted to the labelled ones, scores below one half."""
    model = labelled_toxicity_model(spark, tables_dir, docs)
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 % or more.

    Documents without a doc_id all stay.
    """
    copies = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the passages of 20 words or more that an earlier one has; n_chars follows the text."""
    cut = cut_repeats(docs, window=20).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, path, capacity=4096, end_id=1), capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "pipeline")
    return docs
