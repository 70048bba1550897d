"""Jobs over the tables of a folder: each takes (spark, tables_dir) and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.bpe import encode
from foldline.llm.decontaminate import find_passages, words_found
from foldline.llm.interpolation import lm_scores
from foldline.llm.lattice import near_duplicate_vectors, usable
from foldline.llm.maxscore import top_matches
from foldline.llm.minhash import near_duplicates
from foldline.llm.packing import pack, tokenized_pieces
from foldline.llm.repeats import cut_repeats
from foldline.llm.sharding import shard_by_size
from foldline.llm.tables import documents
from foldline.llm.text import id_remainder
from foldline.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from foldline.llm.unigram import count_tokens


def labelled_toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """Fitted to the labelled documents outside the held-out fifth."""
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet")
              .where(id_remainder("doc_id", 5) > 0).where(F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and which sentences make it so.

    The model learns from the labels of four fifths of the documents; ``held_out`` marks the rest.
    """
    docs = documents(spark, tables_dir)
    model = labelled_toxicity_model(spark, tables_dir, docs)
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.offending").alias("offending"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(documents(spark, tables_dir), path, capacity=4096, end_id=1), capacity=4096)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep."""
    return near_duplicates(documents(spark, tables_dir), words=4, percent=80)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words or more, and a digest of the rest."""
    cut = cut_repeats(documents(spark, tables_dir).select("doc_id", "text"), window=20)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return encode(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has under a unigram model over the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_tokens(documents(spark, tables_dir), path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal size; ``grown_shard`` is null, as more shards would move rows."""
    shards = shard_by_size(documents(spark, tables_dir), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with cosines of 0.93 or more, and the one to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), least_cosine=0.93)


def best_embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by the inner product of components in whole 64ths."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.when(
        usable(F.col("embedding")), F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))).alias("terms"))
    return top_matches(vectors, "vec_id % 20 = 0", k=20)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a word model of six sevenths of them; ``held_out`` marks the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text", (id_remainder("doc_id", 7) != 2).alias("learn"))
    return lm_scores(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                  "base_score", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = find_passages(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)
    items, n_hit = F.col("passages.items"), words_found(F.col("passages"))
    return found.select("doc_id", F.col("passages.n_words").alias("n_words"), n_hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
