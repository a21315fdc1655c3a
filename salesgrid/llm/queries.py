"""The operators applied to whole tables of a data folder, one function per job."""

from __future__ import annotations

import os
from functools import cache
from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm import (byte_bpe, fill_in_middle, fingerprints, jaccard_join, language_model, packing, piece_counts,
                           pseudonyms, rendezvous, secrets, toxicity, vector_groups)
from salesgrid.sources.tables import read_table


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and how much of it survives an edit of half the text."""
    return fingerprints.fingerprints_with_edits(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and other secrets found in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> bytes:
    """A public tokenizer's file from the folder that the environment names. Vocabularies have a fixed
    size and are sent to the executors whole."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, and what these decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and of greedy longest-match tokens of every document."""
    vocabulary = tokenizer_file("word_bpe_49k.json").decode()
    return piece_counts.token_counts(read_table(spark, data_dir, "documents"), vocabulary)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def labels_to_learn_from(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels, by a hash of the id; the others are held out to test on."""
    return labels.where(_fifth("doc_id") != 0)


def _fifth(name: str) -> Column:
    return F.crc32(F.col(name).cast("string")) % 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, labels_to_learn_from(read_table(spark, data_dir, "labels")))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_fifth("doc_id") == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key())


def pseudonym_key() -> bytes:
    """The secret that pseudonyms depend on, from the environment. Without one, each Spark application draws its own, so
    its pseudonyms stay linked within it but nobody can undo them or link them to another's."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or _drawn_key()


@cache
def _drawn_key() -> bytes:
    return token_bytes(32)


def shingle_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    groups = jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings that nearly coincide with others of their label."""
    return vector_groups.near_duplicates(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the four fifths that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fifth("doc_id") == 1, F.lit(False))
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, and where it would go if there were one more shard."""
    text, weights = F.coalesce("text", F.lit("")), [1.0] * shards
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous.shard_of(F.col("doc_id"), weights).alias("shard"))
    grown = rendezvous.shard_after_growth(F.col("doc_id"), F.col("shard"), weights, [1.0])
    return rendezvous.number_within_shards(rows).withColumn("grown_shard", grown)
