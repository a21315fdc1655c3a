"""From a table of documents to packed training sequences.

Each stage takes what the one before it kept, is written to the cluster's shared folder and read again:
toxic documents go, one document of each group of near duplicates stays, personal data gets pseudonyms, and
the texts are tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm import jaccard_join, packing, pseudonyms, toxicity
from salesgrid.llm.columns import free_name
from salesgrid.llm.queries import pseudonym_key, tokenizer_file
from salesgrid.llm.stored import stored
from salesgrid.session import new_run_dir
from salesgrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by models learnt from the folder's labels. Without labels, and
    for texts without words, that is all of them."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    name = free_name(docs.columns, "toxicity")
    return toxicity.score(docs, model, name).where(F.col(name) < 0.5).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group whose five-word shingles are alike.

    Documents without words stay, but rows that repeat both id and text become one."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        copies = jaccard_join.similar_groups(docs).where("doc_id != component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return _drop_copied_rows(docs)


def _drop_copied_rows(docs: DataFrame) -> DataFrame:
    """The same for documents whose ids repeat or are missing: rows get numbers of their own, which are stored,
    as they would change if they were worked out again. Rows with an id go before rows without."""
    row = free_name(docs.columns, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = stored(jaccard_join.similar_groups(rows.select(F.col(row).alias("doc_id"), "text"))
                    .select(F.col("doc_id").alias(row), "component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), row)
    first = (rows.select(row, "doc_id", "text").join(groups, row)
             .groupBy("component_id").agg(F.min_by(row, order).alias(row)).select(row))
    kept = rows.join(first, row, "left_semi").select(docs.columns)
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms; n_chars follows the new text."""
    name = free_name(docs.columns, "n_replaced")
    hidden = pseudonyms.pseudonymise(docs, pseudonym_key(), name).drop(name)
    return hidden.withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
