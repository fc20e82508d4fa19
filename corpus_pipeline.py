"""A training corpus from raw documents: known language, not toxic, no near-duplicates, packed into sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the source tables, and returns the rows it
keeps with the columns of ``documents``; the last returns the packed pieces.  Every stage's result is
written before the next one starts, so a stage never repeats the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import jobs, language, packing, simhash, toxicity
from playmart.session import new_folder
from playmart.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language is found; those without any letter go.

    If ``lang`` names no language to learn, all documents with a letter stay.
    """
    model = jobs.train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(F.col("text"), model)
    return docs.where(found["lang"] != language.UNKNOWN)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not more likely toxic than harmless.

    A text without anything that the labels tell about stays, and so do all documents if there are no labels.
    """
    weights = jobs.train_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights) <= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, one without an id only if no other has any.

    Rows with the same id and text are one document; rows that share only their id are judged each by its text.
    """
    doc = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    marked = docs.withColumn(doc, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    kept = simhash.near_duplicates(marked, key=doc).select(F.col("component").alias("_kept")).distinct()
    return marked.dropDuplicates([doc]).join(kept, marked[doc] == kept["_kept"], "left_semi").drop(doc)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
