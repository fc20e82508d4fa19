"""Jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages``: each applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import archives, language, licenses, packing, pages, sentencepiece, simhash, toxicity, vectors, windows
from playmart.sources.tables import read_table


def key_remainder(key: str, folds: int):
    """A row's fold: the CRC-32 of its key, as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def train_toxicity(documents: DataFrame, labels: DataFrame):
    """Weights from the labelled documents outside the held-out fold, the first of five."""
    learned = key_remainder("doc_id", 5) != 0
    return toxicity.train(documents.where(learned), labels.where(learned))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, with a fifth of the documents held out from learning."""
    documents = read_table(spark, folder, "documents")
    weights = train_toxicity(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"),
                              toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_languages(documents: DataFrame) -> language.LanguageModel:
    """A language model from the documents outside the held-out fold, the third of four."""
    return language.train(documents.where(key_remainder("doc_id", 4) != 2))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, with a quarter of the documents held out from learning."""
    documents = read_table(spark, folder, "documents")
    found = language.identify(F.col("text"), train_languages(documents))
    return documents.select("doc_id", (key_remainder("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of 1024-token training sequences; ``tokenizers`` defaults to TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary)


def search_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, in steps of 1/256 per component."""
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    table = read_table(spark, folder, "embeddings").where(vectors.usable(F.col("embedding")))
    rows = vectors.with_vectors(table, "vec_id", steps)
    found = vectors.largest_inner_products(rows.where(F.col("id") % 50 == 0), rows, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def search_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one by cosine, found through one-bit codes."""
    rows = vectors.with_vectors(read_table(spark, folder, "embeddings"), "vec_id", F.col("embedding"))
    return vectors.nearest_by_cosine(rows.where(F.col("id") % 50 == 0), vectors.one_bit_index(rows), 5)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    return pages.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back: each payload's size and digest, and what repeats what."""
    found = archives.archive_and_read_back(read_table(spark, folder, "pages"))
    return found.select("page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece encoding as a count and a hash, and whether it decodes to the same text.

    Documents of several chunks have one row for each (``chunk`` from 0).
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentencepiece.encode_documents(read_table(spark, folder, "documents"), model)
    return found.select("doc_id", "chunk", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), "restored")


def pack_windows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of 4096-token training sequences without padding, packed as they are read."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return windows.pack_documents(read_table(spark, folder, "documents"), vocabulary)
