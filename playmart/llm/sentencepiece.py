"""SentencePiece encoding and decoding; giant documents are encoded in parallel chunks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
AHEAD = 1024  # characters after a chunk that may decide where its last piece ends
STATES = 17  # a boundary state is how far a piece reaches into the next chunk; no piece is longer
CHUNKS = "array<struct<head: boolean, length: int, text: string>>"
ENCODED = "struct<ids: array<int>, restored: boolean>"


class Pieces:
    """A model with the number of characters of each piece, able to encode text from the middle of a document."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        # A character spelled in bytes ends with its last one; only its first byte counts as a character.
        self.lengths = np.array([int(int(n[1:-1], 16) & 0xC0 != 0x80) if self.model.is_byte(i) else len(n)
                                 for i, n in enumerate(names)])
        self.line = self.model.encode("\n")  # never merges with what follows, and keeps a space from being put before it

    def encode(self, text: str, head: bool) -> np.ndarray:
        return np.array(self.model.encode(text) if head else self.model.encode("\n" + text)[len(self.line):], np.int32)

    def decode(self, ids: list[int], head: bool) -> str:
        return self.model.decode(ids) if head else self.model.decode(self.line + ids)[1:]

    def restores(self, ids: np.ndarray, text: str, head: bool) -> bool:
        return self.decode(ids.tolist(), head) == text

    def ends(self, ids: np.ndarray, head: bool, entry: int) -> np.ndarray:
        """Where the pieces of the text from ``entry`` end."""
        return np.cumsum(self.lengths[ids]) + entry - int(head)  # the first piece starts with an added space

    def path(self, text: str, head: bool, entry: int, length: int) -> tuple[np.ndarray, int]:
        """The pieces from ``entry`` up to the first boundary at or after ``length``, and how far that is beyond it."""
        ids = self.encode(text[entry:], head)
        ends = self.ends(ids, head, entry)
        beyond = ends[ends >= length]
        if not len(beyond):
            return ids, 0
        return ids[ends <= beyond[0]], int(beyond[0]) - length


def split_text(text: str, chunk: int) -> list[tuple[bool, int, str]]:
    """Chunks as (head, length, text with the characters ahead)."""
    return [(at == 0, min(chunk, len(text) - at), text[at:at + chunk + AHEAD]) for at in range(0, len(text), chunk)]


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way through two chunks for each state before and after them."""
    return (a[:, :, None] + b[None]).max(axis=1)


def transfer(pieces: Pieces, head: bool, length: int, text: str) -> np.ndarray:
    """A chunk's matrix: 0 where the encoding from one boundary state leads to another, else minus infinity.

    After a boundary that they share, the encodings from two states are the same.  So the whole chunk is encoded from the
    first state, and from the others only up to where they meet that encoding, which is soon.
    """
    matrix = np.full((STATES, STATES), -np.inf)
    first, beyond = pieces.path(text, head, 0, length)
    matrix[0, beyond] = 0.0
    known = pieces.ends(first, head, 0)
    for entry in range(1, 0 if head else min(STATES, length)):
        near = pieces.ends(pieces.encode(text[entry:entry + 2 * AHEAD], head), head, entry)
        meets = np.isin(near[near <= min(entry + AHEAD, length)], known).any()
        matrix[entry, beyond if meets else pieces.path(text, head, entry, length)[1]] = 0.0
    return matrix


def in_slices(batches: Iterator[pd.Series], rows: int = 128) -> Iterator[pd.Series]:
    """The batches in short slices, so that only a few texts' ids are in memory before they leave the task."""
    for texts in batches:
        for at in range(0, len(texts), rows):
            yield texts.iloc[at:at + rows]


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Encode whole documents with a BPE model file: (key, text_hash, chunk, ids, restored).

    The ids are those that the library gives for the undivided text; ``restored`` tells whether they decode to it.

    A document of more than ``chunk`` characters is cut.  For each way in which a piece may reach into a
    chunk, the chunk's encoding tells how the last piece reaches into the next one.  These transfer matrices
    are multiplied along the document, which fixes every chunk's first boundary, and each chunk is then
    encoded by itself from there.  That is exact because in BPE the pieces after any boundary are the
    encoding of the text after it.  The model must not normalize texts.  A null
    or empty text has one chunk without ids.  Repeated rows have their chunks once for each row.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(text).alias("text_hash"))

    @F.pandas_udf(ENCODED)
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for texts in in_slices(batches):
            ids = [pieces.encode(t, True) for t in texts]
            yield pd.DataFrame({"ids": ids, "restored": [pieces.restores(i, t, True) for i, t in zip(ids, texts)]})

    @F.pandas_udf(CHUNKS)
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, chunk))

    @F.pandas_udf("array<double>")
    def transfers(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = Pieces(model)
        for columns in batches:
            yield pd.Series([transfer(pieces, *row).ravel() for row in zip(*columns)])

    def entries(doc: pd.DataFrame) -> pd.DataFrame:
        doc = doc.drop_duplicates("chunk").sort_values("chunk")
        through = accumulate((np.reshape(m, (STATES, STATES)) for m in doc["matrix"]), times)
        reached = [0, *(int(m[0].argmax()) for m in through)][:-1]
        return doc[["key", "text_hash", "chunk"]].assign(entry=np.array(reached, np.int32))

    @F.pandas_udf(ENCODED)
    def follow(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for columns in batches:
            found = []
            for head, length, text, entry in zip(*columns):
                ids, beyond = pieces.path(text, head, entry, length)
                found.append((ids, pieces.restores(ids, text[entry:length + beyond], head)))
            yield pd.DataFrame(found, columns=["ids", "restored"])

    short = rows.where(F.length("text") <= chunk).select("key", "text_hash", F.lit(0).alias("chunk"), whole("text").alias("found"))
    giant = rows.where(F.length("text") > chunk).groupBy("key", "text", "text_hash").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    parts = giant.select("key", "text_hash", "copies", F.posexplode(cut("text")).alias("chunk", "part")).select(
        "key", "text_hash", "copies", "chunk", "part.*").repartition("key", "text_hash", "chunk")
    kind = dict(rows.dtypes)["key"]
    known = parts.select("key", "text_hash", "chunk", transfers("head", "length", "text").alias("matrix")).groupBy(
        "key", "text_hash").applyInPandas(entries, f"key {kind}, text_hash long, chunk int, entry int")
    known = known.select(*[F.col(c).alias(f"_{c}") for c in known.columns])
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_text_hash")) & (F.col("chunk") == F.col("_chunk"))
    long = parts.join(known, same).select("key", "text_hash", "chunk", follow("head", "length", "text", "_entry").alias("found"), "copies")
    long = long.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "_copy")
    return short.unionByName(long).select(F.col("key").alias(key), "text_hash", "chunk", "found.*")


def decode_chunks(ids: Column, chunk: Column, model: str) -> Column:
    """The text of one chunk's ids; a document's chunks joined in order are the document."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = Pieces(model)
        for parts, numbers in batches:
            yield pd.Series([pieces.decode(p.tolist(), n == 0) for p, n in zip(parts, numbers)], dtype=object)

    return decode(ids, chunk)
