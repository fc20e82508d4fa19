"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import TextEncoder
from playmart.session import scratch_root

END_ID = 2


def pieces_of(text: Column, vocabulary: str, capacity: int, end_id: int) -> Column:
    """The pieces of a text's ids and its end id: an array of structs (piece, start, length, ids_crc32).

    Only documents longer than ``capacity`` are cut; the first piece takes what the full ones leave.
    """
    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(vocabulary)
        for texts in batches:
            found = []
            for value in texts:
                ids = np.append(encoder.encode(value or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                found.append([(i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                              for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
            yield pd.Series(found)

    return pieces(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and place in it, filling the largest items first, each into the fullest bin with room."""
    bins, offsets, made = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, room = int(sizes[item]), capacity
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            chosen, made = made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return bins, offsets


def fit_team(capacity: int, level: int, kept: int):
    """A function that packs one team's bins as items and keeps the ``kept`` emptiest for the next round."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        _, item = np.unique(rows["bin"], return_inverse=True)
        sizes = np.bincount(item, rows["length"]).astype(np.int64)
        bins, offsets = best_fit(sizes, capacity)
        fill = np.bincount(bins, sizes).astype(np.int64)
        open_ = np.zeros(len(fill), bool)
        open_[np.argsort(fill, kind="stable")[:kept]] = True
        open_ &= fill < capacity
        team = int(rows["team"].iloc[0])
        return rows.assign(bin=(level << 56) + (team << 32) + bins[item], offset=rows["offset"] + offsets[item],
                           open=open_[bins[item]])

    return fit


def pack(pieces: DataFrame, capacity: int, team_rows: int = 20_000, fan_in: int = 16) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (rows with ``length``, 1 to ``capacity``).

    Pieces are dealt to teams of about ``team_rows`` and packed best-fit in each.  Full and nearly full
    bins are done; the ``fan_in`` emptiest of each team meet those of ``fan_in`` - 1 other teams as items of
    the next round, until one team is left.  After a best fit at most one bin of a team is no more than
    half full, and only such bins can move into others, so a merge never lacks a partner for want of more
    bins.  A round's input stays small whatever the number of pieces.
    """
    scratch_root(pieces.sparkSession)
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    teams = max(1, -(-short.count() // team_rows))
    rows = short.select("*", F.monotonically_increasing_id().alias("bin"), F.lit(0).cast("long").alias("offset")) \
        .withColumn("team", F.expr(f"cast(bin % {teams} as int)")).withColumn("open", F.lit(True))
    packed, level = [full], 0
    while True:
        last = teams == 1
        rows = rows.groupBy("team").applyInPandas(fit_team(capacity, level, 0 if last else fan_in), rows.schema).checkpoint()
        packed.append(rows.where(~F.col("open")).drop("team", "open").withColumnRenamed("bin", "sequence_id"))
        if last:
            break
        rows = rows.where("open").withColumn("team", F.floor(F.col("team") / fan_in).cast("int"))
        teams, level = -(-teams // fan_in), level + 1
    out = packed[0]
    for part in packed[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = 1024,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize whole documents (a null text counts as empty) and pack them into sequences of ``capacity`` ids.

    Returns per piece: the key, piece, start, length, ids_crc32, sequence_id and offset.  The ids themselves
    are not kept; the checksum lets a later step confirm them.  Repeated rows are packed each.
    """
    scratch_root(docs.sparkSession)
    pieces = docs.select(F.col(key).alias("key"), F.explode(pieces_of(F.col(text), vocabulary, capacity, end_id)).alias("p")) \
        .select("key", "p.*").checkpoint()
    return pack(pieces, capacity).withColumnRenamed("key", key)
