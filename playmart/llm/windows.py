"""Packing a stream of documents into training sequences with a bounded number of open windows."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import WordIds
from playmart.session import scratch_root

END_ID = 2
PIECE = "key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, team long"
ID_BYTES = 4


@dataclass
class Piece:
    """A run of a document's token ids: the document's key and number of tokens, and those before the run."""

    key: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * ID_BYTES
        return (Piece(self.key, self.doc_tokens, self.start, self.ids[:at]),
                Piece(self.key, self.doc_tokens, self.start + tokens, self.ids[at:]))

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    filled: int = 0


def pack_online(pieces: Iterable[Piece], capacity: int, most_open: int, left: list[Window]) -> Iterator[Window]:
    """Yield windows as they become full; those still open at the end are added to ``left``.

    A piece goes into the fullest open window that has room for all of it.  If none has and ``most_open`` are open, the
    fullest is topped up with the piece's start and leaves; the rest of the piece goes on.  No window leaves with a gap.
    """
    open_: list[Window] = []
    for piece in pieces:
        while len(piece):
            fitting = [w for w in open_ if w.filled + len(piece) <= capacity]
            if not fitting and (len(piece) >= capacity or len(open_) < most_open):
                fitting = [Window()]
                open_ += fitting
            window = max(fitting or open_, key=lambda w: w.filled)
            taken, piece = piece.cut(min(len(piece), capacity - window.filled))
            window.pieces.append(taken)
            window.filled += len(taken)
            if window.filled == capacity:
                open_.remove(window)
                yield window
    left += open_


def in_powers_of_two(window: Window) -> Iterator[Window]:
    """A window's tokens in windows whose sizes are powers of two, the largest first."""
    left = window.pieces
    for power in reversed(range(window.filled.bit_length())):
        part = Window()
        while window.filled >> power & 1 and part.filled < 1 << power:
            taken, rest = left[0].cut(min(len(left[0]), (1 << power) - part.filled))
            part.pieces.append(taken)
            part.filled += len(taken)
            left = [rest, *left[1:]] if len(rest) else left[1:]
        if part.pieces:
            yield part


def as_rows(windows: Iterable[Window], first_id: int, team: int, open_: bool) -> pa.Table:
    """Windows as rows of ``PIECE``, numbered from ``first_id``; only open windows keep their ids."""
    rows = []
    for number, window in enumerate(windows, first_id):
        offset = 0
        for p in window.pieces:
            rows.append((p.key, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, number, offset, bytes(p.ids) if open_ else None, team))
            offset += len(p)
    types = {"long": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in PIECE.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], types[kind]) for i, (_, kind) in enumerate(columns)], [name for name, _ in columns])


def first_sequence(level: int, team: int) -> int:
    """The first of the sequence numbers that belong to a team of a round."""
    return (level << 56) + (team << 32)


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = 4096,
                   most_open: int = 64, fan_in: int = 16, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole documents, add ``end_id`` to each, and pack them without gaps into sequences of ``capacity`` ids.

    Every task packs its documents as it tokenizes them, with at most ``most_open`` windows open, so nothing is shuffled.
    The windows left open (with their ids, at most ``most_open`` for each task) are packed again, ``fan_in`` tasks' together,
    until one team is left.  That team fills the last windows one by one and cuts the very last into powers of two.
    A document is cut only if it is longer than a sequence or tops one up, so there are at most as many cuts as sequences.

    A null text counts as empty, repeated rows are packed each, and rows without a key stay.  Returns per piece: the
    key, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    scratch_root(docs.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        words, end = WordIds(vocabulary), end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for number, value in zip(batch["key"].to_pylist(), batch["text"]):
                ids = words.encode(value.as_py() or b"") + end
                yield Piece(number, len(ids) // ID_BYTES, 0, memoryview(ids))

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, left, ready = TaskContext.get().partitionId(), [], []
        number = first_sequence(0, task)
        for window in pack_online(tokenize(batches), capacity, most_open, left):
            ready.append(window)
            if len(ready) == 1000:
                yield from as_rows(ready, number, task, False).to_batches()
                number, ready = number + len(ready), []
        yield from as_rows(ready, number, task, False).to_batches()
        yield from as_rows(left, number + len(ready), task, True).to_batches()

    def merge_team(level: int, last: bool):
        def merge(rows: pa.Table) -> pa.Table:
            team, left = rows["team"][0].as_py(), []
            rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
            pieces = [Piece(r["key"], r["doc_tokens"], r["start"], memoryview(r["ids"])) for r in rows.to_pylist()]
            full = list(pack_online(pieces, capacity, most_open, left))
            if last:
                ending: list[Window] = []
                full += pack_online([p for w in left for p in w.pieces], capacity, 1, ending)
                full += [part for w in ending for part in in_powers_of_two(w)]
                left = []
            number = first_sequence(level, team)
            return pa.concat_tables([as_rows(full, number, team, False), as_rows(left, number + len(full), team, True)])

        return merge

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    teams, level = max(1, rows.rdd.getNumPartitions()), 0
    rows = rows.mapInArrow(pack_task, PIECE).checkpoint()
    packed = rows.where(F.col("ids").isNull())
    while True:
        teams, level = -(-teams // fan_in), level + 1
        left = rows.where(F.col("ids").isNotNull()).withColumn("team", F.floor(F.col("team") / fan_in))
        rows = left.groupBy("team").applyInArrow(merge_team(level, teams == 1), PIECE).checkpoint()
        packed = packed.unionByName(rows.where(F.col("ids").isNull()))
        if teams == 1:
            return packed.drop("ids", "team").withColumnRenamed("key", key)
