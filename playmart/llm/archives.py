"""WARC archives of web pages, with a two-level capture index for reading single records back."""

from __future__ import annotations

import gzip
import io
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import new_folder, scratch_root

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = b"\r\n\r\n"
NO_ID = 1 << 64  # as the number of a record whose page has no id
READ_AHEAD = 4 << 20
FLUSH = 16 << 20

CAPTURE = "url_key string, archive string, at long, length long"
RECORD = ("page_id long, url string, record_type string, payload binary, payload_digest string, payload_bytes long, "
          "refers_to long")


def url_key(url: Column) -> Column:
    """The address with its host's parts reversed, so that a site's pages sort together; empty for null.

    ``https://news.example.org/a?b`` becomes ``org,example,news)/a?b``; the scheme, port and fragment are left out.
    """
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), rest), F.lit(""))


def record_id(page_id: str | None) -> str:
    """A record's URI; it holds the page's id, which is given as text because pandas would round large numbers."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if pd.isna(page_id) else int(page_id) % NO_ID)}>"


def page_of(uri: str | None) -> int | None:
    number = uuid.UUID(uri.strip("<>")[len("urn:uuid:"):]).int if uri else NO_ID
    return None if number == NO_ID else number - NO_ID if number >> 63 else number


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "/", 1).replace("///", "/") if folder.startswith("file:/") else folder)


def new_file(folder: str, ending: str):
    """A file of this task attempt alone: a repeated task leaves its earlier files unused, never half of them in use."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}{ending}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def mark_revisits(pages: DataFrame, page_id: str, url: str, source: str, least_bytes: int) -> DataFrame:
    """Add to each page its payload, the payload's digest, and the page that it repeats (``refers_to``).

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest id is kept in full.
    Only ids and digests are grouped; a page without an id repeats none.
    """
    payload = F.encode(F.coalesce(F.col(source), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("payload_digest"))
    large = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "payload_digest")
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(first, "payload_digest").where(F.col("page_id") > F.col("refers_to")).select(
        F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to").distinct()
    return rows.join(again, (F.col("page_id") == F.col("_id")) & (F.col("payload_digest") == F.col("_digest")), "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", url_key(F.col("url")).alias("url_key"), "payload", "payload_digest",
        F.col("refers_to").cast("string").alias("refers_to"))


def write_records(folder: str, captured: str):
    """A function that writes a partition's pages as one archive, each record compressed alone."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = out = None
        at = 0
        for batch in batches:
            if out is None:
                name, out = new_file(folder, ".warc.gz")
            places = []
            for row in batch.itertuples():
                again = not pd.isna(row.refers_to)
                body = b"" if again else HTTP_HEAD + row.payload
                fields = {
                    "WARC-Type": "revisit" if again else "response",
                    "WARC-Record-ID": record_id(row.page_id),
                    "WARC-Date": captured,
                    "WARC-Target-URI": "".join((row.url or "").splitlines()),
                    "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                    "WARC-Refers-To": record_id(row.refers_to) if again else None,
                    "X-Payload-Length": len(row.payload),
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": len(body),
                }
                head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)])
                packed = gzip.compress(head.encode() + END + body + END, mtime=0)
                out.write(packed)
                places.append((row.url_key, name, at, len(packed)))
                at += len(packed)
            yield pd.DataFrame(places, columns=["url_key", "archive", "at", "length"])
        if out is not None:
            out.close()

    return write


def write_index(folder: str, block_rows: int):
    """A function that writes a sorted partition of captures as compressed blocks and lists the blocks."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = out = None
        at = 0
        for batch in batches:
            if out is None:
                name, out = new_file(folder, ".index.gz")
            listed = []
            for i in range(0, len(batch), block_rows):
                block = batch.iloc[i:i + block_rows]
                packed = gzip.compress(block.to_csv(sep="\t", header=False, index=False).encode(), mtime=0)
                out.write(packed)
                listed.append((TaskContext.get().partitionId(), block["url_key"].iloc[0], block["url_key"].iloc[-1], name, at,
                               len(packed)))
                at += len(packed)
            yield pd.DataFrame(listed, columns=["part", "first", "last", "file", "at", "length"])
        if out is not None:
            out.close()

    return write


def archive_pages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", source: str = "html",
                  least_bytes: int = 100, part_rows: int = 100_000, block_rows: int = 3000) -> DataFrame:
    """Write pages as WARC archives under ``folder`` and index them; returns the index's block directory.

    The first index level is files of compressed blocks with captures sorted by reversed-host address; the
    second is the returned directory, one row (part, first, last, file, at, length) for each block.  Part p
    holds about ``part_rows`` captures, all before those of part p + 1.
    """
    scratch_root(pages.sparkSession)
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = mark_revisits(pages, page_id, url, source, least_bytes).mapInPandas(
        write_records(f"{folder}/archives", captured), CAPTURE).checkpoint()
    parts = max(1, -(-captures.count() // part_rows))
    return captures.repartitionByRange(parts, "url_key", "archive", "at").sortWithinPartitions("url_key", "archive", "at") \
        .mapInPandas(write_index(f"{folder}/index", block_rows),
                     "part int, first string, last string, file string, at long, length long").checkpoint()


def find_captures(directory: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """The captures of each address key (column ``url_key``, distinct), by two binary searches and a range read.

    The driver holds one pair of keys for each index part.  Keys go to the parts that may have them; there
    the part's directory gives the block, the block is read alone, and its sorted lines are searched.
    """
    bounds = directory.groupBy("part").agg(F.min("first"), F.max("last")).orderBy("part").collect()
    numbers, firsts, lasts = ([b[i] for b in bounds] for i in range(3))

    @F.pandas_udf("array<int>")
    def parts_of(wanted: pd.Series) -> pd.Series:
        def parts(key: str) -> list[int]:
            low = high = bisect_left(lasts, key)
            while high < len(firsts) and firsts[high] <= key:
                high += 1
            return numbers[low:high]

        return wanted.map(parts)

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["file", "at"]).reset_index(drop=True)
        store, path = open_store(f"{folder}/index")
        ends, found = blocks["last"].tolist(), []

        @lru_cache(maxsize=2)  # keys come in order
        def read(number: int) -> tuple[list[str], list[list[str]]]:
            block = blocks.iloc[number]
            with store.open_input_file(f"{path}/{block['file']}") as index:
                text = gzip.decompress(index.read_at(int(block["length"]), int(block["at"]))).decode()
            rows = pd.read_csv(io.StringIO(text), sep="\t", header=None, keep_default_na=False, dtype=str).values.tolist()
            return [r[0] for r in rows], rows

        for key in sorted(wanted["url_key"]):
            number = bisect_left(ends, key)
            while number < len(ends) and blocks["first"].iat[number] <= key:
                names, rows = read(number)
                i = bisect_left(names, key)
                while i < len(names) and names[i] == key:
                    found.append(rows[i])
                    i += 1
                number += 1
        out = pd.DataFrame(found, columns=["url_key", "archive", "at", "length"])
        return out.astype({"at": "int64", "length": "int64"})

    routed = keys.select("url_key", F.explode(parts_of("url_key")).alias("part"))
    return routed.groupBy("part").cogroup(directory.groupBy("part")).applyInPandas(search, CAPTURE)


def parse_record(data: bytes) -> tuple:
    """One uncompressed WARC record as a row of ``RECORD``; a revisit has no payload of its own."""
    head, _, body = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    response = fields["WARC-Type"] == "response"
    payload = body[:int(fields["Content-Length"])].partition(END)[2] if response else None
    return (page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], payload,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"]),
            page_of(fields.get("WARC-Refers-To")))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places of the archives, each archive read in order and in ranges."""
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(f"{folder}/archives")
        name, archive, start, ahead = None, None, 0, b""
        rows, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                if row.archive != name:
                    name, archive, ahead = row.archive, store.open_input_file(f"{path}/{row.archive}"), b""
                if not start <= row.at <= row.at + row.length <= start + len(ahead):
                    start, ahead = row.at, archive.read_at(max(row.length, READ_AHEAD), row.at)
                data = gzip.decompress(ahead[row.at - start:row.at - start + row.length])
                rows.append(parse_record(data))
                size += len(data)
                if size > FLUSH:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    return captures.repartition("archive", F.floor(F.col("at") / (16 * READ_AHEAD))).sortWithinPartitions("archive", "at") \
        .mapInPandas(read, RECORD)


def archive_and_read_back(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Archive all pages in a new folder and read every record back by its address, as rows of ``RECORD``."""
    folder = new_folder(pages.sparkSession, "archives")
    directory = archive_pages(pages, folder, page_id, url, source)
    keys = pages.select(url_key(F.col(url)).alias("url_key")).distinct()
    return read_records(find_captures(directory, folder, keys), folder)
