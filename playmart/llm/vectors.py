"""Nearest vectors: exact search by tiled matrix products, and search by randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_QUERIES, TILE_ROWS = 1024, 4096  # a tile of scores takes 32 MB
TOP_LIST = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("shard", pa.int32())])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def take_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k largest scores; of equal ones the leftmost.  Excluded cells hold -inf."""
    k = min(k, scores.shape[1])
    if not scores.size or not k:
        return np.empty(0, int), np.empty(0, int)
    least = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero((above | equal & (np.cumsum(equal, axis=1) <= room)) & (scores > -np.inf))


def best_of_tiles(block: pa.Table, shard: pa.Table, tile: Callable[[pa.Table, pa.Table], np.ndarray], k: int) -> pa.Table:
    """Each query's k best rows of a shard as (query_id, vec_id, score), from one tile of scores after the other."""
    shard = shard.sort_by("id")
    queries, rows = block["id"].to_numpy(), shard["id"].to_numpy()
    found = []
    for i in range(0, len(queries), TILE_QUERIES):
        best = np.empty(0, int), np.empty(0, int), np.empty(0)
        for j in range(0, len(rows), TILE_ROWS):
            scores = tile(block.slice(i, TILE_QUERIES), shard.slice(j, TILE_ROWS))
            scores[queries[i:i + TILE_QUERIES, None] == rows[j:j + TILE_ROWS]] = -np.inf
            x, y = take_best(scores, k)
            x, y, score = (np.concatenate(both) for both in zip(best, (x + i, y + j, scores[x, y])))
            order = np.lexsort((y, -score, x))
            x, y, score = x[order], y[order], score[order]
            kept = np.arange(len(x)) - np.searchsorted(x, x) < k
            best = x[kept], y[kept], score[kept]
        found.append(best)
    x, y, score = (np.concatenate(parts) for parts in zip(*found))
    return pa.table({"query_id": queries[x], "vec_id": rows[y], "score": score})


def search_tiles(queries: DataFrame, rows: DataFrame, tile: Callable[[pa.Table, pa.Table], np.ndarray], k: int,
                 query_rows: int = 32768, shard_rows: int = 65536, fan_in: int = 32) -> DataFrame:
    """Each query's k best rows, where ``tile`` scores some queries (rows) against some candidates (columns).

    Both tables hold (id, vector, ...).  A task gets one block of queries and one shard, of about the given sizes at most
    whatever the tables' sizes, and goes through them in tiles, so its memory is bounded.  Every row travels once for each
    block and every query once for each shard; large blocks and shards keep these copies few.  Tables too small to
    occupy the cluster that way are cut into more shards.  Only the k best of each query leave a task, and the shards' top
    lists are merged up to ``fan_in`` at a time.  Ties go to the smaller id, a row with a query's own id is no candidate
    for it, and vectors of different lengths never meet.  Returns (query_id, rank, vec_id, score).
    """
    n_rows, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-queries.count() // query_rows))
    shards = max(1, -(-n_rows // shard_rows), min(cores, -(-n_rows // TILE_ROWS)))
    keys = ["size", "block", "shard"]
    left = queries.select("*", F.size("vector").alias("size"), F.expr(f"cast(pmod(xxhash64(id), {blocks}) as int)").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], F.size("vector").alias("size"), F.expr(f"cast(pmod(xxhash64(id), {shards}) as int)").alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def meet(key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({"query_id": [], "vec_id": [], "score": [], "shard": []}, schema=TOP_LIST)
        best = best_of_tiles(block, shard, tile, k)
        return best.append_column("shard", pa.array(np.full(len(best), key[2].as_py(), np.int32)))

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        meet, "query_id long, vec_id long, score double, shard int")
    while True:
        shards = -(-shards // fan_in)
        found = found.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int"))
        best = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")


def with_vectors(table: DataFrame, key: str, vector: Column, *others: str) -> DataFrame:
    """The rows that can take part in a search as (id, vector, *others): those with an id and a usable vector.

    Repeated rows count once, both as queries and as candidates.
    """
    return table.select(F.col(key).cast("long").alias("id"), vector.alias("vector"), *others).where(
        F.col("id").isNotNull() & usable(F.col("vector")) & (F.size("vector") > 0)).distinct()


def largest_inner_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's k rows with the largest inner product, by matrix products of query blocks and shards.

    Sums are exact for whole-number components as long as they stay below 2**53.
    """
    return search_tiles(queries, rows, lambda a, b: matrix(a, "vector") @ matrix(b, "vector").T, k)


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation of vectors with ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def one_bit_index(rows: DataFrame) -> DataFrame:
    """Add to (id, vector) the signs of the rotated vector as packed bits (``code``) and ``fit``.

    ``fit`` is the inner product of the unit vector and the unit vector that the signs stand for.  It
    corrects estimates made from the code and tells how far off they may be.  Zero vectors are left out.
    """
    @F.pandas_udf("struct<code: binary, fit: double>")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "fit": 0.0}, index=vectors.index, dtype=object)
        for size, same in vectors.groupby(vectors.map(len)):
            units = np.stack(same.to_list()).astype(np.float64)
            turned = units / np.linalg.norm(units, axis=1, keepdims=True) @ rotation(size)
            out.loc[same.index, "code"] = [bits.tobytes() for bits in np.packbits(turned > 0, axis=1)]
            out.loc[same.index, "fit"] = np.abs(turned).sum(axis=1) / np.sqrt(size)
        return out.astype({"fit": float})

    return rows.where(F.exists("vector", lambda x: x != 0)).withColumn("_c", encode("vector")).select("id", "vector", "_c.*")


def cosine_tile(k: int, sureness: float) -> Callable[[pa.Table, pa.Table], np.ndarray]:
    """A tile function giving exact cosines of the pairs that may be among a query's k best, else -inf."""
    def tile(block: pa.Table, shard: pa.Table) -> np.ndarray:
        queries, rows = matrix(block, "vector"), matrix(shard, "vector")
        size = rows.shape[1]
        lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
        codes = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        fit = shard["fit"].to_numpy()
        guess = (queries / lengths[0][:, None] @ rotation(size)).astype(np.float32) @ signs.T / (np.sqrt(size) * fit)
        slack = sureness * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit + 1e-6
        own = block["id"].to_numpy()[:, None] == shard["id"].to_numpy()
        guess[own] = -np.inf
        exact = np.full(guess.shape, -np.inf)

        def measure(x: np.ndarray, y: np.ndarray) -> None:
            for i in range(0, len(x), 1 << 16):
                a, b = x[i:i + (1 << 16)], y[i:i + (1 << 16)]
                exact[a, b] = (queries[a] * rows[b]).sum(axis=1) / (lengths[0][a] * lengths[1][b])

        measure(*take_best(guess, k))
        least = np.sort(exact, axis=1)[:, -min(k, len(rows))][:, None]  # the k-th best so far
        measure(*np.nonzero((guess + slack >= least) & (exact == -np.inf) & ~own))
        return exact

    return tile


def nearest_by_cosine(queries: DataFrame, index: DataFrame, k: int, sureness: float = 3.0) -> DataFrame:
    """Each query's k nearest indexed vectors by cosine, measured on the original vectors.

    Inner products estimated from the one-bit codes pick the vectors to measure: all whose estimate plus
    ``sureness`` standard errors reaches the k-th best cosine measured before.
    """
    queries = queries.where(F.exists("vector", lambda x: x != 0))
    return search_tiles(queries, index, cosine_tile(k, sureness), k)
