"""Row-to-row operations within a key (previous/next row, gap sessions) that stay parallel for hot keys.

A plain window ``partitionBy(user).orderBy(ts)`` sorts every row of one user
in one task; a listener holding a third of the log would then run alone.
These operators split each key into ranges of a bucket column that rises with
the order (for example the hour of ``ts``), work inside each (key, bucket) in
parallel, and stitch the bucket edges together through a small per-bucket
table.  The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_struct(keys: list[str]) -> Column:
    # One non-null struct key; struct equality treats null fields as equal, so a null user id
    # forms a key of its own.
    return F.struct(*[F.col(k) for k in keys])


def neighbor_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    name: str,
    direction: str = "previous",
) -> DataFrame:
    """Add ``name``: ``value`` (a struct) of the previous or next row within ``keys`` by ``order``.

    ``bucket`` must not decrease along ``order`` within a key.  Null when there
    is no such row.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    d = df.withColumn("_key", _key_struct(keys)).withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy("_key", "_b").orderBy(*order)
    shift = F.lag("_v") if direction == "previous" else F.lead("_v")
    d = d.withColumn(name, shift.over(w))
    pick = F.max_by if direction == "previous" else F.min_by
    edges = d.groupBy("_key", "_b").agg(pick("_v", F.struct(*order)).alias("_edge"))
    wb = Window.partitionBy("_key").orderBy("_b")
    carry = F.lag("_edge").over(wb) if direction == "previous" else F.lead("_edge").over(wb)
    edges = edges.select(F.col("_key").alias("_ek"), F.col("_b").alias("_eb"), carry.alias("_carry"))
    out = d.join(edges, (F.col("_key") == F.col("_ek")) & (F.col("_b") == F.col("_eb")), "inner")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_key", "_b", "_v", "_ek", "_eb",
                                                                                "_carry")


def gap_sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    gap: int,
    bucket_size: int,
) -> DataFrame:
    """Inactivity sessions: per key in ``ts`` order, a gap of more than ``gap`` starts a new session.

    Rows with equal ``ts`` share a session.  Returns one row per session:
    ``keys``, ``session_start`` and ``session_end`` (first and last ``ts``) and
    ``events``.  Each key is split into ``ts`` ranges of ``bucket_size``;
    partial session pieces are aggregated per range, then joined up through a
    small table of pieces.
    """
    b = F.floor(F.col(ts) / F.lit(bucket_size))
    d = neighbor_row(df.select(*keys, ts), keys, [ts], b, F.struct(F.col(ts).alias("t")), "_prev")
    d = d.withColumn("_b", b).withColumn("_key", _key_struct(keys))
    is_start = F.col("_prev").isNull() | ((F.col(ts) - F.col("_prev.t")) > F.lit(gap))
    w = Window.partitionBy("_key", "_b").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_seg", F.max(F.when(is_start, F.col(ts))).over(w))
    pieces = d.groupBy("_key", "_b", "_seg").agg(
        F.min(ts).alias("_mn"), F.max(ts).alias("_mx"), F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy("_key").orderBy("_b", F.asc_nulls_first("_seg")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumn("_session", F.max("_seg").over(wk))
    sessions = pieces.groupBy("_key", "_session").agg(
        F.min("_mn").alias("session_start"), F.max("_mx").alias("session_end"), F.sum("_n").alias("events"))
    return sessions.select(*[F.col(f"_key.{k}").alias(k) for k in keys], "session_start", "session_end", "events")
