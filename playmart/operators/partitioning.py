"""Partitioning helpers for CPU-heavy row work and for keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster when they arrive in fewer partitions than it has cores.

    Raw text sources often arrive as a few large unsplittable files; parsing
    them in as few tasks would leave most cores idle.  Inputs that already
    have enough partitions (the normal case for large folders) are left as they
    are, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, deal_by: str, how: str = "inner", parts: int = 32) -> DataFrame:
    """Join many rows with at most one row per key, each key's rows dealt to ``parts`` tasks by ``deal_by``.

    The small side is copied for each part.  An aggregation by the key alone that follows combines the
    rows in each part before they meet, so a key with a large share of all rows never fills one task.
    """
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.hash(deal_by), F.lit(parts)))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def meet_whole_rows(rows: DataFrame) -> DataFrame:
    """Bring equal rows together before they are counted or reduced to one.

    An aggregation by all columns would else first keep every row of an input file's split in memory, though few
    rows repeat.  After this, a task only holds its share of the shuffled rows.
    """
    return rows.repartition(*rows.columns)
