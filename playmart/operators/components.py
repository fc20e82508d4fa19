"""Connected components of an undirected graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_root


PARTS = 32  # a node's neighbours are dealt to as many tasks


def _move_to_least(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step over (node, other): link others, and in the small step the node, to the node's least neighbour.

    A node's least neighbour is copied only to the parts that hold some of its neighbours.
    """
    dealt = pairs.withColumn("part", F.pmod(F.hash("other"), F.lit(PARTS)))
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("_parts", part) == 1)
    least = dealt.groupBy("node").agg(F.min("other").alias("_least"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("_parts")).select(
        F.col("node").alias("_node"), F.least("node", "_least").alias("parent"), F.explode(held).alias("_part"))
    joined = dealt.join(least.hint("merge"), (F.col("node") == F.col("_node")) & (F.col("part") == F.col("_part")))
    if keep_larger:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("child"), "parent")
    else:
        moved = joined.select(F.explode(F.array("node", "other")).alias("child"), "parent")
    return moved.where(F.col("child") != F.col("parent")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b``, in any direction, repeats and loops
    included; a null end links nothing.  Returns (node, label), one row per row of ``nodes``.

    Each round moves every node's larger neighbours, then its smaller ones, to its least neighbour.
    The graph turns into stars around the smallest nodes after a number of rounds that grows with
    the logarithm of the number of nodes, also on long chains; rounds go on until nothing changes.
    Minima are combined before each shuffle, and a node with very many neighbours is dealt to many
many tasks.  Each round's links are checkpointed in the shared folder.  Joins are by shuffle at any size: Spark
    would collect a side of some megabytes in the driver, round after round, to copy it to all tasks.
    """
    scratch_root(nodes.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.select(F.explode(F.array(
            F.struct(F.col("child").alias("node"), F.col("parent").alias("other")),
            F.struct(F.col("parent").alias("node"), F.col("child").alias("other")))).alias("_p")).select("_p.*")
        down = _move_to_least(both, keep_larger=True).select(F.col("child").alias("node"), F.col("parent").alias("other"))
        links = _move_to_least(down, keep_larger=False).checkpoint()
    return nodes.select("node").join(links.hint("merge"), F.col("node") == F.col("child"), "left").select(
        "node", F.coalesce("parent", "node").alias("label"))
