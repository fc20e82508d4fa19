"""A Merkle manifest of a table: one hash tree for each group of rows, and one over the groups' roots.

Nodes are SHA-256 digests as lower-case hex text.  A node is the hash of up to 16 consecutive nodes below it.
A tree is built in aligned parts of 4,096 leaves.  Each part's builder appends nodes to the part's log as soon as
they are complete, so a node's place in the log follows from the sizes of the subtrees before it, and a proof
reads its siblings at computed places.  The parts' roots are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import scratch_root

FAN = 16
PART_LEVELS = 3
PART_LEAVES = FAN**PART_LEVELS
STEPS = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The hash of a row's values: ``-`` for a null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height_of(leaves: int) -> int:
    """The levels above that many leaves."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FAN), height + 1
    return height


def part_height(leaves: int) -> int:
    """The levels above the leaves in each part of a tree with that many leaves."""
    return min(PART_LEVELS, height_of(leaves))


def append_nodes(leaves: Iterable[str], height: int) -> list[str]:
    """All nodes above and including the leaves, in the order in which they are completed; the root comes last."""
    log: list[str] = []
    open_: list[list[str]] = [[] for _ in range(height)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        if level < height:
            open_[level].append(node)
            if len(open_[level]) == FAN:
                close(level)

    def close(level: int) -> None:
        run = "".join(open_[level])
        open_[level].clear()
        complete(digest(run), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if open_[level]:
            close(level)
    return log


def place_in_log(level: int, number: int, leaves: int, height: int) -> int:
    """Where a level's node with that number stands in the log of a part with ``leaves`` leaves."""
    first, end = number * FAN**level, min((number + 1) * FAN**level, leaves)
    below = sum(-(-end // FAN**k) for k in range(level + 1))
    return below + sum(first // FAN**k for k in range(level + 1, height + 1)) - 1


def paths_in_part(log: list[str], leaves: int, height: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf the siblings before and after it, then those of its parent, and so on up to the part's root."""
    @lru_cache(maxsize=None)
    def run_of(level: int, run: int) -> list[str]:
        end = min((run + 1) * FAN, -(-leaves // FAN**level))
        return [log[place_in_log(level, i, leaves, height)] for i in range(run * FAN, end)]

    @lru_cache(maxsize=None)
    def above(level: int, number: int) -> list[tuple[str, str]]:
        return [] if level == height else [step(level, number), *above(level + 1, number // FAN)]

    def step(level: int, number: int) -> tuple[str, str]:
        run, at = run_of(level, number // FAN), number % FAN
        return "".join(run[:at]), "".join(run[at + 1:])

    for leaf in range(leaves):
        yield [step(0, leaf), *above(1, leaf // FAN)] if height else []


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    """The root that a node leads to with the given siblings."""
    for before, after in steps:
        node = digest(before + node + after)
    return node


def number_leaves(rows: DataFrame, *order: str) -> DataFrame:
    """Add to each row its ``place`` in its ``tree`` by the given columns, from 0, and the tree's number of ``leaves``.

    Rows are sorted over the whole cluster, so a tree with most of the rows is spread over many tasks.  A place is
    the row's position in its task plus the tree's rows in the tasks before.
    """
    scratch_root(rows.sparkSession)
    fixed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    at = fixed.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
    spans = at.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tasks = Window.partitionBy("tree")
    earlier = F.sum("_rows").over(tasks.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("tree", "_task", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(tasks).alias("leaves"))
    return at.join(spans, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")


def part_of(place: str) -> Column:
    return F.floor(F.col(place) / PART_LEAVES).alias("part")


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table for each tier: (tree, part, leaves, nodes).

    ``leaves`` holds (tree, place, leaves, node).  In the result ``leaves`` is the tree's number of leaves in that
    tier; a tree's root is the last node of its only part in its last tier.
    """
    scratch_root(leaves.sparkSession)

    def append(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts in batches:
            parts["nodes"] = [append_nodes(n, part_height(total))
                              for n, total in zip(parts["nodes"], parts["leaves"])]
            yield parts

    tiers = []
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while True:
        parts = leaves.groupBy("tree", part_of("place")).agg(
            F.first("leaves").alias("leaves"), F.array_sort(F.collect_list(F.struct("place", "node"))).alias("_found"))
        tiers.append(parts.select("tree", "part", "leaves", F.col("_found.node").alias("nodes")).mapInPandas(
            append, "tree string, part long, leaves long, nodes array<string>").checkpoint())
        if most <= PART_LEAVES:
            return tiers
        most = -(-most // PART_LEAVES)
        leaves = tiers[-1].where(F.col("leaves") > PART_LEAVES).select(
            "tree", F.col("part").alias("place"), F.ceil(F.col("leaves") / PART_LEAVES).alias("leaves"),
            F.element_at("nodes", -1).alias("node"))


def roots_of(tiers: list[DataFrame]) -> DataFrame:
    """Each tree's (tree, root)."""
    tops = [t.where(F.col("leaves") <= PART_LEAVES).select("tree", F.element_at("nodes", -1).alias("root")) for t in tiers]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def leaf_paths(parts: DataFrame) -> DataFrame:
    """The steps from each leaf of the given parts to the top: (tree, place, root, steps)."""
    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                first = p.part * PART_LEAVES
                count = min(PART_LEAVES, p.leaves - first)
                upper = [(s["before"], s["after"]) for s in p.steps]
                steps = [path + upper for path in paths_in_part(p.nodes, count, part_height(p.leaves))]
                yield pd.DataFrame({"tree": p.tree, "place": range(first, first + count), "root": p.root, "steps": steps})

    return parts.mapInPandas(descend, f"tree string, place long, root string, steps {STEPS}")


def lowest_parts(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first tier's parts with the steps from each part's root to the top: (tree, part, leaves, nodes, root, steps).

    ``above`` has each tree's (tree, root, steps), where the steps lead on from the tree's own root.
    """
    lower = None
    for tier in reversed(tiers):
        found = tier.where(F.col("leaves") <= PART_LEAVES).join(above, "tree")
        if lower is not None:
            found = found.unionByName(tier.where(F.col("leaves") > PART_LEAVES).join(lower, ["tree", "part"]))
        lower = leaf_paths(found).withColumnRenamed("place", "part")
    return found


def verify_leaves(parts: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row's (key, node, root, proof_sha256, folded_root): its proof's hash, and the root that ``found`` leads to.

    ``rows`` holds (tree, place, key, node, found), where ``found`` is the row's digest as it is now.  A proof is all
    siblings, from the leaf's upwards.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                upper = [(s["before"], s["after"]) for s in p.steps]
                proofs, folded = [], []
                for path, found in zip(paths_in_part(p.nodes, len(p.found), part_height(p.leaves)), p.found):
                    steps = path + upper
                    proofs.append(digest("".join(before + after for before, after in steps)))
                    folded.append(fold(found, steps))
                yield pd.DataFrame({"key": p.keys, "node": p.nodes_given, "root": p.root,
                                    "proof_sha256": proofs, "folded_root": folded})

    members = rows.groupBy("tree", part_of("place")).agg(
        F.array_sort(F.collect_list(F.struct("place", "key", "node", "found"))).alias("_m")).select(
        "tree", "part", F.col("_m.key").cast("array<string>").alias("keys"), F.col("_m.node").alias("nodes_given"), F.col("_m.found").alias("found"))
    return parts.join(members, ["tree", "part"]).mapInPandas(
        check, "key string, node string, root string, proof_sha256 string, folded_root string")


def audit(rows: DataFrame, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Build the manifest of all rows and check each row, as it is found now, against the manifest's root.

    ``rows`` holds a whole-number key, a text group, ``leaf`` (the row's recorded digest) and ``found`` (its digest
    now); other columns are ignored.  A group's leaves follow the key, nulls first and equal keys by their digest; groups
    follow each other in binary order, null first.  Repeated rows are leaves of their own.  Returns (key, leaf,
    subroot, root, proof_sha256, folded_root, verified), no rows for an empty table.
    """
    scratch_root(rows.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))  # a null group sorts before all others
    leaves = rows.select(named.alias("tree"), F.col(key).cast("long").alias("key"), F.col("leaf").alias("node"), "found").checkpoint()
    numbered = number_leaves(leaves, "key", "node", "found").checkpoint()
    tiers = build_trees(numbered)
    subroots = roots_of(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    groups = number_leaves(subroots, "group").checkpoint()
    top = build_trees(groups)
    root = roots_of(top).first()
    ends = roots_of(top).withColumn("steps", F.array().cast(STEPS))
    above = leaf_paths(lowest_parts(top, ends)).select("place", "steps").join(groups, "place").select(
        F.col("group").alias("tree"), F.col("node").alias("root"), "steps")
    checked = verify_leaves(lowest_parts(tiers, above), numbered)
    whole = F.lit(root["root"] if root else None).cast("string")
    return checked.select(F.col("key").cast("long").alias(key), F.col("node").alias("leaf"), F.col("root").alias("subroot"), whole.alias("root"),
                          "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
