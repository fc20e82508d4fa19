"""Hard negatives for contrastive training, found exactly through a multiway hyperplane tree.

Every node of the tree has up to ``FAN`` split points, and each vector goes to the nearest one's branch.  A split
point knows the range of distances from it to the vectors of every branch.  A search keeps only the branches that,
by these ranges, may hold vectors between a window's inner and outer distance, and measures all vectors in their leaves.

Vectors get one more component so that all have the same length M.  An anchor has 0 there, and the squared distance
to a vector x is then |a|² + M² - 2ax: the larger the inner product, the nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.vectors import take_best
from playmart.session import scratch_root

FAN = 8
SAMPLE_ROWS = 16_384  # rows that choose the split points; every row is then put into the tree
LEAF_ROWS = 2048
GROUP_WINDOWS = 256
MOST_LEVELS = 4
SLACK = 1e-6  # of M: more than the rounding error of a distance


@dataclass
class Node:
    """Split points, the number of the leaf or node that each leads to, and the distance ranges to all branches."""

    points: np.ndarray
    branches: list[int | Node]
    nearest: np.ndarray = field(init=False)  # [point, branch]
    farthest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.nearest = np.full((len(self.points),) * 2, np.inf)
        self.farthest = np.full((len(self.points),) * 2, -np.inf)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each as far as possible from those before it."""
    chosen = [vectors[0]]
    gaps = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and gaps.max() > 1e-3:
        chosen.append(vectors[gaps.argmax()])
        gaps = np.minimum(gaps, distances(vectors, chosen[-1][None])[:, 0])
    return np.stack(chosen)


@dataclass
class Tree:
    """The tree's nodes and, for each leaf, its number of blocks (0 for an empty leaf)."""

    length: float  # M
    root: Node | int = 0
    nodes: list[Node] = field(default_factory=list)
    leaves: int = 0
    blocks: list[int] = field(default_factory=list)

    def grow(self, sample: np.ndarray, levels: int) -> Node | int:
        """Choose split points for a branch from its sampled vectors; a branch with equal ones only is a leaf."""
        points = far_apart(sample, FAN) if levels and len(sample) else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        home = distances(sample, points).argmin(axis=1)
        node = Node(points, [self.grow(sample[home == i], levels - 1) for i in range(len(points))])
        self.nodes.append(node)
        return node

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaf_of(self, vectors: np.ndarray, measure: bool = False) -> np.ndarray:
        """Each vector's leaf; ``measure`` also widens the nodes' ranges to hold these vectors."""
        leaf = np.zeros(len(vectors), np.int64)
        ways = [(self.root, np.arange(len(vectors)))]
        while ways:
            node, rows = ways.pop()
            if not isinstance(node, Node):
                leaf[rows] = node
                continue
            away = distances(vectors[rows], node.points)
            home = away.argmin(axis=1)
            for i, branch in enumerate(node.branches):
                if measure and (home == i).any():
                    node.nearest[:, i] = np.minimum(node.nearest[:, i], away[home == i].min(axis=0))
                    node.farthest[:, i] = np.maximum(node.farthest[:, i], away[home == i].max(axis=0))
                ways.append((branch, rows[home == i]))
        return leaf

    def leaves_between(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor row, leaf) of all leaves that may hold vectors between the two distances from the anchor."""
        slack = SLACK * (self.length + 1)
        found = []
        ways = [(self.root, np.arange(len(anchors)))]
        while ways:
            node, rows = ways.pop()
            if not isinstance(node, Node):
                found.append((rows, np.full(len(rows), node)))
                continue
            away = distances(anchors[rows], node.points)[:, :, None]
            least = np.maximum(away - node.farthest, node.nearest - away).max(axis=1)
            most = (away + node.farthest).min(axis=1)
            open_ = (least <= outer[rows, None] + slack) & (most >= inner[rows, None] - slack)
            ways += [(branch, rows[open_[:, i]]) for i, branch in enumerate(node.branches) if open_[:, i].any()]
        return np.concatenate([f[0] for f in found] or [np.empty(0, int)]), np.concatenate([f[1] for f in found] or [np.empty(0, int)])


def stacked(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def plant(rows: DataFrame) -> Tree:
    """A tree over all rows (column ``vector``), with split points from a bounded sample of them.

    The ranges and the leaves' sizes come from every row.  What reaches the driver is bounded: the sample and, from
    each task, one tree of at most FAN**MOST_LEVELS leaves that is merged by node and branch first.
    """
    count, square = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    tree = Tree(float(np.sqrt(square or 0)))
    levels = 1
    while levels < MOST_LEVELS and FAN**levels * LEAF_ROWS < count:
        levels += 1
    sample = rows.orderBy(F.xxhash64("vector", "id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    if len(sample):
        tree.root = tree.grow(tree.extended(np.stack(sample.to_list())), levels)
    tree.leaves = max(1, tree.leaves)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes += np.bincount(tree.leaf_of(tree.extended(stacked(batch["vector"])), measure=True), minlength=tree.leaves)
        for number, node in enumerate(tree.nodes):
            points, branches = np.nonzero(node.farthest >= 0)
            yield pa.RecordBatch.from_pydict({
                "node": np.full(len(points), number), "point": points, "branch": branches,
                "nearest": node.nearest[points, branches], "farthest": node.farthest[points, branches], "rows": np.zeros(len(points), int)})
        held = np.flatnonzero(sizes)
        zeros = np.zeros(len(held))
        yield pa.RecordBatch.from_pydict({"node": np.full(len(held), -1), "point": np.zeros(len(held), int), "branch": held,
                                          "nearest": zeros, "farthest": zeros, "rows": sizes[held]})

    ranges = rows.select("vector").mapInArrow(measure, "node long, point long, branch long, nearest double, farthest double, rows long")
    tree.blocks = [0] * tree.leaves
    for r in ranges.groupBy("node", "point", "branch").agg(F.min("nearest"), F.max("farthest"), F.sum("rows")).collect():
        if r[0] < 0:
            tree.blocks[r[2]] = -(-r[5] // LEAF_ROWS)
        else:
            tree.nodes[r[0]].nearest[r[1], r[2]], tree.nodes[r[0]].farthest[r[1], r[2]] = r[3], r[4]
    return tree


def leaf_blocks(tree: Tree, rows: DataFrame) -> DataFrame:
    """All rows (id, label, size, vector) in blocks of about LEAF_ROWS: (leaf, block, rows).  A large leaf has many blocks."""
    @F.pandas_udf("struct<leaf: long, blocks: long>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        leaf = tree.leaf_of(tree.extended(np.stack(vectors.to_list()))) if len(vectors) else np.empty(0, int)
        return pd.DataFrame({"leaf": leaf, "blocks": np.array(tree.blocks, int)[leaf]})

    placed = rows.withColumn("_p", place("vector"))
    return placed.groupBy(F.col("_p.leaf").alias("leaf"), F.pmod(F.xxhash64("id", "vector"), F.col("_p.blocks")).alias("block")).agg(F.collect_list(F.struct("id", "label", "size", "vector")).alias("rows"))


WINDOW = "query long, anchor long, id long, label long, other boolean, size int, vector array<double>, low double, high double"
FOUND = "query long, row_id long, score double"


def scan(k: int):
    """A function that measures all rows of a leaf's block for a group of windows and keeps the best ``k`` of each."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows, rows in zip(batch["windows"], batch["rows"]):
                w, r = windows.values, rows.values
                r = r.take(pa.compute.sort_indices(r.field("id")))
                column = {name: w.field(name).to_numpy(zero_copy_only=False) for name in ("query", "anchor", "id", "label", "other", "size", "low", "high")}
                row = {name: r.field(name).to_numpy() for name in ("id", "label", "size")}
                anchors, at = np.unique(column["anchor"], return_index=True)
                products = stacked(w.field("vector"))[at] @ stacked(r.field("vector")).T
                scores = products[np.searchsorted(anchors, column["anchor"])]
                fits = ((column["label"][:, None] == row["label"]) != column["other"][:, None]) & (column["id"][:, None] != row["id"]) \
                    & (column["size"][:, None] == row["size"]) & (scores >= column["low"][:, None]) & (scores <= column["high"][:, None])
                x, y = take_best(np.where(fits, scores, -np.inf), k)
                yield pa.RecordBatch.from_pydict({"query": column["query"][x], "row_id": row["id"][y], "score": scores[x, y]})

    return best


def visit(tree: Tree, blocks: DataFrame, windows: DataFrame, k: int, groups: int, home: bool) -> DataFrame:
    """Each window's best ``k`` rows of each block in its anchor's own leaf, or in all others that may have rows for it."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = stacked(batch["vector"])
            anchors = np.column_stack([vectors, np.zeros(len(vectors))])
            own = tree.leaf_of(anchors)
            rows, leaves = np.arange(len(own)), own
            if not home:
                base = (vectors**2).sum(axis=1) + tree.length**2
                inner, outer = (np.sqrt(np.maximum(base - 2 * batch[side].to_numpy(), 0)) for side in ("high", "low"))
                rows, leaves = tree.leaves_between(anchors, inner, outer)
                rows, leaves = rows[leaves != own[rows]], leaves[leaves != own[rows]]
            for i in range(0, len(rows), 8192):
                part = pa.Table.from_batches([batch]).take(pa.array(rows[i:i + 8192]))
                yield from part.append_column("leaf", pa.array(leaves[i:i + 8192], pa.int64())).to_batches()

    names = [c.split()[0] for c in WINDOW.split(", ")]
    routed = windows.mapInArrow(route, f"{WINDOW}, leaf long").groupBy("leaf", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct(*names)).alias("windows"))
    places = blocks.select("leaf", "block")
    return routed.join(places, "leaf").join(blocks, ["leaf", "block"]).select("windows", "rows").mapInArrow(scan(k), FOUND)


def best_in_windows(tree: Tree, blocks: DataFrame, windows: DataFrame, k: int) -> DataFrame:
    """Each window's ``k`` best rows, exactly: (query, rank, row_id, score), higher scores first, then smaller ids.

    A window is an anchor's (query, id, label, other, size, vector, low, high): rows of the same label, or of any other if
    ``other``, whose inner product with the anchor is from ``low`` to ``high``.  The anchor's own leaf comes first; if it has
    ``k`` rows, the last one's score narrows the search in the rest of the tree.
    """
    groups = max(1, -(-windows.count() // GROUP_WINDOWS))
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), "row_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)

    near = ranked(visit(tree, blocks, windows, k, groups, home=True)).checkpoint()
    reached = near.where(F.col("rank") == k).select("query", F.col("score").alias("_least"))
    narrowed = windows.join(reached, "query", "left").withColumn("low", F.greatest("low", "_least")).select(*windows.columns)
    far = visit(tree, blocks, narrowed, k, groups, home=False)
    return ranked(near.drop("rank").unionByName(far)).select("query", "rank", "row_id", "score").checkpoint()


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are hard.

    ``rows`` holds (id, label, vector) with whole-number components; ``anchors`` says which rows are anchors.  Nearness
    is the inner product.  A negative is hard if its score is at most the positive's and at least ``least_percent`` of it, so a
    positive below 0 has none.  Rows without an id or label and rows that are not usable (see ``vectors.usable``) must be left out;
    exact repeats count once, a row with the anchor's own id is none of its candidates, and vectors of different lengths
    never meet.  Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    scratch_root(rows.sparkSession)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.size("vector").alias("size"),
                       F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector"),
                       anchors.alias("anchor")).dropDuplicates(["id", "label", "size", "vector"]).checkpoint()
    tree = plant(rows)
    blocks = leaf_blocks(tree, rows.drop("anchor")).checkpoint()
    names = [c.split()[0] for c in WINDOW.split(", ")]
    own = rows.where("anchor").withColumn("anchor", F.monotonically_increasing_id()).withColumns({
        "query": F.col("anchor"), "other": F.lit(False), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    own = own.select(*names).checkpoint()
    near = best_in_windows(tree, blocks, own, positives)
    pairs = near.where("score >= 0").select(F.col("query").alias("_of"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = own.drop("low", "high", "other").join(pairs, F.col("anchor") == F.col("_of")).withColumns({
        "query": F.monotonically_increasing_id(), "other": F.lit(True), "low": F.ceil(F.col("positive_score") * least_percent / 100).cast("double"),
        "high": F.col("positive_score")}).checkpoint()
    found = best_in_windows(tree, blocks, pairs.select(*names), negatives)
    return found.join(pairs.select("query", "id", "positive_id", "positive_score"), "query").select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("row_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
