"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.partitioning import join_per_key
from playmart.session import scratch_root

BITS = 64
SEED = 42
CHECK_BITS = 4  # a Hamming code over 2**4 - 1 = 15 bits covers every word within one bit
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width of each block of a fingerprint
GROUP_ROWS = 8192
CELLS = 1 << 21


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats counted, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The text's fingerprint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z become lower case and words end at ASCII white space.  A text with fewer words than a shingle
    has one shingle, the whole sequence; a null text or one without words has fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text.cast("binary"))


def anchor_masks(width: int, distance: int) -> list[list[int]]:
    """For each syndrome of a block: what to xor to it to reach the anchors near it, its own anchor first.

    Anchors are the code words of a Hamming code on the block's low bits; its other bits are free.  Every
    block value is within one bit of its own anchor.  The masks lead to the anchors of all values that
    differ from this one in ``distance`` bits at most.
    """
    checked = (1 << CHECK_BITS) - 1
    flips = [sum(1 << i for i in bits) for n in range(distance + 1) for bits in combinations(range(width), n)]

    def syndrome(value: int) -> int:
        return reduce(lambda s, i: s ^ (i + 1) if value >> i & 1 else s, range(checked), 0)

    def correct(s: int) -> int:
        return 1 << s - 1 if s else 0

    return [list(dict.fromkeys(flip ^ correct(s ^ syndrome(flip)) for flip in flips)) for s in range(checked + 1)]


def at_anchors(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Copies of each fingerprint (column ``fp``) at all anchors it may share with one linked to it.

    Two fingerprints that differ in ``distance`` bits differ in at most a third of them, rounded down,
    in one of the three blocks.  There, one of the two finds the other at its own anchor (``home``).
    """
    copies = []
    for number, (first, width) in enumerate(BLOCKS):
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        syndrome = F.lit(0)
        for check in range(CHECK_BITS):
            parity = sum(1 << i for i in range((1 << CHECK_BITS) - 1) if i + 1 >> check & 1)
            syndrome += F.bit_count(value.bitwiseAND(F.lit(parity))) % 2 * (1 << check)
        masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in row])
                          for row in anchor_masks(width, distance // len(BLOCKS))])
        copies.append(F.struct(F.lit(number).alias("block"), value.alias("value"), F.get(masks, syndrome).alias("masks")))
    return fingerprints.select("fp", F.explode(F.array(*copies)).alias("c")) \
        .select("fp", "c.block", "c.value", F.posexplode("c.masks").alias("place", "mask")) \
        .select("fp", F.shiftleft(F.col("value").bitwiseXOR(F.col("mask")), 2).bitwiseOR(F.col("block")).alias("anchor"),
                (F.col("place") == 0).alias("home"))


def split_crowded(copies: DataFrame, group_rows: int) -> DataFrame:
    """Deal each anchor's rows into groups of bounded size in which every home row meets every other row.

    An anchor with n times ``group_rows`` rows becomes a grid of n by n groups: a home row goes to one
    row of the grid, and any row to one column.
    """
    sides = copies.groupBy("anchor").count().where(F.col("count") > group_rows).select(
        F.col("anchor").alias("_crowded"), F.ceil(F.col("count") / group_rows).cast("int").alias("_side"))
    side = F.coalesce("_side", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), side).cast("int")
    dealt = copies.join(sides, F.col("anchor") == F.col("_crowded"), "left")
    others = dealt.select("anchor", "fp", F.lit(False).alias("home"), F.explode(F.sequence(F.lit(0), side - 1)).alias("i"),
                          own.alias("j"))
    homes = dealt.where("home").select("anchor", "fp", "home", own.alias("i"),
                                       F.explode(F.sequence(F.lit(0), side - 1)).alias("j"))
    return others.unionByName(homes)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label, the least, in place."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def compare_groups(distance: int):
    """A function that links the fingerprints of complete groups, by as few links as keep them connected."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        fps, at = np.unique(rows["fp"].to_numpy(), return_inverse=True)
        labels = np.arange(len(fps))
        home = rows["home"].to_numpy()
        keys = rows[["anchor", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        sizes = np.diff(np.append(starts, len(rows)))
        homes = np.add.reduceat(home.astype(int), starts)
        bits = fps.view(np.uint64)
        for start, size in zip(starts[(homes > 0) & (sizes > homes)].tolist(), sizes[(homes > 0) & (sizes > homes)].tolist()):
            group, own = at[start:start + size], home[start:start + size]
            left, right = group[own], group[~own]
            step = max(1, CELLS // len(right))
            for k in range(0, len(left), step):
                x, y = np.nonzero(np.bitwise_count(bits[left[k:k + step], None] ^ bits[right]) <= distance)
                merge_labels(labels, left[k:k + step][x], right[y])
        moved = np.flatnonzero(labels != np.arange(len(fps)))
        return pd.DataFrame({"a": fps[moved], "b": fps[labels[moved]]})

    def compare(batches):
        kept = []
        for batch in batches:
            last = (batch[["anchor", "i", "j"]] != batch[["anchor", "i", "j"]].iloc[-1]).any(axis=1).to_numpy()
            cut = int(last.sum())  # rows are sorted: the last group may go on in the next batch
            if cut:
                yield links(pd.concat([*kept, batch.iloc[:cut]], ignore_index=True))
                kept = []
            kept.append(batch.iloc[cut:])
        if kept:
            yield links(pd.concat(kept, ignore_index=True))

    return compare


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints (``fp``, distinct) joined by steps of ``distance`` bits.

    Fingerprints are compared at every anchor that they share; a group reports links that keep its
    members connected rather than all close pairs, so crowds of near copies stay small.
    """
    groups = split_crowded(at_anchors(fingerprints, distance), group_rows)
    return groups.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j") \
        .mapInPandas(compare_groups(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    distance: int = 4) -> DataFrame:
    """Each row's (key, fingerprint, component): rows linked by steps of at most ``distance`` bits share one.

    A component is named by the smallest key in it.  Rows with equal fingerprints are compared once.
    Rows without a key get the component of their fingerprint; it is null only if no row in it has one.
    All joins are by shuffle, so fingerprints never pass through the driver.
    """
    scratch_root(docs.sparkSession)
    marked = docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle_words).alias("fp")).checkpoint()
    least = marked.groupBy("fp").agg(F.min("key").alias("least")).checkpoint()
    labels = connected_components(least.select(F.col("fp").alias("node")), fingerprint_links(least.select("fp"), distance))
    grouped = least.join(labels.hint("merge"), F.col("fp") == F.col("node")).select("fp", "least", "label").checkpoint()
    names = grouped.groupBy("label").agg(F.min("least").alias("component"))
    named = join_per_key(grouped, names.hint("merge"), "label", "fp").select(F.col("fp").alias("_fp"), "component")
    return marked.join(named.hint("merge"), F.col("fp") == F.col("_fp")).select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")
