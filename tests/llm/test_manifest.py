"""The Merkle manifest against a plain version that builds every tree in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playmart.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 16])) for i in range(0, len(below), 16)])
    return levels


def siblings(levels, at):
    steps = []
    for level in levels[:-1]:
        first = at - at % 16
        run = level[first:first + 16]
        steps.append((run[:at - first], run[at - first + 1:]))
        at //= 16
    return steps


def plain_audit(rows):
    """rows: (doc_id, source, leaf, found)"""
    def order(value):
        return value is not None, value if value is not None else 0

    groups = {}
    for row in sorted(rows, key=lambda r: (order(r[0]), r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_levels([r[2] for r in groups[s]]) for s in names}
    top = tree_levels([trees[s][-1][0] for s in names])
    out = []
    for number, source in enumerate(names):
        for at, (key, _, leaf, found) in enumerate(groups[source]):
            steps = siblings(trees[source], at) + siblings(top, number)
            node = found
            for before, after in steps:
                node = digest("".join([*before, node, *after]))
            proof = digest("".join("".join(before + after) for before, after in steps))
            out.append((key, leaf, trees[source][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300, 4095, 4096])
def test_places_in_log_follow_from_subtree_sizes(leaves):
    nodes = [str(i) for i in range(leaves)]
    levels, height = tree_levels(nodes), manifest.part_height(leaves)
    log = manifest.append_nodes(nodes, height)
    assert len(log) == sum(map(len, levels)) and len(levels) == height + 1
    for level, row in enumerate(levels):
        assert [log[manifest.place_in_log(level, i, leaves, height)] for i in range(len(row))] == row


@pytest.mark.parametrize("part_levels", [1, 3])
def test_audit_equals_plain_version(spark, monkeypatch, part_levels):
    monkeypatch.setattr(manifest, "PART_LEVELS", part_levels)
    monkeypatch.setattr(manifest, "PART_LEAVES", 16**part_levels)
    rows = [(i, "big", digest(f"b{i}"), digest(f"b{i}" if i % 3 else "changed")) for i in range(700)]
    rows += [(i, f"s{i % 40}é", digest(str(i)), digest(str(i))) for i in range(1000, 1090)]
    rows += [(None, "big", digest("n"), digest("n")), (5, None, digest("x"), digest("x")), (2**60 + 1, None, digest("y"), digest("z")),
             (7, "", digest("e"), digest("e")), (8, "twice", digest("t"), digest("t")), (8, "twice", digest("t"), digest("t"))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").repartition(5).withColumn("tree", F.lit(1))
    got = sorted((tuple(r) for r in manifest.audit(table).collect()), key=str)
    assert got == plain_audit(rows)


def test_audit_of_no_rows(spark):
    assert manifest.audit(spark.createDataFrame([], "doc_id long, source string, leaf string, found string")).count() == 0
