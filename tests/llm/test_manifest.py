"""The Merkle manifest against a plain tree, and what its witnesses prove."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelstream.llm import manifest
from reelstream.llm.manifest import BLOCK, folded, record_digest, with_witnesses


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """Root, and for each node its siblings on the way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for lo in range(0, len(nodes), 16):
            run = nodes[lo:lo + 16]
            for i in range(len(run)):
                for leaf in below[lo + i]:
                    siblings[leaf] += run[:i] + run[i + 1:]
        below = [sum(below[lo:lo + 16], []) for lo in range(0, len(nodes), 16)]
        nodes = [digest(nodes[lo:lo + 16]) for lo in range(0, len(nodes), 16)]
    return nodes[0], siblings


def test_leaves_tell_nulls_lengths_and_borders_apart(spark):
    rows = [(1, "ä", None), (None, "", "1:a"), (12, None, "x")]
    got = spark.createDataFrame(rows, "a long, b string, c string").select(record_digest("a", "b", "c").alias("d")).collect()
    assert [bytes(r.d).hex() for r in got] == [digest(map(field, r)) for r in rows]


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    """Groups of 1, 16, 17, 300 and 5 rows, with null and repeated keys; small blocks make several passes."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    groups = {None: 5, "": 1, "Z": 16, "a": 17, "ä": 300}
    rows = [(None if i == 0 else i // 2 * 7, g, f"{g}/{i}", "extra") for g, n in groups.items() for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, `text` string, tree string")
    got = with_witnesses(docs.select("*", record_digest("doc_id", "text").alias("leaf")))
    assert got.columns[:5] == ["doc_id", "source", "text", "tree", "leaf"]
    got = got.withColumn("found", folded(F.col("leaf"), F.col("siblings"), F.col("places"))).collect()

    leaves = {g: sorted((-1 if k is None else k, digest([field(k), field(t)]), t) for k, s, t, _ in rows if s == g) for g in groups}
    trees = {g: plain_tree([leaf for _, leaf, _ in own]) for g, own in leaves.items()}
    root, above = plain_tree([trees[g][0] for g in groups])
    want = {text: (trees[g][0], "".join(trees[g][1][i] + above[j]))
            for j, g in enumerate(groups) for i, (_, _, text) in enumerate(leaves[g])}
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.subroot).hex(), bytes(r.siblings).hex()) == want[r.text]
        assert bytes(r.root).hex() == bytes(r.found).hex() == root


def test_a_changed_row_does_not_prove(spark):
    docs = spark.range(BLOCK + 3).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    rows = with_witnesses(docs.withColumn("leaf", record_digest("doc_id")))
    found = folded(F.when(F.col("doc_id") == BLOCK, record_digest("source")).otherwise(F.col("leaf")), F.col("siblings"), F.col("places"))
    assert [r.doc_id for r in rows.where(found != F.col("root")).collect()] == [BLOCK]


def test_empty_and_single_rows(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, source string").withColumn("leaf", record_digest("doc_id"))
    assert with_witnesses(docs.where("false")).count() == 0
    row = with_witnesses(docs).first()
    assert row.root == row.subroot == row.leaf and row.siblings == b""
