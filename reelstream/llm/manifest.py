"""A Merkle manifest of a dataset: one root digest, and for every row the witness that proves it.

Rows are leaves. Those of one group, in key order, form a tree: while several nodes
remain, every 16 consecutive ones become the digest of their run. The roots of the
groups, in group order, form the tree above them.

Leaves are appended one after the other. A leaf joins the open run of its tree with
an empty witness; when a run is complete, every witness below it is extended by the
other digests of the run, and the run's own digest is appended one level up. Spark
cuts each tree into aligned blocks of 4,096 nodes, and a task appends one block at a
time. The roots of the blocks are the leaves of the next pass, so a tree of any size
takes a few passes, and no task holds more than a block. Witnesses then go down the
same way: each block gets the witness of its root and passes it on to its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.numbering import with_position
from reelstream.llm.storage import saved, shuffle_partitions

ship_by_value(__name__)

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
NODE = ["tree", "at", "digest", "n"]
JOB = "manifest"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; null as a dash."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def run_digest(digests: Sequence[bytes]) -> bytes:
    """SHA-256 of the digests of a run, written as lowercase hex text one after the other."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def levels_above(n: int) -> int:
    """How many times ``n`` nodes are gathered in runs until one remains."""
    levels = 0
    while n > 1:
        n, levels = -(-n // RUN), levels + 1
    return levels


class OpenTree:
    """Runs that still wait for siblings, lowest level first, with the witnesses of the leaves below them."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[bytes, list[list[bytes]]]]] = [[] for _ in range(levels)]
        self.root = b""

    def append(self, digest: bytes, witnesses: list[list[bytes]], level: int = 0) -> None:
        if level == len(self.runs):
            self.root = digest
            return
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [d for d, _ in run]
        for i, (_, witnesses) in enumerate(run):
            siblings, place = b"".join(digests[:i] + digests[i + 1:]), bytes((i, len(run)))
            for witness in witnesses:
                witness += (siblings, place)
        self.append(run_digest(digests), [w for _, below in run for w in below], level + 1)

    def close(self) -> bytes:
        """Complete the runs that stay short, and return the root."""
        for level in range(len(self.runs)):
            if self.runs[level]:
                self._complete(level)
        return self.root


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by (tree, block), regrouped so that no block is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        tree, block = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        open_from = int(np.flatnonzero((tree == tree[-1]) & (block == block[-1]))[0])
        if held and (open_from or (held[-1].column(0)[-1], held[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0])):
            yield pa.Table.from_batches([*held, batch.slice(0, open_from)])
            held = []
        elif open_from:
            yield pa.Table.from_batches([batch.slice(0, open_from)])
        held.append(batch.slice(open_from))
    if held:
        yield pa.Table.from_batches(held)


def _edges(rows: pa.Table) -> list[tuple[int, int]]:
    tree, block = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    cuts = np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (block[1:] != block[:-1]))).tolist()
    return list(zip(cuts, [*cuts[1:], len(tree)]))


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tree, block, at, digest, n) rows to one (tree, at, digest, n) row for each block."""
    for rows in _whole_blocks(batches):
        digests, sizes = rows["digest"].to_pylist(), rows["n"].to_numpy()
        edges = _edges(rows)
        first = [lo for lo, _ in edges]
        roots = []
        for lo, hi in edges:
            tree = OpenTree(min(BLOCK_LEVELS, levels_above(int(sizes[lo]))))
            for digest in digests[lo:hi]:
                tree.append(digest, [])
            roots.append(tree.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["tree"].to_numpy()[first]), pa.array(rows["block"].to_numpy()[first]), pa.array(roots, pa.binary()),
             pa.array(-(-sizes[first] // BLOCK))], names=NODE)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks, each led by the witness of its root (at = -1), to their nodes with whole witnesses."""
    for rows in _whole_blocks(batches):
        digests, sizes, at = rows["digest"].to_pylist(), rows["n"].to_numpy(), rows["at"].to_numpy()
        siblings, places = rows["siblings"].to_pylist(), rows["places"].to_pylist()
        for lo, hi in _edges(rows):
            above, lo = (lo, lo + 1) if at[lo] < 0 else (None, lo)
            if lo == hi:
                continue
            tree = OpenTree(min(BLOCK_LEVELS, levels_above(int(sizes[lo]))))
            witnesses: list[list[bytes]] = [[] for _ in range(lo, hi)]
            for digest, witness in zip(digests[lo:hi], witnesses):
                tree.append(digest, [witness])
            tree.close()
            rest = (b"", b"") if above is None else (siblings[above], places[above])
            siblings[lo:hi] = [b"".join(w[::2]) + rest[0] for w in witnesses]
            places[lo:hi] = [b"".join(w[1::2]) + rest[1] for w in witnesses]
        names = rows.column_names
        done = rows.set_column(names.index("siblings"), "siblings", pa.array(siblings, pa.binary())).set_column(
            names.index("places"), "places", pa.array(places, pa.binary()))
        yield from done.filter(pa.array(at >= 0)).combine_chunks().to_batches()


def _by_block(nodes: DataFrame, task: Callable, schema: str) -> DataFrame:
    rows = nodes.select("tree", "block", "at", *[c for c in nodes.columns if c not in ("tree", "block", "at")])
    return (rows.repartition(shuffle_partitions(nodes.sparkSession), "tree", "block").sortWithinPartitions("tree", "block", "at")
            .mapInArrow(task, schema))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK).cast("long"))


def _grown(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes``, then the block roots of each pass, until every tree has one node; ``most`` nodes in the largest tree."""
    passes = [nodes]
    while most > 1:
        roots = _by_block(_blocks(passes[-1].select(*NODE)), _block_roots, "tree long, at long, digest binary, n long")
        passes.append(saved(roots, JOB))
        most = -(-most // BLOCK)
    return passes


def _with_witnesses(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
    """``nodes`` with siblings and places, from those of the roots of their blocks."""
    own = _blocks(nodes).withColumn("siblings", F.lit(None).cast("binary")).withColumn("places", F.lit(None).cast("binary"))
    if above is not None:
        roots = above.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), "siblings", "places")
        own = own.unionByName(roots, allowMissingColumns=True)
    order = ["tree", "block", "at", *[c for c in own.columns if c not in ("tree", "block", "at")]]
    return _by_block(own, _extended, ", ".join(f"`{c}` {own.schema[c].dataType.simpleString()}" for c in order)).drop("block")


def with_witnesses(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``rows`` with subroot, root, siblings and places, all binary.

    ``leaf`` holds the digest of each row. In a group, leaves stand in the order of
    ``key``, those with equal keys in the order of their digests; null comes first,
    in keys and in groups. ``siblings`` are the other digests of each run on the way
    to the root, left to right, and ``places`` two bytes for each run: the place of
    the row's own node in it and the number of its nodes. ``folded`` puts them
    together again. All columns of ``rows`` come back; keep them few and narrow.
    An empty table gives an empty result.
    """
    inner = rows.select(F.col(key).alias("k"), F.col(group).alias("g"), F.col(leaf).alias("digest"),
                        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    placed = saved(with_position(inner, ["g"], ["k", "digest"], "at", JOB), JOB)
    sizes = placed.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    trees = saved(with_position(sizes, [], ["g"], "tree", JOB), JOB)
    count, most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    sized = trees.select(F.col("g").alias("own"), "tree", "n")
    leaves = placed.join(sized, F.col("g").eqNullSafe(F.col("own"))).select("tree", "at", "digest", "n", "row")

    passes = _grown(leaves, most)
    subroots = passes[-1].select("tree", F.col("digest").alias("subroot"))
    top = _grown(passes[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest",
                                   F.lit(count).cast("long").alias("n")), count)
    root = top[-1].select("digest").first()
    above = None
    for nodes in reversed(top):
        above = _with_witnesses(nodes, above)
    above = saved(above.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", "places"), JOB)
    for nodes in reversed(passes[1:-1]):
        above = saved(_with_witnesses(nodes, above).select("tree", "at", "siblings", "places"), JOB)
    if len(passes) > 1:
        out = _with_witnesses(leaves, above)
    else:
        out = leaves.join(above.drop("at"), "tree")
    return out.join(subroots, "tree").select("row.*", "subroot", F.lit(root.digest if root else None).cast("binary").alias("root"),
                                             "siblings", "places")


def fold(leaf: bytes, siblings: bytes, places: bytes) -> bytes:
    """The root that a leaf leads to, with the witness of its place."""
    size, at = len(leaf), 0
    for place, count in zip(places[::2], places[1::2]):
        others = [siblings[at + i * size:at + (i + 1) * size] for i in range(count - 1)]
        leaf = run_digest([*others[:place], leaf, *others[place:]])
        at += (count - 1) * size
    return leaf


def folded(leaf: Column, siblings: Column, places: Column) -> Column:
    """``fold`` for each row; a row is unchanged when the result equals the manifest's root."""
    def run(leaves: pd.Series, others: pd.Series, where: pd.Series) -> pd.Series:
        return pd.Series([fold(*r) for r in zip(leaves, others, where)], dtype=object)

    return F.pandas_udf(run, "binary")(leaf, siblings, places)


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))
