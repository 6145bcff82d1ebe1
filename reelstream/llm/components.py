"""Connected components of a graph held as a table of edges.

Each task first joins up to half a million edges that it holds, which leaves one edge
for each node: to the smallest node it is linked with. What tasks can't see of each
other, the large-star and small-star steps of Kiveris et al. (2014) bring together:
each step hangs the neighbours of a node under their smallest member. The rounds end
when every component is a star around its smallest node. They grow with the logarithm
of the component size, each is written to the shared folder, and the driver sees only
counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved

ship_by_value(__name__)

EDGES_AT_ONCE = 500_000


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (u, v) to edges from each node to the smallest that these edges link it with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars() -> pa.RecordBatch:
        ends = [(node, root) for node in list(above) if (root := top(node)) != node]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in ends], pa.int64()) for i in range(2)], names=["u", "v"])

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(u), top(v)
            above[max(a, b)] = min(a, b)
        if len(above) >= EDGES_AT_ONCE:
            yield stars()
            above.clear()
    yield stars()


def _star(edges: DataFrame) -> DataFrame:
    """For each node ``u`` with neighbours ``v``: edges from u and its neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two edges up, or one up and one down."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not seen.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another; component is its smallest node.

    Edges may repeat and may point either way. Edges with a null end and loops
    are ignored. An empty table gives an empty result.
    """
    def stars(links: DataFrame) -> DataFrame:
        links = saved(links, "components")
        return saved(links.coalesce(max(1, math.ceil(links.count() / EDGES_AT_ONCE))).mapInArrow(joined, "u long, v long"), "components")

    current = stars(edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))))
    while _unfinished(current):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        linked = _star(large)
        current = stars(linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            linked.select("u", F.col("m").alias("v"))).where("u != v").distinct())
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
