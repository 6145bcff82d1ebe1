"""Near duplicates by SimHash and the general pigeonhole principle.

A fingerprint holds one bit for each position at which most shingle hashes of the
text have a one, so similar texts differ in few bits. To find all pairs within d
bits, the 64 positions are grouped into partitions, correlated positions together,
and partition i gets its own threshold t_i. When the thresholds add up to d - m + 1
for m partitions, every pair within d bits agrees to within t_i bits in some
partition i; a threshold of -1 leaves a partition out. Dynamic programming picks
the thresholds with the fewest expected rows and candidates, measured from how
often each position is set in the whole corpus.

Fingerprints are probed under each partition's value and its neighbours within the
threshold, and pairs that meet are verified on all 64 bits. Within a bucket only a
spanning forest of links is emitted. Fingerprints of an overfull bucket go through
a second exact search instead: two values within d bits have a common neighbour
within d / 2 bits of each, rounded down for one and up for the other. For 2 bits
that makes 65 neighbours of each value, for 3 or 4 bits 2,081.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.components import components
from reelstream.llm.storage import saved, shuffle_partitions, table
from reelstream.llm.words import mix

ship_by_value(__name__)

BITS = 64
SHINGLE = 3
MOST_BITS = 2
HASH_SEED = 42
SMALL_RUN = 16
FULL_BUCKET = 20_000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text over shingles of ``size`` words, ASCII case ignored; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < size else map(b" ".join, zip(*[words[i:] for i in range(size)]))
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[lo:lo + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, size: int = SHINGLE) -> Column:
    """The fingerprint as a signed 64-bit integer; null counts as empty."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint((t or "").encode(), size) for t in texts], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(run, "long")(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Plan:
    """Bit positions of each partition and its threshold; partitions with threshold -1 are left out."""

    positions: tuple[tuple[int, ...], ...]
    thresholds: tuple[int, ...]

    def masks(self) -> Iterator[tuple[np.uint64, list[np.uint64]]]:
        """For each partition: its bits, and the changes to try, from none to the threshold."""
        for own, most in zip(self.positions, self.thresholds):
            if most >= 0:
                yield (np.uint64(sum(1 << b for b in own)),
                       [np.uint64(sum(1 << b for b in c)) for n in range(most + 1) for c in combinations(own, n)])


def _bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both bits i and j, for all i and j."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy().astype("<i8")
        x = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += x.T @ x
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                     names=["i", "j", "n"])


def group_positions(correlation: np.ndarray, groups: int) -> tuple[tuple[int, ...], ...]:
    """Split the positions into equal groups, each grown by the position most correlated with it."""
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = BITS // groups + (g < BITS % groups)
        strength = correlation[:, sorted(left)].sum(axis=1)
        own = [max(sorted(left), key=lambda b: strength[b])]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(sorted(left), key=lambda b: correlation[b, own].sum()))
            left.remove(own[-1])
        out.append(tuple(sorted(own)))
    return tuple(out)


def _within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that at most 0, 1, ... ``most`` independent positions differ."""
    p = np.zeros(most + 1)
    p[0] = 1
    for q in differ:
        p[1:], p[0] = p[1:] * (1 - q) + p[:-1] * q, p[0] * (1 - q)
    return np.cumsum(p)


def allocate(n: float, differ: np.ndarray, positions: tuple[tuple[int, ...], ...], most: int) -> tuple[float, tuple[int, ...]]:
    """Cheapest thresholds that add up to ``most - m + 1``: (expected rows and candidates, thresholds)."""
    best = {0: (0.0, ())}
    for own in positions:
        chance = _within(differ[list(own)], most)
        costs = {-1: 0.0}
        probes = 0
        for t in range(most + 1):
            probes += sum(1 for _ in combinations(own, t))
            costs[t] = n * probes + n * n / 2 * chance[t]
        found: dict[int, tuple[float, tuple[int, ...]]] = {}
        for total, (cost, chosen) in best.items():
            for t, c in costs.items():
                if total + t not in found or cost + c < found[total + t][0]:
                    found[total + t] = (cost + c, (*chosen, t))
        best = found
    return best[most - len(positions) + 1]


def plan(prints: DataFrame, most: int = MOST_BITS) -> Plan:
    """Partitions and thresholds for the distinct fingerprints in the column ``print``."""
    both = np.zeros((BITS, BITS))
    for r in prints.select("print").mapInArrow(_bit_pairs, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        both[r.i, r.j] = r.n
    n = max(float(prints.count()), 1.0)
    set_share = np.diag(both) / n
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-12))
    correlation = np.abs(both / n - np.outer(set_share, set_share)) / np.outer(spread, spread)
    differ = 2 * set_share * (1 - set_share)
    options = []
    for m in range(1, most + 3):
        positions = group_positions(correlation, m)
        cost, thresholds = allocate(n, differ, positions, most)
        options.append((cost, m, Plan(positions, thresholds)))
    return min(options, key=lambda o: o[:2])[2]


def _probes(chosen: Plan) -> Callable:
    """(print, doc) rows to one (bucket, print, doc) row for each partition and change."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i, (mask, changes) in enumerate(chosen.masks()):
                for change in changes:
                    bucket = mix(((values ^ change) & mask) + np.uint64(i))
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), batch.column(0), batch.column(1)],
                                                     names=["bucket", "print", "doc"])
    return run


def forest(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that join all values within ``most`` bits of each other, one fewer than each group has members."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most
            found, left = left[near], left[~near]
            a += [at] * len(found)
            b += found.tolist()
            reached += found.tolist()
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _links(most: int, full: int) -> Callable:
    """Rows sorted by bucket to links (a, b); the members of buckets above ``full`` come back as (doc, null, print)."""
    def rows(a: np.ndarray, b: np.ndarray | None, prints: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64()),
             pa.nulls(len(a), pa.int64()) if prints is None else pa.array(prints, pa.int64())], names=["a", "b", "print"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, dtype=np.int64)] * 3
        overfull = None
        for batch in _then_none(batches):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            bucket, prints, docs = held
            if len(bucket) == 0:
                continue
            if overfull is not None:
                more = int(np.searchsorted(bucket, overfull, side="right"))
                yield rows(docs[:more], None, prints[:more])
                bucket, prints, docs = held = [h[more:] for h in held]
            open_from = int(np.searchsorted(bucket, bucket[-1])) if batch is not None and len(bucket) else len(bucket)
            if len(bucket) - open_from > full:
                overfull = bucket[-1]
                yield rows(docs[open_from:], None, prints[open_from:])
                held = [h[:0] for h in held]
            else:
                held = [h[open_from:] for h in held]
            bucket, prints, docs = bucket[:open_from], prints[:open_from], docs[:open_from]
            edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, dtype=np.int64)
            sizes = np.diff(np.append(edges, len(bucket)))
            small = np.repeat(sizes <= SMALL_RUN, sizes)
            for d in range(1, min(SMALL_RUN, len(bucket))):
                near = np.flatnonzero((bucket[d:] == bucket[:-d]) & small[d:]
                                      & (np.bitwise_count((prints[d:] ^ prints[:-d]).view(np.uint64)) <= most))
                if len(near):
                    yield rows(docs[near], docs[near + d], None)
            for lo, n in zip(edges[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
                if n > full:
                    yield rows(docs[lo:lo + n], None, prints[lo:lo + n])
                else:
                    a, b = forest(prints[lo:lo + n].view(np.uint64), most)
                    yield rows(docs[lo:lo + n][a], docs[lo:lo + n][b], None)
    return run


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _neighbours(most: int) -> Callable:
    """(print, doc) rows to one (near, doc, root) row for each value within half of ``most`` bits, rounded up.

    ``root`` is the doc where the distance is at most half of ``most`` rounded down, so that any
    other doc at the same value is within ``most`` bits of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for n in range((most + 1) // 2 + 1):
                root = batch.column(1) if n <= most // 2 else pa.nulls(len(values), pa.int64())
                for bits in combinations(range(BITS), n):
                    near = values ^ np.uint64(sum(1 << b for b in bits))
                    yield pa.RecordBatch.from_arrays([pa.array(near.view(np.int64)), batch.column(1), root], names=["near", "doc", "root"])
    return run


def linked_prints(prints: DataFrame, most: int = MOST_BITS, full: int = FULL_BUCKET) -> DataFrame:
    """Links (a, b) between the ``doc`` values of distinct fingerprints within ``most`` bits of each other.

    Not every pair is listed, but all that are close enough are connected.
    """
    probes = prints.select("print", "doc").mapInArrow(_probes(plan(prints, most)), "bucket long, print long, doc long")
    found = saved(probes.repartition(shuffle_partitions(prints.sparkSession), "bucket").sortWithinPartitions("bucket")
                  .mapInArrow(_links(most, full), "a long, b long, print long"), "near-duplicates")
    near = found.where("print IS NOT NULL").select("print", F.col("a").alias("doc")).distinct().mapInArrow(
        _neighbours(most), "near long, doc long, root long")
    second = near.select("doc", F.min("root").over(Window.partitionBy("near")).alias("least")).where("doc != least")
    return found.where("b IS NOT NULL").select("a", "b").unionByName(second.select(F.col("doc").alias("a"), F.col("least").alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                    most: int = MOST_BITS, full: int = FULL_BUCKET) -> DataFrame:
    """For each row of ``docs``: key, text_hash, print and component, the smallest integer key that links lead to.

    Null texts count as empty; all texts without words share the fingerprint 0.
    Repeated rows are in one component. A row with a null key belongs to the
    component of its fingerprint, or to none if no row with a key has it.
    """
    printed = saved(docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                                simhash(F.col(text), size).alias("print")), "near-duplicates")
    prints = saved(printed.where("key IS NOT NULL").groupBy("print").agg(F.min("key").alias("doc")), "near-duplicates")
    groups = components(linked_prints(prints, most, full))
    roots = prints.join(groups, prints["doc"] == groups["node"], "left").select(
        "print", F.coalesce("component", "doc").alias("component"))
    return printed.join(roots, "print", "left").select(F.col("key").alias(key), "text_hash", "print", "component")


def first_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each component of ``docs``, with its smallest key; columns unchanged.

    Of rows that repeat both key and text one stays. Different texts under one
    key all stay, unless one of them is close to a text with a smaller key. Rows
    with a null key all stay.

    The marked rows are written first, so that Spark knows their size when it
    chooses how to join them.
    """
    rows = near_duplicates(docs, key, text, **options).select(F.col(key).alias("key"), "text_hash", "component")
    marks = saved(rows.where("key IS NOT NULL").groupBy("key", "text_hash").agg(
        F.max(F.col("key") != F.col("component")).alias("moved"), F.count(F.lit(1)).alias("n")).where("moved OR n > 1"), "near-duplicates")
    same = (F.col(f"doc.`{key}`").cast("long") == F.col("mark.key")) & (F.xxhash64(F.col(f"doc.`{text}`")) == F.col("mark.text_hash"))
    repeated = docs.alias("doc").join(marks.where("NOT moved").alias("mark"), same, "left_semi").dropDuplicates([key, text])
    return docs.alias("doc").join(marks.alias("mark"), same, "left_anti").unionByName(repeated)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
