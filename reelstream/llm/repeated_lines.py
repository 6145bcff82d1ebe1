"""Drops lines that many documents share, such as menus, notices and licence texts.

Most lines occur once, so shuffling all of them to count them is wasted work. A
first pass over the texts fills two Bloom filters of fixed size: one with the hashes
of lines seen in a document, one with those seen in a second document. Tasks fill
their own pair; two pairs merge into one, since what both have seen once has been
seen twice. A second pass sends on only lines that the second filter knows. Those are
counted exactly by their SHA-256, and the document that keeps the line is chosen.

A full filter takes ordinary lines for suspects. That costs shuffled rows, never a
wrong result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved, shuffle_partitions, table

ship_by_value(__name__)

LEAST_CHARS = 40
LEAST_DOCS = 5
# 8 MB for each filter: one line in a hundred is taken for a repeat at 4 million lines, one in four at 23 million.
FILTER_BITS = 1 << 26
PARTS = 64
NULL_KEY = -(1 << 63)
JOB = "repeated-lines"


def line_keys(text: str | None, least: int) -> list[tuple[int, bytes]]:
    """(line number, key) of each long line: stripped of ASCII white space, A-Z in lower case."""
    lines = enumerate((text or "").encode().lower().split(b"\n"))
    return [(i, key) for i, line in lines if len(line) >= least and len(key := line.strip()) >= least
            and (key.isascii() or len(key.decode()) >= least)]


def _slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a filter."""
    return hashes % np.uint64(bits), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def _seen(least: int, bits: int) -> Callable:
    """Texts to this task's two filters, as one (part, once, twice) row for each stretch of slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
        for batch in batches:
            keys = [key for text in batch.column(0) for key in {k for _, k in line_keys(text.as_py(), least)}]
            hashes, counts = np.unique(_hashes(keys), return_counts=True)
            a, b = _slots(hashes, bits)
            again = (counts > 1) | (once[a] & once[b])
            for slots in (a, b):
                once[slots] = True
                twice[slots[again]] = True
        squeeze = zstandard.ZstdCompressor(level=1).compress
        packed = [[squeeze(row.tobytes()) for row in np.packbits(f).reshape(PARTS, -1)] for f in (once, twice)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), *[pa.array(p, pa.binary()) for p in packed]],
                                         names=["part", "once", "twice"])
    return run


def _merged(bits: int) -> Callable:
    """(part, once, twice) rows, all of a part in one task, to the merged (part, twice) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        filters: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, *pair in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                once, twice = (np.frombuffer(expand(p.as_py()), dtype=np.uint8) for p in pair)
                own = filters.setdefault(part, [np.zeros(bits // 8 // PARTS, dtype=np.uint8) for _ in range(2)])
                own[1] |= twice | (own[0] & once)
                own[0] |= once
        yield pa.RecordBatch.from_arrays([pa.array(filters, pa.int32()), pa.array([f[1].tobytes() for f in filters.values()], pa.binary())],
                                         names=["part", "twice"])
    return run


def seen_twice(texts: DataFrame, least: int = LEAST_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of long lines that two documents or more may hold, from all texts in the only column of ``texts``."""
    tasks = min(PARTS, shuffle_partitions(texts.sparkSession))
    own = texts.mapInArrow(_seen(least, bits), "part int, once binary, twice binary")
    merged = own.repartitionById(tasks, F.pmod("part", F.lit(tasks))).mapInArrow(_merged(bits), "part int, twice binary")
    out = np.zeros((PARTS, bits // 8 // PARTS), dtype=np.uint8)
    for r in merged.collect():
        out[r.part] = np.frombuffer(r.twice, dtype=np.uint8)
    return np.unpackbits(out.ravel()).view(bool)


def _suspects(least: int, packed) -> Callable:
    """(key, mark, text) rows to one row for each suspected line of a batch, with all places that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            places: dict[bytes, list[tuple[int, int, int, int]]] = {}
            rows = enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)))
            found = [(doc, mark, i, row, key) for row, (doc, mark, text) in rows for i, key in line_keys(text.as_py(), least)]
            a, b = _slots(_hashes([f[-1] for f in found]), len(known))
            for at in np.flatnonzero(known[a] & known[b]).tolist():
                places.setdefault(found[at][-1], []).append(found[at][:-1])
            columns = [[sha256(k).digest() for k in places], [len({p[-1] for p in own}) for own in places.values()],
                       [max(p[0] for p in own) for own in places.values()]]
            ends = np.cumsum([0, *map(len, places.values())])
            flat = np.array([p for own in places.values() for p in own], dtype=np.int64).reshape(-1, 4)
            held = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["doc", "mark", "line"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)], names=["digest", "n", "last", "places"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, lines to drop) rows to (key, n_lines, n_dropped, kept) rows."""
    for batch in batches:
        counts, dropped, kept = [], [], []
        for text, lines in zip(batch.column(1), batch.column(2).to_pylist()):
            own, out = (text.as_py() or "").split("\n"), set(lines or ())
            counts.append(len(own))
            dropped.append(len(out))
            kept.append("\n".join([line for i, line in enumerate(own) if i not in out]) if out else text.as_py() or "")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(kept, pa.string())], names=["key", "n_lines", "n_dropped", "kept"])


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS,
                           least_docs: int = LEAST_DOCS, bits: int = FILTER_BITS) -> DataFrame:
    """For each row of ``docs``: key, n_lines, n_dropped and the kept lines, joined by line feeds.

    Lines are compared without surrounding ASCII white space and with A-Z in lower
    case. One of ``least_chars`` characters or more that ``least_docs`` documents or
    more hold goes from all but the document with the largest integer key; there all
    its copies stay. A null or empty text is one empty line. A null key comes before
    all others. Repeated rows count as documents of their own, unless key and text
    agree and one task reads them together; all rows with the largest key keep the line.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.xxhash64(F.col(text)).alias("mark"),
                       F.col(text).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(seen_twice(rows.select("text"), least_chars, bits)))
    suspects = saved(rows.mapInArrow(_suspects(least_chars, known),
                                     "digest binary, n long, last long, places array<struct<doc:long,mark:long,line:long>>"), JOB)
    repeated = suspects.groupBy("digest").agg(F.sum("n").alias("docs"), F.max("last").alias("keeper")).where(F.col("docs") >= least_docs)
    drops = (suspects.select("digest", "places").join(repeated.select("digest", "keeper"), "digest")
             .select("keeper", F.explode("places").alias("p")).where("p.doc != keeper")
             .groupBy(F.col("p.doc").alias("key"), F.col("p.mark").alias("mark")).agg(F.collect_set("p.line").alias("lines")))
    cut = rows.join(saved(drops, JOB), ["key", "mark"], "left").select("key", "text", "lines").mapInArrow(
        _cut, "key long, n_lines long, n_dropped long, kept string")
    return cut.withColumn("key", F.when(F.col("key") != NULL_KEY, F.col("key"))).withColumnRenamed("key", key)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them many documents share, and a digest of those that stay."""
    return without_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
