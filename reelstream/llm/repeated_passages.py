"""Substring deduplication by super-k-mer partitioning.

A window is a run of consecutive words. Each window has a minimiser, the smallest
hash among its short word grams, and equal windows have equal minimisers.
Consecutive windows that share a minimiser form one packed string, which travels
as a whole to the minimiser's bucket: far less data than one row for each window.
In the bucket the windows are sorted, so that equal ones meet, and all but the
earliest of each are marked. The words that marked windows cover are removed.

Within a batch of documents an equal packed string travels once. A passage that
half of all documents hold therefore reaches its bucket once for each batch, not
once for each document. Frequent grams rank behind all others as minimisers, so a
phrase that stands in many different surroundings does not draw them all into one
bucket; only windows made of nothing but frequent grams fall back on those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.bitmaps import bitmap_of, marked
from reelstream.llm.storage import saved, shuffle_partitions, table
from reelstream.llm.words import find_words, range_hashes, text_groups, window_hashes

ship_by_value(__name__)

WINDOW = 20
GRAM = 4
CHECK_STEP = 0xD6E8FEB86659FD93
BUCKETS_PER_TASK = 8
GRAM_SLOTS = 1 << 22
# A gram is frequent when its slot holds at least this share of all grams, 16 times the average slot.
FREQUENT = 16 / GRAM_SLOTS
# Grams seen less often in all texts together burden no bucket.
LEAST_SEEN = 8
COUNT_PARTS = 64
ROW = "bucket int, doc long, lo int, hi int, places binary, strings binary"
NULL_KEY = -(1 << 63)
PLACE = np.dtype([("doc", "<i8"), ("word", "<i4"), ("bytes", "<i4")])


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _removals(doc: np.ndarray, lo: np.ndarray, hi: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows that remove the words lo to hi of a document, from ranges in order; overlapping ones are joined."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (lo[1:] > hi[:-1]) | (lo[1:] < lo[:-1])
    last = np.append(new[1:], True) if len(doc) else new
    doc, lo, hi = doc[new], lo[new], hi[last]
    return _rows(pa.array(doc % buckets, pa.int32()), pa.array(doc, pa.int64()), pa.array(lo, pa.int32()), pa.array(hi, pa.int32()),
                 pa.nulls(len(doc), pa.binary()), pa.nulls(len(doc), pa.binary()))


def _rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=["bucket", "doc", "lo", "hi", "places", "strings"])


def later(order: np.ndarray, new: np.ndarray, doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which items lie elsewhere than the first of their group; ``order`` sorts by group and ``new`` opens groups."""
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(order), dtype=bool)
    out[order] = (doc[order] != doc[first]) | (word[order] != word[first])
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many grams of this task fall into each slot: (part, total, counts) for each run of slots.

    Counts are packed by byte position, as nearly all of their upper bytes are zero.
    """
    counts = np.zeros(GRAM_SLOTS, dtype="<i8")
    for batch in batches:
        for _, _, data, offsets in text_groups(batch.column(0)):
            grams = window_hashes(find_words(data, offsets).hashes(), GRAM)
            counts += np.bincount((grams % np.uint64(GRAM_SLOTS)).astype(np.int64), minlength=GRAM_SLOTS)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    counts = counts.reshape(COUNT_PARTS, -1)
    total = counts.sum(axis=1)
    parts = np.flatnonzero(total)
    packed = [squeeze(counts[p].view(np.uint8).reshape(-1, 8).T.tobytes()) for p in parts]
    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(total[parts], pa.int64()), pa.array(packed, pa.binary())],
                                     names=["part", "total", "counts"])


def _full_slots(least: float) -> Callable:
    """(part, counts) rows, all of a part in one task, to the slots that hold at least ``least`` grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        counts = np.zeros((COUNT_PARTS, GRAM_SLOTS // COUNT_PARTS), dtype="<i8")
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                planes = np.frombuffer(expand(packed.as_py()), dtype=np.uint8).reshape(8, -1)
                counts[part] += np.ascontiguousarray(planes.T).view("<i8").ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts >= least), pa.int64())], names=["slot"])
    return run


def frequent_grams(texts: DataFrame) -> np.ndarray:
    """A bitmap of the slots of frequent grams, from all texts in the only column of ``texts``."""
    counts = saved(texts.mapInArrow(_count_grams, "part int, total long, counts binary"), "repeated-passages")
    total = counts.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    tasks = min(COUNT_PARTS, shuffle_partitions(texts.sparkSession))
    slots = counts.select("part", "counts").repartitionById(tasks, F.pmod("part", F.lit(tasks))).mapInArrow(
        _full_slots(max(LEAST_SEEN, FREQUENT * total)), "slot long")
    return bitmap_of(slots, GRAM_SLOTS)


def _strings(texts: pa.Array, docs: np.ndarray, window: int, frequent: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Packed strings of a batch: their bytes, and [document, first word, words, hash, minimiser]."""
    strings, columns = [], []
    for lo, hi, data, offsets in text_groups(texts):
        words = find_words(data, offsets)
        hashes, text = words.hashes(), words.text_of_word()
        n = len(hashes) - window + 1
        if n <= 0:
            continue
        grams = window_hashes(hashes, GRAM)
        ranks = (grams >> np.uint64(1)) | (marked(frequent, grams).astype(np.uint64) << np.uint64(63))
        least = sliding_least(ranks, window - GRAM + 1)
        whole = text[:n] == text[window - 1:]
        new = np.ones(n, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]) | (text[1:n] != text[:n - 1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], n) + window - 1
        start, end = start[whole[start]], end[whole[start]]
        raw = data.tobytes()
        strings += [raw[s:e] for s, e in zip(words.starts[start].tolist(), words.ends[end - 1].tolist())]
        columns.append([docs[lo:hi][text[start]], start - words.first[text[start]], end - start,
                        range_hashes(hashes, start, end), least[start]])
    return strings, [np.concatenate(c) for c in zip(*columns)]


def _pack(window: int, buckets: int, frequent: np.ndarray) -> Callable:
    """(key, text) rows to one packed row for each bucket, and removals for strings that occur earlier in the batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            strings, columns = _strings(batch.column(1), batch.column(0).to_numpy(), window, frequent)
            if not strings:
                continue
            doc, word, count, hashed, least = columns
            order = np.argsort(hashed, kind="stable")
            new = np.ones(len(order), dtype=bool)
            new[1:] = hashed[order][1:] != hashed[order][:-1]
            again = later(order, new, doc, word)
            yield _removals(doc[again], word[again], (word + count)[again], buckets)
            sent = order[new]
            bucket = (least[sent] % np.uint64(buckets)).astype(np.int32)
            by_bucket = np.lexsort((sent, bucket))
            sent, bucket = sent[by_bucket], bucket[by_bucket]
            places = np.empty(len(sent), dtype=PLACE)
            places["doc"], places["word"] = doc[sent], word[sent]
            places["bytes"] = [len(strings[i]) for i in sent]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            packed = [(squeeze(places[a:b].tobytes()), squeeze(b"".join([strings[i] for i in sent[a:b]])))
                      for a, b in zip(edges[:-1], edges[1:])]
            n = len(packed)
            yield _rows(pa.array(bucket[edges[:-1]]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
                        pa.array([p for p, _ in packed], pa.binary()), pa.array([s for _, s in packed], pa.binary()))
    return run


def _repeated(places: list[bytes], strings: list[bytes], window: int, buckets: int) -> pa.RecordBatch:
    """Sort the windows of one bucket and remove all but the earliest of each."""
    place = np.frombuffer(b"".join(places), dtype=PLACE)
    raw = b"".join(strings)
    end = np.cumsum(place["bytes"], dtype=np.int64)
    order = np.lexsort((place["word"], place["doc"]))
    place = place[order]
    data = b"".join([raw[e - n:e] for e, n in zip(end[order].tolist(), place["bytes"].tolist())])
    words = find_words(np.frombuffer(data, dtype=np.uint8), np.append(0, np.cumsum(place["bytes"], dtype=np.int64)))
    hashes, text = words.hashes(), words.text_of_word()
    at = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:])
    text = text[at]
    doc, word = place["doc"][text], place["word"][text] + at - words.first[text]
    hashed, check = window_hashes(hashes, window)[at], window_hashes(hashes, window, CHECK_STEP)[at]
    order = np.argsort(hashed, kind="stable")
    same = hashed[order][1:] == hashed[order][:-1]
    if (check[order][1:] != check[order][:-1])[same].any():
        order = np.lexsort((check, hashed))
        same = hashed[order][1:] == hashed[order][:-1]
    new = np.append(True, ~(same & (check[order][1:] == check[order][:-1])))
    marked = later(order, new, doc, word)
    return _removals(doc[marked], word[marked], word[marked] + window, buckets)


def _count(window: int, buckets: int) -> Callable:
    """Rows sorted by bucket to removal rows; holds one bucket at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        current, places, strings = None, [], []
        for batch in batches:
            packed = pc.is_valid(batch.column(4))
            yield batch.filter(pc.invert(packed))
            batch = batch.filter(packed)
            for bucket, p, s in zip(batch.column(0).to_pylist(), batch.column(4), batch.column(5)):
                if bucket != current and places:
                    yield _repeated(places, strings, window, buckets)
                    places, strings = [], []
                current = bucket
                places.append(expand(p.as_py()))
                strings.append(expand(s.as_py()))
        if places:
            yield _repeated(places, strings, window, buckets)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, lo[], hi[]) rows to (key, n_words, n_removed, kept) rows."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, lo, hi in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if lo:
                stays = np.cumsum(np.bincount(lo, minlength=n + 1) - np.bincount(hi, minlength=n + 1))[:n] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            counts.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())],
                                         names=["key", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """For each row of ``docs``: key, n_words, n_removed and the kept words, joined by single spaces.

    Words are separated by ASCII white space and compared as they are. A window
    that also starts earlier, in a document with a smaller integer key or earlier
    in the same one, loses all its words; windows are judged on the input. Texts
    shorter than a window stay whole, null texts are empty, and a null key comes
    before all others. Rows that share a key must share the text; they are one
    document and do not repeat each other.
    """
    if window <= GRAM:
        raise ValueError(f"a window needs more than {GRAM} words")
    parts = shuffle_partitions(docs.sparkSession)
    buckets = parts * BUCKETS_PER_TASK
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
    packed = rows.mapInArrow(_pack(window, buckets, frequent_grams(rows.select("text"))), ROW)
    removals = (packed.repartitionById(parts, F.pmod("bucket", F.lit(parts))).sortWithinPartitions("bucket")
                .mapInArrow(_count(window, buckets), ROW).groupBy(F.col("doc").alias("key"))
                .agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi")))
    cut = rows.join(removals, "key", "left").select("key", "text", "lo", "hi").mapInArrow(
        _cut, "key long, n_words long, n_removed long, kept string")
    return cut.withColumn("key", F.when(F.col("key") != NULL_KEY, F.col("key"))).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of those that stay."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
