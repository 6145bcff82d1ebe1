"""Benchmark decontamination by winnowing.

Every text is cut into k-grams of words, and of each run of w consecutive k-grams
only the one with the smallest hash is kept. Two texts that share k + w - 1 words
share such a run and therefore keep the same k-gram from it, so joining the kept
fingerprints finds every shared span of that length. Each match is then extended
word by word, over the words that travel with the fingerprint. That removes hash
collisions and gives the exact words that overlap.

Benchmark items shorter than the span length are matched whole, with one k-gram
size for each length that occurs. A bitmap of fixed size holds the benchmark's
fingerprints and drops most of the corpus' fingerprints before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.bitmaps import bitmap_of, marked
from reelstream.llm.storage import saved, table
from reelstream.llm.words import Words, byte_table, find_words, text_groups, window_hashes

ship_by_value(__name__)

SPAN = 10
GRAM = 5
IN_WORD = byte_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BITMAP_BITS = 1 << 24
PRINT = pa.struct([("hash", pa.int64()), ("span", pa.int32()), ("at", pa.int32()), ("before", pa.string()),
                   ("after", pa.string())])


def kept_grams(grams: np.ndarray, whole: np.ndarray, window: int) -> np.ndarray:
    """Positions of grams that are the smallest of ``window`` consecutive ones; all that tie are kept.

    ``whole[i]`` says whether the run that begins at i lies inside one text.
    """
    n = len(grams) - window + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    least = grams[:n].copy()
    for j in range(1, window):
        np.minimum(least, grams[j:j + n], out=least)
    kept = np.zeros(len(grams), dtype=bool)
    for j in range(window):
        kept[j:j + n] |= (grams[j:j + n] == least) & whole[:n]
    return np.flatnonzero(kept)


def _prints(words: Words, short: Sequence[int], bitmap: np.ndarray | None) -> dict[str, list]:
    """Kept fingerprints of a group of texts, each with the words that a span around it can reach.

    Without a bitmap the texts are benchmark items, and an item shorter than
    ``SPAN`` gives one gram of its own length. With it they are documents, and
    lengths in ``short`` are looked for at every position.
    """
    hashes, texts, counts = words.hashes(), words.text_of_word(), words.counts
    out: dict[str, list] = {"text": [], "hash": [], "span": [], "at": [], "before": [], "after": []}
    for span, gram in [(SPAN, GRAM)] + [(n, n) for n in short]:
        window = span - gram + 1
        grams = window_hashes(hashes, gram)
        if len(texts) < span:
            continue
        whole = texts[:len(texts) - span + 1] == texts[span - 1:]
        if bitmap is None and span < SPAN:
            whole &= counts[texts[:len(whole)]] == span
        at = kept_grams(grams, whole, window)
        if bitmap is not None:
            at = at[marked(bitmap, grams[at])]
        for p in at:
            first, last = words.first[texts[p]], words.first[texts[p] + 1]
            left, right = max(first, p - window + 1), min(last, p + gram + window - 1)
            spelled = [words.data[s:e].tobytes() for s, e in zip(words.starts[left:right], words.ends[left:right])]
            out["text"].append(texts[p])
            out["hash"].append(int(grams[p].view(np.int64)))
            out["span"].append(span)
            out["at"].append(int(p - first))
            out["before"].append(b" ".join(spelled[:p - left]))
            out["after"].append(b" ".join(spelled[p - left:]))
    return out


def _fingerprints(short: Sequence[int], bitmap: np.ndarray | None) -> Callable:
    """(key, text_hash, text) rows to (key, text_hash, n_words, prints) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_groups(batch.column(2)):
                words = find_words(LOWER[data], offsets, IN_WORD)
                found = _prints(words, short, bitmap)
                order = np.argsort(found["text"], kind="stable")
                first = np.searchsorted(np.array(found["text"], dtype=np.int64)[order], np.arange(hi - lo + 1))
                values = [pa.array(found[f.name], pa.binary() if f.type == pa.string() else f.type).cast(f.type)
                          for f in PRINT]
                prints = pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                  pa.StructArray.from_arrays(values, fields=list(PRINT)).take(pa.array(order, pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo),
                     pa.array(words.counts, pa.int64()), prints], names=["key", "text_hash", "n_words", "prints"])
    return run


def _printed(texts: DataFrame, key: str, text: str, short: Sequence[int], bitmap: np.ndarray | None) -> DataFrame:
    rows = texts.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(_fingerprints(short, bitmap), f"key {rows.schema['key'].dataType.simpleString()}, text_hash long, "
                           "n_words long, prints array<struct<hash:long, span:int, at:int, before:string, after:string>>")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint modulo ``BITMAP_BITS``: 2 MB, however large the benchmark is."""
    return bitmap_of(prints.select(F.pmod(F.col("hash"), F.lit(BITMAP_BITS))), BITMAP_BITS)


def _split(spelled: str) -> list[str]:
    """The words of a fingerprint; only the single ASCII space that joined them separates them again."""
    return spelled.split(" ") if spelled else []


def _shared(a: Sequence[str], b: Sequence[str]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


@F.pandas_udf(StructType([StructField("lo", LongType()), StructField("hi", LongType())]))
def _extended(hit: pd.DataFrame, item: pd.DataFrame) -> pd.DataFrame:
    """Word positions (from, to) of the span around a match; both 0 when it is shorter than the span length."""
    out = np.zeros((len(hit), 2), dtype=np.int64)
    rows = zip(hit["at"], hit["span"], hit["before"], hit["after"], item["before"], item["after"])
    for i, (at, span, before, after, item_before, item_after) in enumerate(rows):
        left = _shared(_split(before)[::-1], _split(item_before)[::-1])
        right = _shared(_split(after), _split(item_after))
        if right >= min(span, GRAM) and left + right >= span:
            out[i] = at - left, at + right
    return pd.DataFrame(out, columns=["lo", "hi"])


def overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
             item_text: str = "text") -> DataFrame:
    """For each row of ``docs``: key, text_hash, n_words, n_hit and items (sorted ids as text, each once).

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    without regard to ASCII case. A word is hit when it lies in a span of
    ``SPAN`` words, or in a whole shorter item, that also occurs in the
    benchmark. Null texts and texts without words are never hit and hit nothing.
    Repeated documents each get their own row; repeated items count once.
    """
    items = table_of_prints(benchmark, item, item_text)
    short = sorted(r.n_words for r in items.where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct().collect())
    wanted = items.select(F.col("key").cast("string").alias("item"), F.explode("prints").alias("p")).select("item", "p", "p.hash", "p.span")
    printed = saved(_printed(docs, key, text, short, _bitmap(wanted))
                    .withColumn("row", F.monotonically_increasing_id()), "decontamination")
    hits = printed.select("row", F.explode("prints").alias("d")).select("row", "d", "d.hash", "d.span")
    spans = (hits.join(wanted, ["hash", "span"]).select("row", "item", _extended("d", "p").alias("s"))
             .where("s.hi > 0").select("row", "item", "s.lo", "s.hi").distinct())
    spans = saved(spans, "decontamination")
    found = spans.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    words = (spans.select("row", "lo", "hi").distinct().select("row", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("word"))
             .distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    return (printed.drop("prints").join(found.join(words, "row"), "row", "left")
            .select(F.col("key").alias(key), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def table_of_prints(benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """The benchmark's fingerprints: every item with n_words and prints."""
    return saved(_printed(benchmark, item, item_text, range(1, SPAN), None), "decontamination")


def without_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no span with the benchmark, columns unchanged."""
    hit = overlaps(docs, benchmark, key, text).where("n_hit > 0").select(
        F.col(key).alias("key"), "text_hash").distinct()
    same = F.col(f"doc.`{key}`").eqNullSafe(F.col("hit.key")) & (F.xxhash64(F.col(f"doc.`{text}`")) == F.col("hit.text_hash"))
    return docs.alias("doc").join(hit.alias("hit"), same, "left_anti")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also occur in a benchmark item, and the items concerned."""
    found = overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
