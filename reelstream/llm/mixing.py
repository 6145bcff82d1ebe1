"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are lined up by size,
each as long as its expected number of copies, and one random offset is added
to the whole line; a document is taken once for each whole number that its
stretch crosses. The number of copies therefore never differs from the expected
number by one or more, and because neighbours on the line have similar sizes,
the words taken come close to the target. A source of few documents can still miss
it by a long one, so each source draws several offsets and uses the one that comes
closest. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.llm.numbering import with_position
from reelstream.llm.storage import saved, table

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from a table (source, source_size).

    Sources take their weights in turn, in code point order with null last. They
    divide ``share`` times all words by weight, but none gets more than ``most``
    times its own words; what is cut off is divided again among the others. With
    sources ordered by the words per weight at which they are full, the final
    words per weight are the largest that fit when all earlier sources are full.
    """
    if share < 0 or most <= 0 or not weights or min(weights) <= 0:
        raise ValueError("weights and limits must be positive")
    if share > most:
        raise ValueError("the sources can't hold that many words")
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("_level", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (ranked.withColumn("_level", limit / F.col("_weight"))
              .withColumn("_full", F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
              .withColumn("_open", F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("_reach", (F.col("_budget") - F.col("_full")) / F.col("_open"))
              .withColumn("_share", F.max(F.when(F.col("_level") >= F.col("_reach"), F.col("_reach"))).over(everything)))
    target = F.least(limit, F.coalesce(F.col("_share") * F.col("_weight"), limit))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 42, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: key, source, size, source_size, target, copies.

    Rows that share a key and a source are one document and are counted
    together. Null texts have size 0. Documents without words follow the same
    law as all others. The result depends on the rows and the seed, not on how
    the rows are partitioned.
    """
    narrow = (docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
              .groupBy("key", "source").agg(F.sum("size").alias("size")))
    lined = with_position(narrow, ["source"], ["size", "key"], "position", "mixing")
    lined = saved(lined, "mixing")
    totals = lined.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    chosen = closest_offsets(lined, targets, seed)
    return (lined.alias("line").join(chosen.alias("of"), F.col("line.source").eqNullSafe(F.col("of.source")))
            .select("key", "line.source", "size", "source_size", "target", _copies(F.col("offset")).cast("int").alias("copies")))


def _copies(offset: Column) -> Column:
    """Whole numbers that a document's stretch crosses on its source's line."""
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return F.floor((F.col("position") + 1) * each + offset) - F.floor(F.col("position") * each + offset)


def closest_offsets(lined: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the ``offset``, of ``OFFSETS`` random ones, whose words come closest to the target."""
    source = F.coalesce("source", F.lit("\0null"))
    offsets = [F.pmod(F.xxhash64(source, F.lit(seed), F.lit(i)), F.lit(1 << 30)) / float(1 << 30) for i in range(OFFSETS)]
    placed = (lined.alias("line").join(targets.alias("of"), F.col("line.source").eqNullSafe(F.col("of.source")))
              .select("of.*", "position", "size"))
    words = placed.groupBy("source", "source_size", "target").agg(
        *[F.sum(_copies(offset) * F.col("size")).alias(f"words_{i}") for i, offset in enumerate(offsets)])
    misses = [F.struct(F.abs(F.col(f"words_{i}") - F.col("target")).alias("miss"), offset.alias("offset"))
              for i, offset in enumerate(offsets)]
    return words.select("source", "source_size", "target", F.array_min(F.array(*misses))["offset"].alias("offset"))


def mixed(docs: DataFrame, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each repeated as often as it is taken, columns unchanged."""
    taken = mix(docs, key=key, source=source, **options).where("copies > 0").select("key", "source", "copies")
    same = F.col(f"doc.`{key}`").eqNullSafe(F.col("taken.key")) & F.col(f"doc.`{source}`").eqNullSafe(F.col("taken.source"))
    rows = docs.alias("doc").join(taken.alias("taken"), same).select(F.struct("doc.*").alias("row"), "taken.copies")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    return mix(table(spark, data_dir, "documents")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")
