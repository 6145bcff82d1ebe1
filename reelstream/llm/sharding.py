"""Weighted rendezvous hashing: which shard each record belongs to.

Each shard draws a number from the hash of (record key, shard id), stretched by
the shard's weight, and the smallest draw wins. The choice depends on nothing
but the key and the shards, so every run and every machine agrees. A shard that
is added can only win records for itself, and one that is removed only gives its
own records away. All of it is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm.numbering import with_position
from reelstream.llm.storage import table

MANTISSA = (1 << 52) - 1


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard (a key of ``weights``) that wins ``key``.

    A shard's expected share of the keys is its weight over the sum of weights.
    Keys are compared as text, so an integer column and a bigint column agree.
    All null keys go to one shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed and every weight must be positive")
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(weights.items())])
    text = F.coalesce(key.cast("string"), F.lit("\0null"))

    def draw(s: Column) -> Column:
        bits = F.xxhash64(text, s["shard"]).bitwiseAND(F.lit(MANTISSA))
        return F.struct((-F.ln((bits + 0.5) / float(MANTISSA + 1)) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def even_weights(shards: int) -> dict[int, float]:
    return {s: 1.0 for s in range(shards)}


def assign_shards(docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name`` added (replaced if it exists); no rows move."""
    return docs.withColumn(name, rendezvous_shard(F.col(key), weights))


def write_shards(assigned: DataFrame, path: str, shard: str = "shard", files_per_shard: int = 1) -> None:
    """Write one folder per shard. A large shard is spread over ``files_per_shard`` tasks and files."""
    salt = F.pmod(F.xxhash64(*[c for c, kind in assigned.dtypes if not kind.startswith("map")]), F.lit(files_per_shard))
    assigned.repartition(F.col(shard), salt).write.partitionBy(shard).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and position within the shard of every document, and its shard once one more shard exists.

    Sizes count UTF-8 bytes and one separator. A null text counts as empty.
    Positions follow the document id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), even_weights(shards)).alias("shard"),
        rendezvous_shard(F.col("doc_id"), even_weights(shards + 1)).alias("grown_shard"))
    slots = with_position(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot", "sharding")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
