"""Message topics.

A topic is either a Kafka topic (``fmt="kafka"``, options passed through to
Spark's Kafka source and sink) or a folder of Parquet files in the broker's
record layout (``key, value, topic, partition, offset, timestamp,
timestampType``), which is the default and what tests use. Readers return the
same columns either way, so decoding and every downstream job is shared.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream import schemas
from reelstream.sources import fs, record_stream


@dataclass
class Topic:
    """Where a topic lives. ``path`` is a folder (or one file) for file topics."""

    name: str
    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 8


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of a topic as a batch DataFrame, earliest first."""
    if topic.fmt == "kafka":
        return (spark.read.format("kafka").options(**topic.options).option("subscribe", topic.name)
                .option("startingOffsets", "earliest").load())
    df = spark.read.schema(schemas.TOPIC).parquet(topic.path)
    return df.select([f.name for f in schemas.TOPIC.fields])


def subscribe(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None, progress: str | None = None) -> DataFrame:
    """A streaming DataFrame over a topic from its earliest record.

    ``max_per_trigger`` caps the records of each micro-batch. For file topics this
    needs ``progress``, a folder that only this stream uses; without it, and for
    topics that a stream writes, the cap counts files.
    """
    if topic.fmt == "kafka":
        r = (spark.readStream.format("kafka").options(**topic.options).option("subscribe", topic.name)
             .option("startingOffsets", "earliest"))
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return r.load()
    if max_per_trigger and progress and not fs.exists(spark, os.path.join(topic.path, "_spark_metadata")):
        record_stream.register(spark)
        return (spark.readStream.format(record_stream.FORMAT).option("path", topic.path).option("progress", progress)
                .option("limit", str(max_per_trigger)).load())
    r = spark.readStream.schema(schemas.TOPIC)
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    path = topic.path
    if fs.is_file(spark, path):
        # A topic stored as one file: watch its folder for that name only.
        r = r.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return r.parquet(path).select([f.name for f in schemas.TOPIC.fields])


def to_records(messages: DataFrame, topic: Topic, time_col: str | None = None) -> DataFrame:
    """Messages (key, value as text) in the record layout of a file topic.

    The partition is a hash of the key (of the value when the key is null).
    Offsets rise with ``time_col`` within a partition once the frame is sorted
    within partitions; they may have gaps, as broker offsets may.
    """
    ts = F.col(time_col) if time_col else F.current_timestamp()
    part_key = F.coalesce(F.col("key"), F.col("value"))
    return messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64(part_key), F.lit(topic.partitions)).cast("int").alias("partition"),
        ts.cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"), *[c for c in messages.columns if c == "offset"])


def origin_offset() -> Column:
    """An offset for a message made from one record of another topic: unique, rising with the record's own offset."""
    return F.col("offset") * (1 << 16) + F.col("partition")


def publish(messages: DataFrame, topic: Topic, time_col: str | None = None, mode: str = "append") -> None:
    """Write a batch of (key, value) messages to a topic.

    File topics are cut into files by ``time_col`` and sorted by it, so offsets
    rise with time and go on from earlier publishes, and the number of writing
    tasks follows the session's shuffle partitions. Kafka gets each key's
    messages in the order of ``time_col``.
    """
    if topic.fmt == "kafka":
        if time_col:
            messages = messages.repartition("key").sortWithinPartitions(time_col)
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").options(**topic.options).option("topic", topic.name).save())
        return
    recs = to_records(messages, topic, time_col)
    recs = recs.repartitionByRange("timestamp").sortWithinPartitions("timestamp")
    spark, first = messages.sparkSession, 0
    if mode == "append" and fs.list_children(spark, topic.path):
        first = spark.read.schema(schemas.TOPIC).parquet(topic.path).agg(F.max("offset")).first()[0]
        first = 0 if first is None else first + 1
    recs = recs.withColumn("offset", F.monotonically_increasing_id() + first)
    recs.select([f.name for f in schemas.TOPIC.fields]).write.mode(mode).parquet(topic.path)


def publish_stream(messages: DataFrame, topic: Topic, checkpoint: str, trigger: dict, query_name: str | None = None):
    """Start a streaming query appending (key, value, offset) messages to a topic.

    File topics use Spark's file sink, whose commit log makes output
    exactly-once across restarts from the checkpoint. ``offset`` must be unique
    and repeatable, such as ``origin_offset``; Kafka numbers messages itself.
    """
    if topic.fmt == "kafka":
        w = (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary")).writeStream
             .format("kafka").options(**topic.options).option("topic", topic.name))
    else:
        recs = to_records(messages, topic)
        w = recs.select([f.name for f in schemas.TOPIC.fields]).writeStream.format("parquet").option(
            "path", topic.path)
    w = w.option("checkpointLocation", checkpoint).trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    return w.start()
