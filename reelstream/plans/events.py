"""The activity event log: publishing history as events, decoding, quarantine and reports.

An activity event carries five text fields (user_id, movie_id, value,
timestamp, event_type); its key joins them with '|' and its value is a JSON
object of them. Decoding validates every field and labels failures with the
first failing check, so the decoded events plus the rejected records always
account for every record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.messages import EVENT_FIELDS, bytes_text, encode_json, message_key
from reelstream.functions.parse import epoch_to_instant, parse_epoch_integer
from reelstream.functions.timefmt import epoch_to_text, utc_date
from reelstream.operators.validate import classify_events
from reelstream.session import new_work_dir
from reelstream.sources.files import input_path, read_input
from reelstream.sources.topics import Topic, publish, read_topic

EVENT_COLUMNS = ["partition", "offset", "arrival", "user_id", "movie_id", "value", "event_time", "event_type"]


def activity_topic(data_dir: str) -> Topic:
    return Topic("activity", input_path(data_dir, "activity_topic"))


def prediction_topic(data_dir: str) -> Topic:
    return Topic("predictions", input_path(data_dir, "prediction_topic"), partitions=4)


# ---------------------------------------------------------------- building the event log

def event_log(raw_ratings: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """One message per raw rating and tag row, unvalidated, repeats kept.

    Columns: key, value (JSON text), event_time (instant, null when the raw
    time is not an integer).
    """
    def events(raw: DataFrame, value_col: str, kind: str) -> DataFrame:
        secs = parse_epoch_integer("timestamp")
        return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                          F.col(value_col).cast("string").alias("value"), epoch_to_text(secs).alias("timestamp"),
                          F.lit(kind).alias("event_type"), epoch_to_instant(secs).alias("event_time"))

    log = events(raw_ratings, "rating", "rate").unionByName(events(raw_tags, "tag", "tag"))
    return log.select(message_key(*EVENT_FIELDS).alias("key"), encode_json(*EVENT_FIELDS).alias("value"),
                      "event_time")


def run_backfill_event_log(spark: SparkSession, input_dir: str, topic: Topic, fmt: str = "parquet") -> None:
    """Publish the whole rating and tag history to ``topic``, ordered by event time per file."""
    log = event_log(read_input(spark, input_dir, "ratings", fmt), read_input(spark, input_dir, "tags", fmt))
    publish(log, topic, time_col="event_time")


# ---------------------------------------------------------------- decoding

def decoded_events(records: DataFrame) -> DataFrame:
    """Valid activity events, typed; duplicate deliveries kept."""
    return classify_events(records).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_event_records(records: DataFrame) -> DataFrame:
    return classify_events(records).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value_text", "reason")


def late_events(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Valid events that arrived more than ``threshold_seconds`` after their event time."""
    delay_us = F.unix_micros("arrival") - F.unix_micros("event_time")
    late = events.where(delay_us > F.lit(threshold_seconds * 1_000_000))
    return late.groupBy(utc_date("arrival").alias("arrival_day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"))


def redeliveries(records: DataFrame) -> DataFrame:
    """(key, value) pairs delivered two or more times within a partition."""
    g = records.groupBy("partition", "key", "value").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return g.where(F.col("n_copies") >= 2).select(
        "partition", bytes_text("key").alias("key_text"), bytes_text("value").alias("value_text"),
        "n_copies", "first_offset", "last_offset")


# ---------------------------------------------------------------- runners over a data folder

def backfill_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a fresh file topic and return its messages with event times."""
    topic = Topic("activity", os.path.join(new_work_dir(spark, "backfill_event_log"), "topic"))
    run_backfill_event_log(spark, data_dir, topic)
    recs = read_topic(spark, topic)
    return recs.select(bytes_text("key").alias("key"), bytes_text("value").alias("value"),
                       F.col("timestamp").alias("event_time"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_events(read_topic(spark, activity_topic(data_dir)))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_event_records(read_topic(spark, activity_topic(data_dir)))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_events(decode_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return redeliveries(read_topic(spark, activity_topic(data_dir)))
