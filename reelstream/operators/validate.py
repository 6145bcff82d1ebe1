"""Row validation with a first-failing-check reason.

Each classifier adds the parsed typed columns and a ``reason`` column that is
null for valid rows, so one scan serves both the keyed table (reason is null)
and the quarantine (reason is not null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.parse import (HALF_STAR_TEXTS, epoch_to_instant, parse_epoch_seconds, parse_half_star,
                                        parse_event_id, parse_id, parse_utc_datetime)
from reelstream.functions.messages import EVENT_SCHEMA, bytes_text, decode_json, is_json_object
from reelstream.functions.checks import evaluate_once, first_failure


def classify_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows with parsed ``user_id, movie_id, rating, timestamp`` and ``reason``."""
    df = evaluate_once(
        raw.select(F.col("userId"), F.col("movieId"), F.col("rating").alias("rating_text"),
                   F.col("timestamp").alias("time_text")),
        user_id=parse_id("userId"), movie_id=parse_id("movieId"),
        rating=parse_half_star("rating_text"), _secs=parse_epoch_seconds("time_text"))
    reason = first_failure([
        (F.col("user_id").isNotNull(), "bad_user_id"),
        (F.col("movie_id").isNotNull(), "bad_movie_id"),
        (F.col("rating").isNotNull(), "bad_value"),
        (F.col("_secs").isNotNull(), "bad_timestamp"),
    ])
    return df.withColumn("reason", reason).withColumn("timestamp", epoch_to_instant("_secs")).drop("_secs")


def classify_tags(raw: DataFrame) -> DataFrame:
    """Raw tag rows with parsed ``user_id, movie_id, tag, timestamp`` and ``reason``."""
    df = evaluate_once(
        raw.select(F.col("userId"), F.col("movieId"), F.col("tag"), F.col("timestamp").alias("time_text")),
        user_id=parse_id("userId"), movie_id=parse_id("movieId"), _secs=parse_epoch_seconds("time_text"))
    reason = first_failure([
        (F.col("user_id").isNotNull(), "bad_user_id"),
        (F.col("movie_id").isNotNull(), "bad_movie_id"),
        (F.col("tag").isNotNull(), "bad_value"),
        (F.col("_secs").isNotNull(), "bad_timestamp"),
    ])
    return df.withColumn("reason", reason).withColumn("timestamp", epoch_to_instant("_secs")).drop("_secs")


def classify_events(topic: DataFrame) -> DataFrame:
    """Activity topic records decoded, typed and labelled with a ``reason``.

    Output columns: partition, offset, arrival, value_text, user_id, movie_id,
    value, event_time, event_type, reason.
    """
    text = bytes_text("value")
    df = topic.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival"),
        text.alias("value_text"))
    df = evaluate_once(df, _obj=is_json_object("value_text"), _e=decode_json("value_text", EVENT_SCHEMA))
    df = evaluate_once(
        df.select("partition", "offset", "arrival", "value_text", "_obj", "_e"),
        user_id=parse_event_id("_e.user_id"), movie_id=parse_event_id("_e.movie_id"),
        value=F.col("_e.value"), event_time=parse_utc_datetime("_e.timestamp"),
        event_type=F.col("_e.event_type")).drop("_e")
    # A rate value must be one of the half-step texts exactly; a tag value any non-null text.
    value_ok = F.when(F.col("event_type") == "rate", F.col("value").isin(HALF_STAR_TEXTS)).otherwise(
        F.col("value").isNotNull())
    reason = first_failure([
        (F.col("_obj"), "bad_json"),
        (F.col("user_id").isNotNull(), "bad_user_id"),
        (F.col("movie_id").isNotNull(), "bad_movie_id"),
        (F.col("event_time").isNotNull(), "bad_timestamp"),
        (F.col("event_type").isin("rate", "tag"), "bad_event_type"),
        (value_ok, "bad_value"),
    ])
    return df.withColumn("reason", reason).drop("_obj")
