"""Scoring the live activity stream.

Each activity record is decoded; records whose user and movie ids are decimal
digits in [1, 2^31) are scored with the saved factor model (tag events too),
records without factors are dropped, movies missing from the catalogue are
dropped, and the rest are published as prediction messages: key
'user_id|movie_id|prediction' and a JSON value of user_id, movie_id,
prediction, title and genres. Undecodable or bad-id records go to a quarantine
without stopping the stream. Model and catalogue are loaded once per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.messages import EVENT_SCHEMA, PREDICTION_SCHEMA, bytes_text, decode_json, encode_json, is_json_object, message_key
from reelstream.functions.parse import fits_int32, parse_event_id
from reelstream.functions.checks import evaluate_once, first_failure
from reelstream.operators.factor_model import FactorModel
from reelstream.plans.events import activity_topic
from reelstream.plans.ingest import movies_of
from reelstream.plans.recommend import factors_of
from reelstream.session import new_work_dir
from reelstream.sources.topics import Topic, origin_offset, publish_stream, read_topic, subscribe
from reelstream.streaming.runner import CATCH_UP, checkpoint_for, finish, records_progress

PREDICTION_FIELDS = ["user_id", "movie_id", "prediction", "title", "genres"]


def score_ids(records: DataFrame) -> DataFrame:
    """Decode records to (user_id int, movie_id int) with a ``reason`` for records that cannot be scored."""
    df = records.select("partition", "offset", F.col("timestamp").alias("arrival"),
                        bytes_text("value").alias("value_text"))
    df = evaluate_once(df, _obj=is_json_object("value_text"), _e=decode_json("value_text", EVENT_SCHEMA))
    df = evaluate_once(df, _u=parse_event_id("_e.user_id"), _m=parse_event_id("_e.movie_id"))
    uid, mid = F.col("_u"), F.col("_m")
    reason = first_failure([
        (F.col("_obj"), "bad_json"),
        (uid.isNotNull() & fits_int32(uid), "bad_user_id"),
        (mid.isNotNull() & fits_int32(mid), "bad_movie_id"),
    ])
    return df.select("partition", "offset", "arrival", "value_text", uid.try_cast("int").alias("user_id"),
                     mid.try_cast("int").alias("movie_id"), reason.alias("reason"))


def predictions(decoded: DataFrame, model: FactorModel, movies: DataFrame) -> DataFrame:
    """Scored, catalogue-enriched predictions for decoded (user_id, movie_id) rows, with the offset to publish them at."""
    ids = decoded.select(F.col("user_id").cast("long").alias("user_id"), F.col("movie_id").cast("long").alias("movie_id"),
                         origin_offset().alias("offset"))
    scored = model.transform(ids)
    out = scored.join(movies.select("movie_id", "title", "genres"), "movie_id")
    # Scored ids were checked to fit 32 bits, so the casts back cannot overflow.
    return out.select(F.col("user_id").cast("int").alias("user_id"), F.col("movie_id").cast("int").alias("movie_id"),
                      "prediction", "title", "genres", "offset")


def as_messages(preds: DataFrame) -> DataFrame:
    return preds.select(message_key("user_id", "movie_id", "prediction").alias("key"),
                        encode_json(*PREDICTION_FIELDS).alias("value"), "offset")


def start_score_stream(spark: SparkSession, source: Topic, sink: Topic, model: FactorModel, movies: DataFrame,
                       quarantine_path: str, checkpoint_dir: str, trigger: dict | None = None,
                       max_per_trigger: int | None = 20):
    """Start the scoring query and its quarantine query; returns both.

    The catalogue is cached once for the run; restart from the checkpoint to
    pick up a new model or catalogue.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    # Model and catalogue are read once and held for the whole run.
    movies = movies.select("movie_id", "title", "genres").cache()
    # User vectors are hash-partitioned by id the way the per-batch join needs them,
    # so each micro-batch shuffles only its own records, never the cached table.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    users = model.user_factors.repartition(parts, "id").cache()
    model = FactorModel(users, model.item_factors.cache(), model.rank,
                        model.cold_start_strategy, model.user_col, model.item_col)

    def decoded(query: str) -> DataFrame:
        progress = records_progress(os.path.join(checkpoint_dir, query), trigger)
        return score_ids(subscribe(spark, source, max_per_trigger, progress))

    good = decoded("predictions").where(F.col("reason").isNull())
    q1 = publish_stream(as_messages(predictions(good, model, movies)), sink,
                        os.path.join(checkpoint_dir, "predictions"), trigger)
    bad = decoded("quarantine").where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine")).trigger(**trigger).start())
    return q1, q2


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the scoring stream over the activity topic and return the published predictions."""
    work = new_work_dir(spark, "score_stream")
    uf, itf = factors_of(spark, data_dir)
    sink = Topic("predictions", os.path.join(work, "predictions"), partitions=4)
    qs = start_score_stream(spark, activity_topic(data_dir), sink, FactorModel(uf, itf, rank=10),
                            movies_of(spark, data_dir), os.path.join(work, "quarantine"),
                            checkpoint_for(work, "score"), trigger=CATCH_UP, max_per_trigger=None)
    finish(*qs)
    recs = read_topic(spark, sink)
    return recs.select(decode_json(bytes_text("value"), PREDICTION_SCHEMA).alias("p")).select("p.*")
