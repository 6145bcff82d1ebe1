"""Stateful streaming views of the activity topic.

* deduplicated events (one row per distinct message value, earliest copy kept)
* running per-user activity counts (streaming aggregation, state in the checkpoint)
* arrival counts per 10-minute window and kind, rejected records included
* the live genre dashboard: daily event-time windows closed by a watermark
* top-10 lists for users as they first become active
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstream.operators.keyed import keep_first
from reelstream.operators.validate import classify_events
from reelstream.plans.events import EVENT_COLUMNS, activity_topic
from reelstream.plans.ingest import movies_of
from reelstream.operators.topk import DEFAULT_BROADCAST_BYTES, CandidateMatrix, MatrixTooLarge, top_k_dot
from reelstream.plans.recommend import factors_of, subset
from reelstream.session import new_work_dir
from reelstream.sources.tables import KeyedTable
from reelstream.sources.topics import Topic, subscribe
from reelstream.streaming.runner import CATCH_UP, checkpoint_for, finish, run_batches
from reelstream.streaming.tables import SNAPSHOT_EVERY, rating_events, snapshot_due

EVENT_ROW = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("value_text", T.StringType()),
])

USER_COUNTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_rate", T.LongType()),
    T.StructField("n_tag", T.LongType()), T.StructField("last_event_time", T.TimestampType()),
    T.StructField("version", T.LongType()),
])

ARRIVAL_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("n_records", T.LongType()), T.StructField("version", T.LongType()),
])

USER_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()), T.StructField("score", T.FloatType()),
])


def valid_events(records: DataFrame) -> DataFrame:
    return classify_events(records).where(F.col("reason").isNull())


# ---------------------------------------------------------------- deduplication

def dedup_table(path: str) -> KeyedTable:
    return KeyedTable(path, EVENT_ROW, ["value_text"], ["arrival", "partition", "offset"], earliest_wins=True)


def start_event_dedup(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                      trigger: dict | None = None):
    """Keep one row per distinct message value: the copy with the smallest (arrival, partition, offset)."""
    table = dedup_table(table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = valid_events(batch).select(*EVENT_ROW.fieldNames())
        table.put(keep_first(rows, table.keys, table.order), batch_id)
        if snapshot_due(batch_id, SNAPSHOT_EVERY):
            table.snapshot(spark, batch_id)

    return run_batches(subscribe(spark, source), upsert, checkpoint, trigger)


# ---------------------------------------------------------------- running counts

def user_counts_table(path: str) -> KeyedTable:
    return KeyedTable(path, USER_COUNTS, ["user_id"], ["version"])


def start_user_activity_counts(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                               trigger: dict | None = None):
    """Per-user running counts kept in streaming state; updated rows are upserted per batch."""
    ev = valid_events(subscribe(spark, source))
    counts = ev.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "rate").alias("n_rate"),
        F.count_if(F.col("event_type") == "tag").alias("n_tag"),
        F.max("event_time").alias("last_event_time"))
    table = user_counts_table(table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.withColumn("version", F.lit(batch_id).cast("long")), batch_id)
        if snapshot_due(batch_id, SNAPSHOT_EVERY):
            table.snapshot(spark, batch_id)

    return run_batches(counts, upsert, checkpoint, trigger, output_mode="update")


def arrival_counts_table(path: str) -> KeyedTable:
    return KeyedTable(path, ARRIVAL_COUNTS, ["window_start", "kind"], ["version"])


def start_arrival_counts(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                         trigger: dict | None = None, width: str = "10 minutes", lateness: str | None = None):
    """Records per arrival window and kind (event type, or 'rejected'), updated per batch.

    A partition may lag behind the others by any time, so by default every
    window's state is kept: one small row per window and kind. ``lateness`` sets
    a watermark on arrival time, which bounds the state and drops what comes later.
    """
    c = classify_events(subscribe(spark, source))
    if lateness:
        c = c.withWatermark("arrival", lateness)
    kind = F.when(F.col("reason").isNull(), F.col("event_type")).otherwise(F.lit("rejected"))
    counts = c.groupBy(F.window("arrival", width).alias("w"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_records")).select(F.col("w.start").alias("window_start"), "kind", "n_records")
    table = arrival_counts_table(table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.withColumn("version", F.lit(batch_id).cast("long")), batch_id)
        if snapshot_due(batch_id, SNAPSHOT_EVERY):
            table.snapshot(spark, batch_id)

    return run_batches(counts, upsert, checkpoint, trigger, output_mode="update")


# ---------------------------------------------------------------- live genre dashboard

def start_genre_windows(spark: SparkSession, source: Topic, movies: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None, width: str = "1 day", lateness: str = "2 days"):
    """Mean event rating per genre per event-time window, emitted once the watermark closes it.

    Redelivered copies of an event count once. Events later than ``lateness``
    behind the newest event time are dropped, which bounds the state to the
    open windows.
    """
    rates = rating_events(valid_events(subscribe(spark, source))).withWatermark("timestamp", lateness)
    # A redelivered event is the same rating: keep one copy while its window can still change.
    rates = rates.dropDuplicatesWithinWatermark(["user_id", "movie_id", "rating", "timestamp"])
    # Parsed once and held for the whole run, not once in each micro-batch.
    mg = movies.select("movie_id", F.explode("genres").alias("genre")).cache()
    j = rates.join(mg, "movie_id")
    agg = j.groupBy(F.window("timestamp", width).alias("w"), "genre").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "genre", "avg_rating", "n_ratings")
    return (out.writeStream.format("parquet").outputMode("append").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


# ---------------------------------------------------------------- lists for active users

def start_active_user_lists(spark: SparkSession, source: Topic, user_factors: DataFrame, item_factors: DataFrame,
                            out_path: str, checkpoint: str, trigger: dict | None = None, k: int = 10,
                            broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
    """Top-k movies for every user the first time it is active; each user's list is emitted once."""
    users = valid_events(subscribe(spark, source)).select("user_id").dropDuplicates(["user_id"])
    # The movie matrix is collected and broadcast once per run when it is under the
    # broadcast bound; for larger catalogues each micro-batch picks a plan by its own users.
    try:
        movies = CandidateMatrix(item_factors, broadcast_bytes)
    except MatrixTooLarge:
        movies = None

    vectors = user_factors.cache()

    def emit(batch: DataFrame, batch_id: int) -> None:
        users = subset(vectors, batch, "user_id")
        if movies is not None:
            lists = movies.top_k(users, k, "user_id", "movie_id")
        else:
            lists = top_k_dot(users, item_factors, k, out_query="user_id", out_cand="movie_id",
                              broadcast_bytes=broadcast_bytes)
        lists.select("user_id", "rank", "movie_id", F.col("score").cast("float").alias("score")).write.mode(
            "overwrite").parquet(os.path.join(out_path, f"batch={batch_id}"))

    return run_batches(users, emit, checkpoint, trigger)


# ---------------------------------------------------------------- runners over a data folder

def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_event_dedup")
    path = os.path.join(work, "events")
    finish(start_event_dedup(spark, activity_topic(data_dir), path, checkpoint_for(work, "dedup"), CATCH_UP))
    return dedup_table(path).read(spark).select(*EVENT_COLUMNS)


def stream_user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_user_activity_counts")
    path = os.path.join(work, "user_counts")
    finish(start_user_activity_counts(spark, activity_topic(data_dir), path, checkpoint_for(work, "counts"), CATCH_UP))
    return user_counts_table(path).read(spark).drop("version")


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_arrival_counts")
    path = os.path.join(work, "arrival_counts")
    finish(start_arrival_counts(spark, activity_topic(data_dir), path, checkpoint_for(work, "arrivals"), CATCH_UP))
    return arrival_counts_table(path).read(spark).drop("version")


def stream_genre_rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_genre_rating_windows")
    out = os.path.join(work, "genre_windows")
    finish(start_genre_windows(spark, activity_topic(data_dir), movies_of(spark, data_dir), out,
                               checkpoint_for(work, "genres"), CATCH_UP))
    return spark.read.parquet(out)


def stream_recommend_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_recommend_active_users")
    out = os.path.join(work, "lists")
    uf, itf = factors_of(spark, data_dir)
    finish(start_active_user_lists(spark, activity_topic(data_dir), uf, itf, out, checkpoint_for(work, "active"),
                                   CATCH_UP))
    return spark.read.schema(USER_LISTS).option("basePath", out).parquet(os.path.join(out, "batch=*")).select(
        *USER_LISTS.fieldNames())
