"""Streaming activity and predictions into keyed tables.

The stream's state knows the newest row of each key. A micro-batch writes only
the rows that are newer, as a load of a keyed table labelled with the batch id, so
repeated and late deliveries add nothing to the table. Replaying a batch rewrites
the same load; reading the table applies the keyed upsert.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstream import schemas
from reelstream.functions.parse import HALF_STAR_TEXTS
from reelstream.operators.keyed import changed_rows, keep_latest
from reelstream.operators.validate import classify_events
from reelstream.plans.archive import classify_predictions
from reelstream.plans.dashboard import GenreDashboard, rating_events_of
from reelstream.plans.events import activity_topic, decoded_events, prediction_topic
from reelstream.plans.ingest import movies_of, ratings_of, ratings_table, tags_table
from reelstream.session import new_work_dir
from reelstream.sources.files import read_input
from reelstream.sources.tables import KeyedTable
from reelstream.sources.topics import Topic, read_topic, subscribe
from reelstream.streaming.runner import CATCH_UP, checkpoint_for, finish, records_progress, run_batches

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value_text", T.StringType()), T.StructField("reason", T.StringType()),
])

LATEST_PREDICTIONS = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("movie_id", T.IntegerType()),
    T.StructField("prediction", T.FloatType()), T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())), T.StructField("updated_at", T.TimestampType()),
    T.StructField("offset", T.LongType()),
])


def rating_events(events: DataFrame) -> DataFrame:
    """Valid 'rate' events as ratings rows (event time as timestamp, value as rating)."""
    return events.where((F.col("event_type") == "rate") & F.col("value").isin(HALF_STAR_TEXTS)).select(
        "user_id", "movie_id", F.col("value").cast("float").alias("rating"), F.col("event_time").alias("timestamp"))


def tag_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "tag").select(
        "user_id", "movie_id", F.col("value").alias("tag"), F.col("event_time").alias("timestamp"))


TABLE_ROW_KEY = ["kind", "user_id", "movie_id", "tag", "partition", "offset"]


def table_rows(records: DataFrame) -> DataFrame:
    """Activity records as rows of the table that ``kind`` names: 'rate', 'tag' or 'rejected'.

    Key columns that a table does not have are null, so one state serves all three.
    """
    rejected = F.col("reason").isNotNull()
    rows = classify_events(records).withColumn("kind", F.when(rejected, "rejected").otherwise(F.col("event_type")))

    def of(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    return rows.select(
        "kind", F.when(~rejected, F.col("user_id")).alias("user_id"), F.when(~rejected, F.col("movie_id")).alias("movie_id"),
        of("tag", "value").alias("tag"), of("rejected", "partition").alias("partition"), of("rejected", "offset").alias("offset"),
        F.when(~rejected, F.col("event_time")).alias("timestamp"), of("rate", "value").cast("float").alias("rating"),
        of("rejected", "value_text").alias("value_text"), "reason")


def quarantine_table(path: str) -> KeyedTable:
    return KeyedTable(path, QUARANTINE, ["partition", "offset"], ["reason", "value_text"])


def latest_predictions_table(path: str) -> KeyedTable:
    return KeyedTable(path, LATEST_PREDICTIONS, ["user_id", "movie_id"], ["updated_at", "offset"])


SNAPSHOT_EVERY = 100


def snapshot_due(batch_id: int, every: int) -> bool:
    return every > 0 and batch_id > 0 and batch_id % every == 0


def start_stream_to_tables(spark: SparkSession, source: Topic, store_dir: str, checkpoint: str,
                           trigger: dict | None = None, max_per_trigger: int | None = None,
                           snapshot_every: int = SNAPSHOT_EVERY):
    """Route valid rate and tag events into the store's ``ratings`` and ``tags`` tables."""
    ratings = ratings_table(os.path.join(store_dir, "ratings"))
    tags = tags_table(os.path.join(store_dir, "tags"))
    rejected = quarantine_table(os.path.join(store_dir, "rejected_events"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ratings.put(batch.where("kind = 'rate'"), batch_id)
        tags.put(batch.where("kind = 'tag'"), batch_id)
        rejected.put(batch.where("kind = 'rejected'"), batch_id)
        batch.unpersist()
        if snapshot_due(batch_id, snapshot_every):
            ratings.snapshot(spark, batch_id)
            tags.snapshot(spark, batch_id)

    records = subscribe(spark, source, max_per_trigger, records_progress(checkpoint, trigger))
    return run_batches(changed_rows(table_rows(records), TABLE_ROW_KEY, ["timestamp", "rating"]), upsert, checkpoint, trigger, "update")


def start_latest_predictions(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                             trigger: dict | None = None, max_per_trigger: int | None = None,
                             snapshot_every: int = SNAPSHOT_EVERY):
    """Keep the latest prediction per (user_id, movie_id) in a keyed table."""
    table = latest_predictions_table(table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, batch_id)
        if snapshot_due(batch_id, snapshot_every):
            table.snapshot(spark, batch_id)

    rows = latest_prediction_rows(subscribe(spark, source, max_per_trigger, records_progress(checkpoint, trigger)))
    return run_batches(changed_rows(rows, table.keys, table.order), upsert, checkpoint, trigger, "update")


def start_stream_to_dashboard(spark: SparkSession, source: Topic, dashboard: GenreDashboard, movies: DataFrame, checkpoint: str,
                              trigger: dict | None = None, max_per_trigger: int | None = None):
    """Add live ratings to a genre dashboard. A repeated micro-batch changes nothing, as its events are known."""
    movies = movies.select("movie_id", "genres").cache()

    def add(batch: DataFrame, _: int) -> None:
        dashboard.add(rating_events(decoded_events(batch)), movies)

    return run_batches(subscribe(spark, source, max_per_trigger, records_progress(checkpoint, trigger)), add, checkpoint, trigger)


def latest_prediction_rows(records: DataFrame) -> DataFrame:
    d = classify_predictions(records).where(
        F.col("reason").isNull() & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return d.select("user_id", "movie_id", "prediction", "title", "genres",
                    F.col("arrival").alias("updated_at"), "offset")


def merged_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """History ratings upserted with valid rate events: latest time, then greater rating, wins."""
    return keep_latest(history.unionByName(rating_events(events)), schemas.RATINGS_KEY, ["timestamp", "rating"])


def run_merge_stream_ratings(spark: SparkSession, history: DataFrame, events: DataFrame, store_dir: str) -> KeyedTable:
    """Merge history and stream ratings and write them once, as a table in a new folder under ``store_dir``.

    No earlier merge is touched, so its readers can finish.
    """
    merged = ratings_table(os.path.join(store_dir, f"ratings_merged-{uuid.uuid4().hex}"))
    merged.put(merged_ratings(history, events), "base")
    return merged


# ---------------------------------------------------------------- runners over a data folder

def stream_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_to_tables")
    q = start_stream_to_tables(spark, activity_topic(data_dir), work, checkpoint_for(work, "tables"), CATCH_UP)
    finish(q)
    return ratings_table(os.path.join(work, "ratings")).read(spark)


def stream_recommendations_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_recommendations_to_table")
    path = os.path.join(work, "latest_predictions")
    finish(start_latest_predictions(spark, prediction_topic(data_dir), path, checkpoint_for(work, "latest"), CATCH_UP))
    return latest_predictions_table(path).read(spark).drop("offset")


def merge_stream_ratings_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "merge_stream_ratings")
    events = decoded_events(read_topic(spark, activity_topic(data_dir)))
    merged = run_merge_stream_ratings(spark, ratings_of(spark, data_dir), events, work)
    return merged.read(spark)


def refresh_genre_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a genre dashboard from history, add the live ratings, and return it."""
    dashboard, movies = GenreDashboard(os.path.join(new_work_dir(spark, "genre_dashboard"), "table")), movies_of(spark, data_dir)
    dashboard.add(rating_events_of(read_input(spark, data_dir, "ratings")), movies)
    dashboard.add(rating_events(decoded_events(read_topic(spark, activity_topic(data_dir)))), movies)
    return dashboard.read(spark)
