"""What is trending: the movies whose live activity rose most above their previous week, per day.

Each micro-batch adds who was active for which movie on which day to a keyed table,
and then lists the days again that it could have changed: those of its events and the
week after each. A late event thus corrects its own day's list and the next seven.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.timefmt import utc_date
from reelstream.operators.stats import top_n_per_group
from reelstream.plans.events import activity_topic, decoded_events
from reelstream.plans.ingest import movies_of
from pyspark.sql import types as T
from reelstream.session import new_work_dir
from reelstream.sources.tables import KeyedTable
from reelstream.sources.topics import Topic, subscribe
from reelstream.streaming.runner import CATCH_UP, checkpoint_for, finish, records_progress, run_batches

K = 10
WEEK = 7
ACTIVE = T.StructType([T.StructField("day", T.DateType()), T.StructField("movie_id", T.LongType()), T.StructField("user_id", T.LongType())])
ENTRY = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("movie_id", T.LongType()), T.StructField("n_users", T.LongType()),
                      T.StructField("before", T.DoubleType()), T.StructField("rise", T.DoubleType())])
LISTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("batch", T.LongType()), T.StructField("movies", T.ArrayType(ENTRY))])


def active_table(path: str) -> KeyedTable:
    return KeyedTable(path, ACTIVE, ["day", "movie_id", "user_id"], [])


def lists_table(path: str) -> KeyedTable:
    return KeyedTable(path, LISTS, ["day"], ["batch"])


def risen(active: DataFrame, k: int = K) -> DataFrame:
    """(day, rank, movie_id, n_users, before, rise) from distinct (day, movie_id, user_id) rows.

    ``before`` is the mean of the movie's users on the seven days before, days without events counting as 0.
    """
    counts = active.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n_users"))
    week = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-WEEK, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n_users").over(week), F.lit(0)) / WEEK)
    rise = before.withColumn("rise", F.round((F.col("n_users") - F.col("before")) / F.sqrt(F.col("before") + 1), 6)).where("rise > 0")
    ranked = top_n_per_group(rise, ["day"], [F.desc("rise"), F.desc("n_users"), F.asc("movie_id")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "movie_id", "n_users", "before", "rise")


def start_trending(spark: SparkSession, source: Topic, store: str, checkpoint: str, trigger: dict | None = None,
                   max_per_trigger: int | None = None, k: int = K):
    """Keep the lists under ``store`` current; ``trending`` reads them."""
    active, lists = active_table(os.path.join(store, "active")), lists_table(os.path.join(store, "lists"))

    def update(batch: DataFrame, batch_id: int) -> None:
        active.put(decoded_events(batch).select(utc_date("event_time").alias("day"), "movie_id", "user_id").distinct(), batch_id)
        touched = spark.read.schema(ACTIVE).parquet(active.load_path(spark, batch_id)).select("day").distinct()
        days = sorted({r.day.toordinal() + i for r in touched.collect() for i in range(WEEK + 1)})
        if not days:
            return
        ordinal = F.unix_date("day") + 719163
        near = active.read(spark).where(ordinal.between(days[0] - WEEK, days[-1]))
        risen_now = risen(near, k).groupBy("day").agg(
            F.sort_array(F.collect_list(F.struct("rank", "movie_id", "n_users", "before", "rise"))).alias("movies"))
        # A day whose movies no longer rise gets an empty list.
        changed = near.select("day").where(ordinal.isin(days)).distinct().join(risen_now, "day", "left")
        lists.put(changed.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return run_batches(subscribe(spark, source, max_per_trigger, records_progress(checkpoint, trigger)), update, checkpoint, trigger)


def trending(spark: SparkSession, store: str, movies: DataFrame) -> DataFrame:
    """The newest list of every day, with titles: (day, rank, movie_id, title, n_users, before, rise)."""
    rows = lists_table(os.path.join(store, "lists")).read(spark).select("day", F.explode("movies").alias("m")).select("day", "m.*")
    return rows.join(movies.select("movie_id", "title"), "movie_id", "left").select("day", "rank", "movie_id", "title", "n_users", "before", "rise")


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up over the activity topic and return every day's list."""
    store = new_work_dir(spark, "trending")
    finish(start_trending(spark, activity_topic(data_dir), store, checkpoint_for(store, "trending"), CATCH_UP))
    return trending(spark, store, movies_of(spark, data_dir))
