"""The genre dashboard kept current: new events are added, history is not read again.

Each addition stores its new events and, for each day and genre, their number, their
sum and a sketch of their users. These partial results can be added up in any order,
so months, years and all time come from the days, and a late event only adds a small
row to its own day. Events that an earlier addition holds are left out first; to find
them, only the stored events of the same days are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.timefmt import utc_date
from reelstream.operators.validate import classify_ratings
from reelstream.sources import fs
from reelstream.sources.tables import stored

EVENT = ["user_id", "movie_id", "rating", "timestamp"]
# Registers of a user sketch, as a power of two: a standard error of 0.8%.
SKETCH = 14
PERIODS = ("day", "month", "year", "all")


class GenreDashboard:
    """A folder of additions. One counts once its results per day, which are written last, are finished."""

    def __init__(self, path: str):
        self.path = path

    def _finished(self, spark: SparkSession, table: str) -> list[str]:
        additions = [os.path.join(self.path, n) for n in fs.list_children(spark, self.path)]
        return [os.path.join(a, table) for a in additions if fs.exists(spark, os.path.join(a, "days", "_SUCCESS"))]

    def add(self, events: DataFrame, movies: DataFrame) -> None:
        """Add rating events (user_id, movie_id, rating, timestamp); repeated and known ones change nothing.

        An event counts for each genre that its movie has in ``movies`` now.
        """
        spark = events.sparkSession
        fresh = stored(events.select(*EVENT, utc_date("timestamp").alias("day")).distinct(), "genre_dashboard")
        earlier = self._finished(spark, "events")
        if earlier:
            days = [r.day for r in fresh.select("day").distinct().collect()]
            known = spark.read.schema(fresh.schema).parquet(*earlier).where(F.col("day").isin(days))
            fresh = stored(fresh.join(known, fresh.columns, "left_anti"), "genre_dashboard")
        if fresh.isEmpty():
            return
        taken = [int(n) for n in fs.list_children(spark, self.path) if n.isdigit()]
        addition = os.path.join(self.path, str(max(taken, default=0) + 1))
        fresh.repartitionByRange("day").sortWithinPartitions("day").write.parquet(os.path.join(addition, "events"))
        genres = movies.select("movie_id", F.explode("genres").alias("genre"))
        days = fresh.join(genres, "movie_id").groupBy("day", "genre").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"),
            F.hll_sketch_agg("user_id", F.lit(SKETCH)).alias("users"))
        days.write.parquet(os.path.join(addition, "days"))

    def read(self, spark: SparkSession) -> DataFrame:
        """(period, period_start, genre, n_ratings, avg_rating, est_users) for every day, month, year and all time."""
        finished = self._finished(spark, "days")
        schema = "day date, genre string, n bigint, total double, users binary"
        days = spark.read.schema(schema).parquet(*finished) if finished else spark.createDataFrame([], schema)
        starts = [F.col("day"), F.trunc("day", "month"), F.trunc("day", "year"), F.lit("1970-01-01").cast("date")]
        periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in zip(PERIODS, starts)]))
        return (days.select(periods.alias("p"), "genre", "n", "total", "users").groupBy("p.period", "p.period_start", "genre")
                .agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"),
                     F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users")))


def rating_events_of(raw_ratings: DataFrame) -> DataFrame:
    """Every valid row of the raw rating file, re-ratings included."""
    return classify_ratings(raw_ratings).where(F.col("reason").isNull()).select(*EVENT)
