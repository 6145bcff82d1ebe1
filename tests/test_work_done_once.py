"""Jobs of several steps make their lists once, gather only what they need, and free what they have used."""

import re
import time

import numpy as np
from pyspark.sql import functions as F
from reelstream.plans.analytics import genre_stats
from reelstream.plans.recommend import exposure


def test_exposure_makes_the_lists_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            made.add(len(b))
            yield b

    lists = spark.createDataFrame([(u, r, r) for u in range(20) for r in (1, 2)], "user_id bigint, rank int, movie_id bigint")
    movies = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "movie_id bigint, title string")
    rows = exposure(lists.mapInPandas(counted, lists.schema), movies.select(F.col("movie_id").alias("id")), movies,
                    spark.createDataFrame([(1, 3)], "user_id bigint, movie_id bigint"))
    assert sorted(tuple(r)[3:7] for r in rows.collect()) == [(0, 0, 1, 0.0), (20, 0, 0, 0.5), (20, 20, 0, 0.5)]
    assert made.value == 40


def test_raters_of_genres_are_counted_with_one_row_for_a_user(spark):
    names = [f"genre {i:02d}" for i in range(70)]
    movies = spark.createDataFrame([(m, [n for i, n in enumerate(names) if i % 7 == m or i == 69]) for m in range(7)] + [(7, None), (8, ["unrated"])],
                                   "movie_id bigint, genres array<string>")
    ratings = spark.createDataFrame([(u, m, 4.0) for u in range(10) for m in range(8) if u >= m] + [(50, 99, 1.0)],
                                    "user_id bigint, movie_id bigint, rating float")
    stats = genre_stats(ratings, movies)
    assert {r.genre: r.n_users for r in stats.collect()} == {n: 10 if i == 69 else 10 - i % 7 for i, n in enumerate(names)}
    assert not re.search(r"Aggregate \[genre#\d+, user_id#\d+L?\]", stats._jdf.queryExecution().optimizedPlan().toString())
