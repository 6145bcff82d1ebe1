"""Titles come to the lists; lists don't move by movie."""

import pytest
from pyspark.sql import functions as F
from reelstream.plans import recommend

FACTORS = "id bigint, features array<float>"
MOVIES = "movie_id bigint, title string"


@pytest.fixture
def model(spark):
    """Every user's list starts with movie 1, which the catalogue has; movie 3 is missing there."""
    users = spark.createDataFrame([(u, [1.0, u / 100]) for u in range(1, 41)], FACTORS)
    items = spark.createDataFrame([(1, [3.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, 1.0])], FACTORS)
    return users, items, spark.createDataFrame([(1, "One"), (2, "Two"), (4, None)], MOVIES)


@pytest.fixture
def no_size_known(spark):
    """Spark doesn't know how small a table is, as for a large catalogue."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin")


def test_lists_with_titles_stay_where_they_are(model, no_size_known):
    lists = recommend.movies_with_titles(*model, k=2)
    assert joins(lists) == (1, 0)
    assert {tuple(r)[1:4] for r in lists.collect()} == {(1, 1, "One"), (2, 2, "Two")} and lists.count() == 80


def test_titles_above_the_bound_are_joined_by_movie(model, no_size_known):
    lists = recommend.top_movies_for_users(*model[:2], k=3)
    titled = recommend.with_titles(lists, model[2], broadcast_bytes=10)
    assert joins(titled) == (0, 1)
    assert titled.where(F.col("title").isNull()).count() == 40


def test_best_movies_get_their_titles_where_they_are(model, no_size_known):
    best = recommend.best_movie_per_user(*model)
    assert joins(best) == (1, 0)
    assert {(r.movie_id, round(r.score, 4), r.title) for r in best.where("user_id = 40").collect()} == {(1, 3.4, "One")}
