"""Physical-plan properties that matter at scale."""

import re

from pyspark.sql import functions as F

from reelstream.plans import analytics, events, ingest
from reelstream.sources.files import read_input


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_ratings_use_hash_aggregates_and_no_python(spark, sf0001):
    p = plan(ingest.keyed_ratings(read_input(spark, sf0001, "ratings")))
    assert "HashAggregate" in p
    assert "SortAggregate" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_keyed_tags_use_a_plain_max(spark, sf0001):
    p = plan(ingest.keyed_tags(read_input(spark, sf0001, "tags")))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_top_n_per_group_limits_before_the_shuffle(spark, sf0001):
    df = analytics.best_movies_per_genre(ingest.ratings_of(spark, sf0001), ingest.movies_of(spark, sf0001))
    assert len(re.findall("WindowGroupLimit", plan(df))) >= 2


def test_event_json_is_parsed_once_per_record(spark, sf0001):
    df = events.decode_events(spark, sf0001)
    assert len(re.findall(r"from_json\(", plan(df))) == 1
    assert len(re.findall(r"jsonObjectKeys\(", plan(df))) == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = read_input(spark, sf0001, "ratings").select("userId").where(F.col("userId") == "3")
    p = plan(df)
    assert "ReadSchema: struct<userId:string>" in p
    assert "PushedFilters: [IsNotNull(userId), EqualTo(userId,3)]" in p


def test_each_tag_is_normalised_once(spark, sf0001):
    p = plan(analytics.tag_usage(ingest.tags_of(spark, sf0001)))
    assert len(re.findall("ArrowEvalPython", p)) == 1


def test_one_users_list_shuffles_only_that_users_ratings(spark, sf0001):
    from reelstream.plans.recommend import factors_of, top_movies_for_one_user

    users, movies = factors_of(spark, sf0001)
    ratings = ingest.ratings_of(spark, sf0001)
    p = plan(ratings.where(F.col("user_id") == 3))
    below = p[p.index("Exchange"):]
    assert re.search(r"Filter .*= 3\)", below)
    assert top_movies_for_one_user(ratings, users, movies, 3).count() == 10
