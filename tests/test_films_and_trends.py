"""Duplicate films against a plain grouping, and trends kept current batch by batch."""

import pytest
from pyspark.sql import functions as F

from reelstream.operators.groups import linked_groups
from reelstream.plans.films import film_catalogue, film_ratings, films, merge_duplicate_movies, name_and_year
from reelstream.plans.ingest import links_of, movies_of
from reelstream.sources.topics import Topic, publish, read_topic
from reelstream.streaming.runner import CATCH_UP, finish
from reelstream.streaming.trending import start_trending, stream_trending_movies, trending


def test_titles_compare_by_letters_and_year():
    same = ["Amélie, The (2001)", " AMÉLIE the(2001) ", "Amélie: The! (2001)"]
    assert len({name_and_year(t) for t in same}) == 1 and name_and_year(same[0])
    assert name_and_year("Amélie, The (2002)") != name_and_year(same[0])
    assert [name_and_year(t) for t in (None, "", "Alien", "... (1999)", "(1999)", "Alien (99)", "Alien (1979) x")] == [None] * 7


def test_long_chains_become_one_group(spark):
    links = [(i + d, f"k{i}") for i in range(60) for d in (0, 1) if i % 20 != 19] + [(500, "alone"), (501, None), (502, None)]
    got = {r.id: r["first"] for r in linked_groups(spark.createDataFrame(links, "id bigint, key string").repartition(5)).collect()}
    assert got == {i: i // 20 * 20 for i in range(60)}


def test_films_of_made_up_movies(spark):
    movies = spark.createDataFrame([(5, "A (2000)", ["X"]), (3, "a! (2000)", ["Y", "X"]), (9, "Other", []), (7, "B (2001)", None), (8, "C (2002)", ["Z"])],
                                   "movie_id bigint, title string, genres array<string>")
    links = spark.createDataFrame([(5, 1, 10), (7, 2, 10), (8, 3, None), (9, 4, None), (77, 4, 10)], "movie_id bigint, imdb_id bigint, tmdb_id bigint")
    ids = films(movies, links)
    assert {r.movie_id: r.film_id for r in ids.collect()} == {3: 3, 5: 3, 7: 3, 8: 8, 9: 9}
    rows = [(1, 5, 2.0, 10), (1, 3, 4.0, 10), (1, 7, 5.0, 9), (2, 7, 1.0, 1), (2, 77, 5.0, 5)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, s bigint").select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("timestamp"))
    got = sorted(map(tuple, film_catalogue(movies, ids, film_ratings(ratings, ids)).collect()))
    assert got == [(3, [3, 5, 7], "a! (2000)", ["X", "Y"], 2, 2.5), (8, [8], "C (2002)", ["Z"], 0, None), (9, [9], "Other", [], 0, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_movie_is_in_one_film(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    movies = {r.movie_id: r.title for r in movies_of(spark, data).collect()}
    group = {m: m for m in movies}
    keys = {}
    for m, title in movies.items():
        keys.setdefault(name_and_year(title), []).append(m)
    for r in links_of(spark, data).collect():
        if r.movie_id in movies:
            keys.setdefault(("imdb", r.imdb_id), []).append(r.movie_id)
            keys.setdefault(("tmdb", r.tmdb_id) if r.tmdb_id is not None else None, []).append(r.movie_id)
    keys.pop(None, None)
    for _ in movies:
        before = dict(group)
        for own in keys.values():
            least = min(group[m] for m in own)
            group |= {m: least for m in own}
        if group == before:
            break
    got = {m: r.movie_id for r in merge_duplicate_movies(spark, data).collect() for m in r.movie_ids}
    assert got == group


def test_late_events_correct_earlier_lists(spark, sf0001, tmp_path):
    """Four batches of mixed days and a restart give the lists of one batch."""
    records = read_topic(spark, Topic("activity", f"{sf0001}/activity_topic.parquet"))
    path = str(tmp_path / "topic")
    records.repartition(4, "offset").write.parquet(path)
    for _ in range(2):
        finish(start_trending(spark, Topic("activity", path), str(tmp_path / "store"), str(tmp_path / "checkpoint"), CATCH_UP, max_per_trigger=1))
    got = sorted(map(tuple, trending(spark, str(tmp_path / "store"), movies_of(spark, sf0001)).collect()), key=repr)
    assert got == sorted(map(tuple, stream_trending_movies(spark, sf0001).collect()), key=repr) and got


def test_a_list_that_a_late_event_empties(spark, tmp_path):
    """Made-up events: one user on the 8th, then twenty late ones on the 7th, so that the 8th is no rise any more."""
    def publish_users(day, users, at):
        value = F.to_json(F.struct(F.col("id").cast("string").alias("user_id"), F.lit("5").alias("movie_id"), F.lit("4.0").alias("value"),
                                   F.lit(f"2025-01-{day} 10:00:00").alias("timestamp"), F.lit("rate").alias("event_type")))
        publish(spark.range(1, users + 1).select(F.lit(None).cast("string").alias("key"), value.alias("value"), F.timestamp_seconds(F.lit(at)).alias("t")),
                topic, "t")

    topic, movies = Topic("activity", str(tmp_path / "topic")), spark.createDataFrame([(5, "X")], "movie_id bigint, title string")
    found = []
    for day, users in (("08", 1), ("07", 20)):
        publish_users(day, users, 100)
        finish(start_trending(spark, topic, str(tmp_path / "store"), str(tmp_path / "checkpoint"), CATCH_UP))
        found.append([(r.day.day, r["rank"], r.n_users, r.before) for r in trending(spark, str(tmp_path / "store"), movies).collect()])
    assert found == [[(8, 1, 1, 0.0)], [(7, 1, 20, 0.0)]]
