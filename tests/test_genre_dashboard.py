"""The dashboard equals a full count, however its events were added."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelstream.plans.dashboard import GenreDashboard, rating_events_of
from reelstream.plans.events import activity_topic, decoded_events
from reelstream.plans.ingest import movies_of
from reelstream.sources.files import read_input
from reelstream.sources.topics import read_topic
from reelstream.streaming.runner import CATCH_UP, finish
from reelstream.streaming.tables import rating_events, refresh_genre_dashboard, start_stream_to_dashboard


def counted(events, movies):
    """From all events at once, with exact users."""
    genres = {r.movie_id: r.genres for r in movies.collect()}
    found = defaultdict(list)
    for user, movie, rating, time in set(map(tuple, events.collect())):
        day = time.date()
        for genre in genres.get(movie, []):
            for period, start in (("day", day), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1)), ("all", dt.date(1970, 1, 1))):
                found[period, start, genre].append((user, rating))
    return {k: (len(v), sum(r for _, r in v) / len(v), len({u for u, _ in v})) for k, v in found.items()}


def check(got, want):
    rows = {(r.period, r.period_start, r.genre): r for r in got.collect()}
    assert rows.keys() == want.keys()
    for key, (n, mean, users) in want.items():
        assert (rows[key].n_ratings, rows[key].avg_rating) == (n, pytest.approx(mean))
        assert abs(rows[key].est_users - users) <= max(2, 0.05 * users)


def test_history_and_live_ratings(spark, sf0001):
    events = rating_events_of(read_input(spark, sf0001, "ratings")).unionByName(
        rating_events(decoded_events(read_topic(spark, activity_topic(sf0001)))))
    check(refresh_genre_dashboard(spark, sf0001), counted(events, movies_of(spark, sf0001)))


def test_days_in_any_order_repeats_and_late_events(spark, tmp_path):
    movies = spark.createDataFrame([(1, ["A"]), (2, ["A", "B"]), (3, [])], "movie_id bigint, genres array<string>")
    rows = [(u, u % 4, u % 5 + 1.0, f"2024-0{1 + u % 3}-0{1 + u % 7} 12:00:00") for u in range(200)]
    events = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, at string").select(
        "user_id", "movie_id", "rating", F.to_timestamp("at").alias("timestamp"))
    want = counted(events, movies)
    board = GenreDashboard(str(tmp_path / "board"))
    check(board.read(spark), {})
    for part in (2, 0, 1):
        board.add(events.where(F.col("user_id") % 3 == part), movies)
    check(board.read(spark), want)
    additions = len(list((tmp_path / "board").iterdir()))
    board.add(events, movies)
    assert len(list((tmp_path / "board").iterdir())) == additions == 3
    (tmp_path / "board" / "9" / "events").mkdir(parents=True)         # an addition that failed half-way
    check(board.read(spark), want)
    late = spark.createDataFrame([(999, 2, 5.0, "2024-01-01 12:00:00")], "user_id bigint, movie_id bigint, rating float, at string").select(
        "user_id", "movie_id", "rating", F.to_timestamp("at").alias("timestamp"))
    board.add(late, movies)
    check(board.read(spark), counted(events.unionByName(late), movies))


def test_a_stream_keeps_it_current(spark, sf0001, tmp_path):
    topic, movies = activity_topic(sf0001), movies_of(spark, sf0001)
    board = GenreDashboard(str(tmp_path / "board"))
    finish(start_stream_to_dashboard(spark, topic, board, movies, str(tmp_path / "checkpoint"), CATCH_UP))
    check(board.read(spark), counted(rating_events(decoded_events(read_topic(spark, topic))), movies))
