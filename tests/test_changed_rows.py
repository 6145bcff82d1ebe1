"""Streams into tables write only what changed, and archives keep fields that no column holds."""

import json

from pyspark.sql import functions as F

from reelstream.plans.ingest import ratings_table, tags_table
from reelstream.sources.topics import Topic, publish
from reelstream.streaming.archive import read_archive, start_archive
from reelstream.streaming.runner import CATCH_UP, finish
from reelstream.streaming.tables import latest_predictions_table, quarantine_table, start_latest_predictions, start_stream_to_tables


def send(spark, topic, messages):
    """Publish (arrival second, value) pairs, all made up for the tests."""
    values = [(str(i), v if isinstance(v, str) else json.dumps(v), at) for i, (at, v) in enumerate(messages)]
    rows = spark.createDataFrame(values, "key string, value string, at long")
    publish(rows.select("key", "value", F.timestamp_seconds("at").alias("at")), topic, "at")


def event(user, value, day, kind="rate"):
    return {"user_id": str(user), "movie_id": "7", "value": value, "timestamp": f"2024-12-{day} 00:00:00", "event_type": kind}


def test_only_newer_ratings_and_tags_are_written(spark, tmp_path):
    topic, store = Topic("activity", str(tmp_path / "topic")), str(tmp_path / "store")
    ratings, tags = ratings_table(f"{store}/ratings"), tags_table(f"{store}/tags")
    rejected = quarantine_table(f"{store}/rejected_events")

    def catch_up(*messages):
        """Stop and restart the stream for each delivery; return how many rows it added to each table."""
        before = [t.read_raw(spark).count() for t in (ratings, tags, rejected)]
        send(spark, topic, messages)
        finish(start_stream_to_tables(spark, topic, store, str(tmp_path / "checkpoint"), CATCH_UP))
        return [t.read_raw(spark).count() - n for t, n in zip((ratings, tags, rejected), before)]

    first = [(1, event(1, "3.0", 20)), (2, event(2, "4.0", 20)), (3, event(1, "fun", 20, "tag")), (4, "{bad")]
    assert catch_up(*first) == [2, 1, 1]
    assert catch_up(*first[:3]) == [0, 0, 0]                                         # delivered again
    assert catch_up((9, event(1, "1.0", 19)), (9, event(2, "3.5", 20))) == [0, 0, 0]  # older, or smaller at the same time
    assert catch_up((10, event(1, "5.0", 21)), (11, event(1, "2.0", 20)), (12, event(1, "fun", 22, "tag"))) == [1, 1, 0]
    assert {(r.user_id, r.rating) for r in ratings.read(spark).collect()} == {(1, 5.0), (2, 4.0)}
    assert [r.timestamp.day for r in tags.read(spark).collect()] == [22]


def test_predictions_that_arrived_earlier_are_not_written(spark, tmp_path):
    topic, path = Topic("predictions", str(tmp_path / "topic")), str(tmp_path / "table")
    for at, score in [(100, 1.0), (50, 2.0), (200, 3.0)]:
        send(spark, topic, [(at, {"user_id": 1, "movie_id": 7, "prediction": score})])
        finish(start_latest_predictions(spark, topic, path, str(tmp_path / "checkpoint"), CATCH_UP))
    table = latest_predictions_table(path)
    assert sorted(r.prediction for r in table.read_raw(spark).collect()) == [1.0, 3.0]
    assert [r.prediction for r in table.read(spark).collect()] == [3.0]


def test_new_fields_survive_the_archive(spark, tmp_path):
    topic, path = Topic("predictions", str(tmp_path / "topic")), str(tmp_path / "archive")
    known = {"user_id": 1, "movie_id": 7, "prediction": 1.5, "title": "Seven", "genres": []}
    send(spark, topic, [(1, known), (2, known | {"model": {"version": 3}}), (3, {"user_id": 2, "reason": "liked"}), (4, "{bad")])
    finish(*start_archive(spark, topic, path, str(tmp_path / "bad"), str(tmp_path / "checkpoint"), CATCH_UP))
    rows = read_archive(spark, path, with_messages=True).select(
        "user_id", F.col("message").isNull().alias("plain"), F.try_variant_get("message", "$.model.version", "int").alias("version"),
        F.try_variant_get("message", "$.reason", "string").alias("reason"))
    assert sorted(map(tuple, rows.collect()), key=repr) == [(1, False, 3, None), (1, True, None, None), (2, False, None, "liked")]
    assert "message" not in read_archive(spark, path).columns
