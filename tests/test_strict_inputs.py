"""Inputs that must be rejected or kept apart: odd messages, reordered files, unfinished and repeated writes."""

import os

import pytest
from pyspark.sql import functions as F

from reelstream.operators.validate import classify_events
from reelstream.plans.archive import classify_predictions
from reelstream.sources.files import read_raw_csv
from reelstream.sources.topics import Topic, publish, read_topic
from reelstream.streaming.archive import read_archive
from reelstream.streaming.state import arrival_counts_table
from reelstream.streaming.tables import ratings_table, run_merge_stream_ratings

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _records(spark, values):
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i long").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("i").alias("offset"), F.lit("2024-12-20 00:00:00").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_event_text_must_be_one_object_with_plain_ids(spark):
    # Made-up messages.
    good = '{"user_id":"1","movie_id":"2","value":"4.0","timestamp":"2024-12-20 00:00:00","event_type":"rate"}'
    values = [good, good + " trailing", good + good, good.replace('"1"', '" 1"'), good.replace('"2"', '"2 "')]
    reasons = [r.reason for r in classify_events(_records(spark, values)).orderBy("offset").collect()]
    assert reasons == [None, "bad_json", "bad_json", "bad_user_id", "bad_movie_id"]


def test_mistyped_predictions_are_rejected(spark):
    # Made-up messages.
    good = '{"user_id":1,"movie_id":2,"prediction":3.5,"title":"a","genres":["b"]}'
    values = [good, good.replace(":1,", ':"x",'), good.replace("3.5", '"bad"'), "{bad", ""]
    rows = classify_predictions(_records(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None] + ["bad_json"] * 4
    assert (rows[0].user_id, rows[0].prediction, rows[0].genres) == (1, 3.5, ["b"])


def test_archive_without_rows(spark, tmp_path):
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_csv_columns_are_taken_by_name(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("movieId,userId,timestamp,rating\n10,1,5,4.0\n")
    assert read_raw_csv(spark, str(path), "ratings").first().asDict() == {"userId": "1", "movieId": "10", "rating": "4.0", "timestamp": "5"}
    path.write_text("movieId,userId,timestamp\n10,1,5\n")
    with pytest.raises(Exception, match="rating"):
        read_raw_csv(spark, str(path), "ratings")


def test_offsets_go_on_after_an_earlier_publish(spark, tmp_path):
    topic = Topic("t", path=str(tmp_path / "t"), partitions=4)
    messages = spark.range(50).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    publish(messages, topic)
    publish(messages, topic)
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 100


def test_unfinished_snapshot_and_replaced_load(spark, tmp_path):
    table = arrival_counts_table(str(tmp_path / "t"))
    row = lambda kind, version: spark.createDataFrame([(None, kind, 1, version)], table.schema)
    table.put(row("old", 0), "base")
    table.put(row("live", 1), 1)
    table.snapshot(spark, 1)
    os.makedirs(tmp_path / "t" / "load=snap-2")
    assert {r.kind for r in table.read(spark).collect()} == {"old", "live"}
    table.put(row("new", 0), "base")
    assert {r.kind for r in table.read(spark).collect()} == {"new", "live"}


def test_a_second_merge_leaves_the_first_readable(spark, tmp_path):
    history = spark.createDataFrame([], ratings_table("x").schema)
    events = classify_events(_records(spark, []))
    first = run_merge_stream_ratings(spark, history, events, str(tmp_path)).read(spark)
    run_merge_stream_ratings(spark, history, events, str(tmp_path))
    assert first.count() == 0
