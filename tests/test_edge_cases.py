"""Hand-built edge cases: parsing, keyed upserts, messages, scoring and sinks."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reelstream.functions.genres import genre_set
from reelstream.functions.messages import EVENT_FIELDS, EVENT_SCHEMA, decode_json, encode_json, message_key
from reelstream.functions.timefmt import day_label, epoch_to_text
from reelstream.plans.events import event_log
from reelstream.plans.ingest import catalogue, keyed_ratings, keyed_tags, rejected_activity, typed_links_table
from reelstream.plans.recommend import top_movies_for_users
from reelstream.sources.files import read_raw_csv

RAW_R = "userId string, movieId string, rating string, timestamp string"
RAW_T = "userId string, movieId string, tag string, timestamp string"
TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def factors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<float>")


def test_sample_event_is_reproduced_byte_for_byte(spark):
    raw = spark.createDataFrame([("514", "5247", "2.5", "1537731840")], RAW_R)
    tags = spark.createDataFrame([], RAW_T)
    row = event_log(raw, tags).first()
    assert row.key == "514|5247|2.5|2018-09-23 19:44:00|rate"
    assert row.value == ('{"user_id":"514","movie_id":"5247","value":"2.5",'
                         '"timestamp":"2018-09-23 19:44:00","event_type":"rate"}')


def test_epoch_text_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1537731840,)], "s bigint")
        assert df.select(epoch_to_text("s")).first()[0] == "2018-09-23 19:44:00"
        ts = spark.createDataFrame([(1735516800,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
        assert ts.select(day_label("t")).first()[0] == "2024.12.30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rating_and_tag_values_are_text_in_one_log(spark):
    raw = spark.createDataFrame([("1", "2", "2.5", "100")], RAW_R)
    tags = spark.createDataFrame([("1", "2", "funny", "101")], RAW_T)
    values = sorted(json.loads(r.value)["value"] for r in event_log(raw, tags).collect())
    assert values == ["2.5", "funny"]


def test_tag_with_pipe_round_trips_through_json(spark):
    df = spark.createDataFrame([("1", "2", 'a|b "q" \\ x\ty', "2018-09-23 19:44:00", "tag")], ", ".join(
        f"{f} string" for f in EVENT_FIELDS))
    enc = df.select(message_key(*EVENT_FIELDS).alias("k"), encode_json(*EVENT_FIELDS).alias("v"))
    back = enc.select(decode_json("v", EVENT_SCHEMA).alias("e")).select("e.*").first()
    assert back.value == 'a|b "q" \\ x\ty'
    assert enc.first().k.startswith("1|2|a|b")


def test_keyed_ratings_later_then_greater_wins(spark):
    # Made-up raw rows for the test, with deliberately dirty values.
    raw = spark.createDataFrame([
        ("1", "10", "3.0", "100"), ("1", "10", "4.0", "200"),     # later time wins
        ("2", "10", "2.0", "300"), ("2", "10", "4.5", "300"),     # same time: greater rating wins
        ("3", "10", "1.0", "50"), ("3", "10", "1.0", "50"),       # exact copies count once
        ("0004", "10", " 5.0", "60"),                              # leading zeros and a space
        ("3000000000", "10", "2.0", "70"),                         # ids of 2^31 and above are kept
        ("x", "10", "2.0", "70"), ("5", "10", "4,5", "70"), ("6", "10", "3.0", "N/A"), ("7", "10", "NaN", "1"),
    ], RAW_R)
    got = {(r.user_id, r.rating) for r in keyed_ratings(raw).collect()}
    assert got == {(1, 4.0), (2, 4.5), (3, 1.0), (4, 5.0), (3000000000, 2.0)}
    reasons = sorted(r.reason for r in rejected_activity(raw, spark.createDataFrame([], RAW_T)).collect())
    assert reasons == ["bad_timestamp", "bad_user_id", "bad_value", "bad_value"]


def test_keyed_tags_keep_text_exactly(spark):
    raw = spark.createDataFrame([("1", "2", t, "5") for t in ["funny", "Funny", " funny", ""]] + [
        ("1", "2", "funny", "9"), ("1", "2", None, "9")], RAW_T)
    rows = {(r.tag, r.timestamp.timestamp()) for r in keyed_tags(raw).collect()}
    assert rows == {("funny", 9.0), ("Funny", 5.0), (" funny", 5.0), ("", 5.0)}


def test_genres_are_a_sorted_set(spark):
    df = spark.createDataFrame([("Drama|Comedy|Drama",), ("(no genres listed)",), (None,), ("A||B|",)], "g string")
    assert [r[0] for r in df.select(genre_set("g")).collect()] == [
        ["Comedy", "Drama"], ["(no genres listed)"], [], ["A", "B"]]


def test_catalogue_and_links_parse_ids(spark):
    movies = spark.createDataFrame([("007", " Café, The (1999) ", "Drama"), ("007", " Café, The (1999) ", "Drama"),
                                    ("x", "Bad", "Drama")], "movieId string, title string, genres string")
    rows = catalogue(movies).collect()
    assert [(r.movie_id, r.title) for r in rows] == [(7, " Café, The (1999) ")]
    links = spark.createDataFrame([("1", "0114709", ""), ("2", "0000001", None), ("3", "", "5")],
                                  "movieId string, imdbId string, tmdbId string")
    got = sorted(tuple(r) for r in typed_links_table(links).collect())
    assert got == [(1, 114709, None), (2, 1, None)]


def test_csv_with_doubled_quotes_and_accents(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text('movieId,title,genres\n1,"say ""hi"", ok",Drama\n2,Amélie (2001),Comedy|Romance\n',
                    encoding="utf-8")
    rows = read_raw_csv(spark, str(path), "movies").orderBy("movieId").collect()
    assert rows[0].title == 'say "hi", ok'
    assert rows[1].title == "Amélie (2001)"


def test_best_item_is_recommended_even_when_rated(spark):
    uf = factors(spark, [(1, [1.0, 0.0])])
    itf = factors(spark, [(10, [5.0, 0.0]), (11, [1.0, 0.0]), (12, [1.0, 0.0])])
    rows = [tuple(r) for r in top_movies_for_users(uf, itf, 2).collect()]
    assert rows == [(1, 1, 10, 5.0), (1, 2, 11, 1.0)]     # the tie goes to the lower id


def test_out_of_range_values_are_rejected_not_fatal(spark):
    raw = spark.createDataFrame([("1", "2", "3.0", "99999999999999999"), ("1", "2", "3.0", "999999999999999999999"),
                                 ("99999999999999999999", "2", "3.0", "1")], RAW_R)
    assert keyed_ratings(raw).count() == 0
    reasons = sorted(r.reason for r in rejected_activity(raw, spark.createDataFrame([], RAW_T)).collect())
    assert reasons == ["bad_timestamp", "bad_timestamp", "bad_user_id"]
    assert event_log(raw, spark.createDataFrame([], RAW_T)).where("event_time is null").count() == 2


def test_event_log_formats_any_integer_time(spark):
    raw = spark.createDataFrame([("1", "2", "3.0", "-1"), ("1", "2", "3.0", " 0"), ("1", "2", "3.0", "1.5"),
                                 ("1", "2", "3.0", None)], RAW_R)
    got = sorted((json.loads(r.value).get("timestamp") or "") for r in event_log(
        raw, spark.createDataFrame([], RAW_T)).collect())
    assert got == ["", "", "1969-12-31 23:59:59", "1970-01-01 00:00:00"]
