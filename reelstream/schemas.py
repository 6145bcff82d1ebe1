"""Schemas of the raw files, keyed tables, topics and factor tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Raw files: every column is text, exactly as a header-aware CSV read yields it.
RAW_RATINGS = T.StructType([T.StructField(n, S) for n in ["userId", "movieId", "rating", "timestamp"]])
RAW_TAGS = T.StructType([T.StructField(n, S) for n in ["userId", "movieId", "tag", "timestamp"]])
RAW_MOVIES = T.StructType([T.StructField(n, S) for n in ["movieId", "title", "genres"]])
RAW_LINKS = T.StructType([T.StructField(n, S) for n in ["movieId", "imdbId", "tmdbId"]])

RAW_SCHEMAS = {
    "ratings": RAW_RATINGS,
    "tags": RAW_TAGS,
    "movies": RAW_MOVIES,
    "links": RAW_LINKS,
}

# Keyed tables.
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.TimestampType()),
])
TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", S),
    T.StructField("timestamp", T.TimestampType()),
])
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", S),
    T.StructField("genres", T.ArrayType(S)),
])
LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.LongType()),
    T.StructField("tmdb_id", T.LongType()),
])

RATINGS_KEY = ["user_id", "movie_id"]
TAGS_KEY = ["user_id", "movie_id", "tag"]
MOVIES_KEY = ["movie_id"]
LINKS_KEY = ["movie_id"]

# Broker record layout of a topic.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Saved factor tables.
FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

INPUT_SCHEMAS = dict(RAW_SCHEMAS, activity_topic=TOPIC, prediction_topic=TOPIC,
                     user_factors=FACTORS, item_factors=FACTORS)
