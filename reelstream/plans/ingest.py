"""Loading raw files into typed keyed tables.

Raw rating, tag, catalogue and link files are text. Rows are validated field by
field; valid rows are typed and reduced to one row per primary key, invalid
rows go to a quarantine with the first failing check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream import schemas
from reelstream.functions.genres import genre_set
from reelstream.functions.parse import parse_id
from reelstream.operators.keyed import keep_latest
from reelstream.operators.validate import classify_ratings, classify_tags
from reelstream.session import new_work_dir
from reelstream.sources.files import read_input
from reelstream.sources.tables import KeyedTable, write_version

REJECT_COLUMNS = ["source", "user_text", "movie_text", "value_text", "time_text", "reason"]


# ---------------------------------------------------------------- activity

def keyed_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Valid rating rows, one per (user_id, movie_id): latest timestamp, then greater rating.

    Valid times are whole epoch seconds and valid ratings are half steps, so the
    order (timestamp, rating) packs exactly into one long, seconds * 16 +
    rating * 2. A plain ``max`` over it runs as a hash aggregate combined
    map-side, which is the cheapest way to resolve repeated keys.
    """
    valid = classify_ratings(raw_ratings).where(F.col("reason").isNull())
    packed = F.unix_seconds("timestamp") * 16 + (F.col("rating") * 2).cast("long")
    best = valid.groupBy("user_id", "movie_id").agg(F.max(packed).alias("_p"))
    return best.select("user_id", "movie_id", ((F.col("_p") % 16) / 2).cast("float").alias("rating"),
                       F.timestamp_seconds(F.floor(F.col("_p") / 16)).alias("timestamp"))


def valid_tags(raw_tags: DataFrame) -> DataFrame:
    return classify_tags(raw_tags).where(F.col("reason").isNull()).select("user_id", "movie_id", "tag", "timestamp")


def keyed_tags(raw_tags: DataFrame) -> DataFrame:
    """Valid tag rows, one per (user_id, movie_id, tag text) with the latest timestamp."""
    return keep_latest(valid_tags(raw_tags), schemas.TAGS_KEY, ["timestamp"])


def rejected_activity(raw_ratings: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Every invalid raw rating or tag row with its first failing check, repeats kept."""
    r = classify_ratings(raw_ratings).where(F.col("reason").isNotNull()).select(
        F.lit("ratings").alias("source"), F.col("userId").alias("user_text"), F.col("movieId").alias("movie_text"),
        F.col("rating_text").alias("value_text"), "time_text", "reason")
    t = classify_tags(raw_tags).where(F.col("reason").isNotNull()).select(
        F.lit("tags").alias("source"), F.col("userId").alias("user_text"), F.col("movieId").alias("movie_text"),
        F.col("tag").alias("value_text"), "time_text", "reason")
    return r.unionByName(t)


# ---------------------------------------------------------------- catalogue

def catalogue(raw_movies: DataFrame) -> DataFrame:
    """The movies table: one row per valid movie id, genres as a sorted set."""
    df = raw_movies.select(parse_id("movieId").alias("movie_id"), F.col("title"),
                           genre_set("genres").alias("genres"))
    return keep_latest(df.where(F.col("movie_id").isNotNull()), schemas.MOVIES_KEY, [])


def rejected_movies(raw_movies: DataFrame) -> DataFrame:
    return raw_movies.where(parse_id("movieId").isNull()).withColumn("reason", F.lit("bad_movie_id"))


def typed_links_table(raw_links: DataFrame) -> DataFrame:
    """The links table: numeric external ids, one row per valid movie id."""
    df = raw_links.select(parse_id("movieId").alias("movie_id"), parse_id("imdbId").alias("imdb_id"),
                          parse_id("tmdbId").alias("tmdb_id"))
    valid = df.where(F.col("movie_id").isNotNull() & F.col("imdb_id").isNotNull())
    return keep_latest(valid, schemas.LINKS_KEY, [])


def rejected_links(raw_links: DataFrame) -> DataFrame:
    bad_movie = parse_id("movieId").isNull()
    return raw_links.where(bad_movie | parse_id("imdbId").isNull()).withColumn(
        "reason", F.when(bad_movie, F.lit("bad_movie_id")).otherwise(F.lit("bad_imdb_id")))


# ---------------------------------------------------------------- load jobs

def ratings_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.RATINGS, schemas.RATINGS_KEY, ["timestamp", "rating"])


def tags_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.TAGS, schemas.TAGS_KEY, ["timestamp"])


def movies_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.MOVIES, schemas.MOVIES_KEY, [])


def links_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.LINKS, schemas.LINKS_KEY, [])


def run_load_activity(spark: SparkSession, input_dir: str, store_dir: str, fmt: str = "parquet") -> None:
    """Load the rating and tag files into the ``ratings`` and ``tags`` tables of a store.

    A repeated load replaces the earlier one once it is finished, so loading the
    same files twice gives the same tables, and readers always find a whole one.
    Both are stored in user order. Invalid rows are written to
    ``rejected_activity`` with their reason.
    """
    raw_r = read_input(spark, input_dir, "ratings", fmt)
    raw_t = read_input(spark, input_dir, "tags", fmt)
    ratings_table(os.path.join(store_dir, "ratings")).put(keyed_ratings(raw_r), "base", in_order=True)
    tags_table(os.path.join(store_dir, "tags")).put(keyed_tags(raw_t), "base", in_order=True)
    write_version(rejected_activity(raw_r, raw_t), os.path.join(store_dir, "rejected_activity"))


def run_load_catalogue(spark: SparkSession, input_dir: str, store_dir: str, fmt: str = "parquet") -> None:
    """Load the catalogue and link files into the ``movies`` and ``links`` tables of a store."""
    raw_m = read_input(spark, input_dir, "movies", fmt)
    raw_l = read_input(spark, input_dir, "links", fmt)
    movies_table(os.path.join(store_dir, "movies")).put(catalogue(raw_m), "base")
    links_table(os.path.join(store_dir, "links")).put(typed_links_table(raw_l), "base")
    write_version(rejected_movies(raw_m), os.path.join(store_dir, "rejected_movies"))
    write_version(rejected_links(raw_l), os.path.join(store_dir, "rejected_links"))


# ---------------------------------------------------------------- runners over a data folder

def ratings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed ratings computed from the raw rating file of a data folder."""
    return keyed_ratings(read_input(spark, data_dir, "ratings"))


def tags_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_tags(read_input(spark, data_dir, "tags"))


def movies_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(read_input(spark, data_dir, "movies"))


def links_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_links_table(read_input(spark, data_dir, "links"))


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the activity load into a fresh store and return the stored ratings table."""
    store = new_work_dir(spark, "load_activity")
    run_load_activity(spark, data_dir, store)
    return ratings_table(os.path.join(store, "ratings")).read(spark)


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue load into a fresh store and return the stored movies table."""
    store = new_work_dir(spark, "load_catalogue")
    run_load_catalogue(spark, data_dir, store)
    return movies_table(os.path.join(store, "movies")).read(spark)


def typed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links_of(spark, data_dir)


def keyed_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags_of(spark, data_dir)


def rejected_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_activity(read_input(spark, data_dir, "ratings"), read_input(spark, data_dir, "tags"))
