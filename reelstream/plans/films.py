"""One film for catalogue entries that mean the same one."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream import schemas
from reelstream.functions.shipping import ship_by_value
from reelstream.operators.groups import linked_groups
from reelstream.operators.keyed import keep_latest
from reelstream.plans.ingest import links_of, movies_of, ratings_of
from reelstream.sources.tables import stored

ship_by_value(__name__)


def name_and_year(title: str | None) -> str | None:
    """Letters, marks and numbers of a title that ends in "(YEAR)", without regard to case; null for all others."""
    parts = re.fullmatch(r"(.*)\(([0-9]{4})\)", (title or "").strip(), re.DOTALL)
    if parts is None:
        return None
    name = "".join(c for c in unicodedata.normalize("NFC", parts[1]).lower() if unicodedata.category(c)[0] in "LMN")
    return f"{name} {parts[2]}" if name else None


def title_key(title: Column) -> Column:
    def run(titles: pd.Series) -> pd.Series:
        return pd.Series([name_and_year(t) for t in titles], dtype=object)

    return F.pandas_udf(run, "string")(title)


def films(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movie_id, film_id) for every catalogue movie; the film's id is the lowest of its movies.

    Movies are one film when they share a title and year, an IMDb id or a TMDB id,
    or when a chain of such pairs joins them.
    """
    ids = movies.select("movie_id").join(links, "movie_id")
    keys = (movies.select(F.col("movie_id").alias("id"), F.concat(F.lit("title "), title_key(F.col("title"))).alias("key"))
            .unionByName(ids.select(F.col("movie_id").alias("id"), F.concat(F.lit("imdb "), F.col("imdb_id").cast("string")).alias("key")))
            .unionByName(ids.select(F.col("movie_id").alias("id"), F.concat(F.lit("tmdb "), F.col("tmdb_id").cast("string")).alias("key"))))
    return movies.select("movie_id").join(linked_groups(keys).withColumnRenamed("id", "movie_id"), "movie_id", "left").select(
        "movie_id", F.coalesce("first", "movie_id").alias("film_id"))


def film_ratings(ratings: DataFrame, film_ids: DataFrame) -> DataFrame:
    """Ratings under film ids: of a user's ratings of one film the latest counts, then the greater. Uncatalogued movies are left out."""
    moved = ratings.join(film_ids, "movie_id").select("user_id", F.col("film_id").alias("movie_id"), "rating", "timestamp")
    return keep_latest(moved, schemas.RATINGS_KEY, ["timestamp", "rating"])


def film_catalogue(movies: DataFrame, film_ids: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film: its ids, the title of the lowest, all genres, and the ratings under its id."""
    named = movies.join(film_ids, "movie_id").groupBy(F.col("film_id").alias("movie_id")).agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"), F.min_by("title", "movie_id").alias("title"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres"))
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    return named.join(rated, "movie_id", "left").select(
        "movie_id", "movie_ids", "title", "genres", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "avg_rating")


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of film ids and the ratings under them, and return the films."""
    movies = movies_of(spark, data_dir)
    film_ids = stored(films(movies, links_of(spark, data_dir)), "film_ids")
    return film_catalogue(movies, film_ids, stored(film_ratings(ratings_of(spark, data_dir), film_ids), "film_ratings"))
