"""Serving a factor model: scores, held-out error and top-k lists.

A factor model is two tables of ``(id, features)``: one vector per user and
one per movie. A prediction is the unclipped dot product of the two vectors;
pairs whose user or movie has no vector (cold start) are dropped. Top-k lists
include movies the user already rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators.factors import score_with_factors
from reelstream.operators.split import with_hash_split
from reelstream.operators.topk import DEFAULT_BROADCAST_BYTES, top_k_dot
from reelstream.plans.ingest import movies_of, ratings_of, tags_of
from reelstream.sources.files import read_input
from reelstream.sources.tables import stored

K = 10
# What a row of a broadcast table takes besides its text.
_BYTES_PER_ROW = 64


def factors_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "user_factors"), read_input(spark, data_dir, "item_factors")


# ---------------------------------------------------------------- DataFrame functions

def top_movies_for_users(user_factors: DataFrame, item_factors: DataFrame, k: int = K, **kw) -> DataFrame:
    """Top k movies for every row of ``user_factors``: (user_id, rank, movie_id, score float)."""
    r = top_k_dot(user_factors, item_factors, k, out_query="user_id", out_cand="movie_id", **kw)
    return r.select("user_id", "rank", "movie_id", F.col("score").cast("float"))


def top_users_for_movies(user_factors: DataFrame, item_factors: DataFrame, k: int = K, **kw) -> DataFrame:
    """Top k users for every row of ``item_factors``: (movie_id, rank, user_id, score float)."""
    r = top_k_dot(item_factors, user_factors, k, out_query="movie_id", out_cand="user_id", **kw)
    return r.select("movie_id", "rank", "user_id", F.col("score").cast("float"))


def subset(factors: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Factor rows whose id occurs in ``ids[id_col]``; repeats collapse, unknown ids vanish."""
    return factors.join(ids.select(F.col(id_col).alias("id")), "id", "left_semi")


def with_titles(lists: DataFrame, movies: DataFrame, how: str = "left", broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``lists`` with the title of each row's movie.

    A few movies are in most lists, so moving lists by movie would leave them to a few tasks.
    Titles that take at most ``broadcast_bytes`` go to the lists instead.
    """
    titles = movies.select("movie_id", "title")
    size = titles.agg(F.sum(F.coalesce(F.octet_length("title"), F.lit(0)) + _BYTES_PER_ROW)).first()[0] or 0
    return lists.join(F.broadcast(titles) if size <= broadcast_bytes else titles, "movie_id", how)


def movies_with_titles(user_factors: DataFrame, item_factors: DataFrame, movies: DataFrame, k: int = K) -> DataFrame:
    """Top k catalogued movies per user with titles."""
    cands = subset(item_factors, movies, "movie_id")
    recs = top_k_dot(user_factors, cands, k, out_query="user_id", out_cand="movie_id")
    return with_titles(recs, movies, "inner").select(
        "user_id", "rank", "movie_id", "title", F.col("score").cast("float"))


def best_movie_per_user(user_factors: DataFrame, item_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """The single best-scoring movie per user (lowest id on ties), title or null."""
    best = top_k_dot(user_factors, item_factors, 1, out_query="user_id", out_cand="movie_id")
    return with_titles(best, movies).select("user_id", "movie_id", "score", "title")


def similar_items(item_factors: DataFrame, k: int = K, **kw) -> DataFrame:
    """For each movie, the k other movies of highest cosine similarity."""
    r = top_k_dot(item_factors, item_factors, k, out_query="movie_id", out_cand="other_movie_id",
                  cosine=True, exclude_self=True, **kw)
    return r.select("movie_id", "rank", "other_movie_id", F.col("score").alias("cosine"))


def scored_ratings(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    s = score_with_factors(ratings.select("user_id", "movie_id", "rating"), user_factors, item_factors)
    return s.select("user_id", "movie_id", "rating", "prediction")


def holdout_error(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, seed: int = 42) -> DataFrame:
    """Test rows, scored test rows and RMSE of the factor model on the hash test split."""
    test = with_hash_split(ratings, seed).where(~F.col("is_train"))
    s = score_with_factors(test.select("user_id", "movie_id", "rating"), user_factors, item_factors, keep_cold=True)
    err2 = F.pow(F.col("prediction").cast("double") - F.col("rating").cast("double"), 2)
    return s.agg(F.count(F.lit(1)).alias("test_rows"),
                 F.count("prediction").alias("scored_rows"),
                 F.sqrt(F.avg(err2)).alias("rmse"))


def scored_tag_pairs(tags: DataFrame, user_factors: DataFrame, item_factors: DataFrame, movies: DataFrame) -> DataFrame:
    s = score_with_factors(tags.select("user_id", "movie_id", "tag"), user_factors, item_factors)
    return s.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "movie_id", "tag", "prediction", "title")


def top_movies_for_one_user(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                            user_id: int, k: int = K) -> DataFrame:
    """Top k movies for one user who has ratings and a vector; no rows otherwise.

    The user's vector goes to the movies, not the movies to the user.
    """
    known = ratings.where(F.col("user_id") == user_id).select("user_id").limit(1)
    one = subset(user_factors.where(F.col("id") == user_id), known, "user_id")
    return top_movies_for_users(one, item_factors, k, strategy="queries")


# ---------------------------------------------------------------- runners over a data folder

def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return top_movies_for_users(uf, itf)


def recommend_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return top_users_for_movies(uf, itf)


def recommend_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return top_movies_for_users(subset(uf, tags_of(spark, data_dir), "user_id"), itf)


def recommend_item_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return top_users_for_movies(uf, subset(itf, tags_of(spark, data_dir), "movie_id"))


def recommendations_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return movies_with_titles(uf, itf, movies_of(spark, data_dir))


def top_item_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return best_movie_per_user(uf, itf, movies_of(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_items(read_input(spark, data_dir, "item_factors"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return scored_ratings(ratings_of(spark, data_dir), uf, itf)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return holdout_error(ratings_of(spark, data_dir), uf, itf)


def score_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return scored_tag_pairs(tags_of(spark, data_dir), uf, itf, movies_of(spark, data_dir))


def recommend_for_user(spark: SparkSession, data_dir: str, user_id: int = 3) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return top_movies_for_one_user(ratings_of(spark, data_dir), uf, itf, user_id)


def approx_similar_items(item_factors: DataFrame, k: int = K, **kw) -> DataFrame:
    """Like ``similar_items`` but searching only the nearest clusters of an inverted-file index."""
    from reelstream.operators.ann import approx_top_k_cosine

    r = approx_top_k_cosine(item_factors, k, out_query="movie_id", out_cand="other_movie_id", **kw)
    return r.select("movie_id", "rank", "other_movie_id", F.col("score").alias("cosine"))


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_similar_items(read_input(spark, data_dir, "item_factors"))


def exposure(lists: DataFrame, item_factors: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """How often each catalogue movie is in a list and how often people rate it, as counts and as shares of all.

    ``lists`` has one row per user, rank and movie. Movies that no list shows have zeros.
    """
    # Rows and totals both read these counts, of one row for a movie: stored, so that the lists are made once.
    shown = stored(lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lists"), F.count_if(F.col("rank") == 1).alias("n_first")), "exposure")
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    known = item_factors.select(F.col("id").alias("movie_id"), F.lit(True).alias("in_model")).distinct()
    rows = (movies.select("movie_id", "title").join(known, "movie_id", "left").join(shown, "movie_id", "left").join(rated, "movie_id", "left")
            .select("movie_id", "title", F.coalesce("in_model", F.lit(False)).alias("in_model"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lists", "n_first", "n_ratings")]))
    all_lists, all_ratings = (counts.agg(F.sum(c)).scalar() for counts, c in ((shown.join(movies, "movie_id", "left_semi"), "n_lists"),
                                                                              (rated.join(movies, "movie_id", "left_semi"), "n_ratings")))
    return rows.select(*rows.columns, F.try_divide("n_lists", all_lists).alias("list_share"), F.try_divide("n_ratings", all_ratings).alias("rating_share"))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which films the ten-movie lists show, and which never, against how often people rate them."""
    uf, itf = factors_of(spark, data_dir)
    movies = movies_of(spark, data_dir)
    return exposure(movies_with_titles(uf, itf, movies), itf, movies, ratings_of(spark, data_dir))
