"""Rating and tag dashboards over the keyed tables.

Every function takes keyed DataFrames (as the ingest jobs produce them) and
returns a DataFrame; the ``(spark, data_dir)`` runners at the bottom derive the
keyed inputs from a data folder of raw files.

Joins with the catalogue are left to the planner: with adaptive execution the
catalogue is broadcast when its measured size is under the broadcast threshold
and shuffled otherwise. Aggregations that would pass a hot movie through a
join are pre-aggregated per movie first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.checks import evaluate_once
from reelstream.functions.text import norm_tag
from reelstream.functions.timefmt import utc_date, utc_month, utc_year, window_start
from reelstream.operators.stats import running_count_and_mean, top_n_per_group
from reelstream.plans.ingest import movies_of, ratings_of, tags_of


def rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: count, mean, sample standard deviation, first and last rating time."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return per_movie.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "n_ratings", "avg_rating", "stddev_rating", "first_time", "last_time")


def histogram(ratings: DataFrame) -> DataFrame:
    """Count and share of each rating value."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    # At most ten rows remain, so the global total is a window over a tiny result.
    total = F.sum("n_ratings").over(Window.partitionBy(F.lit(0)))
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def user_summary(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user: ratings and tags given, mean rating and active time span over both."""
    r = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("r_first"), F.max("timestamp").alias("r_last"))
    t = tags.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_tags"), F.min("timestamp").alias("t_first"), F.max("timestamp").alias("t_last"))
    j = r.join(t, "user_id", "full")
    return j.select(
        "user_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
        "avg_rating", F.least("r_first", "t_first").alias("first_time"),
        F.greatest("r_last", "t_last").alias("last_time"))


def _movie_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.explode("genres").alias("genre"))


def _genre_raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct raters of each genre: (genre, n_users).

    Each genre is a bit, so that a task holds one row for a user and not one for each of their genres.
    """
    names = sorted(g.genre for g in _movie_genres(movies).select("genre").distinct().collect())
    bits = [(f"_g{i // 62}", name, F.lit(1 << i % 62).cast("long")) for i, name in enumerate(names)]
    words = sorted({word for word, _, _ in bits})
    if not words:
        return ratings.sparkSession.createDataFrame([], "genre string, n_users bigint")
    held = [sum((F.when(F.array_contains("genres", name), bit).otherwise(0) for w, name, bit in bits if w == word), F.lit(0).cast("long")).alias(word)
            for word in words]
    users = (ratings.select("user_id", "movie_id").join(movies.select("movie_id", *held), "movie_id")
             .groupBy("user_id").agg(*[F.bit_or(word).alias(word) for word in words]))
    counts = [F.struct(F.lit(name).alias("genre"), F.count_if(F.col(word).bitwiseAND(bit) != 0).alias("n_users")) for word, name, bit in bits]
    return users.agg(F.array(*counts).alias("genres")).select(F.inline("genres"))


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings, mean rating, distinct raters and distinct rated movies."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    sums = per_movie.join(_movie_genres(movies), "movie_id").groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"))
    return sums.join(_genre_raters(ratings, movies), "genre").select("genre", "n_ratings", "avg_rating", "n_users", "n_movies")


def best_movies_per_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The k best-rated movies of each genre among movies with at least ``min_ratings`` ratings."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                F.avg("rating").alias("avg_rating"))
    q = per_movie.where(F.col("n_ratings") >= min_ratings).join(
        movies.select("movie_id", "title", F.explode("genres").alias("genre")), "movie_id")
    ranked = top_n_per_group(q, ["genre"], [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "n_ratings", "avg_rating")


def normalised_tags(tags: DataFrame) -> DataFrame:
    return evaluate_once(tags, norm_tag=norm_tag("tag")).where(F.col("norm_tag") != "")


def tag_usage(tags: DataFrame) -> DataFrame:
    """Per normalised tag: keyed rows, distinct users and distinct movies."""
    nt = normalised_tags(tags)
    return nt.groupBy("norm_tag").agg(F.count(F.lit(1)).alias("n_uses"),
                                      F.countDistinct("user_id").alias("n_users"),
                                      F.countDistinct("movie_id").alias("n_movies"))


def top_tags(tags: DataFrame, k: int = 5) -> DataFrame:
    """The k normalised tags used by most distinct users on each movie."""
    nt = normalised_tags(tags).select("movie_id", "norm_tag", "user_id").distinct()
    counts = nt.groupBy("movie_id", "norm_tag").agg(F.count(F.lit(1)).alias("n_users"))
    ranked = top_n_per_group(counts, ["movie_id"], [F.desc("n_users"), F.asc("norm_tag")], k)
    return ranked.select("movie_id", F.col("rank").cast("int"), "norm_tag", "n_users")


def daily_counts(ratings: DataFrame) -> DataFrame:
    """Ratings, distinct users and mean rating per UTC day."""
    return ratings.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))


def running_means(ratings: DataFrame) -> DataFrame:
    """Each rating with its movie's running count and mean up to and including it."""
    out = running_count_and_mean(ratings, "movie_id", "timestamp", "user_id", "rating")
    return out.select("movie_id", "user_id", "timestamp", "rating", "seq", "running_avg")


def genre_windows(ratings: DataFrame, movies: DataFrame, width_seconds: int = 86400) -> DataFrame:
    """Mean rating and count per genre per tumbling window of ``width_seconds``."""
    per = ratings.groupBy("movie_id", window_start("timestamp", width_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    g = per.join(_movie_genres(movies), "movie_id").groupBy("window_start", "genre").agg(
        (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * 1_000_000))
    return g.select("window_start", end.alias("window_end"), "genre", "avg_rating", "n_ratings")


def sliding_genre_windows(ratings: DataFrame, movies: DataFrame, width_seconds: int = 7 * 86400,
                          slide_seconds: int = 86400) -> DataFrame:
    """Mean rating and count per genre per window of ``width_seconds``, one beginning every ``slide_seconds``.

    Ratings are first summed over the longest steps that no window cuts, so each
    sum, not each rating, is copied into the windows that hold it.
    """
    step = math.gcd(width_seconds, slide_seconds)
    per = ratings.groupBy("movie_id", (F.floor(F.unix_seconds("timestamp") / step) * step).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    steps = per.join(_movie_genres(movies), "movie_id").groupBy("at", "genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    first = (F.floor((F.col("at") - width_seconds) / slide_seconds) + 1) * slide_seconds
    last = F.floor(F.col("at") / slide_seconds) * slide_seconds
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_seconds).cast("long")))
    g = steps.select("genre", "n", "s", F.explode(starts).alias("start")).groupBy("start", "genre").agg(
        (F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings"))
    return g.select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + width_seconds).alias("window_end"), "genre", "avg_rating", "n_ratings")


def monthly_tags(tags: DataFrame) -> DataFrame:
    """Per movie, UTC calendar month and normalised tag: uses, users, and share of the movie's uses that month."""
    uses = normalised_tags(tags).groupBy("movie_id", utc_month("timestamp").alias("month"), "norm_tag").agg(
        F.count(F.lit(1)).alias("n_uses"), F.countDistinct("user_id").alias("n_users"))
    month = Window.partitionBy("movie_id", "month")
    return uses.withColumn("share", F.col("n_uses") / F.sum("n_uses").over(month))


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Mean rating per movie per UTC month and its change from the previous rated month."""
    m = ratings.groupBy("movie_id", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    w = Window.partitionBy("movie_id").orderBy("month")
    prev = F.lag("avg_rating").over(w)
    return m.select("movie_id", "month", "n_ratings", "avg_rating", prev.alias("prev_avg_rating")).withColumn(
        "change", F.col("avg_rating") - F.col("prev_avg_rating"))


def activity_documents(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """One document per rating and each of its tags, with title and genres."""
    r = ratings.join(movies, "movie_id").select(
        "user_id", "movie_id", "title", "genres", "rating", F.col("timestamp").alias("rating_time"))
    t = tags.select("user_id", "movie_id", "tag", F.col("timestamp").alias("tag_time"))
    return r.join(t, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", "title", "genres", "rating", "rating_time", "tag", "tag_time")


def taste_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): ratings given, mean rating, and the user's mean over all genres.

    A rating counts once for each genre of its movie; uncatalogued movies count
    nowhere. ``lift`` = genre mean minus the user's overall mean shows which
    genres a user rates above their own habit, which is how a top-k list can
    be explained to them.
    """
    j = ratings.select("user_id", "movie_id", "rating").join(_movie_genres(movies), "movie_id")
    per_genre = j.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                  F.avg("rating").alias("avg_rating"))
    overall = ratings.groupBy("user_id").agg(F.avg("rating").alias("user_avg"))
    return per_genre.join(overall, "user_id").select(
        "user_id", "genre", "n_ratings", "avg_rating", (F.col("avg_rating") - F.col("user_avg")).alias("lift"))


def distinct_rated_ids(ratings: DataFrame) -> DataFrame:
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    items = ratings.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id")).distinct()
    return users.unionByName(items)


def approx_genre_raters(ratings: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per (UTC year, genre) with HyperLogLog++."""
    j = ratings.select("user_id", "movie_id", utc_year("timestamp").alias("year")).join(_movie_genres(movies), "movie_id")
    return j.groupBy("year", "genre").agg(F.approx_count_distinct("user_id", rsd).alias("est_users")).select(
        F.col("year").cast("int"), "genre", "est_users")


def approx_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: exact count and approximate median and 90th percentile rating."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")).select(
        "movie_id", "n_ratings", F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90"))


# ---------------------------------------------------------------- runners over a data folder

def rating_stats_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_stats(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(ratings_of(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_summary(ratings_of(spark, data_dir), tags_of(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_stats(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_movies_per_genre(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_usage(tags_of(spark, data_dir))


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags(tags_of(spark, data_dir))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(ratings_of(spark, data_dir))


def running_mean_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_means(ratings_of(spark, data_dir))


def genre_rating_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_windows(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def genre_rating_by_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_genre_windows(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_tags(tags_of(spark, data_dir))


def item_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend(ratings_of(spark, data_dir))


def enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_documents(ratings_of(spark, data_dir), tags_of(spark, data_dir), movies_of(spark, data_dir))


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rated_ids(ratings_of(spark, data_dir))


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return taste_profile(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_genre_raters(ratings_of(spark, data_dir), movies_of(spark, data_dir))


def approx_rating_quantiles_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(ratings_of(spark, data_dir))
