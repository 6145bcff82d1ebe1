"""Data-quality reports: orphans, validation counts, link coverage, re-ratings, live error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.timefmt import utc_date
from reelstream.operators.keyed import keep_latest
from reelstream.operators.validate import classify_events, classify_ratings, classify_tags
from reelstream.plans.events import activity_topic, decoded_events, prediction_topic
from reelstream.plans.ingest import links_of, movies_of, ratings_of, tags_of
from reelstream.sources.files import read_input
from reelstream.sources.topics import read_topic
from reelstream.plans.recommend import factors_of
from reelstream.streaming.score import score_ids
from reelstream.streaming.tables import latest_prediction_rows, rating_events


def orphans(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Keyed ratings and tags per movie id missing from the catalogue.

    Rows are counted per movie before the anti-join, so the join sees one row
    per movie however hot it is.
    """
    def per_source(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.join(movies.select("movie_id"), "movie_id", "left_anti").select(
            F.lit(name).alias("source"), "movie_id", "n_rows")

    return per_source(ratings, "ratings").unionByName(per_source(tags, "tags"))


def validation_counts(raw_ratings: DataFrame, raw_tags: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Valid and rejected raw rows per source and reason, repeats included."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        reason = F.coalesce(F.col("reason"), F.lit("valid"))
        return df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), "reason", "n_rows")

    return (counts(classify_ratings(raw_ratings), "ratings")
            .unionByName(counts(classify_tags(raw_tags), "tags"))
            .unionByName(counts(classify_events(topic_records), "activity_topic")))


def coverage(movies: DataFrame, links: DataFrame) -> DataFrame:
    m = movies.select("movie_id", F.lit(True).alias("in_catalogue"))
    lk = links.select("movie_id", F.lit(True).alias("has_link"), F.col("tmdb_id").isNotNull().alias("has_tmdb"))
    j = m.join(lk, "movie_id", "full")
    return j.select("movie_id", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
                    F.coalesce("has_link", F.lit(False)).alias("has_link"),
                    F.coalesce("has_tmdb", F.lit(False)).alias("has_tmdb"))


def rerated_pairs(raw_ratings: DataFrame) -> DataFrame:
    """Pairs with two or more distinct valid raw versions, with first and last version."""
    valid = classify_ratings(raw_ratings).where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", "timestamp").distinct()
    first = F.min(F.struct(F.col("timestamp"), F.col("rating")))
    last = F.max(F.struct(F.col("timestamp"), F.col("rating")))
    g = valid.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n_versions"),
                                                 first.alias("f"), last.alias("l"))
    return g.where(F.col("n_versions") >= 2).select(
        "user_id", "movie_id", "n_versions", F.col("f.rating").alias("first_rating"),
        F.col("f.timestamp").alias("first_time"), F.col("l.rating").alias("last_rating"),
        F.col("l.timestamp").alias("last_time"))


def prediction_error_by_day(latest_predictions: DataFrame, live_ratings: DataFrame) -> DataFrame:
    """Per UTC day of the prediction: pairs with a later-or-equal live rating, mean error and RMSE."""
    p = latest_predictions.select(F.col("user_id").cast("long").alias("user_id"),
                                  F.col("movie_id").cast("long").alias("movie_id"), "prediction", "updated_at")
    j = p.join(live_ratings, ["user_id", "movie_id"]).where(F.col("timestamp") >= F.col("updated_at"))
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return j.groupBy(utc_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(err).alias("mean_error"), F.sqrt(F.avg(err * err)).alias("rmse"))


def heavy_hitters(raw_ratings: DataFrame, support: float = 0.001) -> DataFrame:
    """Movie ids (as text) whose raw row count exceeds ``support`` of all rows.

    Counts are combined map-side, so one pass over the raw rows leaves one
    partial count per movie per task; the total is the sum of those counts,
    computed as a scalar subquery in the same plan.
    """
    counts = raw_ratings.groupBy(F.col("movieId").alias("movie_text")).agg(F.count(F.lit(1)).alias("est_count"))
    # The total is a scalar subquery over the same counts; Spark reuses their exchange.
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") > F.lit(support) * total)


def scoring_coverage(records: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                     movies: DataFrame) -> DataFrame:
    """Where the live scoring stream's records go, per UTC arrival day.

    Every activity record lands in exactly one bucket: rejected (undecodable or
    ids outside [1, 2^31)), cold (user or movie without factors), uncatalogued
    (movie missing from the catalogue) or scored. The buckets add up to the
    day's records, which makes the silent drops of the stream visible. Rejected
    records have no ids, so they are counted without going through the joins.
    """
    ids = score_ids(records).select("arrival", F.col("user_id").cast("long").alias("user_id"),
                                    F.col("movie_id").cast("long").alias("movie_id"), "reason")
    users = user_factors.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    items = item_factors.select(F.col("id").alias("movie_id"), F.lit(True).alias("_i"))
    cat = movies.select("movie_id", F.lit(True).alias("_c"))
    valid = ids.where(F.col("reason").isNull())
    j = valid.join(users, "user_id", "left").join(items, "movie_id", "left").join(cat, "movie_id", "left")
    fate = (F.when(F.col("_u").isNull() | F.col("_i").isNull(), "cold")
            .when(F.col("_c").isNull(), "uncatalogued").otherwise("scored"))
    fates = j.select("arrival", fate.alias("fate")).unionByName(
        ids.where(F.col("reason").isNotNull()).select("arrival", F.lit("rejected").alias("fate")))
    return fates.groupBy(utc_date("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in ("rejected", "cold", "uncatalogued", "scored")])


# ---------------------------------------------------------------- runners over a data folder

def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(ratings_of(spark, data_dir), tags_of(spark, data_dir), movies_of(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_counts(read_input(spark, data_dir, "ratings"), read_input(spark, data_dir, "tags"),
                             read_topic(spark, activity_topic(data_dir)))


def links_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(movies_of(spark, data_dir), links_of(spark, data_dir))


def rerating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rerated_pairs(read_input(spark, data_dir, "ratings"))


def live_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = latest_prediction_rows(read_topic(spark, prediction_topic(data_dir)))
    latest = keep_latest(preds, ["user_id", "movie_id"], ["updated_at", "offset"])
    events = decoded_events(read_topic(spark, activity_topic(data_dir)))
    live = keep_latest(rating_events(events), ["user_id", "movie_id"], ["timestamp", "rating"])
    return prediction_error_by_day(latest, live)


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(read_input(spark, data_dir, "ratings"))


def stream_scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    uf, itf = factors_of(spark, data_dir)
    return scoring_coverage(read_topic(spark, activity_topic(data_dir)), uf, itf, movies_of(spark, data_dir))
