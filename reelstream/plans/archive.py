"""The prediction archive and its dashboards.

Prediction messages are decoded and filed under the UTC day they arrived
('yyyy.MM.dd', calendar year). The dashboards count the archived rows per day
and per genre; duplicate deliveries are archived and counted as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.checks import evaluate_once, first_failure
from reelstream.functions.messages import PREDICTION_SCHEMA, bytes_text, decode_typed_json, is_json_object, with_new_fields
from reelstream.functions.timefmt import day_label
from reelstream.plans.events import prediction_topic
from reelstream.sources.topics import read_topic

ARCHIVE_COLUMNS = ["day", "partition", "offset", "user_id", "movie_id", "prediction", "title", "genres"]


def classify_predictions(records: DataFrame) -> DataFrame:
    """Prediction records decoded, with arrival, archive day and a ``reason`` for undecodable ones.

    ``message`` holds the whole message where it has fields that the columns leave out.
    """
    df = records.select(day_label("timestamp").alias("day"), "partition", "offset",
                        F.col("timestamp").alias("arrival"), bytes_text("value").alias("value_text"))
    df = evaluate_once(df, _obj=is_json_object("value_text"), _p=decode_typed_json("value_text", PREDICTION_SCHEMA))
    reason = first_failure([(F.col("_obj") & F.col("_p").isNotNull(), "bad_json")])
    return df.select(
        "day", "partition", "offset", "arrival", "value_text", F.col("_p.user_id").alias("user_id"),
        F.col("_p.movie_id").alias("movie_id"), F.col("_p.prediction").alias("prediction"),
        F.col("_p.title").alias("title"), F.col("_p.genres").alias("genres"), reason.alias("reason"),
        with_new_fields("value_text", PREDICTION_SCHEMA).alias("message"))


def archived_rows(records: DataFrame) -> DataFrame:
    return classify_predictions(records).where(F.col("reason").isNull()).select(*ARCHIVE_COLUMNS)


def daily_counts(archive: DataFrame) -> DataFrame:
    return archive.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"), F.avg("prediction").alias("avg_prediction"))


def genre_by_day(archive: DataFrame) -> DataFrame:
    g = archive.where(F.col("prediction").isNotNull()).select(
        "day", "prediction", F.explode(F.array_distinct("genres")).alias("genre"))
    return g.groupBy("day", "genre").agg(F.count(F.lit(1)).alias("n_predictions"),
                                         F.avg("prediction").alias("avg_prediction"))


def archived_predictions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_rows(read_topic(spark, prediction_topic(data_dir)))


def daily_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(archived_predictions_of(spark, data_dir))


def genre_prediction_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_by_day(archived_predictions_of(spark, data_dir))
