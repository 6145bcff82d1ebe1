"""Streaming the prediction topic into a daily archive.

Decoded predictions are written with Spark's file sink partitioned by
``day``, one folder per UTC arrival day; the sink's commit log keeps the
archive exactly-once across restarts. Undecodable records go to a quarantine.
A message with fields that the archive has no column for is also kept whole, as
a variant, so that new fields can be queried back to the day they appeared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.plans.archive import ARCHIVE_COLUMNS, classify_predictions
from reelstream.plans.events import prediction_topic
from reelstream.session import new_work_dir
from reelstream.sources.topics import Topic, subscribe
from reelstream.streaming.runner import CATCH_UP, checkpoint_for, finish, records_progress


ARCHIVE_SCHEMA = ("day string, partition int, offset bigint, user_id int, movie_id int, prediction float, title string, "
                  "genres array<string>, message variant")


def start_archive(spark: SparkSession, source: Topic, archive_path: str, quarantine_path: str,
                  checkpoint_dir: str, trigger: dict | None = None, max_per_trigger: int | None = None):
    trigger = trigger or {"processingTime": "5 seconds"}

    def decoded(query: str) -> DataFrame:
        progress = records_progress(os.path.join(checkpoint_dir, query), trigger)
        return classify_predictions(subscribe(spark, source, max_per_trigger, progress))

    good = decoded("archive").where(F.col("reason").isNull()).select(*ARCHIVE_COLUMNS, "message")
    q1 = (good.writeStream.format("parquet").partitionBy("day").option("path", archive_path)
          .option("checkpointLocation", os.path.join(checkpoint_dir, "archive")).trigger(**trigger).start())
    bad = decoded("quarantine").where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine")).trigger(**trigger).start())
    return q1, q2


def read_archive(spark: SparkSession, archive_path: str, with_messages: bool = False) -> DataFrame:
    """The archived predictions; ``with_messages`` adds ``message``, the variant of messages with more fields."""
    columns = [*ARCHIVE_COLUMNS, "message"] if with_messages else ARCHIVE_COLUMNS
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(*columns)


def archive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the archive over the prediction topic and return the archived rows."""
    work = new_work_dir(spark, "archive_predictions")
    archive = os.path.join(work, "archive")
    finish(*start_archive(spark, prediction_topic(data_dir), archive, os.path.join(work, "quarantine"),
                          checkpoint_for(work, "archive"), trigger=CATCH_UP))
    return read_archive(spark, archive)
