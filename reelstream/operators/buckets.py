"""Tables stored in buckets of their join key, so that joining them moves no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstream.session import new_work_dir

BUCKETS = 200


def save_in_buckets(df: DataFrame, name: str, column: str, buckets: int = BUCKETS, path: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, hashed into ``buckets`` by ``column`` and sorted by it within each, and return it.

    Tables with as many buckets join on that column without a shuffle. Files go to
    ``path``, by default a new folder in the shared work area. The table must not exist yet.
    """
    spark = df.sparkSession
    # One task writes each bucket: otherwise every task would write a file for every bucket.
    (df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
     .option("path", path or new_work_dir(spark, "buckets")).saveAsTable(name))
    return spark.table(name)
