"""Intermediate tables in the cluster's shared folder.

A table that several later steps read, or that closes an iteration, is written
once under ``spark.checkpoint.dir``. Later steps then read files that survive a
lost executor instead of computing the table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstream.session import new_work_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
