"""Groups of ids that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.sources.tables import stored


def linked_groups(keys: DataFrame) -> DataFrame:
    """(id, first) for every id of ``keys`` (id, key) that shares a key with another; ``first`` is the lowest id linked to it.

    In each round every id takes the lowest label among all holders of its keys, and
    then the label of that label, so that chains halve. Null keys link nothing.
    """
    shared = keys.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    held = stored(keys.join(shared.select("key"), "key").select("id", "key").distinct(), "linked_groups")
    labels = held.select("id", F.col("id").alias("first")).distinct()
    while True:
        lowest = held.join(labels, "id").groupBy("key").agg(F.min("first").alias("first"))
        taken = held.join(lowest, "key").groupBy("id").agg(F.min("first").alias("first"))
        beyond = labels.select(F.col("id").alias("first"), F.col("first").alias("further"))
        old = labels.select("id", F.col("first").alias("old"))
        after = stored(taken.join(beyond, "first").join(old, "id").select("id", F.least("first", "further").alias("first"), "old"), "linked_groups")
        labels = after.select("id", "first")
        if after.where("first != old").isEmpty():
            return labels
