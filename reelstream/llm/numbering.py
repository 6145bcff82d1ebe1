"""Gapless positions within groups, computed across all tasks.

``row_number`` over a group needs the whole group in one task. Here rows are
range-partitioned on (group, order), so a group that holds a third of all rows
is cut over a third of the partitions; each partition numbers its own rows and
the counts of earlier partitions are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.llm.storage import saved, shuffle_partitions


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str, job: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group in the given order.

    ``df`` should hold few, narrow columns: it is written twice. Nulls sort
    first and form a group of their own. Rows that agree in all of ``group`` and
    ``order`` get neighbouring positions in any order.
    """
    keys = [*group, *order]
    narrow = saved(df, job)
    parts = (narrow.repartitionByRange(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    placed = saved(parts, job)
    spans = placed.groupBy("_part", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)],
                  F.col("_part") == F.col("_p"))
    return (placed.join(offsets, same)
            .select(*df.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias(name)))
