"""Keyed upsert: one row per primary key, the latest version winning.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns. ``max`` is a declarative aggregate, so Spark combines it
map-side before the shuffle: a hot key holding a third of all rows is reduced
to one row per task before it crosses the network, unlike a window with
``row_number`` which ships and sorts every row of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Remaining columns break exact ties, so the result never depends on input
    order or partitioning; exact copies collapse to one row.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest]).alias("_w")
    if not order and not rest:
        return df.select(*keys).distinct()
    if len(order) == 1 and not rest:
        # Nothing rides along with the order column: a plain max stays a hash aggregate.
        return df.groupBy(*keys).agg(F.max(order[0]).alias(order[0])).select(*df.columns)
    win = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order)]
    cols += [F.col(f"_w.{c}").alias(c) for c in rest]
    return win.select(*cols).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    win = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order)]
    cols += [F.col(f"_w.{c}").alias(c) for c in rest]
    return win.select(*cols).select(*df.columns)


def changed_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For a stream in update mode: in each micro-batch, the newest row of every key whose newest row is new.

    The state holds the newest row of each key and the time of the micro-batch
    that brought it. Repeated deliveries and versions that come too late leave
    the state as it is and give no row.
    """
    rest = [c for c in stream.columns if c not in keys and c not in order]
    # The current time is the same throughout a micro-batch, also when it is run again.
    # Negated, it lets the first of several equal versions win.
    brought = -F.unix_micros(F.current_timestamp())
    timed = stream.withColumn("_brought", brought)
    newest = timed.groupBy(*keys).agg(F.max(F.struct(*order, *rest, "_brought")).alias("_w"))
    return newest.where(F.col("_w._brought") == brought).select(
        *[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in stream.columns])
