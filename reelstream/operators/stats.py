"""Grouped statistics building blocks: top-n per group and skew-safe running totals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstream.functions.shipping import ship_by_value

ship_by_value(__name__)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order``.

    ``row_number() <= n`` lets Spark insert a partial window-group limit before
    the shuffle, so each map task forwards at most n rows per group and a hot
    group costs no more than a cold one downstream.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def running_count_and_mean(df: DataFrame, key: str, ts: str, tie: str, value: str,
                           partitions: int | None = None) -> DataFrame:
    """Per row: position (``seq``) and running mean of ``value`` within ``key``, ordered by (ts, tie).

    A distributed prefix sum that no key can skew:

    1. range-partition on (key, ts, tie); the sampled bounds cut a key that
       holds a third of all rows into a third of the partitions;
    2. inside each partition (sorted), compute running counts and sums per key
       with numpy, tagging rows with their partition index;
    3. checkpoint that result, so both uses below read the same partitioning;
    4. per (partition, key) totals are prefix-summed along the partition order
       (at most one row per partition a key spans) and joined back as offsets.
    """
    from reelstream.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, key, ts, tie).sortWithinPartitions(key, ts, tie)
    schema = T.StructType(ordered.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_lcount", T.LongType()),
        T.StructField("_lsum", T.DoubleType())])
    local = ordered.mapInPandas(_make_local_running(key, value), schema).checkpoint(eager=True)
    totals = local.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_c"),
                                            F.sum(F.col(value).cast("double")).alias("_s"))
    w_prev = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", key, F.coalesce(F.sum("_c").over(w_prev), F.lit(0)).alias("_oc"),
                            F.coalesce(F.sum("_s").over(w_prev), F.lit(0.0)).alias("_os"))
    out = local.join(offsets, ["_pid", key])
    seq = (F.col("_oc") + F.col("_lcount")).cast("bigint")
    return (out.withColumn("seq", seq)
               .withColumn("running_avg", (F.col("_os") + F.col("_lsum")) / seq)
               .drop("_pid", "_lcount", "_lsum", "_oc", "_os"))


def _make_local_running(key: str, value: str):
    def local_running(batches):
        pid = TaskContext.get().partitionId()
        carry_key, carry_n, carry_s = None, 0, 0.0
        for b in batches:
            if len(b) == 0:
                continue
            k = b[key].to_numpy()
            v = b[value].to_numpy(dtype=np.float64)
            starts = np.r_[True, k[1:] != k[:-1]]
            group = np.cumsum(starts) - 1
            first_idx = np.flatnonzero(starts)
            csum = np.cumsum(v)
            before = np.r_[0.0, csum][first_idx][group]
            lsum = csum - before
            lcount = np.arange(1, len(v) + 1) - first_idx[group]
            if carry_key is not None and k[0] == carry_key:
                cont = group == 0
                lsum[cont] += carry_s
                lcount[cont] += carry_n
            carry_key, carry_n, carry_s = k[-1], int(lcount[-1]), float(lsum[-1])
            yield b.assign(_pid=np.int32(pid), _lcount=lcount.astype(np.int64), _lsum=lsum)

    return local_running
