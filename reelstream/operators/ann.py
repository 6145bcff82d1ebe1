"""Approximate nearest neighbours by cosine: an inverted-file index on Spark.

Vectors are scaled to unit length and clustered with MLlib's k-means. Every
vector is a candidate in its own cluster and searches its ``n_probe`` nearest
clusters, so each comparison happens inside one cluster group instead of
across the whole catalogue. Each returned score is the exact cosine of its
pair; neighbours in clusters that were not probed may be missed.

Cluster sizes are measured (one row per cluster) and large clusters are cut
into sub-blocks of at most ``block_rows`` vectors on both sides, so an
oversized cluster is spread over many tasks rather than landing in one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstream.functions.shipping import ship_by_value
from reelstream.operators.stats import top_n_per_group
from reelstream.operators.topk import _matrix, _score_block, top_k_dot

ship_by_value(__name__)


def _unit(features: str = "f"):
    norm = F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(features, lambda x: x / norm)


def _cluster_order(features, centers: np.ndarray) -> np.ndarray:
    """Clusters from nearest to farthest, one row for each vector."""
    m = _matrix(list(features))
    u = m / np.sqrt((m * m).sum(axis=1))[:, None] if len(m) else np.zeros((0, centers.shape[1]))
    return np.argsort((centers * centers).sum(axis=1)[None, :] - 2.0 * (u @ centers.T), axis=1, kind="stable").astype(np.int32)


def approx_top_k_cosine(items: DataFrame, k: int, *, out_query: str = "movie_id", out_cand: str = "other_movie_id",
                        n_clusters: int | None = None, n_probe: int | None = None, block_rows: int = 20_000,
                        seed: int = 42, target_recall: float = 0.95, sample_queries: int = 500) -> DataFrame:
    """For each item, the k other items of highest cosine among probed clusters.

    ``items`` has ``id`` and ``features``; zero-length vectors take part in no
    pair. Without ``n_probe`` the probe count is calibrated to ``target_recall``
    (see ``calibrate_probes``). An item whose probed clusters hold fewer than k
    others probes further ones, so every list is full when k others exist.
    Returns (out_query, rank, out_cand, score double).
    """
    spark = items.sparkSession
    base = items.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("f"))
    base = base.where(F.aggregate("f", F.lit(0.0), lambda acc, x: acc + x * x) > 0)
    schema = T.StructType([T.StructField(out_query, T.LongType()), T.StructField("rank", T.IntegerType()),
                           T.StructField(out_cand, T.LongType()), T.StructField("score", T.DoubleType())])
    n = base.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    n_clusters = max(1, min(n_clusters or int(round(math.sqrt(n))), n))
    unit = base.withColumn("v", array_to_vector(_unit("f")))
    if n_clusters == 1:
        centers = np.zeros((1, len(base.first()["f"])))
    else:
        centers = np.vstack(KMeans(k=n_clusters, seed=seed, featuresCol="v", predictionCol="own", maxIter=20).fit(unit).clusterCenters())
    shared = spark.sparkContext.broadcast(centers)

    def nearest(batches):
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "f": b["f"], "cluster": _cluster_order(b["f"], shared.value)[:, 0]})

    cand = base.mapInPandas(nearest, "id long, f array<double>, cluster int")
    members = np.zeros(len(centers), dtype=np.int64)
    for r in cand.groupBy("cluster").count().collect():
        members[r["cluster"]] = r["count"]
    if n_probe is None:
        n_probe = calibrate_probes(base, cand, shared, k, target_recall, sample_queries, seed)

    def probed(batches):
        for b in batches:
            order = _cluster_order(b["f"], shared.value)
            enough = (np.cumsum(members[order], axis=1) <= k).sum(axis=1) + 1
            yield pd.DataFrame({"qid": b["id"], "qf": b["f"], "probes": [o[:max(n_probe, e)] for o, e in zip(order, enough)]})

    qry = base.mapInPandas(probed, "qid long, qf array<double>, probes array<int>").select("qid", "qf", F.explode("probes").alias("cluster"))
    # One row per cluster: its size on each side decides how finely it is cut.
    sizes = (cand.groupBy("cluster").agg(F.count(F.lit(1)).alias("nc"))
             .join(qry.groupBy("cluster").agg(F.count(F.lit(1)).alias("nq")), "cluster", "full")
             .select("cluster", F.greatest(F.lit(1), F.ceil(F.coalesce("nc", F.lit(0)) / block_rows)).alias("cs"),
                     F.greatest(F.lit(1), F.ceil(F.coalesce("nq", F.lit(0)) / block_rows)).alias("qs")))
    sizes = F.broadcast(sizes)  # one row per cluster, at most sqrt(n) rows by default

    def seq(n_col: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_col).cast("long") - 1))

    cand_b = (cand.join(sizes, "cluster").withColumn("csub", F.pmod(F.xxhash64("id"), F.col("cs")))
              .withColumn("qsub", seq("qs")).drop("cs", "qs"))
    qry_b = (qry.join(sizes, "cluster").withColumn("qsub", F.pmod(F.xxhash64("qid"), F.col("qs")))
             .withColumn("csub", seq("cs")).drop("cs", "qs"))
    names = schema.fieldNames()

    def search(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        res = _score_block(qpdf["qid"].to_numpy(dtype=np.int64), _matrix(list(qpdf["qf"])),
                           cpdf["id"].to_numpy(dtype=np.int64), _matrix(list(cpdf["f"])), k, True, True)
        res.columns = names
        return res

    keys = ["cluster", "qsub", "csub"]
    partial = qry_b.groupBy(*keys).cogroup(cand_b.groupBy(*keys)).applyInPandas(search, schema)
    merged = top_n_per_group(partial.drop("rank"), [out_query], [F.desc("score"), F.asc(out_cand)], k)
    return merged.select(out_query, F.col("rank").cast("int"), out_cand, "score")


def calibrate_probes(base: DataFrame, owners: DataFrame, shared, k: int, target_recall: float, sample_queries: int, seed: int) -> int:
    """Smallest probe count whose recall on a query sample reaches ``target_recall``.

    Exact neighbours are computed for a seeded sample of about
    ``sample_queries`` vectors, which go to the others; the driver doesn't gather all vectors. A true neighbour is found with p probes exactly
    when its own cluster is among the query's first p clusters, so recall for
    every p comes from one join and one small aggregate (a row per probe
    position). All clusters together always reach the target.
    """
    def ranked(batches):
        for b in batches:
            yield pd.DataFrame({"qid": b["id"], "probes": list(_cluster_order(b["f"], shared.value))})

    sample = base.sample(fraction=min(1.0, sample_queries / max(base.count(), 1)), seed=seed)
    truth = top_k_dot(sample.select("id", F.col("f").alias("features")), base.select("id", F.col("f").alias("features")), k,
                      out_query="qid", out_cand="cid", cosine=True, exclude_self=True, strategy="queries")
    found_at = (truth.join(sample.mapInPandas(ranked, "qid long, probes array<int>"), "qid")
                .join(owners.select(F.col("id").alias("cid"), "cluster"), "cid")
                .groupBy(F.array_position("probes", F.col("cluster")).alias("at")).count().orderBy("at").collect())
    total, found = sum(r["count"] for r in found_at), 0
    for r in found_at:
        found += r["count"]
        if found >= target_recall * total:
            return int(r["at"])
    return 1
