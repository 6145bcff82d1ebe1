"""When the ratings of a movie lastingly went up or down.

Ratings are first added up by movie and month, combined before the shuffle, so a
movie with a third of all ratings is no larger than any other: one row for each
month. The best cutting of a movie's months into segments then comes from dynamic
programming over these sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.functions.timefmt import utc_month
from reelstream.plans.ingest import ratings_of

ship_by_value(__name__)

LEAST_RATINGS = 20
# Costs closer than this part of the movie's whole cost are ties.
TIE = 1e-9


def best_segments(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, least: int = LEAST_RATINGS) -> np.ndarray:
    """Segment number of each month, from 1, for the cheapest cutting with at least ``least`` ratings a segment.

    A segment costs the squared distances of its ratings from their mean, plus
    2 v ln(n) for n ratings of variance v in all. Fewer segments win a tie, then
    the earlier first cut. ``best[i]`` is the cheapest cutting of the months from i on.
    """
    months = len(counts)
    n, s, q = (np.append(0.0, np.cumsum(c, dtype=np.float64)) for c in (counts, sums, squares))
    whole = q[-1] - s[-1] ** 2 / n[-1]
    each = 2 * whole / n[-1] * math.log(n[-1])
    slack = TIE * (whole + each)
    cost, pieces, cut = np.full(months + 1, np.inf), np.zeros(months + 1, dtype=np.int64), np.full(months, months)
    cost[months] = 0.0
    for i in range(months - 1, -1, -1):
        ends = np.arange(int(np.searchsorted(n, n[i] + least)), months + 1)
        if len(ends) == 0:
            continue
        total = q[ends] - q[i] - (s[ends] - s[i]) ** 2 / (n[ends] - n[i]) + each + cost[ends]
        if not np.isfinite(total.min()):
            continue
        tied = ends[total <= total.min() + slack]
        cut[i] = tied[np.argmin(pieces[tied])]
        cost[i], pieces[i] = total[cut[i] - ends[0]], pieces[cut[i]] + 1
    out, at, number = np.zeros(months, dtype=np.int32), 0, 0
    while at < months:
        number += 1
        out[at:cut[at]] = number
        at = cut[at]
    return out


def rating_segments(ratings: DataFrame, least: int = LEAST_RATINGS) -> DataFrame:
    """(movie_id, segment, first_month, last_month, n_ratings, avg_rating, change) for movies with ``least`` ratings or more.

    Cuts lie between UTC months. ``change`` is against the previous segment, null
    for the first. Ratings are half steps, so their doubled sums are exact.
    """
    twice = (F.col("rating") * 2).cast("long")
    months = ratings.groupBy("movie_id", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(twice).alias("s"), F.sum(twice * twice).alias("q"))
    movies = months.groupBy("movie_id").agg(F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("month", "n", "s", "q"))).alias("m"))

    def number(n: pd.Series, s: pd.Series, q: pd.Series) -> pd.Series:
        return pd.Series([best_segments(*sums, least) for sums in zip(n, s, q)], dtype=object)

    cut = movies.where(F.col("total") >= least).select("movie_id", "m", F.pandas_udf(number, "array<int>")("m.n", "m.s", "m.q").alias("segment"))
    rows = cut.select("movie_id", F.explode(F.arrays_zip("m", "segment")).alias("r")).groupBy("movie_id", F.col("r.segment").alias("segment")).agg(
        F.min("r.m.month").alias("first_month"), F.max("r.m.month").alias("last_month"), F.sum("r.m.n").alias("n_ratings"),
        (F.sum("r.m.s") / 2 / F.sum("r.m.n")).alias("avg_rating"))
    before = F.lag("avg_rating").over(Window.partitionBy("movie_id").orderBy("segment"))
    return rows.withColumn("change", F.col("avg_rating") - before)


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_segments(ratings_of(spark, data_dir))
