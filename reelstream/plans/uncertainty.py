"""Model error by genre, with the range that chance alone would give.

The range comes from a bootstrap over users in one pass: each user counts 0, 1, 2,
... times in each of many replicates, drawn from a Poisson distribution by a hash of
user and replicate. Tasks add up errors for each genre and replicate, so only sums
are shuffled, and any partitioning gives the same draws.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.operators.factors import score_with_factors
from reelstream.operators.split import with_hash_split
from reelstream.plans.ingest import movies_of, ratings_of
from reelstream.plans.recommend import factors_of

ship_by_value(__name__)

REPLICATES = 1000
LEAST_USERS = 100
ROWS_AT_ONCE = 1000
EVERYTHING = ""


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(users: np.ndarray, replicates: int, seed: int = 42) -> np.ndarray:
    """How often each user counts in each replicate: Poisson with mean 1."""
    with np.errstate(over="ignore"):
        own = _mixed(users.astype(np.int64).view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        mixed = _mixed(own[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    chances = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])
    return np.searchsorted(chances, (mixed >> np.uint64(11)).astype(np.float64) / 2**53, side="right").astype(np.float64)


def _replicated(replicates: int) -> Callable:
    """(genre, user, n, squares) rows to the (genre, replicate, n, squares) sums of this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            genres = np.array(batch.column(0).to_pylist(), dtype=object)
            users, values = batch.column(1).to_numpy(), np.column_stack([batch.column(i).to_numpy() for i in (2, 3)]).astype(np.float64)
            for lo in range(0, len(users), ROWS_AT_ONCE):
                part = slice(lo, lo + ROWS_AT_ONCE)
                times = draws(users[part], replicates)
                for genre in set(genres[part]):
                    own = genres[part] == genre
                    sums[genre] = sums.get(genre, 0.0) + times[own].T @ values[part][own]
        for genre, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([genre] * replicates), pa.array(range(replicates), pa.int32()),
                                              pa.array(total[:, 0]), pa.array(total[:, 1])], names=["genre", "replicate", "n", "squares"])
    return run


def error_by_genre(scored: DataFrame, movies: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """Error of (user_id, movie_id, rating, prediction) rows: one row per genre, and '' for all rows together.

    ``rmse_low`` and ``rmse_high`` hold 95% of the errors found when as many users are
    drawn at random with replacement, each with all their rows; null below ``LEAST_USERS``
    users. A row counts once for each genre of its movie; movies outside the catalogue
    count only in ''.
    """
    off = F.col("prediction").cast("double") - F.col("rating").cast("double")
    rows = scored.select("user_id", "movie_id", off.alias("off")).join(movies.select("movie_id", "genres"), "movie_id", "left")
    genres = F.concat(F.array(F.lit(EVERYTHING)), F.coalesce("genres", F.array().cast("array<string>")))
    users = rows.select("user_id", "off", F.explode(genres).alias("genre")).groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("off").alias("off"), F.sum(F.col("off") * F.col("off")).alias("squares"))
    plain = users.groupBy("genre").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), (F.sum("off") / F.sum("n")).alias("mean_error"),
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    again = (users.select("genre", "user_id", "n", "squares")
             .mapInArrow(_replicated(replicates), "genre string, replicate int, n double, squares double")
             .groupBy("genre", "replicate").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares")).where("n > 0"))
    ranges = again.groupBy("genre").agg(F.percentile(F.sqrt(F.col("squares") / F.col("n")), F.array(F.lit(0.025), F.lit(0.975))).alias("r"))
    enough = F.col("n_users") >= LEAST_USERS
    return plain.join(ranges, "genre", "left").select(
        "genre", "n_rows", "n_users", "mean_error", "rmse", F.when(enough, F.col("r")[0]).alias("rmse_low"),
        F.when(enough, F.col("r")[1]).alias("rmse_high"))


def model_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the saved model is weak, on the ratings held out by the hash split."""
    test = with_hash_split(ratings_of(spark, data_dir)).where(~F.col("is_train")).select("user_id", "movie_id", "rating")
    return error_by_genre(score_with_factors(test, *factors_of(spark, data_dir)), movies_of(spark, data_dir))
