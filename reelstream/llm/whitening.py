"""Whitened principal components of vectors, by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Spark multiplies it with a thin block of
vectors: each task reads its rows once and adds up (x - mean) ((x - mean) . block).
A filter of several such passes applies a Chebyshev polynomial that is small on the
unwanted part of the spectrum and grows fast above it, so the block turns towards
the leading components. It is then made orthonormal, rotated onto the best
approximations within it (Rayleigh-Ritz), and filtered again until the residuals
certify every wanted component.

A pass sends the driver one block, number of dimensions by number of columns,
however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved, table

ship_by_value(__name__)

COMPONENTS = 8
# Columns of the block beyond the wanted components. More of them mean fewer passes.
EXTRA = 24
DEGREE = 10
MOST_CYCLES = 60
# Steps of the search for the lower end of the spectrum.
PROBES = 5
# A component is certain when its residual is at most this part of the largest eigenvalue.
RESIDUAL = 1e-13
JOB = "whitening"


def usable_vector(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))),
                      F.lit(False))


def whole_numbers(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """Entries as whole numbers, floor(scale * entry) + shift, so that their sums are exact."""
    return F.transform(vector, lambda v: (F.floor(v.cast("double") * scale) + shift).cast("long"))


def _rows(vectors: pa.Array, dims: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dims)


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n * x - sum, exact; Python's integers take over where 64 bits might not hold it."""
        if self.n * int(max(np.abs(x).max(initial=0), 1)) + int(np.abs(self.sums).max(initial=0)) < 1 << 63:
            return self.n * x - self.sums
        return self.n * x.astype(object) - self.sums.astype(object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x).astype(np.float64) / self.n


def _product(centre: Centre, block: np.ndarray) -> Callable:
    """Vectors to this task's share of the covariance times ``block``, cell by cell, and of the variance as cell -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            x = centre.centred(_rows(batch.column(0), len(block)))
            total += x.T @ (x @ block)
            squares += float((x * x).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, total.size)), pa.array(np.append(squares, total.ravel()) / centre.n)],
                                         names=["cell", "value"])
    return run


def covariance_times(vectors: DataFrame, centre: Centre, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of the only column of ``vectors`` times ``block``, and its trace; one pass over the rows."""
    cells = vectors.mapInArrow(_product(centre, block), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(block.size + 1)
    for r in cells.collect():
        out[r.cell] = r.value
    return out[:-1].reshape(block.shape), float(out[-1])


def _lower_end(times: Callable, dims: int, rng: np.random.Generator) -> float:
    """A value at or below the smallest eigenvalue: the smallest of a few Lanczos steps, less the last residual."""
    steps, last = min(PROBES, dims), np.zeros(dims)
    vector, off, diagonal, beside = rng.standard_normal(dims), 0.0, [], []
    vector /= np.linalg.norm(vector)
    for _ in range(steps):
        image = times(vector[:, None])[:, 0] - off * last
        diagonal.append(float(image @ vector))
        image -= diagonal[-1] * vector
        off = float(np.linalg.norm(image))
        beside.append(off)
        if off <= RESIDUAL * abs(diagonal[0]):
            break
        last, vector = vector, image / off
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beside[-1])


def _filtered(times: Callable, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small for eigenvalues from low to high, 1 at ``top``.

    ``image`` is the covariance times ``block``, the first of ``degree`` passes.
    """
    centre, half = (high + low) / 2, (high - low) / 2
    sigma = first = half / (top - centre)
    before, now = block, (image - centre * block) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * following / half * (times(now) - centre * now) - sigma * following * before
        sigma = following
    return now


def leading_components(vectors: DataFrame, centre: Centre, wanted: int = COMPONENTS, extra: int = EXTRA, degree: int = DEGREE,
                       seed: int = 42) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``wanted`` largest eigenvalues of the covariance, falling, their unit vectors as columns, and the trace.

    Stops when the residual of every wanted pair is at rounding level. Raises an
    error if that takes more than ``MOST_CYCLES`` filters.
    """
    def times(columns: np.ndarray) -> np.ndarray:
        return covariance_times(vectors, centre, columns)[0]

    dims, rng = len(centre.sums), np.random.default_rng(seed)
    block = np.linalg.qr(rng.standard_normal((dims, min(dims, wanted + extra))))[0]
    low, best = None, np.inf
    for _ in range(MOST_CYCLES):
        image, trace = covariance_times(vectors, centre, block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        worst = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max(initial=0))
        scale = max(float(values[0]), 0.0)
        if worst <= RESIDUAL * scale or (worst >= best / 2 and worst <= 100 * RESIDUAL * scale):
            return np.maximum(values[:wanted], 0), block[:, :wanted], trace
        best = min(best, worst)
        low = _lower_end(times, dims, rng) if low is None else low
        # The block's smallest value parts the wanted from the unwanted; a narrow or empty unwanted part is widened.
        high = max(float(values[-1]), low + 1e-6 * scale)
        block = np.linalg.qr(_filtered(times, block, image, low, high, scale + 1e-9 * scale, degree))[0]
    raise ArithmeticError(f"components not certain after {MOST_CYCLES} filters: residual {best / scale:.1e}")


def _projected(centre: Centre, values: np.ndarray, axes: np.ndarray) -> Callable:
    """(key, vector) rows to (key, deviation, whitened) rows; a component without variance gives nulls."""
    spread = np.sqrt(np.where(values > 0, values, np.nan))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = centre.scaled(_rows(batch.column(1), len(axes)))
            if scaled.dtype != object and float(np.abs(scaled).max(initial=0)) ** 2 * len(axes) >= 1 << 62:
                scaled = scaled.astype(object)
            deviation = [d if d < 1 << 63 else None for d in (scaled * scaled).sum(axis=1).tolist()]
            whitened = (scaled.astype(np.float64) / centre.n) @ axes / spread
            flat = pa.array(whitened.ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(whitened) + 1) * len(values), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, flat)],
                                             names=["key", "deviation", "whitened"])
    return run


def whitened(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = COMPONENTS, **options) -> DataFrame:
    """For each usable row: key, n, deviation, whitened, explained and identity_error.

    Rows without a vector, with an empty one or with entries that are null or not
    finite are left out; so are vectors whose length is not the most common one.
    ``n`` is the number of remaining rows. ``deviation`` is the exact sum over the
    dimensions of (n * x - sum)^2, null if 64 bits can't hold it. ``whitened`` has
    one entry for each of the ``wanted`` components, or for each dimension if there
    are fewer: uncorrelated and of variance 1 over all rows, null for a component
    without variance. ``explained`` holds the components' shares of the variance.
    ``identity_error`` is the largest entry of the whitened covariance minus the
    identity, from one more pass over the data. Repeated rows count as often as
    they occur. An empty table gives an empty result.
    """
    usable = rows.select(F.col(key).alias("key"), F.col(vector).alias("c")).where(usable_vector(F.col("c"))).select(
        "key", whole_numbers(F.col("c")).alias("x"))
    data = saved(usable, JOB)
    dims = data.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = "key {}, deviation long, whitened array<double>".format(data.schema["key"].dataType.simpleString())
    if dims is None:
        empty = data.sparkSession.createDataFrame([], schema + ", n long, explained array<double>, identity_error double")
        return empty.select(F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error")
    data = data.where(F.size("x") == dims.dims)
    sums = {r.pos: r.total for r in data.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    centre = Centre(dims["count"], np.array([sums[i] for i in range(dims.dims)], dtype=np.int64))
    values, axes, trace = leading_components(data.select("x"), centre, wanted, **options)
    values = np.where(values > RESIDUAL * trace, values, 0.0)
    held = values > 0
    white = axes[:, held] / np.sqrt(values[held])
    error = np.abs(white.T @ covariance_times(data.select("x"), centre, white)[0] - np.eye(held.sum())).max(initial=0.0) if held.any() else 0.0
    shares = F.array(*[F.lit(float(v / trace) if trace > 0 else 0.0) for v in values])
    return data.select("key", "x").mapInArrow(_projected(centre, values, axes), schema).select(
        F.col("key").alias(key), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        shares.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each."""
    rows = whitened(table(spark, data_dir, "embeddings"))
    return rows.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c"), "n", "deviation", "identity_error").select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
