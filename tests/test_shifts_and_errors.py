"""Rating shifts against all cuttings, and error ranges against a direct bootstrap."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstream.plans import recommend
from reelstream.plans.shifts import best_segments, rating_segments
from reelstream.plans.uncertainty import error_by_genre, model_error_by_genre


def cheapest(months, least):
    """All cuttings of months (lists of ratings), tried one by one."""
    every = [r for m in months for r in m]
    each = 2 * np.var(every) * math.log(len(every))
    found = []
    for size in range(len(months)):
        for cuts in itertools.combinations(range(1, len(months)), size):
            parts = [sum(months[a:b], []) for a, b in zip((0, *cuts), (*cuts, len(months)))]
            if min(map(len, parts)) >= least:
                found.append((sum(np.var(p) * len(p) + each for p in parts), cuts))
    lowest = min(cost for cost, _ in found)
    return min((len(cuts), cuts) for cost, cuts in found if cost <= lowest + 1e-7)[1]


@pytest.mark.parametrize("seed", range(25))
def test_segments_are_the_cheapest_cutting(seed):
    draw = np.random.default_rng(seed)
    level = draw.integers(2, 9, 9) if seed % 2 else np.repeat(draw.integers(2, 9, 3), 3)
    months = [np.clip(draw.integers(-1, 2, draw.integers(1, 9)) + x, 1, 10).tolist() for x in level]
    if sum(map(len, months)) < 8:
        months[0] += [5] * 8
    got = best_segments(*[np.array([sum(r ** p for r in m) for m in months]) for p in (0, 1, 2)], least=4)
    assert tuple(i for i in range(1, 9) if got[i] != got[i - 1]) == cheapest(months, 4)


def test_planted_shift_and_flat_series(spark):
    """Made-up movies: one drops from 4.5 to 2 after 12 months, one never changes, one has too few ratings."""
    def rated(movie, user, month, value):
        return movie, user, value, f"{2000 + month // 12}-{month % 12 + 1:02d}-15 10:00:00"

    rows = [rated(1, u, m, 4.5 - (m >= 12) * 2.5 + (u % 3 - 1) * 0.5) for m in range(24) for u in range(9)]
    rows += [rated(2, u, m, 3.0) for m in range(24) for u in range(9)] + [rated(3, u, 0, 5.0) for u in range(19)]
    ratings = spark.createDataFrame(rows, "movie_id bigint, user_id bigint, rating float, at string").withColumn("timestamp", F.to_timestamp("at"))
    got = sorted(map(tuple, rating_segments(ratings.repartition(3)).select("movie_id", "segment", F.date_format("first_month", "yyyy-MM"),
                                                                           "n_ratings", "avg_rating", "change").collect()))
    assert got == [(1, 1, "2000-01", 108, 4.5, None), (1, 2, "2001-01", 108, 2.0, -2.5), (2, 1, "2000-01", 216, 3.0, None)]


def test_error_ranges_cover_what_resampled_users_give(spark):
    """Users differ in how wrong the model is for them, so rows of one user belong together."""
    draw = np.random.default_rng(8)
    wrong = draw.gamma(2.0, 0.5, 400)
    rows = [(u, int(m), 3.0, float(3 + draw.normal() * wrong[u])) for u in range(400) for m in draw.integers(0, 9, draw.integers(1, 30))]
    movies = spark.createDataFrame([(m, ["A", "B"] if m < 4 else ["A"]) for m in range(8)], "movie_id bigint, genres array<string>")
    scored = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, prediction float")
    got = {r.genre: r for r in error_by_genre(scored.repartition(5), movies).collect()}
    assert set(got) == {"", "A", "B"}
    for genre, last in (("", 9), ("A", 8), ("B", 4)):
        sums = np.zeros((400, 2))
        for u, m, r, p in rows:
            if m < last:
                sums[u] += 1, (np.float32(p) - r) ** 2
        sums = sums[sums[:, 0] > 0]
        picks = sums[draw.integers(0, len(sums), (4000, len(sums)))].sum(axis=1)
        low, high = np.quantile(np.sqrt(picks[:, 1] / picks[:, 0]), [0.025, 0.975])
        r = got[genre]
        assert (r.n_rows, r.n_users) == (sums[:, 0].sum(), len(sums))
        assert r.rmse == pytest.approx(math.sqrt(sums[:, 1].sum() / sums[:, 0].sum()))
        assert max(abs(r.rmse_low - low), abs(r.rmse_high - high)) < 0.15 * (high - low)
    few = error_by_genre(scored.where("user_id < 50"), movies).collect()
    assert all(r.rmse_low is None and r.rmse_high is None for r in few)
    assert error_by_genre(scored.where("false"), movies).count() == 0


def test_overall_error_is_the_held_out_error(spark, sf0001):
    whole = recommend.holdout_rmse(spark, sf0001).first()
    all_rows = model_error_by_genre(spark, sf0001).where("genre = ''").first()
    assert (all_rows.n_rows, all_rows.rmse) == (whole.scored_rows, pytest.approx(whole.rmse))
