"""Whitened components against a direct solution."""

import math

import numpy as np
import pytest

from reelstream.llm.whitening import whitened, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, `key` string"


def direct(vectors, wanted=8):
    x = np.floor(np.asarray(vectors, dtype=np.float32).astype(np.float64) * 1024).astype(np.int64) + 100_000
    scaled = len(x) * x - x.sum(axis=0)
    centred = scaled / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    return (scaled ** 2).sum(axis=1), centred @ axes / np.sqrt(values), values / centred.var(axis=0).sum()


@pytest.mark.parametrize("dims", [3, 8, 60])
def test_equals_a_direct_solution(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = (rng.standard_normal((700, dims)) * np.linspace(1, 2, dims) + 5).astype(np.float32)
    vectors[:200] = vectors[0]
    odd = [None, [], [1.0] * (dims - 1) + [None], [1.0] * (dims - 1) + [math.nan], [math.inf] * dims, [1.0] * (dims + 1)]
    rows = [(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)] + [(-1 - i, v, None, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in whitened(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    deviation, white, explained = direct(vectors)
    assert set(got) == set(range(700)) and {r.n for r in got.values()} == {700}
    assert [got[i].deviation for i in range(700)] == deviation.tolist()
    found = np.array([got[i].whitened for i in range(700)])
    found *= np.sign((found * white).sum(axis=0))
    np.testing.assert_allclose(found, white, atol=1e-8)
    np.testing.assert_allclose(got[0].explained, explained, rtol=1e-9)
    assert got[0].identity_error < 1e-9
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(min(8, dims)), atol=1e-9)


def test_components_without_variance_are_null(spark):
    """Ten copies of one vector, then vectors on a line."""
    same = spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(10)], SCHEMA)
    assert {(r.deviation, tuple(r.whitened), tuple(r.explained)) for r in whitened(same).collect()} == {(0, (None, None), (0.0, 0.0))}
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "", "") for i in range(9)], SCHEMA)
    for r in whitened(line).collect():
        assert abs(abs(r.whitened[0]) - abs(r.vec_id - 4) / math.sqrt(60 / 9)) < 1e-9
        assert r.whitened[1:] == [None, None]


def test_empty_table(spark, sf0001, tmp_path):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    spark.read.parquet(f"{sf0001}/embeddings.parquet").where("false").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
