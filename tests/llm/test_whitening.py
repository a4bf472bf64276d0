"""Whitening and its eigenvalue solver against plain linear algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest
from orderlake.llm.eigen import leading_eigenpairs
from orderlake.llm.whitening import whitened_embeddings


@pytest.mark.parametrize("name", ["spread", "repeated", "diagonal", "low rank", "one", "close"])
def test_eigenpairs_solve_the_matrix(name):
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.standard_normal((40, 40)))[0]
    matrix = {
        "spread": turn @ np.diag(np.geomspace(1e-6, 1e6, 40)) @ turn.T,
        "repeated": turn @ np.diag([7.0] * 12 + [3.0] * 12 + [1.0] * 16) @ turn.T,
        "diagonal": np.diag([2.0] * 20 + [5.0] * 20),
        "low rank": turn[:, :3] @ turn[:, :3].T,
        "one": np.array([[4.0]]),
        "close": turn @ np.diag(1 + 1e-9 * np.arange(40)) @ turn.T,
    }[name]
    values, vectors = leading_eigenpairs(matrix, 32)
    size = np.abs(matrix).max()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=0, atol=1e-13 * len(matrix) * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * len(matrix) * size


def _table(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").write.parquet(f"{folder}/embeddings.parquet")


def test_whitened_embeddings_equal_a_dense_computation(spark, scratch):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.4, 0.1]).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (902, [math.nan] * 6, "x"), (903, [math.inf] * 6, "x"),
             (904, [1.0], "x"), (None, vectors[3].tolist(), None), (5, vectors[5].tolist(), "again")]
    _table(spark, scratch, rows)
    found = whitened_embeddings(spark, scratch).toPandas()

    x = np.floor(64 * np.vstack([vectors, vectors[[3, 5]]]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1]
    assert len(found) == n * 6 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component, rows_of in found[found["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).groupby("component"):
        own = rows_of.sort_values("vec_id")["whitened"].to_numpy()
        want = expected[:300, component - 1]
        assert np.allclose(own * np.sign(own @ want), want, atol=1e-8)
        assert rows_of["explained"].iloc[0] == pytest.approx(values[::-1][component - 1] / values.sum(), rel=1e-9)
    first = found[(found["vec_id"] == 0) & (found["component"] == 1)]["deviation"].iloc[0]
    assert first == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[0], sums))


def test_nothing_to_whiten(spark, scratch):
    _table(spark, f"{scratch}/none", [])
    _table(spark, f"{scratch}/alike", [(k, [1.0, 2.0], None) for k in range(5)])
    assert whitened_embeddings(spark, f"{scratch}/none").count() == 0
    assert whitened_embeddings(spark, f"{scratch}/alike").count() == 0
