"""Whitened embeddings against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

pytest.importorskip("seiscut.llm")


def table(spark, vectors, more=""):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, embedding array<double>{more}").repartition(3)


def test_equals_plain_eigenvectors(spark):
    from seiscut.llm.whitening import whiten

    pick = np.random.default_rng(5)
    sound = (pick.standard_normal((60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 4).tolist()
    sound += [sound[0], sound[0]]  # repeated rows count each
    odd = [None, [None] * 6, [float("nan")] * 6, [1.0, float("inf"), 0.0, 0.0, 0.0, 0.0]]
    out = whiten(table(spark, sound + odd).withColumn("n", constant("clash")), components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array(sound)).astype(int) + 100_000
    n = len(x)
    z = x - x.sum(0) / n
    values, vectors = np.linalg.eigh(z.T @ z / n)
    expected = (z @ vectors[:, :-5:-1]) / np.sqrt(values[:-5:-1])
    got = out.whitened.to_numpy().reshape(n, 4)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.allclose(out.explained[:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert (out.deviation.to_numpy().reshape(n, 4) == ((n * x - x.sum(0)) ** 2).sum(1)[:, None]).all()
    assert set(out.n) == {n} and out.identity_error.max() < 1e-9
    assert list(out.vec_id.unique()) == list(range(n))


def constant(value):
    from pyspark.sql import functions as F

    return F.lit(value)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[3.0, 4.0]] * 5])
def test_without_variance_the_result_is_empty(spark, vectors):
    from seiscut.llm.whitening import whiten

    out = whiten(table(spark, vectors))
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert out.count() == 0


def test_short_and_huge_vectors(spark):
    from seiscut.llm.whitening import whiten

    out = whiten(table(spark, [[1.0], [1.0, 2.0], [5.0, 1.0], [1e300, 0.0]]))
    rows = out.where("component = 1").orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == [0, 1, 2, 3]
    assert rows[3]["deviation"] is None  # more than a long can hold
    assert abs(rows[3]["whitened"]) == pytest.approx(3**0.5)


def test_many_dimensions_need_restarts():
    from seiscut.llm.whitening import leading_components

    pick = np.random.default_rng(1)
    spread = pick.standard_normal((300, 900)) * np.linspace(1, 3, 300)[:, None]
    matrix = spread @ spread.T
    values, vectors = leading_components(lambda some: matrix @ some, 300, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[:-6:-1], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13)
