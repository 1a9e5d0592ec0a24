"""Whitening against whole-matrix computations; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from logweave.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitening string"


def turned(eigenvalues: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2))[0]
    return (basis * eigenvalues) @ basis.T, basis


@pytest.mark.parametrize("eigenvalues", [
    np.arange(30.0, 0, -1),
    np.concatenate([[5, 5 - 1e-9, 5 - 2e-9], np.linspace(3, 1, 10), np.full(4, 0.5)]),  # close and equal ones
    np.array([1e6, 1.0, 1e-3, 0.0]),
])
def test_refinement_reaches_double_precision(eigenvalues):
    matrix, _ = turned(eigenvalues)
    matrix = (matrix + matrix.T) / 2
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    values, vectors = whitening.refined(matrix, rough)
    assert np.abs(values - eigenvalues).max() < 1e-14 * eigenvalues.max() * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * eigenvalues.max() * len(values)
    assert np.abs(matrix @ rough - rough * values).max() > 1e-12 * eigenvalues.max()


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 11, "x"), (902, [float("nan")] + [1.0] * 11, "x"),
           (903, [float("-inf")] + [1.0] * 11, "x"), (904, [1.0] * 3, "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + rows[:5] + odd, SCHEMA).repartition(4)
    fitted = whitening.fit(table)
    got = whitening.whitened(table, fitted, components=8, result="whitening").collect()

    x = np.floor(1024 * np.concatenate([vectors, vectors[:5]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = ((x - sums / n) @ basis[:, ::-1])[:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == n == fitted.n and list(fitted.sums) == list(sums)
    for row in got:
        assert row["whitening"]["deviation"] == int(((n * x[row["vec_id"]] - sums) ** 2).sum())
        assert np.abs(np.abs(row["whitening"]["whitened"]) - np.abs(plain[row["vec_id"]])).max() < 1e-9
    assert whitening.identity_error(table, fitted) < 1e-10


def test_few_or_equal_or_huge_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert whitening.fit(nothing) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert [r["whitening"]["whitened"] for r in whitening.whitened(same, whitening.fit(same)).collect()] == [[0, 0]] * 2
    huge = spark.createDataFrame([(1, [1e30, 2.0], "x"), (2, [-1e30, 2.0], "x")], SCHEMA)
    got = [r["whitening"] for r in whitening.whitened(huge, whitening.fit(huge)).collect()]
    assert [g["deviation"] for g in got] == [None, None] and abs(abs(got[0]["whitened"][0]) - 1) < 1e-9


def test_report_gives_eight_components_a_vector(spark, sf001):
    rows = whitening.whitening_report(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert len(rows) == 8 * n and {r["component"] for r in rows} == set(range(1, 9))
    assert all(r["n"] == n and r["identity_error"] < 1e-9 and 0 < r["explained"] < 1 for r in rows)
