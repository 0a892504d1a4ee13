"""Whitening against numpy's eigenvectors and exact whole-number sums."""

import math

import numpy as np
import pytest

from ledgerline.llm import queries, whitening

NAN, INF = float("nan"), float("inf")


def table(spark, vectors, path):
    rows = [(i, v, 1.0, "a") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation double, x string").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return queries.whitened_embeddings(spark, path).collect()


def test_components_match_numpy(spark, scratch_dir):
    random = np.random.default_rng(5)
    mixed = random.normal(size=(200, 20)) @ random.normal(size=(20, 20)) * 0.3 + 3
    vectors = [*mixed.astype("float32").tolist(), mixed[0].tolist(), mixed[0].tolist()]
    vectors += [None, [], [1.0] * 19 + [None], [NAN] * 20, [INF] + [0.0] * 19]
    found = table(spark, vectors, scratch_dir)
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors[:202]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    expected = (x - sums / n) @ components / np.sqrt(values)
    assert len(found) == 202 * 16 and n == 200
    signs = {}
    for row in found:
        i, k = row["vec_id"], row["component"] - 1
        assert row["n"] == n and row["deviation"] == sum(int(v) ** 2 for v in n * x[i] - sums)
        sign = signs.setdefault(k, 1 if row["whitened"] * expected[i, k] > 0 else -1)
        assert row["whitened"] == pytest.approx(sign * expected[i, k], abs=1e-8)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9) and row["identity_error"] < 1e-9


def test_few_dimensions_and_no_vectors(spark, scratch_dir):
    """Vectors on a line have one component, equal ones none; a table without valid vectors gives no rows."""
    assert {r["component"] for r in table(spark, [[1.0, 2.0], [2.0, 4.0], [4.0, 8.0]], f"{scratch_dir}/line")} == {1}
    assert table(spark, [[1.0, 2.0]] * 3, f"{scratch_dir}/point") == []
    assert table(spark, [None, [NAN]], f"{scratch_dir}/none") == []


def test_values_beyond_64_bits(spark):
    """Squared distances that 64 bits can't hold are null; huge entries count as the largest whole number."""
    rows = spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 1.0])], "vec_id long, embedding array<double>")
    vectors = whitening.fixed_point(rows)
    found = whitening.whiten(vectors, whitening.learn_whitening(vectors)).collect()
    assert len(found) == 3 and {r["deviation"] for r in found} == {None}


def test_cholesky_and_jacobi():
    random = np.random.default_rng(3)
    half = random.normal(size=(9, 5))
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, half @ half.T)
    values, vectors = whitening.jacobi_components(factor)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13) and np.allclose((vectors * values) @ vectors.T, half @ half.T)
