"""Whitening against a plain eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from basketry.llm import whitening


def _spread(rows, dimensions, seed=0):
    return np.random.default_rng(seed).integers(-500, 500, (rows, dimensions)) + whitening.OFFSET


@pytest.mark.parametrize(("rows", "dimensions"), [(4, 1), (3, 5), (40, 8), (300, 24)])
def test_spectra_join_to_that_of_all_vectors(rows, dimensions):
    block = _spread(rows, dimensions)
    block[:, -1] = block[:, 0]  # no variance of its own
    block[rows // 2 :] = block[0] if rows == 40 else block[rows // 2 :]
    found = whitening.Spectrum.of(block[: rows // 2]).joined(whitening.Spectrum.of(block[rows // 2 :]))
    scatter = np.atleast_2d(np.cov(block.T, bias=True)) * rows
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(dimensions), atol=1e-12)
    assert found.n == rows and (found.sums == block.sum(0)).all()


def test_whitened_vectors_match_numpy(spark):
    entries = np.random.default_rng(1).normal(0, 0.1, (200, 6)) * np.arange(1, 7)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(entries)]
    frame = spark.createDataFrame(rows, "id long, `some.vector` array<double>, x string").repartition(20)
    vectors = whitening.on_grid(frame.withColumnRenamed("some.vector", "v"), "id", "v")
    model = whitening.fit_whitening(vectors, 3)
    found = {r.id: r for r in whitening.whiten(vectors, model).collect()}
    whole = (np.floor(entries * 1024) + whitening.OFFSET).astype(int)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([found[i].whitened for i in range(200)])
    assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)
    assert [int(found[i].deviation) for i in range(200)] == ((200 * whole - whole.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(model.explained, values[:-4:-1] / values.sum())
    assert whitening.identity_error(vectors, model) < 1e-9


def test_odd_vectors(spark):
    odd = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 5.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (8, [])]
    vectors = whitening.on_grid(spark.createDataFrame(odd, "id long, v array<double>"), "id", "v")
    model = whitening.fit_whitening(vectors)
    assert sorted((r.id or 0, len(r.whitened)) for r in whitening.whiten(vectors, model).collect()) == [(0, 1), (1, 1), (1, 1)]
    same = vectors.where("id = 1")
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[], []]
    assert whitening.fit_whitening(vectors.limit(0)) is None


def test_large_deviations_stay_exact():
    model = whitening.Whitening(10**10, np.array([10**15]), np.zeros((0, 1)), np.zeros(0))
    assert model.deviations(np.array([[100_500]])) == [(5 * 10**12) ** 2]


def test_no_embeddings_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
