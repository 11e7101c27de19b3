"""Whitening against eigenvectors of the whole covariance matrix."""

import os

import numpy as np
import pytest

from clickmill.llm.whitening import apply_whitening, fit_whitening, identity_error, pack_vectors, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def check(rows, numbers, sums):
    """Rows (vec_id, component, n, deviation, whitened, explained, error) against plain numpy."""
    count = len(numbers)
    x = np.array([numbers[key] for key in sorted(numbers)], np.int64)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    values, vectors = values[::-1], vectors[:, ::-1]
    places = {key: n for n, key in enumerate(sorted(numbers))}
    wanted = min(32, x.shape[1])
    assert len(rows) == count * wanted
    found = np.zeros((count, wanted))
    for key, component, n, deviation, whitened, explained, error in rows:
        assert n == count and error <= 1e-4
        assert deviation == sum((n * int(entry) - int(total)) ** 2 for entry, total in zip(numbers[key], sums))
        assert abs(explained / (values[component - 1] / values.sum()) - 1) < 1e-9
        found[places[key], component - 1] = whitened
    expected = centred @ vectors[:, :wanted] / np.sqrt(values[:wanted])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found - signs * expected).max() < 1e-7


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embeddings(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    vectors = {row.vec_id: row.embedding for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    numbers = {key: np.floor(64 * np.array(vector, float)).astype(np.int64) + 1_000_000 for key, vector in vectors.items()
               if vector and all(entry is not None and np.isfinite(entry) for entry in vector)}
    sums = np.sum(list(numbers.values()), axis=0)
    check([tuple(row) for row in whitened_embeddings(spark, folder).collect()], numbers, sums)


def test_equal_variances_and_directions_without_variance(spark):
    """Made-up vectors: three axes vary alike, one a little, one copies another, and one stands still."""
    corners = np.array([[a, b, c] for a in (-8, 8) for b in (-8, 8) for c in (-8, 8)], float)
    rows = [(n, [*map(float, corner), float((-1) ** (n // 8)), float(corner[0]), 5.0], "x")
            for n, corner in enumerate(np.tile(corners, (20, 1)))]
    rows += [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [], "x"),
             (904, [3e38] * 6, "x")]
    blocks = pack_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    for components in (2, 6):
        fitted = fit_whitening(blocks, components)
        assert fitted.rows == 160
        expected = np.array([2, 1, 1, 1 / 64])[:components] * 512**2
        assert len(fitted.variances) == len(expected)
        assert np.allclose(fitted.variances[:3], expected[:3])
        assert identity_error(blocks, fitted) < 1e-9
        assert apply_whitening(blocks, fitted).count() == 160


def test_small_tables(spark):
    assert fit_whitening(pack_vectors(spark.createDataFrame([], SCHEMA))) is None
    same = pack_vectors(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA))
    assert len(fit_whitening(same).variances) == 0
    with pytest.raises(ValueError):
        fit_whitening(pack_vectors(spark.createDataFrame([(1, [1.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)))
