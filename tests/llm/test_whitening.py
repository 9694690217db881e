"""Whitened vectors against numpy's own eigenvectors, and eigenvalue counts on matrices with known spectra."""

import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import queries, spectrum, whitening
from tidemark.sources.tables import read_table


def with_spectrum(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = (turn * np.asarray(values, float)) @ turn.T
    return (matrix + matrix.T) / 2


SPECTRA = {
    "apart": np.arange(1.0, 41),
    "equal": np.repeat([5.0, 3, 1], 6),
    "few": np.r_[np.arange(1.0, 6), np.zeros(20)],
    "one": [2.5],
    "wide": 10.0 ** -np.arange(10),
    "identity": np.ones(7),
}


@pytest.mark.parametrize("kind", SPECTRA)
def test_leading_eigenvalues(kind):
    wanted = np.sort(SPECTRA[kind])[::-1]
    matrix = with_spectrum(wanted)
    for shift in (0.5, 2.2, wanted[0] * 1.01):
        assert spectrum.count_above(matrix, shift) == (wanted > shift).sum()
    values, vectors = spectrum.leading(matrix, 12)
    wanted = wanted[wanted > 0][:12]
    assert len(values) == len(wanted) and np.allclose(values, wanted, rtol=1e-6, atol=1e-13 * wanted.sum())
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * wanted.sum())


def test_counts_of_indefinite_matrices():
    draw = np.random.default_rng(1)
    for size in (2, 3, 8, 30):
        matrix = draw.integers(-2, 3, (size, size)).astype(float)
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)
        assert spectrum.count_above(matrix, 1e-9) == (np.linalg.eigvalsh(matrix) > 1e-9).sum()


def check(rows, got, most=32):
    """``rows``: (vec_id, vector) of usable ones."""
    counted = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows], object).reshape(len(rows), -1)
    n, total = len(rows), counted.sum(axis=0)
    apart = n * counted - total
    deviations = sorted((i, int(d)) for (i, _), d in zip(rows, (apart**2).sum(axis=1), strict=True))
    matrix = np.cov(counted.astype(float).T, bias=True).reshape(counted.shape[1], -1)
    values = np.linalg.eigvalsh(matrix)[::-1]
    values = values[values > 1e-9 * values.sum()][:most]
    assert len(got) == n * len(values)
    by_component = {k: sorted((r.vec_id, r.deviation) for r in got if r.component == k + 1) for k in range(len(values))}
    assert all(v == deviations for v in by_component.values())
    for k, value in enumerate(values):
        own = [r for r in got if r.component == k + 1]
        assert np.allclose([r.explained for r in own], value / np.trace(matrix), rtol=1e-8)
        # Whitened values are the vectors' differences from the mean, along one direction at unit variance.
        assert abs(np.mean([r.whitened for r in own])) < 1e-8 and np.isclose(np.var([r.whitened for r in own]), 1)
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)


def test_sample_tables(spark):
    for sf in ("sf0.01", "odd"):
        rows = [(r.vec_id, r.embedding) for r in read_table(spark, data_dir(sf), "embeddings").collect()]
        rows = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
        check(rows, queries.whitened_embeddings(spark, data_dir(sf)).collect())


# Made up for the test: incomplete, infinite, too wide and repeated vectors, and one entry that never changes.
ODD = [(1, [1.0, 2.0, 0.5]), (2, [0.0, 1.5, 0.5]), (2, [0.0, 1.5, 0.5]), (3, [-7.25, 3.0, 0.5]), (4, None), (5, []), (6, [1.0, None, 2.0])]
ODD += [(7, [1.0, float("nan"), 2.0]), (8, [1.0, float("-inf"), 2.0]), (9, [1.0, 2.0, 3.0, 4.0]), (None, [4.0, 4.0, 0.5]), (10, [1e300, 0.0, 0.0])]


def test_odd_vectors(spark, tmp_path):
    def report(rows):
        folder = str(tmp_path / str(len(rows)))
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
        return queries.whitened_embeddings(spark, folder).collect()

    got = report(ODD)
    assert {r.n for r in got} == {5} and {r.component for r in got} == {1, 2} and len(got) == 10
    assert report([]) == [] and report(ODD[:1]) == [] and report(ODD[1:3]) == []


def test_directions_and_clashing_columns(spark):
    draw = np.random.default_rng(3)
    made = draw.standard_normal((300, 5)) * [9, 5, 3, 2, 1]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], "vec_id long, embedding array<double>, WHITENED string")
    fitted = whitening.fit(rows)
    got = np.array([r.whitened for r in whitening.whiten(rows, fitted).orderBy("vec_id").collect()])
    values, vectors = np.linalg.eigh(np.cov(np.floor(64 * made).T, bias=True))
    wanted = (np.floor(64 * made) - np.floor(64 * made).mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9) and np.allclose(got.T @ got / 300, np.eye(5), atol=1e-9)


def test_deviations_past_64_bits():
    counted = np.array([[10**6, 0], [0, 10**6]], np.int64)
    rows, sums = 10**6, np.array([5, 7])
    wanted = [(10**12 - 5) ** 2 + 49, 25 + (10**12 - 7) ** 2]
    assert whitening._deviations(counted, rows, sums) == wanted
