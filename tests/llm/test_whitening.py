"""Whitened vectors against a plain fit over all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import joins, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, copies int"


def plain_fit(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Whitened rows, shares of variance and deviations."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    y = np.array(x, float) - np.array([s / n for s in sums])
    _, scale, directions = np.linalg.svd(y, full_matrices=False)
    return y @ directions.T / (scale / np.sqrt(n)), scale ** 2 / (scale ** 2).sum(), deviations


def test_whitened_rows(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 40)) * np.linspace(3, 0.3, 40)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150 + [[c + 1e-4 for c in vectors[1]]]
    odd = [None, [], [1.0] * 39, [None] + [1.0] * 39, [float("nan")] + [1.0] * 39, [float("inf")] * 40, [1e30] * 40]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], None, None)], SCHEMA)
    vectors.append(vectors[0])
    expected, shares, deviations = plain_fit(vectors)
    for share in (joins.SHARE, 3):  # frequent vectors joined apart, or hardly any
        monkeypatch.setattr(joins, "SHARE", share)
        rows = whitening.whiten(table.repartition(4)).collect()
        assert len(rows) == len(vectors) * 32 and {r.n for r in rows} == {len(vectors)}
        assert all(r.identity_error < 1e-9 for r in rows)
        found = np.zeros((len(vectors) - 1, 32))
        for r in rows:
            found[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == deviations[r.vec_id] and r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        signs = np.sign((found * expected[:-1, :32]).sum(axis=0))
        assert np.abs(found - expected[:-1, :32] * signs).max() < 1e-7


def test_distinct_vectors_as_weights(spark):
    vectors = [[0.0, 0.0], [1.0, 0.5], [0.25, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + [vectors[0]] * 9)], "vec_id long, embedding array<double>")
    expected, _, _ = plain_fit(vectors)
    rows = whitening.whiten(table, by_copies=False).collect()
    assert {r.n for r in rows} == {3} and len(rows) == 24
    for r in rows:
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id if r.vec_id < 3 else 0, r.component - 1]))


def test_few_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 0.0]) for i in range(3)], "vec_id long, embedding array<float>"))
    assert {(r.component, r.whitened is None) for r in line.collect()} == {(1, False), (2, True)}


def test_query_columns(spark, small):
    found = whitening.whitened_embeddings(spark, small)
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
                                  "whitened": "double", "explained": "double", "identity_error": "double"}
    assert found.where("deviation is null").count() == 0
