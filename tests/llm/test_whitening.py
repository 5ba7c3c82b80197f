"""Whitened embeddings against plain arithmetic with fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from starsales.llm.whitening import fit_whitening, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, x string, n long"


def table(spark, vectors):
    """Embeddings with columns of names that the operation uses itself."""
    return spark.createDataFrame([(i, v, "x", -1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up(count: int = 200, width: int = 6) -> list:
    chosen = random.Random(5)
    mixing = [[chosen.gauss(0, 1) for _ in range(width)] for _ in range(width)]
    rows = [[chosen.gauss(0, 3 / (k + 1)) for k in range(width)] for _ in range(count)]
    return [[sum(a * b for a, b in zip(row, line)) for line in mixing] for row in rows]


def whole(vector) -> tuple[int, ...]:
    return tuple(math.floor(256 * float(np.float32(c))) for c in vector)


def plain_fit(vectors) -> tuple[list[int], list[list[Fraction]], int]:
    """Sums, covariances and the number of the distinct vectors."""
    fit = sorted({whole(v) for v in vectors})
    n, width = len(fit), len(fit[0])
    sums = [sum(x[i] for x in fit) for i in range(width)]
    mean = [Fraction(s, n) for s in sums]
    return sums, [[sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in fit) / n for j in range(width)]
                  for i in range(width)], n


@pytest.mark.parametrize("scale", [1.0, 3e7], ids=["small", "squares beyond 64 bits"])
def test_components_equal_those_of_exact_covariances(spark, scale):
    vectors = [[c * scale for c in v] for v in made_up()]
    odd = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5]
    got = whiten(table(spark, vectors + vectors[:3] + [vectors[0]] * 40 + odd)).collect()
    sums, exact, n = plain_fit(vectors)
    covariance = np.array(exact, float)
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * (len(vectors) + 43)
    by_component = {k: {r["vec_id"]: r for r in got if r["component"] == k} for k in range(1, 5)}
    for k, rows in by_component.items():
        direction = directions[:, -k] / math.sqrt(values[-k])
        wanted = np.array([[float(x - Fraction(s, n)) for x, s in zip(whole(v), sums)] for v in vectors]) @ direction
        found = np.array([rows[i]["whitened"] for i in range(len(vectors))])
        assert np.allclose(found, wanted * np.sign(found @ wanted), rtol=1e-8, atol=1e-9)
        assert rows[0]["explained"] == pytest.approx(values[-k] / np.trace(covariance), rel=1e-9)
    for i, vector in enumerate(vectors):
        row = by_component[1][i]
        assert row["deviation"] == sum((n * x - s) ** 2 for x, s in zip(whole(vector), sums))
        assert row["n"] == n and row["identity_error"] < 1e-6


def test_covariances_are_exact_with_a_mean_far_from_zero(spark):
    vectors = [[4096.0 + (i % 7) / 256, -4096.0 + (i % 5) / 256] for i in range(35)]
    rows, width = whole_vectors(table(spark, vectors))
    found = fit_whitening(rows.select("x").distinct(), width)
    assert found.covariance.tolist() == [[float(c) for c in row] for row in plain_fit(vectors)[1]]


def test_vectors_that_do_not_differ(spark):
    got = whiten(table(spark, [[1.0, 2.0]] * 5)).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"]) for r in got] == [(1, 1, 0, None), (2, 1, 0, None)] * 5


def test_shorter_vectors_and_flat_directions(spark):
    got = whiten(table(spark, [[1.0], [1.0, 0.0], [3.0, 0.0]])).collect()
    assert {(r["n"], r["whitened"] is None) for r in got if r["component"] == 2} == {(2, True)}
    assert sorted(abs(r["whitened"]) for r in got if r["component"] == 1) == pytest.approx([1, 1, 1])


def test_no_rows(spark):
    assert whiten(table(spark, [[1.0]]).limit(0)).collect() == []
    assert whiten(table(spark, [None])).collect() == []
