"""Whitening on small made-up vectors, against plain double-precision and exact arithmetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillbook.llm import whitening
from tillbook.llm.whitening import eigenvectors, fixed_point, identity_error, whiten


def vectors(spark, rows):
    """A clashing column name rides along."""
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in enumerate(rows)],
                                 "id long, v array<double>, vector string").repartition(3)


def test_whitened_rows_equal_a_plain_computation(spark):
    pick = np.random.default_rng(1)
    good = (pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6))).tolist()
    good += good[:5]
    odd = [None, [], [1.0, None, 0, 0, 0, 0], [math.inf, 0, 0, 0, 0, 0], [math.nan, 0, 0, 0, 0, 0], [1.0, 2.0]]
    rows = vectors(spark, good + odd).withColumn("steps", fixed_point(F.col("v"), 1024, 100_000))
    model = whitening.fit(rows, "steps", components=3)
    found = {r.id: r for r in rows.select("id", "vector", whiten(F.col("steps"), model).alias("w")).collect()}

    steps = np.floor(np.array(good) * 1024).astype(int) + 100_000
    n = len(steps)
    centred = steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :3]
    got = np.array([found[k].w.whitened for k in range(n)])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    away = n * steps.astype(object) - steps.sum(axis=0).astype(object)
    assert [int(found[k].w.deviation) for k in range(n)] == (away * away).sum(axis=1).tolist()
    assert all(found[n + k].w.whitened is None and found[n + k].w.deviation is None for k in range(len(odd)))
    assert model.count == n and math.isclose(model.total_variance, values.sum(), rel_tol=1e-12)
    assert identity_error(rows, "steps", model) < 1e-10


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = vectors(spark, [[3e6, 1], [-3e6, 2], [5e6, 4]]).withColumn("steps", fixed_point(F.col("v"), 1024))
    found = rows.select("id", whiten(F.col("steps"), whitening.fit(rows, "steps")).alias("w")).collect()
    steps = np.array([[3e6, 1], [-3e6, 2], [5e6, 4]]).astype(int).astype(object) * 1024
    away = 3 * steps - steps.sum(axis=0)
    assert {r.id: int(r.w.deviation) for r in found} == dict(enumerate((away * away).sum(axis=1)))


def test_tables_without_variance_or_rows(spark):
    rows = vectors(spark, [[1.0, 2.0]] * 3 + [None]).withColumn("steps", fixed_point(F.col("v"), 1024))
    model = whitening.fit(rows, "steps")
    found = {r.id: r.w for r in rows.select("id", whiten(F.col("steps"), model).alias("w")).collect()}
    assert found[0].whitened == [None, None] and found[0].deviation == 0 and found[3].whitened is None
    assert identity_error(rows, "steps", model) == 0
    assert whitening.fit(rows.where("id = 3"), "steps") is None and whitening.fit(rows.limit(0), "steps") is None


def test_eigenvectors_of_clustered_eigenvalues():
    pick = np.random.default_rng(2)
    turn = np.linalg.qr(pick.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        turn = turn + turn @ (np.eye(40) - turn.T @ turn) / 2
    planted = np.linspace(1, 2, 40).astype(np.longdouble)
    planted[10:14] = 1.5 + np.arange(4) * np.longdouble(1e-9)
    planted[20:23] = planted[20]
    matrix = (turn * planted) @ turn.T
    values, axes = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(values - np.sort(planted)[::-1]).max() < 1e-17
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-17
    assert np.abs(matrix @ axes - axes * values).max() < 1e-17
    for k in (10, 11, 12, 13):  # a billionth apart, and yet told apart
        assert np.abs(turn[:, k] @ axes).max() > 1 - 1e-15
