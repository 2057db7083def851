"""Whitened vectors against numpy's eigenvectors of the covariance."""

import numpy as np
import pytest

from parcelwise.llm import whitening

SCHEMA = "vec_id long, vector array<float>, label string"


def whitened(spark, rows, components=16):
    grid = whitening.to_grid("vector", 64, 1000)
    vectors = spark.createDataFrame(rows, SCHEMA).select("vec_id", grid.alias("vector"), "label")
    model = whitening.fit_whitening(vectors, components=components)
    return model, whitening.whiten(vectors, model).toPandas()


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(5)
    # made up: correlated entries, one component a thousand times stronger than the next, every third row a copy
    base = rng.normal(size=(90, 6)) @ np.diag([900, 1, 0.8, 0.5, 0.3, 0.2]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    entries = np.float32(np.vstack([base, base[::3], base[:1].repeat(40, 0)]))
    model, got = whitened(spark, [(i, v.tolist(), "x") for i, v in enumerate(entries)], components=5)

    whole = np.floor(entries.astype(float) * 64).astype(int) + 1000
    distinct = np.unique(whole, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = (whole - distinct.mean(axis=0)) @ axes[:, :5] / np.sqrt(variances[:5])
    values = got.sort_values(["id", "component"]).whitened.to_numpy().reshape(-1, 5)
    assert model.count == len(distinct)
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-8)
    assert np.allclose(sorted(got.explained.unique())[::-1], variances[:5] / variances.sum())
    assert model.identity_error < 1e-8
    apart = len(distinct) * whole.astype(object) - distinct.sum(axis=0)
    assert [int(d) for d in got[got.component == 1].sort_values("id").deviation] == list((apart ** 2).sum(axis=1))


def test_odd_vectors_give_no_row(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [3.0, 1.0], None), (4, None, "a"), (5, [], "a"),
            (6, [1.0, None], "a"), (7, [float("nan"), 1.0], "a"), (8, [float("inf"), 1.0], "a"), (9, [1.0], "a")]
    model, got = whitened(spark, rows)
    assert model.count == 2
    # two points lie on one line: the second direction is constant and gives no component
    assert sorted(got.id.fillna(-1)) == [-1, 1, 1]
    assert np.allclose(np.abs(got.whitened), 1)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [2.0, 3.0], "a"), (2, [2.0, 3.0], "a")]])
def test_nothing_to_whiten(spark, rows):
    assert whitened(spark, rows)[1].empty
