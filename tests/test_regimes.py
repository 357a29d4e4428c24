"""Clustering all rows of a table at once."""

import tempfile

import numpy as np
import pytest

from pmqc.operators.clusters import pooled_kmeans
from pmqc.plans import common, regimes

COLUMNS = ["x", "y", "z"]


def table(spark, x, parts=5):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, x double, y double, z double").repartition(parts)


def plain_total(x, k, starts=60):
    """The least total of squared distances that many plain runs reach."""
    rng, least = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            apart = ((x[:, None] - centres) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            centres = np.array([x[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
        least = min(least, apart.min(axis=1).sum())
    return least


def test_planted_clusters_whatever_the_order(spark):
    rng = np.random.default_rng(2)
    sizes = [900, 400, 200, 90, 40, 15]
    centres = rng.permutation(np.array([(a, b, c) for a in (0, 9) for b in (0, 9) for c in (0, 9)]))[:6]
    truth = np.repeat(np.arange(6), sizes)
    x = centres[truth] + rng.normal(size=(len(truth), 3)) * 0.3
    results = []
    for order in (np.arange(len(x)), np.argsort(x[:, 0]), rng.permutation(len(x))):
        rows, means, n = pooled_kmeans(table(spark, x[order], 1 + len(results) * 3).checkpoint(), COLUMNS, 6)
        got = {r.id: r for r in rows.collect()}
        assert [got[i].cluster - 1 for i in range(len(x))] == truth[order].tolist() and n.tolist() == sizes
        assert got[0].distance == pytest.approx(np.linalg.norm(x[order[0]] - means[truth[order[0]]]))
        results.append(means)
    assert np.allclose(results[0], results[1]) and np.allclose(results[0], results[2])


def test_few_different_points_and_none(spark):
    x = np.array([[0, 0, 1]] * 5 + [[0, 1, 0]] * 7 + [[1e-9, 1, 0]] * 2)
    rows, _, sizes = pooled_kmeans(table(spark, x), COLUMNS, 4)
    got = [r.cluster for r in rows.orderBy("id").collect()]
    assert got == [2] * 5 + [1] * 7 + [3] * 2 and sizes.tolist() == [7, 5, 2]
    assert {r.distance for r in rows.collect()} == {0.0}
    rows, means, _ = pooled_kmeans(table(spark, x).limit(0), COLUMNS, 4)
    assert rows.count() == 0 and len(means) == 0


def test_regimes_of_the_network(spark, sf01):
    out = tempfile.mkdtemp(prefix="regimes-")
    got = regimes.composition_regimes(spark, sf01, report_dir=out).toPandas().set_index(["stationcode", "time"])
    again = regimes.composition_regimes(spark, sf01).toPandas().set_index(["stationcode", "time"])
    hours = common.series(spark, sf01, species=regimes.PARTS).dropna(subset=regimes.PARTS).toPandas().set_index(["stationcode", "time"])
    x = hours.div(hours.sum(axis=1), axis=0)
    got, again = got.loc[x.index], again.loc[x.index]
    assert len(got) == len(x) > 100 and (got["regime"] == again["regime"]).all()
    x, regime = x.to_numpy(), got["regime"].to_numpy()
    means = np.array([x[regime == i].mean(axis=0) for i in range(1, 9)])
    apart = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    own = apart[np.arange(len(x)), regime - 1]
    assert got["distance"].to_numpy() == pytest.approx(own, abs=1e-5)
    assert (apart.min(axis=1) < own - 1e-9).mean() <= 0.01 and (own**2).sum() <= 1.05 * plain_total(x, 8)
    report = spark.read.csv(out, header=True, inferSchema=True).orderBy("regime").collect()
    assert [r.hours for r in report] == np.bincount(regime)[1:].tolist() == sorted(np.bincount(regime)[1:], reverse=True)
