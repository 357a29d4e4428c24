"""The pooled support-vector fit against the same minimisation on one array."""

import numpy as np

from pmqc.operators import pooled_svm
from pmqc.plans.classifiers import pooled_carbon_classifier

SCHEMA = "a double, b double, label int, prediction string"


def ring(n, seed):
    """Points inside a ring are 0, those outside are 1; no straight line parts them."""
    x = np.random.default_rng(seed).normal(size=(n, 2))
    return x, (np.hypot(*x.T) > 1.2).astype(int)


def table(spark, x, y):
    return spark.createDataFrame([(float(a), float(b), int(c), "clash") for (a, b), c in zip(x, y, strict=True)], SCHEMA)


def gradient(model, x, y, cost):
    phi, side, w = model.lift(x), np.where(y == 1, 1.0, -1.0), model.weights
    slack = np.maximum(0.0, 1.0 - side * (phi @ w))
    return np.append(w[:-1], 1e-6 * w[-1]) - 2 * cost * phi.T @ (side * slack)


def test_fit_is_the_minimum_for_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(pooled_svm, "FAN_IN", 2)
    x, y = ring(600, 1)
    odd = spark.createDataFrame([(None, 1.0, 1, ""), (float("nan"), 1.0, 0, ""), (1.0, 1.0, None, ""), (1.0, 1.0, 5, "")], SCHEMA)
    few = pooled_svm.fit(table(spark, x, y).coalesce(1), ["a", "b"], dims=40)
    many = pooled_svm.fit(table(spark, x, y).unionByName(odd).repartition(5), ["a", "b"], dims=40)
    assert np.abs(gradient(few, x, y, 10.0)).max() < 1e-3
    assert np.allclose(few.weights, many.weights, atol=1e-5)
    new, truth = ring(500, 2)
    got = few.predict(table(spark, new, truth)).collect()
    assert np.mean([r.prediction == r.label for r in got]) > 0.93
    assert [r.prediction for r in few.predict(odd).collect()][:2] == [None, None]


def test_without_rows_or_with_one_label(spark):
    x, y = ring(20, 3)
    rows = table(spark, x, y)
    assert {r.prediction for r in pooled_svm.fit(rows.limit(0), ["a", "b"]).predict(rows).collect()} == {0}
    assert {r.prediction for r in pooled_svm.fit(rows.where("label = 1"), ["a", "b"]).predict(rows.where("label = 1")).collect()} == {1}


def test_relearns_the_carbon_rules(spark, sf001):
    got = pooled_carbon_classifier(spark, sf001)
    assert got.columns == ["stationcode", "time", "label", "prediction", "in_test"]
    held_out = [r.label == r.prediction for r in got.collect() if r.in_test]
    assert np.mean(held_out) > 0.9
