"""Scores along the principal axes of all eight ions."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from pmqc.catalog import ION_COLUMNS
from pmqc.operators import outliers
from pmqc.plans import common, detectors

KEY = ["stationcode", "time"]


def by_numpy(x):
    """(scores, axes used) of the rows of ``x``, from a singular value decomposition."""
    spread = x.std(axis=0)
    varies = x.max(axis=0) > x.min(axis=0)
    z = np.where(varies, (x - x.mean(axis=0)) / np.where(varies, spread, 1), 0)
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    used = s**2 > 1e-9 * max((s**2).max(), 1e-300)
    return len(x) * (u[:, used] ** 2).sum(axis=1), used.sum(), z


def points(spark, stations):
    rows = [(s, datetime(2023, 1, 1) + timedelta(hours=i), *map(float, row)) for s, x in stations.items() for i, row in enumerate(x)]
    return spark.createDataFrame(rows, ["stationcode", "time", *ION_COLUMNS])


def test_scores_equal_numpy_with_constant_and_collinear_ions(spark):
    rng = np.random.default_rng(3)
    plain = np.exp(rng.normal(size=(300, 8)))
    constant, collinear = plain.copy(), plain.copy()
    constant[:, 2] = 0.1
    collinear[:, 5] = 3 * collinear[:, 1] + 2 * collinear[:, 7] + 1
    stations = {1: plain, 2: constant, 3: collinear, 4: np.full((5, 8), 0.3), 5: plain[:1], 6: plain[:4]}
    got = outliers.principal_axis_scores(points(spark, stations), ION_COLUMNS).toPandas().sort_values(KEY)
    for station, x in stations.items():
        mine = got[got["stationcode"] == station]["score"].to_numpy()
        want, axes, _ = by_numpy(x)
        assert mine == pytest.approx(want, rel=1e-6, abs=1e-9) and len(mine) == len(x)
        assert mine.mean() == pytest.approx(axes, abs=1e-6)
    assert [axes for _, axes, _ in map(by_numpy, stations.values())] == [8, 7, 7, 0, 0, 3]
    general = outliers.pca_scores(points(spark, stations), ION_COLUMNS).toPandas()
    assert set(general["stationcode"]) == {1, 2, 3, 4, 6}


def test_job_on_the_tables(spark, sf01):
    s = common.series(spark, sf01, species=ION_COLUMNS).dropna(subset=ION_COLUMNS).toPandas().sort_values(KEY)
    got = detectors.ion_profile_outliers(spark, sf01).toPandas().sort_values(KEY)
    assert got[KEY].to_numpy().tolist() == s[KEY].to_numpy().tolist() and len(got) > 100
    for station, mine in got.groupby("stationcode"):
        want, _, z = by_numpy(s[s["stationcode"] == station][ION_COLUMNS].to_numpy())
        assert mine["score"].to_numpy() == pytest.approx(want, rel=1e-6)
        assert mine["label"].tolist() == (want > np.quantile(want, 0.9) * (1 + 1e-9)).astype(int).tolist()
        assert mine["main_ion"].tolist() == [ION_COLUMNS[i] for i in np.abs(z).argmax(axis=1)]


def test_hours_without_spread_have_no_main_ion(spark, monkeypatch):
    monkeypatch.setattr(common, "series", lambda *args, **options: points(spark, {1: np.full((3, 8), 0.7)}))
    got = detectors.ion_profile_outliers(spark, "")
    assert {(r.score, r.label, r.main_ion) for r in got.collect()} == {(0.0, 0, None)} and got.count() == 3
