"""Fits with many predictors, and the jobs that use them."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from pmqc.catalog import ION_COLUMNS
from pmqc.operators import least_squares
from pmqc.plans import common, predictions

START = datetime(2023, 1, 1)


def plain_fit(x, y):
    """Intercept and slopes, or None if the rows don't determine them."""
    x = np.column_stack([np.ones(len(x)), x])
    scale = np.sqrt((x**2).sum(axis=0))
    if len(x) == 0 or not scale.all():
        return None
    found, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=1e-11)
    return found / scale if rank == x.shape[1] else None


def test_nearly_collinear_columns_per_group_and_pooled(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=4000) + 50
    x = np.column_stack([a, a + rng.normal(size=4000) * 1e-6, rng.normal(size=4000)])
    y = 1 + x @ [2.0, -3.0, 0.5] + rng.normal(size=4000) * 1e-7
    rows = [(i % 3, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y, strict=True))] + [(0, None, 1.0, 1.0, 1.0), (7, 1.0, 2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double").repartition(9)
    pooled = least_squares.fit_columns(df.where("g < 3"), "y", ["a", "b", "c"], []).first()[0]
    assert pooled == pytest.approx(plain_fit(x, y), rel=1e-4) and pooled[1] == pytest.approx(2, abs=0.01)
    got = {r.g: r.coefficients for r in least_squares.fit_columns(df, "y", ["a", "b", "c"], ["g"]).collect()}
    assert set(got) == {0, 1, 2}
    for g, found in got.items():
        assert found == pytest.approx(plain_fit(x[g::3], y[g::3]), rel=1e-4)


def filled_by_hand(hours):
    whole = np.array([h for h in hours if None not in h], dtype=float).reshape(-1, 8)
    out = []
    for h in hours:
        has = [i for i in range(8) if h[i] is not None]
        row = list(h)
        for i in set(range(8)) - set(has):
            fit = plain_fit(whole[:, has], whole[:, i])
            value = None if fit is None else np.rint((fit[0] + fit[1:] @ [h[j] for j in has]) * 1000) / 1000
            row[i] = value if value is not None and value > 0 else None
        out.append(row)
    return out


def close(got, want):
    """Equal but for one unit of the last decimal, where a half can be rounded either way."""
    return all(a is b is None or (a is not None and b is not None and abs(a - b) < 0.00101) for a, b in zip(got, want, strict=True))


def test_gaps_are_filled_from_the_ions_of_the_hour(spark):
    rng = np.random.default_rng(6)
    stations = {}
    for station, (n, constant) in {1: (200, False), 2: (200, True), 3: (5, False)}.items():
        base = np.exp(rng.normal(size=(n, 8)))
        base[:, 1:4] += base[:, :1] * [1.0, 2.0, 0.5]
        if constant:
            base[:, 6] = 0.25
        hours = [[round(float(v), 3) for v in row] for row in base]
        for i, row in enumerate(hours):
            if i % 3 == 0:
                for j in rng.choice(8, rng.integers(1, 9), replace=False):
                    row[j] = None
        stations[station] = hours
    rows = [(s, START + timedelta(hours=i), *h) for s, hours in stations.items() for i, h in enumerate(hours)]
    schema = "stationcode long, time timestamp_ntz, " + ", ".join(f"{c} double" for c in ION_COLUMNS)
    got = {(r.stationcode, r.time): r for r in predictions.fill_ion_gaps(spark.createDataFrame(rows, schema)).collect()}
    for station, hours in stations.items():
        for i, (before, want) in enumerate(zip(hours, filled_by_hand(hours), strict=True)):
            r = got.pop((station, START + timedelta(hours=i)), None)
            assert (r is None) == (before == [None] * 8)
            if r is not None:
                assert close([r[c] for c in ION_COLUMNS], want), (station, before, want, r)
                assert r.n_filled == sum(r[c] is not None for c in ION_COLUMNS) - sum(v is not None for v in before)
    assert not got


def forecast_by_hand(hours, ahead=6, train=0.8):
    """{time: (measured, forecast, unchanged)} of one station's {time: [pm25, ions...]}."""
    later = timedelta(hours=ahead)
    pairs = [(t, v, hours[t + later][0]) for t, v in sorted(hours.items()) if None not in v and t + later in hours and hours[t + later][0] is not None]
    known = pairs[: int(train * len(pairs))]
    fit = plain_fit(np.array([v for _, v, _ in known]).reshape(-1, 9), np.array([y for *_, y in known])) if known else None
    if fit is None:
        return {}
    return {t + later: (y, fit[0] + fit[1:] @ v, v[0]) for t, v, y in pairs[len(known) :] if t >= known[-1][0] + later}


def test_forecasts_equal_plain_fits(spark, sf01):
    columns = ["pm25", *ION_COLUMNS]
    stations = {}
    for r in common.series(spark, sf01, species=columns).collect():
        stations.setdefault(r.stationcode, {})[r.time] = [r[c] for c in columns]
    want = {(s, t): v for s, hours in stations.items() for t, v in forecast_by_hand(hours).items()}
    got = {(r.stationcode, r.time): (r.pm25, r.forecast, r.unchanged) for r in predictions.pm25_forecast(spark, sf01).collect()}
    assert set(got) == set(want) and len(got) > 20
    assert all(got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6) for k in want)


def test_gap_filling_of_the_tables(spark, sf01):
    hours = {}
    for r in common.series(spark, sf01, species=ION_COLUMNS).collect():
        if any(r[c] is not None for c in ION_COLUMNS):
            hours.setdefault(r.stationcode, []).append((r.time, [r[c] for c in ION_COLUMNS]))
    got = {(r.stationcode, r.time): [r[c] for c in ION_COLUMNS] for r in predictions.ion_gap_filling(spark, sf01).collect()}
    for station, rows in hours.items():
        for (time, _), want in zip(rows, filled_by_hand([v for _, v in rows]), strict=True):
            assert close(got.pop((station, time)), want)
    assert not got
