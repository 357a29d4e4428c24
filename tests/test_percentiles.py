"""Exact percentiles of large groups, and thresholds from monthly summaries."""

import tempfile
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pmqc.operators import percentiles
from pmqc.plans import common, thresholds
from tests.oracle import assert_same

SHARES = {"low": 0.05, "mid": 0.5, "most": 0.999, "top": 1.0}


def test_exact_quantiles_equal_sorted_values(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "RANGES", 8)  # several passes
    rng = np.random.default_rng(1)
    groups = {
        "far apart": np.exp(rng.normal(size=2000) * 12), "ties": rng.integers(-3, 4, 2001) / 4, "one": np.array([7.5]),
        "two": np.array([1.0, 2.0]), "close": 1 + rng.integers(0, 50, 999) * 2.0**-52, "equal": np.full(40, -2.0),
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("ties", None), ("none", None)]
    got = percentiles.exact_quantiles(spark.createDataFrame(rows, "g string, x double").repartition(7), "x", SHARES, ["g"]).collect()
    assert {r.g for r in got} == set(groups)
    for r in got:
        assert list(r)[1:] == pytest.approx([np.quantile(groups[r.g], q) for q in SHARES.values()], rel=1e-12)


def test_station_levels_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(thresholds.station_level_comparison(spark, folder), thresholds.STATION_LEVEL_COMPARISON_SQL, folder, rel=1e-9, key=["stationcode", "species"])


@pytest.mark.parametrize("q,months", [(0.95, 3), (0.5, 12), (0.99, 1)])
def test_thresholds_stay_within_their_error(spark, sf01, q, months):
    values = {}
    for r in common.series(spark, sf01, species=["pm25", "el_ca"]).collect():
        for species in ("pm25", "el_ca"):
            if r[species] is not None:
                values.setdefault((r.stationcode, species), []).append((f"{r.time:%Y%m}", r[species]))
    found = thresholds.seasonal_thresholds(spark, sf01, q, months).where(F.col("species").isin("pm25", "el_ca")).collect()
    want = {(*k, f"2023{m:02d}") for k, v in values.items() for m in range(1, 14 - months) if any(f"2023{m:02d}" <= month < f"2023{m + months:02d}" for month, _ in v)}
    assert {(r.stationcode, r.species, r.first_month) for r in found} == want and len(found) == len(want)
    for r in found:
        assert int(r.last_month) - int(r.first_month) == months - 1
        inside = sorted(x for month, x in values[r.stationcode, r.species] if r.first_month <= month <= r.last_month)
        assert r.n == len(inside) and r.threshold in inside
        assert bisect_left(inside, r.threshold) <= (q + 0.01) * r.n and bisect_right(inside, r.threshold) >= (q - 0.01) * r.n


def test_long_runs_over_new_year_from_stored_summaries(spark):
    start = datetime(2022, 11, 1)
    values = spark.range(24 * 200).select(F.lit(7).cast("bigint").alias("stationcode"), F.lit("pm25").alias("species"),
                                          (F.lit(start) + F.make_dt_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("time"), F.col("id").cast("double").alias("value"))
    folder = tempfile.mkdtemp(prefix="summaries-")
    percentiles.month_summaries(values, "value", thresholds.KEY).write.mode("overwrite").partitionBy("month").parquet(folder)
    got = thresholds.stored_thresholds(spark, folder, 0.9, 3, "202211", "202304").collect()
    assert sorted((r.first_month, r.last_month) for r in got) == [("202211", "202301"), ("202212", "202302"), ("202301", "202303"), ("202302", "202304")]
    for r in got:
        first = (datetime.strptime(r.first_month, "%Y%m") - start) // timedelta(hours=1)
        assert abs((r.threshold - first) / r.n - 0.9) < 0.01
