"""Whole months from readings to hourly files to station series."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pmqc.plans import months
from pmqc.sources import writers
from pmqc.sources.tables import read_readings
from tests.oracle import assert_same

SCHEMA = "lst timestamp_ntz, stationcode string, parameterid int, value double, qccode int"


def readings(spark, *rows):
    return spark.createDataFrame([(datetime(2023, month, 1, hour), code, 24, value, qc) for month, hour, code, value, qc in rows], SCHEMA)


@pytest.fixture
def positions(spark):
    return spark.createDataFrame([(7, 99.12345, 20.0)], "stationcode long, longitude double, latitude double")


def rows(df):
    return {(r.stationcode, r.time): r.pm25 for r in df.collect()}


def series_files(out):
    return {s: [f for f in os.listdir(f"{out}/series/{s}") if f.endswith(".csv")] for s in os.listdir(f"{out}/series") if s.startswith("station=")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_two_months_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = months.monthly_extraction_run(spark, data_dir, ["202302", "202311"])
    assert got.count() > 0
    sql = f"SELECT * FROM ({months.MONTHLY_EXTRACTION_SQL}) WHERE month(time) IN (2, 11)"
    assert_same(got, sql, data_dir, key=["stationcode", "time"])


def test_a_rerun_replaces_its_months_only(spark, positions):
    out = tempfile.mkdtemp(prefix="months-")
    run = lambda which, *r: rows(months.extract_months(readings(spark, *r), positions, which, out))
    first = run(["202301", "202302"], (1, 5, "7", 1.0, 0), (2, 5, " 7 ", 2.0, 0), (2, 5, "8", 3.0, 4), (2, 6, "9", 4.0, 0))
    assert len(first) == 744 + 3 * 672 and first[7, datetime(2023, 2, 1, 5)] == 2 and first[8, datetime(2023, 2, 1, 5)] is None
    again = run(["202302"], (1, 5, "7", 9.0, 0), (2, 5, "7", 2.5, 0), (2, 5, "8", 3.0, 0))
    assert len(again) == 2 * 672 and again[7, datetime(2023, 2, 1, 5)] == 2.5 and again[8, datetime(2023, 2, 1, 5)] == 3
    whole = rows(writers.read_station_series(spark, f"{out}/series"))
    assert len(whole) == 744 + 2 * 672 and whole[7, datetime(2023, 1, 1, 5)] == 1
    assert {len(f) for f in series_files(out).values()} == {1}
    with open(f"{out}/series/station=7/{series_files(out)['station=7'][0]}") as f:
        lines = [line for line in f.read().split("\n") if line]
    assert lines == sorted(lines) and lines[0].startswith("2023-01-01:00,7,99.123,20.0,-999.0,-999.0,")
    assert run(["202302"]) == {}  # nobody reports any more
    assert {t.month for _, t in rows(writers.read_station_series(spark, f"{out}/series"))} == {1}
    assert {t.month for _, t in rows(writers.read_hourly_snapshots(spark, f"{out}/hours"))} == {1}


def test_a_failed_run_leaves_the_old_files_whole(spark, positions, monkeypatch):
    out = tempfile.mkdtemp(prefix="months-")
    months.extract_months(readings(spark, (1, 5, "7", 1.0, 0), (1, 6, "7", 2.0, 0)), positions, ["202301"], out)
    before = [rows(writers.read_hourly_snapshots(spark, f"{out}/hours")), rows(writers.read_station_series(spark, f"{out}/series"))]
    whole_month = months.month_rows

    def cut(*args):  # most hours are written by the time this one fails
        bad = F.when(F.col("time") == F.lit(datetime(2023, 1, 31, 23)), F.raise_error(F.lit("disk full")).cast("double")).otherwise(9.0)
        return whole_month(*args).withColumn("pm25", bad)

    monkeypatch.setattr(months, "month_rows", cut)
    with pytest.raises(PySparkException, match="disk full"):
        months.extract_months(readings(spark, (1, 5, "7", 3.0, 0)), positions, ["202301"], out)
    assert before == [rows(writers.read_hourly_snapshots(spark, f"{out}/hours")), rows(writers.read_station_series(spark, f"{out}/series"))]


def test_reporting_stations_of_real_readings(spark, sf001):
    found = months.ops.reporting_stations(read_readings(spark, sf001), ["202301"])
    assert {r.month for r in found.collect()} == {"202301"} and found.count() == found.distinct().count() > 0
