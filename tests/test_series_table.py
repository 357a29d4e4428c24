"""The kept station-hour series and its monthly refresh."""

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pmqc.operators.series import station_hour_series
from pmqc.plans import common, pm, profiles
from pmqc.sources import series_table

SCHEMA = "lst timestamp_ntz, stationcode string, parameterid int, value double, qccode int"


def new_table(spark, buckets=4):
    name, path = f"series_{uuid.uuid4().hex}", f"{tempfile.mkdtemp(prefix='series-table-')}/new"
    series_table.open_series_table(spark, name, path, buckets)
    return name, path


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def months_written(path):
    return {m: sorted(os.listdir(f"{path}/{m}")) for m in os.listdir(path) if m.startswith("month=")}


def test_refresh_rewrites_changed_months_and_reports_values(spark):
    stations = spark.createDataFrame([(7,)], "stationcode long")
    rows = lambda *r: spark.createDataFrame([(datetime(2023, m, 1, h), "7", p, v, 0) for m, h, p, v in r], SCHEMA)
    name, path = new_table(spark)
    first = rows((1, 1, 24, 1.0), (2, 1, 24, 2.0), (2, 2, 24, 3.0), (3, 1, 24, 4.0))
    assert series_table.refresh_series_table(first, stations, name).count() == 4
    before = months_written(path)
    again = rows((1, 1, 24, 1.0), (1, 1, 24, 1.0), (2, 1, 24, 2.5), (2, 3, 23, 6.0), (3, 1, 24, 9.0))
    changes = series_table.refresh_series_table(again, stations, name, ["202301", "202302"])
    got = {(r.time.month, r.time.hour, r.species, r.old_value, r.new_value) for r in changes.collect()}
    assert got == {(2, 1, "pm25", 2.0, 2.5), (2, 2, "pm25", 3.0, None), (2, 3, "pm10", None, 6.0)}
    after = months_written(path)
    assert {m for m in after if after[m] != before[m]} == {"month=202302"}
    assert series_table.refresh_series_table(again, stations, name, ["202301", "202302"]).count() == 0
    assert months_written(path) == after
    # A month that lost its readings is emptied, also for a session that opens the table anew.
    series_table.refresh_series_table(rows(), stations, name, ["202302"])
    reopened = f"series_{uuid.uuid4().hex}"
    series_table.open_series_table(spark, reopened, path, 4)
    assert sorted(r.time.month for r in series_table.read_series_table(spark, reopened).collect()) == [1, 3]


def test_a_failed_refresh_leaves_the_series_readable(spark, monkeypatch):
    stations = spark.createDataFrame([(7,)], "stationcode long")
    rows = spark.createDataFrame([(datetime(2023, 1, d, 1), "7", 24, float(d), 0) for d in range(1, 32)], SCHEMA)
    name, _ = new_table(spark)
    series_table.refresh_series_table(rows, stations, name)
    before = series_table.read_series_table(spark, name).toPandas()
    repartition = type(rows).repartition

    def cut(self, *args):
        bad = F.when(F.dayofmonth("time") == 31, F.raise_error(F.lit("disk full")).cast("double")).otherwise(F.col("pm25"))
        return repartition(self.withColumn("pm25", bad), *args)

    monkeypatch.setattr(type(rows), "repartition", cut)
    with pytest.raises(PySparkException, match="disk full"):
        series_table.refresh_series_table(rows.withColumn("value", F.col("value") + 1), stations, name)
    monkeypatch.undo()
    assert series_table.read_series_table(spark, name).toPandas().equals(before)


def test_jobs_read_the_table_with_equal_results_and_no_shuffle(spark, sf001):
    readings, stations = common.readings(spark, sf001), common.station_list(spark, sf001)
    jobs = [pm.pm_step_flags, profiles.time_gaps, profiles.step_changes]
    want = [job(spark, sf001).toPandas() for job in jobs]
    name, _ = new_table(spark)
    series_table.refresh_series_table(readings, stations, name)
    assert same(series_table.read_series_table(spark, name), station_hour_series(readings, stations))
    period = (datetime(2023, 2, 10), datetime(2023, 4, 1))
    assert same(series_table.read_series_table(spark, name, ["oc"], *period), station_hour_series(readings, stations, *period, species=["oc"]))
    spark.conf.set(series_table.SETTING, name)
    try:
        for job, rows in zip(jobs, want, strict=True):
            got = job(spark, sf001)
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "Window" in plan and "Exchange" not in plan
            order = ["stationcode", "time"]
            assert got.toPandas().sort_values(order, ignore_index=True).equals(rows.sort_values(order, ignore_index=True))
    finally:
        spark.conf.unset(series_table.SETTING)
