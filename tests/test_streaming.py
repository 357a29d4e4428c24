"""Streaming jobs: several batches, restarts and repeated or late files give
the same result as the batch jobs."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pmqc.plans import extraction
from pmqc.sources import writers
from pmqc.sources.tables import read_readings, read_station_list
from pmqc.streaming import ingest
from tests.oracle import assert_same


def _land(df, folder, name, n_files):
    """Write ``df`` as ``n_files`` parquet files in arrival order."""
    df.repartition(n_files).write.mode("append").parquet(os.path.join(folder, name))


def test_ingest_in_batches_with_restart_equals_batch_job(spark, sf001):
    land = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    readings = read_readings(spark, sf001)
    stations = read_station_list(spark, sf001)
    first = readings.where(F.month("lst") <= 6)
    second = readings.where(F.month("lst") >= 6)   # June lands twice: repeats
    late = readings.where(F.month("lst") == 1).limit(200)  # late rows of January
    _land(first, land, "a", 3)
    q = ingest.start_snapshot_ingest(spark, os.path.join(land, "a"), stations, f"{work}/out", f"{work}/state",
                                     f"{work}/ck", files_per_batch=1)
    q.awaitTermination()
    # Restart on a folder holding the old and the new files.
    _land(second, land, "a", 2)
    _land(late, land, "a", 1)
    q = ingest.start_snapshot_ingest(spark, os.path.join(land, "a"), stations, f"{work}/out", f"{work}/state",
                                     f"{work}/ck", files_per_batch=2)
    q.awaitTermination()
    got = ingest.current_snapshot(spark, f"{work}/state", stations)
    want = _expected(spark, readings, stations)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # One row is kept for each station-hour, however many batches there were.
    kept = ingest.read_rows(spark, f"{work}/state")
    assert kept.count() == kept.select("stationcode", "time").distinct().count()
    # The written folders hold the same rows.
    back = writers.read_hourly_snapshots(spark, f"{work}/out")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def _batch(spark, *rows):
    """(station, day, hour, pm25) as the station-hours that a micro-batch hands on."""
    named = spark.createDataFrame([(s, datetime(2023, 1, d, h), v) for s, d, h, v in rows], "stationcode long, time timestamp_ntz, pm25 double")
    empty = spark.createDataFrame([], ingest.ROWS_SCHEMA).drop("day")
    return empty.unionByName(named, allowMissingColumns=True)


def test_a_cut_batch_is_finished_when_it_is_replayed(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="ingest-")
    stations = spark.createDataFrame([(s, 1.0, 2.0) for s in (1, 2)], "stationcode long, longitude double, latitude double")
    spark.createDataFrame([], ingest.ROWS_SCHEMA).write.partitionBy("day").parquet(f"{work}/state")
    run = lambda epoch, *rows: ingest.process_batch(_batch(spark, *rows), epoch, stations, f"{work}/state", f"{work}/out", f"{work}/aside")
    rows = lambda df: {(r.stationcode, r.time.day, r.time.hour): r.pm25 for r in df.collect()}
    run(0, (1, 1, 1, 10.0), (2, 1, 1, 20.0), (1, 2, 1, 30.0))
    write = writers.write_hourly_snapshots

    def cut(*args):
        # The day is gone, as if the run had ended between taking away the old files and moving in the new ones.
        os.rename(f"{work}/state/day=20230101", f"{work}/gone")
        raise OSError("cut")

    monkeypatch.setattr(writers, "write_hourly_snapshots", cut)
    with pytest.raises(OSError, match="cut"):
        run(1, (1, 1, 1, 11.0))
    monkeypatch.setattr(writers, "write_hourly_snapshots", write)
    run(1, (1, 1, 1, 11.0))
    want = {(1, 1, 1): 11.0, (2, 1, 1): 20.0, (1, 2, 1): 30.0, (2, 2, 1): None}
    assert rows(ingest.current_snapshot(spark, f"{work}/state", stations)) == want
    assert rows(writers.read_hourly_snapshots(spark, f"{work}/out")) == want
    # Readings that change nothing touch no file.
    monkeypatch.setattr(writers, "write_hourly_snapshots", cut)
    run(2, (1, 1, 1, 11.0), (1, 2, 1, 30.0))


def _expected(spark, readings, stations):
    from pmqc.operators import series as ops

    hours = ops.valid_observations(readings, stations).select("time").distinct()
    lo, hi = hours.agg(F.min("time"), F.max("time")).first()
    import datetime as dt

    rows = extraction.snapshot_rows(readings, stations, lo, hi + dt.timedelta(hours=1))
    return rows.join(hours, "time", "left_semi").select(*rows.columns)
