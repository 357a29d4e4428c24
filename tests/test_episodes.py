"""Episodes, neighbouring stations and the fate of readings, on small hand-made hours."""

import tempfile
from datetime import datetime, timedelta

import pytest

from pmqc.catalog import SPECIES_COLUMNS
from pmqc.plans import audit, common, episodes

START = datetime(2023, 1, 31)
READING = "lst timestamp_ntz, stationcode string, parameterid int, value double, qccode int"


def given_series(monkeypatch, spark, rows):
    schema = "stationcode long, time timestamp_ntz, pm25 double, so4 double, no3 double, nh4 double, oc double, ec double"
    df = spark.createDataFrame([(s, START + timedelta(hours=h), *(v + [None] * 6)[:6]) for s, h, v in rows], schema)
    monkeypatch.setattr(common, "series", lambda *args, species, **options: df.select("stationcode", "time", *species))


def test_episodes_join_over_short_gaps_only(spark, monkeypatch):
    rows = [(1, h, [80.0]) for h in (0, 6, 13)] + [(1, 3, [60.0, 6.0]), (1, 4, [None, 9.0]), (1, 8, [10.0]), (2, 5, [90.0]), (2, 7, [90.0, 45.0]), (2, 9, [75.0])]
    given_series(monkeypatch, spark, rows)
    got = {(r.stationcode, (r.start_time - START).total_seconds() / 3600): r for r in episodes.pollution_episodes(spark, "", least=1).collect()}
    assert set(got) == {(1, 0), (1, 13), (2, 5)}
    first, other = got[1, 0], got[2, 5]
    assert (first.end_time, first.polluted_hours, first.peak_time) == (START + timedelta(hours=6), 2, START)
    assert first.mean_pm25 == pytest.approx(220 / 3) and first.so4_share == pytest.approx(0.1) and first.no3_share is None
    assert other.peak_time == START + timedelta(hours=5) and other.so4_share == 0.5 and other.end_time == START + timedelta(hours=7)
    assert {r.stationcode for r in episodes.pollution_episodes(spark, "", least=2).collect()} == {1, 2}


def test_only_reporting_neighbours_within_reach_count(spark):
    rows = [(1, 120.0, 30.0), (2, 120.0, 30.0), (3, 120.5, 30.0), (4, 122.0, 30.0), (5, None, 30.0), (6, 120.0, 30.899), (7, 120.0, 30.9)]
    near = episodes.station_neighbours(spark.createDataFrame(rows, "stationcode long, longitude double, latitude double"), 100.0)
    got = {(r.stationcode, r.neighbour): r.km for r in near.collect()}
    assert {b for a, b in got if a == 1} == {2, 3, 6} and got[1, 2] == 0 and got[1, 3] == pytest.approx(48.15, abs=0.01)
    assert all(got[b, a] == pytest.approx(km) for (a, b), km in got.items())


def test_what_neighbours_tell_is_not_shuffled(spark, sf001, capsys):
    episodes.spatial_consistency(spark, sf001).explain("simple")
    plan = capsys.readouterr().out
    gathered = plan[plan.index("[collect_list("):plan.index("[partial_collect_list(")]
    assert "Exchange" not in gathered


def test_every_reading_has_one_outcome(spark):
    hour = datetime(2023, 5, 1, 3)
    rows = [
        (hour + timedelta(minutes=5), "7", 99, 1.0, 0, "off_hour"), (hour, "x", 99, 1.0, 0, "parameter"), (hour, "8", 24, None, 5, "station"), (hour, " 7 ", 24, None, 5, "qccode"),
        (hour, "7", 24, -1.0, 0, "value"), (hour, "7", 24, 4.0, 0, "superseded"), (hour, "7", 24, 5.0, 0, "used"), (hour, "7", 23, 0.0, 0, "zero"),
        (hour, "7", 15, 0.0, 0, "zero"), (hour, "7", 555, 2.0, 0, "used"), (hour, "7", 17, 3.0, 0, "method"), (hour, "7", 577, 1.0, 0, "used"), (hour, "7", None, 1.0, 0, "parameter"),
    ]
    stations = spark.createDataFrame([(7, 1.0, 2.0), (None, 1.0, 2.0)], "stationcode long, longitude double, latitude double")
    got = audit.judged_readings(spark.createDataFrame([r[:5] for r in rows], READING), stations).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))


def test_used_readings_are_the_values_of_the_series(spark, sf001):
    out = tempfile.mkdtemp(prefix="outcomes-")
    counts = {}
    for r in audit.reading_intake_audit(spark, sf001, out).collect():
        counts[r.outcome] = counts.get(r.outcome, 0) + r.readings
    assert sum(counts.values()) == common.readings(spark, sf001).count() == spark.read.parquet(out).count()
    series = common.series(spark, sf001).toPandas()
    assert counts["used"] == series[SPECIES_COLUMNS].notna().sum().sum()
