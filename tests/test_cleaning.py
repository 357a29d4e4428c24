"""Threshold rules of the cleaned series, and tables that are replaced by period."""

import tempfile
from datetime import datetime, timedelta

from pmqc import catalog
from pmqc.operators import outliers
from pmqc.plans.cleaning import broken_rules
from pmqc.sources.writers import read_period, replace_period

RULES = ["pm25_step", "ion_balance", "carbon_share", "element_mass"]


def test_rules_judge_each_hour_by_its_own_values(spark):
    columns = ["pm10", "pm25", "so4", "no3", "nh4", "oc", "ec", "el_fe", "el_ca"]
    hours = [
        (60.0, 50.0, 9.6, 6.2, 5.4, 10.0, 5.0, 1.0, 2.0),  # first hour, balanced ions (0.2 + 0.1 against 0.3)
        (90.0, 81.0, 9.6, 6.2, 9.0, 30.0, None, 50.0, 31.5),  # step of 31; ions 0.6; OC share 0.37; elements 81.5
        (300.0, 80.0, 9.6, 6.2, 9.0, 20.0, 21.0, 1.0, None),  # dusty, so ions are exempt; total carbon 0.51
        (None, None, 9.6, 6.2, 9.0, 20.0, 21.0, 1.0, None),  # without PM only the ion rule can judge
        (20.0, 10.0, 9.6, 6.2, 9.0, None, None, None, None),  # clean; the preceding hour has no PM2.5
    ]
    species = [c for c in catalog.SPECIES_COLUMNS]
    rows = [(1, datetime(2023, 1, 1, i), *[dict(zip(columns, h)).get(c) for c in species]) for i, h in enumerate(hours)]
    s = spark.createDataFrame(rows, "stationcode bigint, time timestamp_ntz, " + ", ".join(f"{c} double" for c in species))
    got = [tuple(r[c] for c in RULES) for r in broken_rules(s).orderBy("time").collect()]
    assert got == [
        (False, False, False, False),
        (True, True, True, True),
        (False, False, True, False),
        (False, True, False, False),
        (False, False, False, False),
    ]


def test_a_rerun_replaces_its_period_only(spark):
    out = tempfile.mkdtemp(prefix="period-") + "/table"
    table = lambda days, value: spark.createDataFrame([(datetime(2023, m, d), value) for m, d in days], "time timestamp_ntz, value int")
    replace_period(table([(1, 5), (1, 20), (2, 3), (3, 1)], 1), datetime(2023, 1, 1), datetime(2023, 4, 1), out)
    replace_period(table([(1, 21)], 2), datetime(2023, 1, 15), datetime(2023, 3, 1), out)
    got = sorted((r.time.month, r.time.day, r.value) for r in read_period(spark, out, table([], 0).schema).collect())
    assert got == [(1, 5, 1), (1, 21, 2), (3, 1, 1)]


def test_one_class_boundary_leaves_the_asked_share_outside(spark):
    start = datetime(2023, 1, 1)
    rows = [(1, start + timedelta(hours=i), float(i % 37), float(i * i % 41)) for i in range(1000)]
    points = spark.createDataFrame(rows, "stationcode bigint, time timestamp_ntz, x double, y double")
    for nu in (0.1, 0.5):
        outside = outliers.one_class_svm_scores(points, ["x", "y"], nu=nu).where("score > 0").count()
        assert abs(outside - 1000 * nu) <= 5
