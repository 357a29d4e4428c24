"""Input that is cut, malformed, repeated or outside the usual year."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pmqc.functions.expressions import station_code
from pmqc.operators import neighbours, outliers
from pmqc.plans import inventory
from tests.oracle import assert_same

START = datetime(2023, 1, 1)


def as_folder(df, folder, name, files):
    df.repartition(files).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_white_space_of_any_kind_around_station_codes(spark):
    codes = spark.createDataFrame([(c,) for c in ["\t700", "700\t", " 700\n", "7 00", "", None, "70a"]], "c string")
    assert [r[0] for r in codes.select(station_code("c")).collect()] == [700, 700, 700, None, None, None, None]


def test_station_active_in_another_year_has_an_empty_row(spark):
    folder = tempfile.mkdtemp(prefix="readings-")
    rows = [(datetime(2022, 5, 1), "a", 1, 1.0, 0), (datetime(2023, 5, 1), "b", 1, 1.0, 0), (datetime(2023, 5, 1), "c", 1, None, 0)]
    spark.createDataFrame(rows, "lst timestamp_ntz, stationcode string, parameterid int, value double, qccode int").write.parquet(f"{folder}/readings.parquet")
    got = {r.stationcode: list(r)[1:] for r in inventory.monthly_activity_matrix(spark, folder).collect()}
    assert got == {"a": [None] * 12, "b": [None] * 4 + [1] + [None] * 7}


def points(spark, n, value):
    rows = [(7, START + timedelta(hours=i), *map(float, value(i))) for i in range(n)]
    return spark.createDataFrame(rows, "stationcode long, time timestamp_ntz, x double, y double")


def test_neighbours_among_mostly_equal_points(spark):
    df = points(spark, 240, lambda i: (0.5, 0.5) if i % 4 else (i % 13, i % 7))
    got = neighbours.knn_join(df, df, ["x", "y"], 5)
    want = neighbours.knn_brute_force(df, df, ["x", "y"], 5)
    key = ["stationcode", "time", "nb_rank", "nb_key"]
    assert got.select(key).exceptAll(want.select(key)).count() == 0 and got.count() == want.count()


def test_every_isolation_tree_has_its_own_sample(spark):
    df = points(spark, 1500, lambda i: (i % 37, i % 11))
    drawn = outliers.tree_samples(df, ["x", "y"], trees=5, sample=256)
    sets = {r.tree: set(r.times) for r in drawn.groupBy("tree").agg(F.collect_set("time").alias("times")).collect()}
    assert len(sets) == 5 and all(len(s) == 256 for s in sets.values())
    assert max(len(sets[a] & sets[b]) for a in sets for b in sets if a < b) < 100
