"""Outlier detectors: SQL statements for the exactly defined ones, and
properties (planted outliers, label share, partition independence) for the
randomised or approximate ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pmqc.operators import neighbours
from pmqc.operators import outliers as od
from pmqc.operators.neighbours import knn_brute_force, knn_join
from pmqc.plans import detectors
from tests.oracle import assert_same

SK = ["stationcode", "time"]
CASES = [
    (detectors.knn_neighbours, detectors.KNN_NEIGHBOURS_SQL, ["stationcode", "time", "nb_rank"]),
    (detectors.knn_outlier_scores, detectors.KNN_OUTLIER_SCORES_SQL, SK),
    (detectors.lof_scores, detectors.LOF_SCORES_SQL, SK),
    (detectors.abod_scores, detectors.ABOD_SCORES_SQL, SK),
    (detectors.hbos_scores, detectors.HBOS_SCORES_SQL, SK),
    (detectors.pca_outlier_scores, detectors.PCA_OUTLIER_SCORES_SQL, SK),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-6, abs_tol=1e-9, key=key)


def _planted(spark, n=200, stations=(1, 2)):
    """A dense cloud per station plus one far point (made up for the test)."""
    rows = []
    base = dt.datetime(2023, 1, 1)
    for s in stations:
        for i in range(n):
            x = 10.0 + (i * 37 % 101) / 50.0
            y = 5.0 + (i * 53 % 97) / 50.0
            rows.append((s, base + dt.timedelta(hours=i), x, y))
        rows.append((s, base + dt.timedelta(hours=n), 60.0, 40.0))
    return spark.createDataFrame(rows, "stationcode bigint, time timestamp_ntz, oc double, ec double")


def test_knn_join_equals_brute_force_with_ties(spark):
    pts = _planted(spark)
    # repeated points make ties at zero distance
    pts = pts.unionByName(pts.limit(20).withColumn("time", F.col("time") + F.expr("INTERVAL 1000 HOURS")))
    a = knn_join(pts, pts, ["oc", "ec"], 7)
    b = knn_brute_force(pts, pts, ["oc", "ec"], 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["knn", "lof", "cblof", "iforest", "hbos", "feature_bagging", "ocsvm", "pca"])
def test_planted_outlier_scores_highest(spark, name):
    pts = _planted(spark)
    feats = ["oc", "ec"]
    scorer = {
        "knn": lambda: od.knn_scores(pts, feats, 5),
        "lof": lambda: od.lof_scores(pts, feats, 20),
        "cblof": lambda: od.cblof_scores(pts, feats),
        "iforest": lambda: od.isolation_forest_scores(pts, feats, trees=30),
        "hbos": lambda: od.hbos_scores(pts, feats),
        "feature_bagging": lambda: od.feature_bagging_scores(pts, feats, 35, 10),
        "ocsvm": lambda: od.one_class_svm_scores(pts, feats),
        "pca": lambda: od.pca_scores(pts, feats),
    }[name]()
    top = scorer.withColumn("_r", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("stationcode").orderBy(F.col("score").desc())))
    firsts = {r["stationcode"]: r["time"] for r in top.where("_r = 1").collect()}
    far = dt.datetime(2023, 1, 1) + dt.timedelta(hours=200)
    assert firsts == {1: far, 2: far}


def test_labels_follow_contamination(spark):
    pts = _planted(spark, n=400)
    lab = od.label_by_contamination(od.knn_scores(pts, ["oc", "ec"], 5), 0.1)
    share = lab.groupBy("stationcode").agg(F.avg("label").alias("s")).collect()
    assert all(0.05 <= r["s"] <= 0.11 for r in share)


def test_scores_do_not_depend_on_partitioning(spark):
    pts = _planted(spark)
    a = od.isolation_forest_scores(pts, ["oc", "ec"], trees=20)
    b = od.isolation_forest_scores(pts.repartition(7), ["oc", "ec"], trees=20)
    assert a.exceptAll(b).count() == 0


def test_station_results_are_independent(spark):
    both = _planted(spark, stations=(1, 2))
    one = _planted(spark, stations=(1,))
    # Sums may run in another order, so compare scores to 6 decimals.
    a = od.cblof_scores(both, ["oc", "ec"]).where("stationcode = 1").select("time", F.round("score", 6).alias("s"))
    b = od.cblof_scores(one, ["oc", "ec"]).select("time", F.round("score", 6).alias("s"))
    assert a.exceptAll(b).count() == 0


def test_knn_join_queries_outside_the_reference_cloud(spark):
    ref = _planted(spark, n=150)
    # Query points far outside the reference bounding box (made up for the test).
    far = ref.select("stationcode", (F.col("time") + F.expr("INTERVAL 5000 HOURS")).alias("time"),
                     (F.col("oc") * 40).alias("oc"), (F.col("ec") - 300).alias("ec"))
    a = knn_join(far, ref, ["oc", "ec"], 5, exclude_self=False)
    b = knn_brute_force(far, ref, ["oc", "ec"], 5, exclude_self=False)
    assert a.count() == b.count() == far.count() * 5
    assert a.exceptAll(b).count() == 0


def test_label_agreement_equals_pairwise_count(spark):
    import itertools

    # small label table: one station all set, one with unset labels, one
    # station whose only row has a single label
    rows = [
        (1, 0, 0, 1), (1, 1, 1, 1), (1, 0, 1, 0), (1, 0, 0, 0), (1, 0, 0, 0),
        (2, None, 1, 1), (2, 1, None, 1), (2, 0, 0, None), (2, 1, 1, 1), (2, 1, 1, 1),
        (3, 1, None, None),
    ]
    df = spark.createDataFrame(rows, "stationcode bigint, a int, b int, c int")
    got = {(r.stationcode, r.label_a, r.label_b): (r.compared, r.agree, r.share)
           for r in od.label_agreement(df, ["a", "b", "c"]).collect()}
    want = {}
    for st in (1, 2, 3):
        sub = [r for r in rows if r[0] == st]
        for (i, x), (j, y) in itertools.combinations(enumerate("abc", 1), 2):
            both = [r for r in sub if r[i] is not None and r[j] is not None]
            same = sum(1 for r in both if r[i] == r[j])
            want[(st, x, y)] = (len(both), same, same / len(both) if both else None)
    assert got == want


def test_neighbours_in_eight_features_equal_brute_force(spark):
    """Clusters of different density, repeated points, and a station with fewer rows than k."""
    rng = np.random.default_rng(8)
    names = [f"f{i}" for i in range(8)]
    centres = rng.normal(size=(6, 8)) * 20
    rows = [(1, centres[i % 6] + rng.normal(size=8) * (0.2 + i % 3)) for i in range(900)] + [(1, np.ones(8))] * 40 + [(2, rng.normal(size=8)) for _ in range(4)]
    df = spark.createDataFrame([(s, i, *map(float, x)) for i, (s, x) in enumerate(rows)], ["stationcode", "time", *names])
    train = df.where("time % 5 <> 0")
    for query, reference, own in ((df, df, True), (df, train, True), (train, df, False)):
        got = knn_join(query, reference, names, 5, exclude_self=own)
        want = knn_brute_force(query, reference, names, 5, exclude_self=own)
        key = ["stationcode", "time", "nb_rank", "nb_key"]
        assert got.count() == want.count() and got.select(key).exceptAll(want.select(key)).isEmpty()


def test_pivots_compare_fewer_pairs_than_a_grid(spark, monkeypatch):
    """Counts the distances worked out for compositions that differ in all eight features."""
    monkeypatch.setattr(neighbours, "WHOLE", 0)
    rng = np.random.default_rng(9)
    names, centres = [f"f{i}" for i in range(8)], rng.normal(size=(30, 8)) * 5
    points = [(1, i, *map(float, centres[i % 30] + rng.normal(size=8))) for i in range(3000)]
    rows = spark.createDataFrame(points, ["stationcode", "time", *names])
    compared, pairs, found = neighbours._compared, [], []
    monkeypatch.setattr(neighbours, "_compared", lambda *args: pairs.append(compared(*args)) or pairs[-1])
    for grid in (None, neighbours.choose_grid(rows, names, ["stationcode"])):
        pairs.clear()
        result = knn_join(rows, rows, names, 5, grid=grid).select("time", "nb_rank", "nb_key").toPandas()
        found.append((sum(p.count() for p in pairs), set(result.itertuples(index=False, name=None))))
    assert found[0][0] < found[1][0] / 2 and found[0][1] == found[1][1]


def test_rows_kept_for_neighbours_grow_with_the_points_not_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WHOLE", 0)
    rng = np.random.default_rng(10)
    rows = spark.createDataFrame([(1, i, *map(float, rng.normal(size=2))) for i in range(2000)], ["stationcode", "time", "oc", "ec"])
    compared, kept = neighbours._compared, []
    monkeypatch.setattr(neighbours, "_compared", lambda *args: kept.append(compared(*args)) or kept[-1])
    got, want = (join(rows, rows, ["oc", "ec"], 20).select("time", "nb_rank", "nb_key") for join in (knn_join, knn_brute_force))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()
    assert sum(k.count() for k in kept) < 10 * 2000


@pytest.mark.parametrize("score", [od.knn_scores, od.lof_scores, od.abod_scores])
def test_scores_by_neighbours_shuffle_the_points_only_once(spark, capsys, score):
    rows = spark.createDataFrame([(1, i, float(i % 7), float(i % 5)) for i in range(40)], ["stationcode", "time", "oc", "ec"])
    score(rows, ["oc", "ec"], 5).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_trees_and_feature_subsets_are_scored_where_the_points_are(spark, capsys):
    rows = spark.createDataFrame([(1, i, float(i % 7), float(i % 5)) for i in range(60)], ["stationcode", "time", "oc", "ec"])
    od.isolation_forest_scores(rows, ["oc", "ec"], trees=5).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
    bagged = od.feature_bagging_scores(rows, ["oc", "ec"], 9)
    bagged.explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
    each = [{r.time: r.score for r in od.lof_scores(rows, [f], 9).collect()} for f in ("oc", "ec")]
    drawn = od.feature_subsets(2)
    assert {r.time: r.score for r in bagged.collect()} == {
        i: pytest.approx(sum(each[s[0]][i] for s in drawn) / len(drawn)) for i in range(60)}


def test_search_compares_close_points_only(monkeypatch):
    points, pairs = np.random.default_rng(5).lognormal(size=(6000, 2)), []
    apart = neighbours._apart
    monkeypatch.setattr(neighbours, "_apart", lambda a, b: pairs.append(len(a) * len(b)) or apart(a, b))
    neighbours.nearest(points, points, (np.arange(6000), np.arange(6000)), np.full(6000, np.inf), 9)
    assert sum(pairs) < 6000 * 400


@pytest.mark.parametrize("width", [1, 2, 5])
def test_search_in_strips_equals_comparing_all(width):
    rng = np.random.default_rng(width)
    points, keys = np.round(rng.lognormal(size=(1500, width)), 1), np.arange(1500)
    far, reach = points[:400] * 3, rng.uniform(0, 2, 400)
    for asked, same, within in ((points, (keys, keys), np.full(1500, np.inf)), (far, None, reach)):
        got, want = (search(asked, points, same, within, 9) for search in (neighbours.nearest, neighbours._nearest_of_all))
        assert all(np.array_equal(a, b) for a, b in zip(got, want, strict=True))


def test_groups_too_large_for_a_task_are_cut_into_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(1, i, *map(float, rng.normal(size=2))) for i in range(900)], ["stationcode", "time", "oc", "ec"])
    monkeypatch.setattr(neighbours, "WHOLE", 500)
    cut, calls = neighbours.pivot_knn_join, []
    monkeypatch.setattr(neighbours, "pivot_knn_join", lambda *args: calls.append(1) or cut(*args))
    got, want = (join(rows, rows, ["oc", "ec"], 5).select("time", "nb_rank", "nb_key") for join in (knn_join, knn_brute_force))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() and calls


def test_clusters_take_few_jobs(spark):
    pts = two_clouds(spark)
    spark.sparkContext.setJobGroup("clusters", "clusters")
    try:
        scores = od.cblof_scores(pts, ["a", "b"], clusters=2, iterations=10).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("clusters")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    # The score is the distance to the centre of the point's own cloud.
    assert len(jobs) < 20
    assert {r.time.day: round(r.score, 9) for r in scores if r.time.hour == 0} == {1: 1.0, 2: 1.0}


def two_clouds(spark):
    """Two made-up squares of four points each, far from one another."""
    corners = [(-1.0, 0.0), (1.0, 0.0), (0.0, -1.0), (0.0, 1.0)]
    return spark.createDataFrame(
        [(1, dt.datetime(2023, 1, day, hour), a + 100.0 * day, b) for day in (1, 2) for hour, (a, b) in enumerate(corners)],
        "stationcode long, time timestamp_ntz, a double, b double")
