"""Outlier-detection jobs on station-hours in a two-feature space.

Features are unscaled: ``carbon`` (OC, EC) or ``ion`` (anion equivalents
so4*2/96 + no3/62, and NH4). Each detector scores every point of a station
and labels the most abnormal share ``c``; the ensemble combines nine
detectors by vote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.operators import outliers as od
from pmqc.operators import profile, rules
from pmqc.operators import series as series_ops
from pmqc.operators.neighbours import knn_join
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL
from pmqc.session import ensure_checkpoint_dir

FEATURES = {"carbon": ["oc", "ec"], "ion": ["anion_eq", "nh4"]}


def detector_points(spark: SparkSession, data_dir: str, features: str = "carbon") -> DataFrame:
    """(stationcode, time, f1, f2): a station's hours with both features."""
    if features == "carbon":
        ids = sorted(catalog.CARBON)
        s = series_ops.wide_species(common.kept(spark, data_dir, parameter_ids=ids), ["oc", "ec"])
    elif features == "ion":
        s = series_ops.wide_species(common.kept(spark, data_dir, parameter_ids=[4, 6, 7]), ["so4", "no3", "nh4"])
    else:
        raise ValueError(f"unknown feature set {features!r}")
    return points_of(s, features)


def points_of(s: DataFrame, features: str) -> DataFrame:
    """``detector_points`` of a wide series that is at hand."""
    pts = s if features == "carbon" else s.withColumn("anion_eq", chem.anion_equivalents())
    f1, f2 = FEATURES[features]
    return pts.where(F.col(f1).isNotNull() & F.col(f2).isNotNull()).select("stationcode", "time", f1, f2)


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 5, features: str = "carbon") -> DataFrame:
    """Each station-hour's k nearest hours of the same station."""
    pts = detector_points(spark, data_dir, features)
    nb = knn_join(pts, pts, FEATURES[features], k)
    return nb.select("stationcode", "time", F.col("nb_rank").cast("int").alias("nb_rank"),
                     F.col("nb_key").alias("nb_time"), "distance")


def _points_sql(features: str = "carbon") -> str:
    if features == "carbon":
        return SERIES_SQL + ",\npts AS (SELECT stationcode, time, oc AS f1, ec AS f2 FROM s WHERE oc IS NOT NULL AND ec IS NOT NULL)"
    return SERIES_SQL + ",\npts AS (SELECT stationcode, time, so4*2/96 + no3/62 AS f1, nh4 AS f2 FROM s WHERE so4*2/96 + no3/62 IS NOT NULL AND nh4 IS NOT NULL)"


def _knn_sql(k: int) -> str:
    return _points_sql() + f""",
pairs AS (SELECT p.stationcode, p.time, o.time AS nb_time,
            sqrt((p.f1 - o.f1) * (p.f1 - o.f1) + (p.f2 - o.f2) * (p.f2 - o.f2)) AS distance
          FROM pts p JOIN pts o ON p.stationcode = o.stationcode AND p.time <> o.time),
nb AS (SELECT *, row_number() OVER (PARTITION BY stationcode, time ORDER BY distance, nb_time)::INTEGER AS nb_rank FROM pairs
       QUALIFY nb_rank <= {k}),
sizes AS (SELECT stationcode, count(*) AS n FROM pts GROUP BY stationcode)"""


KNN_NEIGHBOURS_SQL = _knn_sql(5) + "\nSELECT stationcode, time, nb_rank, nb_time, distance FROM nb"


def _label_sql(scores: str, c: float) -> str:
    return f"""SELECT stationcode, time, score,
  CASE WHEN score IS NOT NULL THEN (score > quantile_cont(score, {1 - c}) OVER (PARTITION BY stationcode))::INTEGER END AS label
FROM {scores}"""


def _scored(scores: DataFrame, c: float) -> DataFrame:
    return od.label_by_contamination(scores, c).select("stationcode", "time", "score", "label")


def knn_outlier_scores(spark: SparkSession, data_dir: str, k: int = 5, method: str = "mean", c: float = 0.05,
                       features: str = "carbon") -> DataFrame:
    """Mean (or largest) distance to the k nearest hours, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.knn_scores(pts, FEATURES[features], k, method), c)


KNN_OUTLIER_SCORES_SQL = _knn_sql(5) + """,
sc AS (SELECT nb.stationcode, nb.time, avg(distance) AS score FROM nb JOIN sizes USING (stationcode) WHERE n > 5 GROUP BY ALL)
""" + _label_sql("sc", 0.05)


def lof_scores(spark: SparkSession, data_dir: str, k: int = 20, c: float = 0.1, features: str = "carbon") -> DataFrame:
    """Local outlier factor with k neighbours, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.lof_scores(pts, FEATURES[features], k), c)


LOF_SCORES_SQL = _knn_sql(20) + """,
big AS (SELECT nb.* FROM nb JOIN sizes USING (stationcode) WHERE n > 20),
kd AS (SELECT stationcode, time AS nb_time, distance AS kdist FROM big WHERE nb_rank = 20),
lrd AS (SELECT b.stationcode, b.time, 1 / (avg(greatest(kd.kdist, b.distance)) + 1e-10) AS lrd
        FROM big b JOIN kd ON b.stationcode = kd.stationcode AND b.nb_time = kd.nb_time GROUP BY ALL),
sc AS (SELECT b.stationcode, b.time, avg(l2.lrd) / any_value(l1.lrd) AS score
       FROM big b JOIN lrd l2 ON b.stationcode = l2.stationcode AND b.nb_time = l2.time
       JOIN lrd l1 ON b.stationcode = l1.stationcode AND b.time = l1.time GROUP BY b.stationcode, b.time)
""" + _label_sql("sc", 0.1)


def abod_scores(spark: SparkSession, data_dir: str, k: int = 5, c: float = 0.05, features: str = "carbon") -> DataFrame:
    """Angle-based outlier scores over the k nearest hours, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.abod_scores(pts, FEATURES[features], k), c)


ABOD_SCORES_SQL = _knn_sql(5) + """,
big AS (SELECT pts.* FROM pts JOIN sizes USING (stationcode) WHERE n > 5),
v AS (SELECT nb.stationcode, nb.time, nb.nb_rank, o.f1 - p.f1 AS d1, o.f2 - p.f2 AS d2
      FROM nb JOIN pts p ON nb.stationcode = p.stationcode AND nb.time = p.time
      JOIN pts o ON nb.stationcode = o.stationcode AND nb.nb_time = o.time WHERE nb.distance > 0),
w AS (SELECT a.stationcode, a.time, (a.d1 * b.d1 + a.d2 * b.d2) / ((a.d1 * a.d1 + a.d2 * a.d2) * (b.d1 * b.d1 + b.d2 * b.d2)) AS w
      FROM v a JOIN v b ON a.stationcode = b.stationcode AND a.time = b.time AND a.nb_rank < b.nb_rank),
sc AS (SELECT big.stationcode, big.time, -var_pop(w.w) AS score FROM big LEFT JOIN w ON big.stationcode = w.stationcode AND big.time = w.time
       GROUP BY ALL)
""" + _label_sql("sc", 0.05)


def hbos_scores(spark: SparkSession, data_dir: str, bins: int = 10, alpha: float = 0.1, c: float = 0.05,
                features: str = "carbon") -> DataFrame:
    """Histogram-based outlier scores, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.hbos_scores(pts, FEATURES[features], bins, alpha), c)


def _hbos_bin(f: str) -> str:
    lo = f"min({f}) OVER (PARTITION BY stationcode)"
    hi = f"max({f}) OVER (PARTITION BY stationcode)"
    start = f"CASE WHEN {hi} = {lo} THEN {lo} - 0.5 ELSE {lo} END"
    width = f"CASE WHEN {hi} = {lo} THEN 0.1 ELSE ({hi} - {lo}) / 10.0 END"
    return f"least(CAST(floor(({f} - ({start})) / ({width})) AS INTEGER), 9) AS b_{f}, {width} AS w_{f}"


HBOS_SCORES_SQL = _points_sql() + f""",
b AS (SELECT stationcode, time, count(*) OVER (PARTITION BY stationcode) AS n, {_hbos_bin('f1')}, {_hbos_bin('f2')} FROM pts),
c AS (SELECT *, count(*) OVER (PARTITION BY stationcode, b_f1) AS c1, count(*) OVER (PARTITION BY stationcode, b_f2) AS c2 FROM b),
sc AS (SELECT stationcode, time, -log2(c1 / (n * w_f1) + 0.1) + -log2(c2 / (n * w_f2) + 0.1) AS score FROM c)
""" + _label_sql("sc", 0.05)


def pca_outlier_scores(spark: SparkSession, data_dir: str, c: float = 0.1, features: str = "carbon") -> DataFrame:
    """Eigenvalue-weighted deviation on standardised principal axes, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.pca_scores(pts, FEATURES[features]), c)


def ion_profile_outliers(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Hours whose mix of all eight ions is unusual for the station, even if no single
    ion is, with the ion that stands out. The top share ``c`` of each station is labelled;
    scores that equal the limit up to rounding are not."""
    ions = catalog.ION_COLUMNS
    ensure_checkpoint_dir(spark)
    points = common.series(spark, data_dir, species=ions).dropna(subset=ions).checkpoint()
    scores = od.principal_axis_scores(points, ions)
    limit = F.percentile("score", F.lit(1.0 - c)).over(Window.partitionBy("stationcode"))
    size = F.transform("z", F.abs)
    main = F.get(F.array(*[F.lit(i) for i in ions]), (F.array_position(size, F.array_max(size)) - 1).cast("int"))
    return scores.withColumn("_limit", limit).select(
        "stationcode", "time", "score", (F.col("score") > F.col("_limit") * (1 + 1e-9)).cast("int").alias("label"),
        F.when(F.col("score") != 0, main).alias("main_ion"))


PCA_OUTLIER_SCORES_SQL = _points_sql() + """,
m AS (SELECT *, count(*) OVER w AS n, avg(f1) OVER w AS m1, avg(f2) OVER w AS m2, stddev_pop(f1) OVER w AS s1,
        stddev_pop(f2) OVER w AS s2 FROM pts WINDOW w AS (PARTITION BY stationcode)),
z AS (SELECT *, CASE WHEN s1 > 0 THEN (f1 - m1) / s1 END AS z1, CASE WHEN s2 > 0 THEN (f2 - m2) / s2 END AS z2 FROM m),
c AS (SELECT *, var_pop(z1) OVER w AS a, var_pop(z2) OVER w AS b, covar_pop(z1, z2) OVER w AS c
      FROM z WINDOW w AS (PARTITION BY stationcode)),
sc AS (SELECT stationcode, time, (b * z1 * z1 - 2.0 * c * z1 * z2 + a * z2 * z2) / (a * b - c * c) AS score
       FROM c WHERE n >= 3 AND s1 > 0 AND s2 > 0 AND a * b - c * c > 1e-12)
""" + _label_sql("sc", 0.1)


def feature_bagging_scores(spark: SparkSession, data_dir: str, k: int = 35, rounds: int = 10, c: float = 0.05,
                           seed: int = 42, features: str = "carbon") -> DataFrame:
    """Mean LOF (k = 35) over ten random feature subsets, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.feature_bagging_scores(pts, FEATURES[features], k, rounds, seed), c)


def cblof_scores(spark: SparkSession, data_dir: str, clusters: int = 8, c: float = 0.05, seed: int = 42,
                 features: str = "carbon") -> DataFrame:
    """Cluster-based local outlier factor (8 clusters), top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.cblof_scores(pts, FEATURES[features], clusters, seed=seed), c)


def isolation_forest_scores(spark: SparkSession, data_dir: str, trees: int = 100, sample: int = 256, c: float = 0.05,
                            seed: int = 42, features: str = "carbon") -> DataFrame:
    """Isolation forest (100 trees on samples of 256), top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.isolation_forest_scores(pts, FEATURES[features], trees, sample, seed), c)


def one_class_svm_scores(spark: SparkSession, data_dir: str, nu: float = 0.5, c: float = 0.1, seed: int = 42,
                         features: str = "carbon") -> DataFrame:
    """Approximate radial-kernel one-class SVM, top share c labelled."""
    pts = detector_points(spark, data_dir, features)
    return _scored(od.one_class_svm_scores(pts, FEATURES[features], nu, seed=seed), c)


# ---- ensemble ------------------------------------------------------------------

DETECTORS = ["abod", "cblof", "feature_bagging", "hbos", "iforest", "knn", "pca", "ocsvm", "lof"]


def ensemble(points: DataFrame, features, min_votes: int = 5, seed: int = 42) -> DataFrame:
    """Labels of the nine detectors per point, their vote count and the
    outlier verdict (at least ``min_votes`` agree)."""
    points = points.checkpoint()
    parts = {
        "abod": (od.abod_scores(points, features, 5), 0.05),
        "cblof": (od.cblof_scores(points, features, seed=seed), 0.05),
        "feature_bagging": (od.feature_bagging_scores(points, features, 35, 10, seed), 0.05),
        "hbos": (od.hbos_scores(points, features), 0.05),
        "iforest": (od.isolation_forest_scores(points, features, seed=seed), 0.05),
        "knn": (od.knn_scores(points, features, 5), 0.05),
        "pca": (od.pca_scores(points, features), 0.1),
        "ocsvm": (od.one_class_svm_scores(points, features, seed=seed), 0.1),
        "lof": (od.lof_scores(points, features, 20), 0.1),
    }
    out = points.select("stationcode", "time")
    for name in DETECTORS:
        scores, c = parts[name]
        lab = od.label_by_contamination(scores, c).select("stationcode", "time", F.col("label").alias(name))
        out = out.join(lab, ["stationcode", "time"], "left")
    scored = reduce(lambda a, b: a | b, [F.col(d).isNotNull() for d in DETECTORS])
    votes = reduce(lambda a, b: a + b, [F.coalesce(F.col(d), F.lit(0)) for d in DETECTORS])
    out = out.withColumn("votes", F.when(scored, votes).cast("int"))
    return out.withColumn("outlier", F.when(scored, (F.col("votes") >= min_votes).cast("int")))


def voted_outliers(series: DataFrame, spaces=("carbon", "ion")) -> DataFrame:
    """(stationcode, space, time, outlier 0/1) for each hour of a wide series
    with both features of a space. All spaces go through one ensemble run, each
    station and space as a group of its own."""
    features = {"carbon": ["oc", "ec"], "ion": [chem.anion_equivalents(), "nh4"]}
    slots = sorted(features)
    pairs = F.array(*[
        F.struct((F.col("stationcode") * len(slots) + slots.index(s)).alias("slot"),
                 *[(F.col(f) if isinstance(f, str) else f).alias(n) for f, n in zip(features[s], ["f1", "f2"])])
        for s in spaces
    ])
    points = series.select("time", F.inline(pairs)).where(F.col("f1").isNotNull() & F.col("f2").isNotNull())
    votes = ensemble(points.select(F.col("slot").alias("stationcode"), "time", "f1", "f2"), ["f1", "f2"])
    place = F.pmod("stationcode", F.lit(len(slots)))
    return votes.select(
        F.expr(f"stationcode div {len(slots)}").alias("stationcode"),
        F.element_at(F.array(*map(F.lit, slots)), (place + 1).cast("int")).alias("space"),
        "time", F.coalesce("outlier", F.lit(0)).alias("outlier"))


def ensemble_votes(spark: SparkSession, data_dir: str, features: str = "carbon", min_votes: int = 5) -> DataFrame:
    """Nine detector labels, votes and verdict per station-hour, with the
    affected species blanked where the verdict is outlier (OC/EC for the
    carbon space, SO4/NO3/NH4 for the ion space)."""
    pts = detector_points(spark, data_dir, features)
    votes = ensemble(pts, FEATURES[features], min_votes)
    species = ["oc", "ec"] if features == "carbon" else ["so4", "no3", "nh4"]
    s = common.series(spark, data_dir, species=species)
    out = s.join(votes, ["stationcode", "time"], "left")
    out = rules.mask_where(out, species, F.col("outlier") == 1)
    return out.where(F.col("votes").isNotNull()).select(
        "stationcode", "time", *DETECTORS, "votes", "outlier", *species, *[f"{c}_adj" for c in species])


def detector_agreement(spark: SparkSession, data_dir: str, features: str = "carbon") -> DataFrame:
    """Per station and pair of the nine ensemble detectors: hours both
    labelled, hours they agree on and the agreement share. Pairs that
    almost always agree carry the same information, so one of them can be
    dropped from the vote."""
    pts = detector_points(spark, data_dir, features)
    votes = ensemble(pts, FEATURES[features])
    return od.label_agreement(votes, DETECTORS).select(
        "stationcode", F.col("label_a").alias("detector_a"), F.col("label_b").alias("detector_b"),
        "compared", "agree", "share")


def ion_outlier_masked_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ion correlations per station after removing the hours the nine-
    detector ensemble (ion feature space) votes as outliers."""
    ensure_checkpoint_dir(spark)
    s = common.series(spark, data_dir, species=catalog.ION_COLUMNS).checkpoint()
    votes = ensemble(points_of(s, "ion"), FEATURES["ion"]).where(F.col("outlier") == 1).select("stationcode", "time")
    kept = s.join(votes, ["stationcode", "time"], "left_anti")
    return profile.correlation_matrix(kept, catalog.ION_COLUMNS)
