"""Unsupervised outlier detectors as Spark jobs, per group (station).

Every detector takes points (group, key, features...) and returns
(group, key, score) with larger scores more abnormal; ``label_by_contamination``
turns scores into labels with the group's (1 - c) score quantile.
Neighbour-based detectors share the exact search of ``neighbours.nearest``;
histogram, PCA and cluster detectors are aggregations joined back to the
points; random trees are grown on bounded samples in the task that has the
station's points.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmqc.functions.hashing import key_hash
from pmqc.operators.neighbours import nearest

GROUP = ("stationcode",)


def _sq(a, b):
    d = a - b
    return d * d


def label_by_contamination(scores: DataFrame, c: float, group=GROUP) -> DataFrame:
    """label 1 when score > the group's linearly interpolated (1 - c)
    quantile of its non-NULL scores, else 0; NULL score, NULL label."""
    thr = F.percentile("score", F.lit(1.0 - c)).over(Window.partitionBy(*group))
    return scores.withColumn("_thr", thr).withColumn(
        "label", F.when(F.col("score").isNotNull(), (F.col("score") > F.col("_thr")).cast("int"))
    ).drop("_thr")


def label_agreement(labels: DataFrame, columns, group=GROUP) -> DataFrame:
    """How often each pair of 0/1 label columns agrees, per group.

    One aggregation with a partial (map-side) stage: per group it counts the
    rows where both labels are set (``compared``) and where they are equal
    (``agree``) for every pair, then unpivots to one row per (group, pair).
    Pairs are ordered as in ``columns`` (``label_a`` before ``label_b``).
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for n, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count_if(both).alias(f"_c{n}"))
        aggs.append(F.count_if(both & (F.col(a) == F.col(b))).alias(f"_a{n}"))
    counts = labels.groupBy(*group).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                 F.col(f"_c{n}").alias("compared"), F.col(f"_a{n}").alias("agree"))
        for n, (a, b) in enumerate(pairs)
    ])
    out = counts.select(*group, F.inline(rows))
    return out.withColumn("share", F.when(F.col("compared") > 0, F.col("agree") / F.col("compared")))


def _dealt_out(rows: DataFrame, by) -> DataFrame:
    """``rows`` by group over a fixed number of partitions. Where few bytes are much
    work, Spark is not to join partitions into fewer."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def _scored_by_neighbours(points: DataFrame, features, k: int, score, group, key) -> DataFrame:
    """``score(x, query, point, distance)`` of each group with more than k points. ``x``
    holds its points by key, the others the k nearest other points of each, by distance.

    A group has at most one point per hour, so it fits a task. Neighbours are found in
    the task that scores them, and only the points are shuffled."""

    def task(pts: pa.Table) -> pa.Table:
        if pts.num_rows <= k:
            pts, scores = pts.slice(0, 0), np.empty(0)
        else:
            pts = pts.sort_by(key)
            x, keys = np.column_stack([pts[f].to_numpy().astype(float) for f in features]), pts[key].to_numpy()
            scores = score(x, *nearest(x, x, (keys, keys), np.full(len(x), np.inf), k))
        return pts.select([*group, key]).append_column("score", pa.array(scores, type=pa.float64(), from_pandas=True))

    schema = T.StructType([*[points.schema[c] for c in [*group, key]], T.StructField("score", T.DoubleType())])
    pts = points.dropna(subset=list(features)).select(*group, key, *features)
    return _dealt_out(pts, group).groupBy(*group).applyInArrow(task, schema)


def knn_scores(points: DataFrame, features, k: int = 5, method: str = "mean", group=GROUP, key="time") -> DataFrame:
    """Mean (or largest) distance to the k nearest neighbours; groups with
    more than k points."""

    def score(x, query, point, distance):
        if method == "mean":
            return np.bincount(query, distance, len(x)) / np.bincount(query, minlength=len(x))
        return distance[np.searchsorted(query, np.arange(len(x)), "right") - 1]

    return _scored_by_neighbours(points, features, k, score, group, key)


def _outlier_factor(x, query, point, distance):
    n = np.bincount(query, minlength=len(x))
    reach = distance[np.cumsum(n) - 1]
    density = 1.0 / (np.bincount(query, np.maximum(reach[point], distance), len(x)) / n + 1e-10)
    return np.bincount(query, density[point], len(x)) / n / density


def lof_scores(points: DataFrame, features, k: int = 20, group=GROUP, key="time") -> DataFrame:
    """Local outlier factor: mean local reachability density of the
    neighbours over the point's own; groups with more than k points."""

    return _scored_by_neighbours(points, features, k, _outlier_factor, group, key)


def abod_scores(points: DataFrame, features, k: int = 5, group=GROUP, key="time") -> DataFrame:
    """Angle-based outlier score: minus the population variance, over pairs
    of the k nearest neighbours at non-zero distance, of the distance-
    weighted cosine term ((a-p).(b-p)) / (|a-p|^2 |b-p|^2). Only k(k-1)/2
    pairs per point are formed; NULL for a point without any."""

    def score(x, query, point, distance):
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        away = np.full((len(x), k, x.shape[1]), np.nan)
        apart = distance > 0
        away[query[apart], rank[apart]] = (x[point] - x[query])[apart]
        a, b = np.triu_indices(k, 1)
        length = np.square(away).sum(axis=2)
        terms = (away[:, a] * away[:, b]).sum(axis=2) / (length[:, a] * length[:, b])
        formed = ~np.isnan(terms)
        n = np.where(formed.any(axis=1), formed.sum(axis=1), np.nan)
        mean = np.where(formed, terms, 0.0).sum(axis=1) / n
        return -np.where(formed, np.square(terms - mean[:, None]), 0.0).sum(axis=1) / n

    return _scored_by_neighbours(points, features, k, score, group, key)


def hbos_scores(points: DataFrame, features, bins: int = 10, alpha: float = 0.1, group=GROUP, key="time") -> DataFrame:
    """Histogram-based outlier score: sum over features of
    -log2(bin density + alpha) with equal-width bins over [min, max]."""
    w = Window.partitionBy(*group)
    df = points.withColumn("_n", F.count(F.lit(1)).over(w))
    for i, f in enumerate(features):
        lo, hi = F.min(f).over(w), F.max(f).over(w)
        df = df.withColumns({f"_lo{i}": lo, f"_hi{i}": hi})
        const = F.col(f"_hi{i}") == F.col(f"_lo{i}")
        start = F.when(const, F.col(f"_lo{i}") - F.lit(0.5)).otherwise(F.col(f"_lo{i}"))
        width = F.when(const, F.lit(1.0 / bins)).otherwise((F.col(f"_hi{i}") - F.col(f"_lo{i}")) / F.lit(float(bins)))
        idx = F.least(F.floor((F.col(f) - start) / width).cast("int"), F.lit(bins - 1))
        df = df.withColumns({f"_w{i}": width, f"_b{i}": idx})
    counts = []
    for i, _ in enumerate(features):
        c = df.groupBy(*group, f"_b{i}").agg(F.count(F.lit(1)).alias(f"_c{i}"))
        counts.append(c)
    for i, c in enumerate(counts):
        df = df.join(c, [*group, f"_b{i}"])
    score = reduce(
        lambda x, y: x + y,
        [-F.log2(F.col(f"_c{i}") / (F.col("_n") * F.col(f"_w{i}")) + F.lit(alpha)) for i in range(len(features))],
    )
    return df.select(*group, key, score.alias("score"))


def pca_scores(points: DataFrame, features, group=GROUP, key="time", min_points: int = 3) -> DataFrame:
    """Eigenvalue-weighted squared projections on the principal axes of the
    standardised points, sum_j (z.v_j)^2 / l_j, which equals the
    Mahalanobis form z' C^-1 z of the standardised covariance C. Groups with at
    least ``min_points`` points; with two features only those with non-singular C,
    with others as ``principal_axis_scores`` has it."""
    if len(features) != 2:
        enough = points.withColumn("_n", F.count("*").over(Window.partitionBy(*group))).where(F.col("_n") >= min_points)
        return principal_axis_scores(enough, features, group, key).select(*group, key, "score")
    f1, f2 = features
    w = Window.partitionBy(*group)
    df = points.withColumns({
        "_n": F.count(F.lit(1)).over(w),
        "_m1": F.avg(f1).over(w), "_m2": F.avg(f2).over(w),
        "_s1": F.stddev_pop(f1).over(w), "_s2": F.stddev_pop(f2).over(w),
    })
    df = df.withColumns({"_z1": F.try_divide(F.col(f1) - F.col("_m1"), F.col("_s1")),
                         "_z2": F.try_divide(F.col(f2) - F.col("_m2"), F.col("_s2"))})
    df = df.withColumns({
        "_a": F.var_pop("_z1").over(w), "_b": F.var_pop("_z2").over(w), "_c": F.covar_pop("_z1", "_z2").over(w),
    })
    det = F.col("_a") * F.col("_b") - F.col("_c") * F.col("_c")
    ok = (F.col("_n") >= min_points) & (F.col("_s1") > 0) & (F.col("_s2") > 0) & (det > F.lit(1e-12))
    q = F.try_divide(F.col("_b") * F.col("_z1") * F.col("_z1") - F.lit(2.0) * F.col("_c") * F.col("_z1") * F.col("_z2")
                     + F.col("_a") * F.col("_z2") * F.col("_z2"), det)
    return df.where(ok).select(*group, key, q.alias("score"))


def principal_axis_scores(points: DataFrame, features, group=GROUP, key="time", least: float = 1e-9) -> DataFrame:
    """(group..., key, score, z) for any number of features: the squared projections on
    the principal axes of the group's standardised points, each divided by its eigenvalue.

    Axes whose eigenvalue is at most ``least`` times the greatest are left out, so constant
    and collinear features add nothing; a group of equal points scores 0. ``z`` holds the
    standardised features, 0 for a constant one.

    Means and covariances are two aggregations over all points. Only a small matrix per
    group goes to Python for its eigenvalues and comes back as the score's weights."""
    d, group = len(features), list(group)
    moments = points.groupBy(*group).agg(*[F.struct(F.avg(f).alias("m"), F.stddev_pop(f).alias("s"), (F.min(f) < F.max(f)).alias("varies")).alias(f"_m{i}") for i, f in enumerate(features)])
    standard = [F.when(F.col(f"_m{i}.varies"), (F.col(f) - F.col(f"_m{i}.m")) / F.col(f"_m{i}.s")).otherwise(0.0) for i, f in enumerate(features)]
    z = points.join(moments, group).select(*group, key, *[c.alias(f"_z{i}") for i, c in enumerate(standard)])
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    covariance = z.groupBy(*group).agg(F.array(*[F.covar_pop(f"_z{i}", f"_z{j}") for i, j in pairs]).alias("_c"))

    def weigh(frames):
        for frame in frames:
            weights = []
            for c in frame["_c"]:
                matrix = np.zeros((d, d))
                for (i, j), x in zip(pairs, c, strict=True):
                    matrix[i, j] = matrix[j, i] = x
                size, axes = np.linalg.eigh(matrix)
                used = size > least * max(size.max(), 0.0)
                weights.append(((axes[:, used] / size[used]) @ axes[:, used].T).ravel())
            yield frame[group].assign(_w=weights)

    schema = ", ".join(f"`{c}` {points.schema[c].dataType.simpleString()}" for c in group) + ", _w array<double>"
    weights = covariance.mapInPandas(weigh, schema)
    score = reduce(lambda a, b: a + b, [F.col("_w")[i * d + j] * F.col(f"_z{i}") * F.col(f"_z{j}") * (1.0 if i == j else 2.0) for i, j in pairs])
    return z.join(weights, group).select(*group, key, score.alias("score"), F.array(*[f"_z{i}" for i in range(d)]).alias("z"))


def feature_subsets(n_features: int, rounds: int = 10, seed: int = 42) -> list[tuple[int, ...]]:
    """Random feature subsets for feature bagging: each round draws a size
    between n/2 and n-1 (at least 1) and that many distinct features."""
    rng = np.random.default_rng(seed)
    lo = max(1, n_features // 2)
    hi = max(lo, n_features - 1)
    out = []
    for _ in range(rounds):
        size = int(rng.integers(lo, hi + 1))
        out.append(tuple(sorted(rng.choice(n_features, size=size, replace=False).tolist())))
    return out


def feature_bagging_scores(points: DataFrame, features, k: int = 35, rounds: int = 10, seed: int = 42,
                           group=GROUP, key="time") -> DataFrame:
    """Mean LOF over random feature subsets. Each distinct subset is scored
    once and weighted by how many rounds drew it, all in the task that has the
    group's points."""
    subsets = feature_subsets(len(features), rounds, seed)
    weights: dict[tuple[int, ...], int] = {}
    for s in subsets:
        weights[s] = weights.get(s, 0) + 1
    group = list(group)

    def task(pts: pa.Table) -> pa.Table:
        pts = pts.sort_by(key)
        x, keys = np.column_stack([pts[f].to_numpy().astype(float) for f in features]), pts[key].to_numpy()
        total, scored = np.zeros(len(x)), np.zeros(len(x), dtype=bool)
        for subset, weight in weights.items():
            some = x[:, subset]
            full = np.flatnonzero(~np.isnan(some).any(axis=1))
            if len(full) > k:
                some, same = some[full], (keys[full], keys[full])
                total[full] += weight * _outlier_factor(some, *nearest(some, some, same, np.full(len(some), np.inf), k))
                scored[full] = True
        return pts.select([*group, key]).append_column("_ws", pa.array(total)).filter(pa.array(scored))

    schema = T.StructType([*[points.schema[c] for c in [*group, key]], T.StructField("_ws", T.DoubleType())])
    scores = _dealt_out(points.select(*group, key, *features), group).groupBy(*group).applyInArrow(task, schema)
    return scores.groupBy(*group, key).agg((F.sum("_ws") / F.lit(float(rounds))).alias("score"))


def kmeans(points: DataFrame, features, clusters: int = 8, iterations: int = 10, seed: int = 42,
           group=GROUP, key="time") -> DataFrame:
    """Per-group Lloyd iterations. Initial centres are the group's ``clusters``
    points with the smallest seeded key hash. Each iteration assigns every point
    to the nearest centre (ties to the smaller cluster id) and averages; a
    centre without points is dropped. Returns centres (group, cluster, features...).

    A group has at most one point per hour, so it fits a task, and all its
    iterations run there."""
    group, features = list(group), list(features)

    def task(pts: pa.Table) -> pa.Table:
        pts = pts.sort_by([("_hash", "ascending"), (key, "ascending")])
        x = np.column_stack([pts[f].to_numpy() for f in features])
        centres = x[:clusters]
        ids = np.arange(1, len(centres) + 1, dtype=np.int32)
        for _ in range(iterations):
            nearest_centre = np.argmin(reduce(np.add, [_sq(x[:, i, None], centres[:, i]) for i in range(len(features))]), axis=1)
            size = np.bincount(nearest_centre, minlength=len(ids))
            sums = np.column_stack([np.bincount(nearest_centre, c, len(ids)) for c in x.T])
            ids, centres = ids[size > 0], sums[size > 0] / size[size > 0, None]
        out = pts.select(group).slice(0, 1).take(pa.array(np.zeros(len(ids), dtype=int)))
        for name, column in zip(["cluster", *features], [ids, *centres.T], strict=True):
            out = out.append_column(name, pa.array(column))
        return out

    schema = T.StructType([*[points.schema[g] for g in group], T.StructField("cluster", T.IntegerType()),
                           *[T.StructField(f, T.DoubleType()) for f in features]])
    pts = points.dropna(subset=features).select(
        *group, key, *[F.col(f).cast("double").alias(f) for f in features], key_hash(group[0], key, seed).alias("_hash"))
    return _dealt_out(pts, group).groupBy(*group).applyInArrow(task, schema).checkpoint()


def assign_nearest(points: DataFrame, centres: DataFrame, features, group=GROUP, key="time") -> DataFrame:
    """Each point with its nearest centre (ties to the smaller cluster id). The few
    centres of a group come to its points as an array."""
    c = centres.groupBy(*group).agg(F.collect_list(F.struct("cluster", *features)).alias("_centres"))
    apart = lambda c: reduce(lambda a, b: a + b, [_sq(F.col(f), c[f]) for f in features])
    best = F.array_min(F.transform("_centres", lambda c: F.struct(apart(c).alias("_d2"), c["cluster"].alias("cluster"))))
    return points.select(*group, key, *features).join(c, list(group)).withColumn("_b", best).select(
        *group, key, "_b.cluster", F.sqrt("_b._d2").alias("distance"), *features)


def cblof_scores(points: DataFrame, features, clusters: int = 8, alpha: float = 0.9, beta: float = 5.0,
                 iterations: int = 10, seed: int = 42, group=GROUP, key="time") -> DataFrame:
    """Cluster-based local outlier factor: clusters are split into large and
    small (the large ones hold an ``alpha`` share of the points, or end
    where a cluster is ``beta`` times bigger than the next); a point in a
    large cluster scores its distance to that centre, a point in a small
    cluster its distance to the nearest large centre."""
    centres = kmeans(points, features, clusters, iterations, seed, group, key)
    assigned = assign_nearest(points, centres, features, group, key).checkpoint()
    sizes = assigned.groupBy(*group, "cluster").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.partitionBy(*group).orderBy(F.col("_size").desc(), "cluster")
    sizes = sizes.withColumns({
        "_rank": F.row_number().over(w),
        "_cum": F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_total": F.sum("_size").over(Window.partitionBy(*group)),
        "_next": F.lead("_size").over(w),
    })
    cut = (F.col("_cum") >= F.lit(alpha) * F.col("_total")) | (F.col("_size") >= F.lit(beta) * F.col("_next"))
    first_cut = sizes.where(cut).groupBy(*group).agg(F.min("_rank").alias("_b"))
    sizes = sizes.join(first_cut, list(group), "left").withColumn(
        "large", F.col("_rank") <= F.coalesce(F.col("_b"), F.lit(clusters)))
    large = sizes.where("large").select(*group, "cluster").join(centres, [*group, "cluster"])
    with_flag = assigned.join(sizes.select(*group, "cluster", "large"), [*group, "cluster"])
    near_large = assign_nearest(with_flag.where(~F.col("large")).select(*group, key, *features), large, features, group, key)
    small_scores = near_large.select(*group, key, F.col("distance").alias("score"))
    large_scores = with_flag.where("large").select(*group, key, F.col("distance").alias("score"))
    return large_scores.unionByName(small_scores)


# ---- isolation forest --------------------------------------------------------

def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search
    tree of n points (the normaliser of isolation depth)."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649) - 2.0 * (n - 1.0) / n


def _grow_tree(columns: list[list[float]], rng: np.random.Generator, max_depth: int):
    """One isolation tree of the points in ``columns`` (a list per feature) as flat
    arrays; leaves carry depth + c(size). Most nodes hold few points, for which plain
    lists are faster than arrays."""
    feat, thr, left, right, leaf_len = [], [], [], [], []

    def node(columns, depth):
        me, size = len(feat), len(columns[0])
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_len.append(0.0)
        usable = []
        if depth < max_depth and size > 1:
            spans = [(i, min(c), max(c)) for i, c in enumerate(columns)]
            usable = [s for s in spans if s[1] < s[2]]
        if not usable:
            leaf_len[me] = depth + average_path(size)
            return me
        f, low, high = usable[rng.integers(0, len(usable))]
        t = rng.uniform(low, high)
        below = [x < t for x in columns[f]]
        feat[me], thr[me] = f, t
        left[me] = node([list(compress(c, below)) for c in columns], depth + 1)
        above = [not x for x in below]
        right[me] = node([list(compress(c, above)) for c in columns], depth + 1)
        return me

    node(columns, 0)
    return feat, thr, left, right, leaf_len


def tree_samples(points: DataFrame, features, trees: int, sample: int, seed: int = 42, group=GROUP, key="time") -> DataFrame:
    """A sample of at most ``sample`` points per group for each tree, drawn anew
    for every tree by a seeded hash of (group, key, tree)."""
    draw = F.pmod(F.xxhash64(*group, key, "tree", F.lit(seed)), F.lit(1 << 31)) / F.lit(float(1 << 31))
    counted = points.withColumn("_n", F.count("*").over(Window.partitionBy(*group)))
    each = counted.select(*group, key, *features, "_n", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    # Only about twice the needed share is sorted, for the exact first ``sample``.
    draws = each.withColumn("_h", draw).where(F.col("_h") < F.lit(2.0 * sample) / F.col("_n")).drop("_n")
    wt = Window.partitionBy(*group, "tree").orderBy("_h", key)
    return draws.withColumn("_r", F.row_number().over(wt)).where(F.col("_r") <= sample).drop("_r", "_h")


def isolation_forest_scores(points: DataFrame, features, trees: int = 100, sample: int = 256, seed: int = 42,
                            group=GROUP, key="time") -> DataFrame:
    """Isolation forest: ``trees`` random trees per group, each grown on a
    sample of at most ``sample`` points (so every tree-building task holds
    a bounded number of rows); score 2^(-mean depth / c(sample)), larger
    is more isolated. Sampling is a seeded hash per (point, tree); trees
    are flat arrays, and a station's points (at most one per hour) go through
    them side by side."""
    if list(group) != ["stationcode"]:
        raise ValueError("isolation_forest_scores groups by stationcode")
    max_depth = int(math.ceil(math.log2(max(sample, 2))))
    fnames = list(features)
    c_norm = average_path(float(sample))

    def score(pts, sampled):
        """Mean depth of a station's points, all of them one step at a time."""
        import pandas as pd

        station = int(pts["stationcode"].iloc[0])
        values, rows = np.concatenate([pts[f].to_numpy(dtype=float) for f in fnames]), np.arange(len(pts))
        total, grown = np.zeros(len(pts)), 0
        for tree, some in sampled.groupby("tree"):
            rng = np.random.default_rng([seed, station % (2**31), tree])
            feat, thr, left, right, leaf_len = map(np.asarray, _grow_tree([some[f"_s_{f}"].tolist() for f in fnames], rng, max_depth))
            # A leaf leads to itself, so all points take the same number of steps.
            leaf, size = feat < 0, len(feat)
            start = np.where(leaf, 0, feat) * len(pts)
            child = np.concatenate([np.where(leaf, np.arange(size), side) for side in (right, left)])
            node = np.zeros(len(pts), dtype=int)
            for _ in range(max_depth):
                node = child[(values[start[node] + rows] < thr[node]) * size + node]
            total += leaf_len[node]
            grown += 1
        return pd.DataFrame({"stationcode": pts["stationcode"], key: pts[key], "score": 2.0 ** (-total / max(grown, 1) / c_norm)})

    schema = T.StructType([points.schema["stationcode"], points.schema[key], T.StructField("score", T.DoubleType())])
    # The samples are drawn where the points are, so only the points are shuffled.
    pts = _dealt_out(points.select(*group, key, *[F.col(f).cast("double").alias(f) for f in fnames]), group)
    sampled = tree_samples(pts, fnames, trees, sample, seed, group, key).select(
        F.col("stationcode").alias("_station"), "tree", *[F.col(f).alias(f"_s_{f}") for f in fnames])
    return pts.groupBy(*group).cogroup(sampled.groupBy("_station")).applyInPandas(score, schema)


# ---- one-class SVM (random Fourier features) --------------------------------


def one_class_svm_scores(points: DataFrame, features, nu: float = 0.5, dims: int = 64, iterations: int = 300,
                         seed: int = 42, group=GROUP, key="time") -> DataFrame:
    """One-class SVM with a radial kernel, approximated by ``dims`` random
    Fourier features of the standardised features (gamma = 1 / number of
    features). Score: rho - w.phi, positive outside the boundary, which leaves
    a share ``nu`` of the group's points outside.

    In the dual, w is a mean of points that each weigh at most 1 / (nu n). Every
    step (Frank-Wolfe) moves w towards the mean of the nu n points that are
    furthest outside. A group has at most one point per hour, so it fits a task."""
    d = len(features)
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, math.sqrt(2.0 / d), size=(d, dims))
    phase = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    fnames = list(features)

    def score(pts):
        pts = pts.sort_values(key, ignore_index=True)
        x = pts[fnames].to_numpy(dtype=float)
        spread = x.std(axis=0)
        z = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1.0)
        phi = math.sqrt(2.0 / dims) * np.cos(z @ omega + phase)
        outside = max(1, int(round(nu * len(x))))
        w = phi.mean(axis=0)
        for step in range(iterations):
            worst = np.zeros(len(x))
            worst[np.argpartition(phi @ w, outside - 1)[:outside]] = 1.0 / outside
            w += 2.0 / (step + 3) * (worst @ phi - w)
        inside = phi @ w
        return pts[[*group, key]].assign(score=np.quantile(inside, nu) - inside)

    schema = T.StructType([*[points.schema[g] for g in group], points.schema[key], T.StructField("score", T.DoubleType())])
    pts = points.select(*group, key, *[F.col(f).cast("double").alias(f) for f in fnames])
    return _dealt_out(pts, group).groupBy(*group).applyInPandas(score, schema)
