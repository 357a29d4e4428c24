"""Per-group supervised classifiers of binary labels, as Spark jobs.

* multinomial naive Bayes: per-class feature sums (one aggregation), scored
  with column arithmetic;
* k-nearest-neighbour majority vote on the exact ``knn_join``;
* an approximate radial-kernel SVM: random Fourier features and a linear
  squared-hinge model per group, fitted by Newton steps;
* hold-out accuracy and per-class precision/recall/F1 reports.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmqc.operators.neighbours import knn_join

GROUP = ("stationcode",)


def naive_bayes_fit(train: DataFrame, features, label: str = "label", group=GROUP, alpha: float = 1.0) -> DataFrame:
    """Per group and class: log prior and smoothed log feature weights,
    theta_j = (sum_j + alpha) / (sum of all sums + alpha * n_features)."""
    g = train.groupBy(*group, label).agg(F.count(F.lit(1)).alias("_ny"), *[F.sum(f).alias(f"_s{i}") for i, f in enumerate(features)])
    total_n = F.sum("_ny").over(Window.partitionBy(*group))
    all_sums = reduce(lambda a, b: a + b, [F.col(f"_s{i}") for i in range(len(features))])
    denom = all_sums + F.lit(alpha * len(features))
    return g.select(
        *group, label, F.log(F.col("_ny") / total_n).alias("log_prior"),
        F.array(*[F.log((F.col(f"_s{i}") + F.lit(alpha)) / denom) for i in range(len(features))]).alias("log_theta"),
    )


def naive_bayes_predict(rows: DataFrame, model: DataFrame, features, label: str = "label", group=GROUP) -> DataFrame:
    """Adds ``prediction``: the class with the higher log posterior; 0 on a
    tie or when a class is missing from the group's model."""
    def cls(c):
        m = model.where(F.col(label) == c).select(*group, F.col("log_prior").alias(f"_lp{c}"), F.col("log_theta").alias(f"_lt{c}"))
        return m
    out = rows.join(cls(0), list(group), "left").join(cls(1), list(group), "left")

    def score(c):
        terms = [F.col(f) * F.element_at(F.col(f"_lt{c}"), i + 1) for i, f in enumerate(features)]
        return F.col(f"_lp{c}") + reduce(lambda a, b: a + b, terms)

    both = F.col("_lp0").isNotNull() & F.col("_lp1").isNotNull()
    pred = F.when(both & (score(1) > score(0)), F.lit(1)).otherwise(F.lit(0))
    return out.withColumn("prediction", pred).drop("_lp0", "_lt0", "_lp1", "_lt1")


def knn_predict(rows: DataFrame, train: DataFrame, features, label: str = "label", k: int = 5, group=GROUP,
                key: str = "time", exclude_self: bool = True) -> DataFrame:
    """Adds ``prediction``: the majority label of each row's k nearest
    training rows of its group (the row itself excluded; ties in distance
    to the earlier key)."""
    nb = knn_join(rows, train, features, k, group, key, exclude_self)
    labels = train.select(*group, F.col(key).alias("nb_key"), F.col(label).alias("_nl"))
    votes = nb.join(labels, [*group, "nb_key"]).groupBy(*group, key).agg(
        F.sum("_nl").alias("_ones"), F.count(F.lit(1)).alias("_nn"))
    pred = F.when(F.col("_ones") * 2 > F.col("_nn"), F.lit(1)).otherwise(F.lit(0))
    return rows.join(votes.select(*group, key, pred.alias("prediction")), [*group, key], "left")


def fourier_features(df: DataFrame, features, dims: int, seed: int, group=GROUP, gamma: float | None = None,
                     stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Standardise features per group (with ``stats`` if given, else the
    group's own mean and population std) and map them to ``dims`` random
    Fourier features of a radial kernel exp(-gamma |x - y|^2)."""
    d = len(features)
    gamma = gamma if gamma is not None else 1.0 / d
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, d))
    phase = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    if stats is None:
        stats = df.groupBy(*group).agg(*[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)],
                                       *[F.stddev_pop(f).alias(f"_s{i}") for i, f in enumerate(features)])
    z = df.join(stats, list(group))
    zs = [F.coalesce(F.try_divide(F.col(f) - F.col(f"_m{i}"), F.col(f"_s{i}")), F.lit(0.0)) for i, f in enumerate(features)]
    scale = math.sqrt(2.0 / dims)
    phi = F.array(*[
        F.lit(scale) * F.cos(reduce(lambda a, b: a + b, [zs[i] * F.lit(float(omega[j, i])) for i in range(d)])
                             + F.lit(float(phase[j])))
        for j in range(dims)
    ])
    cols = [c for c in df.columns]
    return z.select(*cols, phi.alias("_phi")), stats


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def linear_svm_fit(train: DataFrame, dims: int, label: str = "label", group=GROUP, cost: float = 10.0,
                   iterations: int = 30) -> DataFrame:
    """Per-group linear SVM on the ``_phi`` array column: minimises
    1/2 |w|^2 + cost * sum max(0, 1 - y (w.phi + b))^2 with y = +-1.

    Each Newton step solves for the rows inside the margin; it ends when those
    stay the same. A group has at most one row per hour, so it fits a task.
    Returns (group, _w, _b)."""

    def loss(x, y, w):
        return 0.5 * w[:-1] @ w[:-1] + cost * (np.maximum(0.0, 1.0 - y * (x @ w)) ** 2).sum()

    def fit(rows):
        rows = rows.sort_values("_order", ignore_index=True)
        x = np.column_stack([np.stack(rows["_phi"]), np.ones(len(rows))])
        y = np.where(rows["_y"] == 1, 1.0, -1.0)
        keep_small = np.diag(np.append(np.ones(dims), 1e-6))
        w, near = np.zeros(dims + 1), None
        for _ in range(iterations):
            inside = y * (x @ w) < 1
            if near is not None and (inside == near).all():
                break
            near = inside
            goal = np.linalg.solve(keep_small + 2 * cost * x[near].T @ x[near], 2 * cost * x[near].T @ y[near])
            w = min((w + step * (goal - w) for step in (1.0, 0.5, 0.25, 0.1, 0.02)), key=lambda c: loss(x, y, c))
        return rows[list(group)].head(1).assign(_w=[w[:-1]], _b=w[-1])

    schema = T.StructType([*[train.schema[g] for g in group], T.StructField("_w", T.ArrayType(T.DoubleType())),
                           T.StructField("_b", T.DoubleType())])
    data = train.select(*group, "_phi", F.col(label).alias("_y"), F.xxhash64("_phi", label).alias("_order"))
    return data.groupBy(*group).applyInPandas(fit, schema)


def linear_svm_predict(rows: DataFrame, model: DataFrame, group=GROUP) -> DataFrame:
    out = rows.join(model, list(group), "left")
    pred = F.when((_dot("_w", "_phi") + F.col("_b")) > 0, F.lit(1)).otherwise(F.lit(0))
    return out.withColumn("prediction", pred).drop("_w", "_b")


def accuracy(pred: DataFrame, group=GROUP, label: str = "label") -> DataFrame:
    return pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("accuracy"))


def classification_report(pred: DataFrame, group=GROUP, label: str = "label") -> DataFrame:
    """Per group and class 0/1: precision, recall, F1 and support, plus
    'macro' and 'weighted' means; a ratio with a zero denominator is 0."""
    g = pred.groupBy(*group).agg(
        *[F.count_if((F.col(label) == c) & (F.col("prediction") == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(F.col("prediction") == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(F.col(label) == c).alias(f"sup{c}") for c in (0, 1)],
    )

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    cols = {}
    for c in (0, 1):
        p = safe(F.col(f"tp{c}").cast("double"), F.col(f"pp{c}"))
        r = safe(F.col(f"tp{c}").cast("double"), F.col(f"sup{c}"))
        cols[f"p{c}"] = p
        cols[f"r{c}"] = r
    g = g.withColumns(cols)
    g = g.withColumns({f"f{c}": safe(F.lit(2.0) * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")) for c in (0, 1)})
    total = F.col("sup0") + F.col("sup1")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.alias("support"))

    def mean(x):
        return (F.col(f"{x}0") + F.col(f"{x}1")) / F.lit(2.0)

    def wmean(x):
        return safe(F.col(f"{x}0") * F.col("sup0") + F.col(f"{x}1") * F.col("sup1"), total.cast("double"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("sup0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("sup1")),
        row("macro", mean("p"), mean("r"), mean("f"), total),
        row("weighted", wmean("p"), wmean("r"), wmean("f"), total),
    )
    return g.select(*group, F.explode(rows).alias("r")).select(*group, "r.*")
