"""Least-squares fits per group, as aggregations joined back to the rows.

A fit is a handful of co-moment aggregates per group (``regr_*``,
``covar_pop``, ``var_pop``), so fitting costs one partial-aggregated shuffle
and the coefficient table has one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A two-predictor fit is treated as not unique when the determinant of the
# predictors' covariance matrix is below this share of its diagonal product.
SINGULAR_TOL = 1e-12


def fit_line(df: DataFrame, y: str, x: str, by=("stationcode",)) -> DataFrame:
    """y = intercept + slope*x per group over rows with both present:
    (by..., n, slope, intercept, r2); slope NULL when x is constant or n < 2,
    r2 NULL when either side is constant."""
    sxx = F.regr_sxx(F.col(y), F.col(x))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    g = df.groupBy(*by).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"), sxx.alias("_sxx"), sxy.alias("_sxy"), syy.alias("_syy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_ax"), F.regr_avgy(F.col(y), F.col(x)).alias("_ay"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return g.select(
        *by, "n", slope.alias("slope"), (F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def fit_plane(df: DataFrame, y: str, x1: str, x2: str, by=("stationcode",)) -> DataFrame:
    """y = a + b1*x1 + b2*x2 per group from the normal equations in
    covariance form: (by..., a, b1, b2), NULL coefficients when the fit is
    not unique (singular predictor covariance)."""
    g = df.groupBy(*by).agg(
        F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("c1"), F.covar_pop(x2, y).alias("c2"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    ok = (F.col("v11") > 0) & (F.col("v22") > 0) & (det > F.lit(SINGULAR_TOL) * F.col("v11") * F.col("v22"))
    b1 = F.when(ok, (F.col("v22") * F.col("c1") - F.col("v12") * F.col("c2")) / det)
    b2 = F.when(ok, (F.col("v11") * F.col("c2") - F.col("v12") * F.col("c1")) / det)
    g = g.select(*by, b1.alias("b1"), b2.alias("b2"), "m1", "m2", "my")
    return g.select(*by, (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("a"), "b1", "b2")


def residual_flags(df: DataFrame, y: str, x: str, name: str, z: float = 3.0, window=None, min_rows: int = 3) -> DataFrame:
    """Adds ``<name>_resid`` (y minus the group's fitted line) and
    ``<name>_flag`` (|resid| > z sample standard deviations of the group's
    residuals). Fit, residuals and spread are window aggregates over the
    same group partition, so the rows are shuffled once."""
    w = window if window is not None else Window.partitionBy("stationcode")
    sxx = F.regr_sxx(F.col(y), F.col(x)).over(w)
    slope = F.col(f"_{name}_sxy") / F.col(f"_{name}_sxx")
    df = df.withColumns(
        {
            f"_{name}_sxx": sxx,
            f"_{name}_sxy": F.regr_sxy(F.col(y), F.col(x)).over(w),
            f"_{name}_ax": F.regr_avgx(F.col(y), F.col(x)).over(w),
            f"_{name}_ay": F.regr_avgy(F.col(y), F.col(x)).over(w),
            f"_{name}_n": F.count(F.lit(1)).over(w),
        }
    )
    ok = (F.col(f"_{name}_n") >= min_rows) & (F.col(f"_{name}_sxx") > 0)
    fitted = (F.col(f"_{name}_ay") - slope * F.col(f"_{name}_ax")) + slope * F.col(x)
    df = df.withColumn(f"{name}_resid", F.when(ok, F.col(y) - fitted))
    spread = F.stddev_samp(f"{name}_resid").over(w)
    df = df.withColumn(f"{name}_flag", F.abs(F.col(f"{name}_resid")) > F.lit(z) * spread)
    return df.drop(*[f"_{name}_{s}" for s in ("sxx", "sxy", "ax", "ay", "n")])
