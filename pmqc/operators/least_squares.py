"""Least-squares fits with many predictors, per group or over all rows.

Sums of squares lose half the digits when species rise and fall together, as ions of
one salt do. Here every task reduces its rows to a triangular factor (QR) instead, and
the factors of a group are stacked and reduced again, some at a time. The result is as
exact as a fit on all rows at once and has the size of the number of columns squared.

The factor of all columns answers every fit among them: any column on any others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many factors of a group are combined in separate tasks first.
BRANCHES = 32
# Below this share of the greatest singular value, columns count as dependent.
DEPENDENT = 1e-11


def _factor(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of a block of rows, filled up with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def triangular_factors(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """(by..., factor): per group the triangular factor of a column of ones and
    ``columns``, row by row. Rows with a NULL in ``columns`` take no part."""
    width = 1 + len(columns)
    keys = by or ["_all"]
    rows = df.dropna(subset=columns)
    rows = rows.select(*by, *columns) if by else rows.select(F.lit(0).alias("_all"), *columns)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keys)

    def reduce_task(frames):
        found = {}
        for frame in frames:
            for key, part in frame.groupby(keys, sort=False, dropna=False):
                block = np.column_stack([np.ones(len(part)), part[columns].to_numpy(dtype=float)])
                found[key] = _factor(np.vstack([found[key], block]) if key in found else block)
        branch = TaskContext.get().partitionId() % BRANCHES
        yield pd.DataFrame([(*key, branch, r.ravel()) for key, r in found.items()], columns=[*keys, "_branch", "factor"])

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.reshape(f, (width, width)) for f in frame["factor"]])
        return frame.iloc[:1].assign(factor=[_factor(stacked).ravel()])

    layout = f"{schema}, _branch int, factor array<double>"
    branches = rows.mapInPandas(reduce_task, layout).groupBy(*keys, "_branch").applyInPandas(combine, layout)
    return branches.groupBy(*keys).applyInPandas(combine, layout).select(*by, "factor")


def solve(factor: np.ndarray, predictors: list[int], target: int) -> np.ndarray | None:
    """Intercept and slopes of one column on others, or None if the rows behind the
    factor don't determine them. Columns count from 1, as 0 is the intercept's."""
    width = int(len(factor) ** 0.5)
    r = np.reshape(factor, (width, width))
    x = r[:, [0, *predictors]]
    scale = np.sqrt((x**2).sum(axis=0))
    if not scale.all():
        return None
    u, s, v = np.linalg.svd(x / scale, full_matrices=False)
    if s[-1] <= DEPENDENT * s[0]:
        return None
    return (v.T @ ((u.T @ r[:, target]) / s)) / scale


def fit_columns(df: DataFrame, target: str, predictors: list[str], by: list[str]) -> DataFrame:
    """(by..., coefficients): intercept and slopes of ``target`` on ``predictors`` for every
    group that determines them."""

    def fit(frames):
        for frame in frames:
            found = [solve(f, list(range(1, 1 + len(predictors))), 1 + len(predictors)) for f in frame["factor"]]
            frame = frame[by].assign(coefficients=found)
            yield frame[frame["coefficients"].notna()]

    schema = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in by)
    return triangular_factors(df, [*predictors, target], by).mapInPandas(fit, f"{schema}coefficients array<double>")
