"""One support-vector classifier for all rows of a table, whatever their number.

The radial kernel is approximated by random Fourier features of the standardised
inputs; on those the model is linear and minimises

    1/2 |w|^2 + cost * sum max(0, 1 - y (w.phi + b))^2,   y = +-1

by Newton steps. What a step needs are sums over the rows inside the margin, so
every task returns one small matrix and the matrices are added in a tree. No
task holds more than a batch of rows, and but for rounding the model doesn't
depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
SHORTER_STEPS = (1.0, 0.5, 0.25, 0.1, 0.02)


@dataclass
class PooledSvm:
    features: list[str]
    centre: np.ndarray
    spread: np.ndarray
    omega: np.ndarray
    phase: np.ndarray
    weights: np.ndarray  # one for each Fourier feature, then the bias

    def lift(self, x: np.ndarray) -> np.ndarray:
        """The Fourier features of rows of inputs, and a column of ones."""
        waves = np.cos((x - self.centre) / self.spread @ self.omega + self.phase)
        return np.column_stack([np.sqrt(2.0 / len(self.phase)) * waves, np.ones(len(x))])

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction`` 1 or 0; null where an input is missing."""

        @F.pandas_udf("double")
        def margin(*inputs: pd.Series) -> pd.Series:
            return pd.Series(self.lift(np.column_stack(inputs).astype(float)) @ self.weights)

        found = margin(*[F.col(f).cast("double") for f in self.features])
        missing = F.isnull("_margin") | F.isnan("_margin")
        return rows.withColumn("_margin", found).withColumn("prediction", F.when(~missing, (F.col("_margin") > 0).cast("int"))).drop("_margin")


def _added(table: DataFrame, parts: int) -> np.ndarray:
    """The sum of the vectors that up to ``parts`` tasks return, added in a tree."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v) for batch in batches for v in batch.column(0).to_pylist())
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        table = table.repartition(parts).mapInArrow(add, "sums binary")
    return sum(np.frombuffer(r.sums) for r in table.collect())


def fit(train: DataFrame, features: list[str], label: str = "label", dims: int = 128, cost: float = 10.0, iterations: int = 30, seed: int = 7) -> PooledSvm:
    """Fit on all rows whose label is 0 or 1 and whose inputs are all there.

    Without such rows the model predicts 0."""
    side = F.when(F.col(label) == 1, 1.0).when(F.col(label) == 0, -1.0)
    rows = train.select(*[F.col(f).cast("double").alias(f) for f in features], side.alias("_y")).dropna().checkpoint()
    numbered = rows.withColumn("_part", F.spark_partition_id())
    parts, *stats = numbered.agg(F.max("_part"), *[F.avg(f) for f in features], *[F.stddev_pop(f) for f in features]).first()
    rng, d, m = np.random.default_rng(seed), len(features), dims + 1
    centre, spread = np.array([s or 0.0 for s in stats]).reshape(2, d)
    omega, phase = rng.normal(0.0, np.sqrt(2.0 / d), (d, dims)), rng.uniform(0.0, 2.0 * np.pi, dims)
    model = PooledSvm(list(features), centre, np.where(spread > 0, spread, 1.0), omega, phase, np.zeros(m))
    if parts is None:
        return model
    shrink = np.append(np.ones(dims), 1e-6)

    def measure(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The loss of each candidate, and where a Newton step from the first one leads."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(candidates) + m + m * m)
            for batch in batches:
                *x, y = (c.to_numpy() for c in batch.columns)
                phi = model.lift(np.column_stack(x))
                slack = np.maximum(0.0, 1.0 - y[:, None] * (phi @ candidates.T))
                near = phi[slack[:, 0] > 0]
                total += np.concatenate([(slack**2).sum(axis=0), near.T @ y[slack[:, 0] > 0], (near.T @ near).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

        slack, pull, curve = np.split(_added(rows.mapInArrow(add_up, "sums binary"), parts + 1), [len(candidates), len(candidates) + m])
        goal = np.linalg.solve(np.diag(shrink) + 2 * cost * curve.reshape(m, m), 2 * cost * pull)
        return 0.5 * (candidates[:, :-1] ** 2).sum(axis=1) + cost * slack, goal

    best = model.weights
    (loss,), goal = measure(best[None])
    for _ in range(iterations):
        steps = np.stack([best + s * (goal - best) for s in SHORTER_STEPS])
        losses, after = measure(steps)
        pick = int(losses.argmin())
        if losses[pick] >= loss * (1 - 1e-9):
            break
        best, loss = steps[pick], losses[pick]
        goal = after if pick == 0 else measure(best[None])[1]
    model.weights = best
    return model
