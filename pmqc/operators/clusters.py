"""k-means over all rows of a table at once, without gathering them anywhere.

Seeding is parallel and oversampled (k-means||): in a few passes each point becomes a
candidate with a probability that grows with its distance to the candidates so far.
The few hundred candidates, each with the number of points next to it, are clustered
on the driver, and this start is refined by passes over all points. A task only
returns the sums and counts of its clusters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 5
STARTS = 40


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre and the squared distance to it, for every point."""
    best, least = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    for i, centre in enumerate(centres):
        apart = ((points - centre) ** 2).sum(axis=1)
        closer = apart < least
        best[closer], least[closer] = i, apart[closer]
    return best, least


def _sums(points: DataFrame, columns: list[str], centres: np.ndarray) -> np.ndarray:
    """For each centre the count, squared distances and column sums of its points."""
    names = ["n", "cost", *[f"s{i}" for i in range(len(columns))]]

    def add_up(frames):
        total = np.zeros((len(centres), len(names)))
        for frame in frames:
            x = frame[columns].to_numpy(dtype=float)
            best, apart = _nearest(x, centres)
            np.add.at(total, best, np.column_stack([np.ones(len(x)), apart, x]))
        yield pd.DataFrame(total, columns=names).assign(centre=range(len(centres)))

    schema = ", ".join(f"{c} double" for c in names) + ", centre long"
    rows = points.select(*columns).mapInPandas(add_up, schema).groupBy("centre").agg(*[F.sum(c) for c in names]).collect()
    out = np.zeros((len(centres), len(names)))
    for row in rows:  # one for each centre
        out[row[0]] = row[1:]
    return out


def _candidates(points: DataFrame, columns: list[str], k: int, seed: int) -> np.ndarray:
    """About 8 k points for each pass, spread over the data. Draws are hashes of the
    points themselves, so neither the order nor the partitions of the rows matter."""
    first = points.select(*columns).orderBy(F.xxhash64(F.lit(seed), *columns), *columns).limit(1).collect()
    found = np.array(first, dtype=float).reshape(-1, len(columns))
    for turn in range(PASSES):
        cost = _sums(points, columns, found)[:, 1].sum()
        if cost <= 0:
            break
        near, share = found, 8 * k / cost

        def draw(frames, near=near, share=share):
            for frame in frames:
                apart = _nearest(frame[columns].to_numpy(dtype=float), near)[1]
                yield frame.loc[frame["_draw"] < apart * share, columns]

        uniform = (F.xxhash64(F.lit(seed), F.lit(turn), *columns) / 2.0**64 + 0.5).alias("_draw")
        schema = ", ".join(f"`{c}` double" for c in columns)
        new = points.select(*columns, uniform).mapInPandas(draw, schema).distinct().collect()
        found = np.unique(np.vstack([found, np.array(new, dtype=float).reshape(-1, len(columns))]), axis=0)
    return found


def _cluster_few(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several weighted k-means runs on a small number of points."""
    rng, best, least = np.random.default_rng(seed), points[:k], np.inf
    for _ in range(STARTS):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            chance = _nearest(points, centres)[1] * weights
            if chance.sum() <= 0:
                break
            centres = np.vstack([centres, points[rng.choice(len(points), 1, p=chance / chance.sum())]])
        for _ in range(50):
            near, _ = _nearest(points, centres)
            moved = np.array([np.average(points[near == i], axis=0, weights=weights[near == i]) if (near == i).any() else c for i, c in enumerate(centres)])
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        cost = (_nearest(points, centres)[1] * weights).sum()
        if cost < least:
            best, least = centres, cost
    return best


def pooled_kmeans(points: DataFrame, columns: list[str], k: int, seed: int = 42, rounds: int = 100) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(rows, means, sizes): ``points`` with ``cluster`` (from 1, by falling size) and
    ``distance`` to its mean, and the mean and size of each cluster.

    ``points`` should be checkpointed or a stored table, as every pass reads them. With
    at most ``k`` different points each of them is a cluster. NULLs are not allowed."""
    different = points.select(*columns).distinct().limit(k + 1).collect()
    if len(different) <= k:
        centres = np.array(sorted(different), dtype=float).reshape(-1, len(columns))
    else:
        found = _candidates(points, columns, k, seed)
        centres = _cluster_few(found, np.maximum(_sums(points, columns, found)[:, 0], 1e-9), k, seed)
    means, sizes = centres, np.zeros(len(centres))
    for _ in range(rounds if len(centres) else 0):
        sums = _sums(points, columns, centres)
        sizes = sums[:, 0]
        means = np.where(sizes[:, None] > 0, sums[:, 2:] / np.maximum(sizes, 1)[:, None], centres)
        if np.abs(means - centres).max() < 1e-6:
            break
        centres = means
    order = np.argsort(-sizes, kind="stable")
    centres, means, sizes = centres[order], means[order], sizes[order]

    def assign(frames):
        for frame in frames:
            x = frame[columns].to_numpy(dtype=float)
            best, _ = _nearest(x, centres)
            yield frame.assign(cluster=best + 1, distance=np.sqrt(((x - means[best]) ** 2).sum(axis=1)))

    schema = points.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).schema
    return points.mapInPandas(assign, schema), means, sizes
