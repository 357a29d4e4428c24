"""Exact k-nearest neighbours within groups, without comparing all pairs.

A group of ordinary size, such as the hours of a station, is searched in one task: only
its points are shuffled. Larger groups are cut into cells.

Each reference point belongs to the cell of its nearest pivot, one of a few points drawn
from its group. A query looks into its own cell first. The distance of the k-th point
found there tells which other cells can hold a nearer one, so it visits only those.

Queries and points meet cell by cell, and a task compares those of one cell as arrays.
Only the k nearest of each visited cell leave the task, as one row per query, so what is
shuffled and stored grows with the points and not with the compared pairs. Intermediate
tables are cut from lineage with ``checkpoint()`` in the session's checkpoint folder.

With a ``grid`` over one or two features, the cells are squares instead. A query looks
into its own and the adjacent ones; it is settled if its k-th nearest candidate lies
within one cell width, or if that width spans the whole group. The others are tried again
with wider cells. A grid over two of many features prunes little.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmqc.session import ensure_checkpoint_dir


def choose_grid(reference: DataFrame, features, group) -> list[str]:
    """The one or two features with the largest variance (a tiny aggregate)."""
    if len(features) <= 2:
        return list(features)
    row = reference.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    ranked = sorted(features, key=lambda f: -(row[f] or 0.0))
    return ranked[:2]


def _group_stats(reference: DataFrame, grid, group, k: int, query: DataFrame | None = None) -> DataFrame:
    """Per group: the starting cell width ``_r0`` (from the reference's
    interquartile spread) and ``_extent``, the largest span of the grid
    features over reference AND query points, so that a cell width of
    ``_extent`` puts every reference point in a query's adjacent cells."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, g in enumerate(grid):
        aggs += [
            F.min(g).alias(f"_lo{i}"), F.max(g).alias(f"_hi{i}"),
            F.percentile_approx(g, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)).alias(f"_q{i}"),
        ]
    s = reference.groupBy(*group).agg(*aggs)
    extent = reduce(F.greatest, [F.col(f"_hi{i}") - F.col(f"_lo{i}") for i in range(len(grid))]) \
        if len(grid) > 1 else (F.col("_hi0") - F.col("_lo0"))
    iqr = [F.col(f"_q{i}")[1] - F.col(f"_q{i}")[0] for i in range(len(grid))]
    if len(grid) == 1:
        est = iqr[0] * F.lit(float(k)) / F.col("_n")
    else:
        est = F.sqrt(iqr[0] * iqr[1] * F.lit(4.0 * k) / F.col("_n"))
    if query is not None:
        span = query.groupBy(*group).agg(*[F.min(g).alias(f"_qlo{i}") for i, g in enumerate(grid)],
                                         *[F.max(g).alias(f"_qhi{i}") for i, g in enumerate(grid)])
        s = s.join(span, list(group), "left")
        spans = [F.greatest(F.col(f"_hi{i}"), F.coalesce(F.col(f"_qhi{i}"), F.col(f"_hi{i}")))
                 - F.least(F.col(f"_lo{i}"), F.coalesce(F.col(f"_qlo{i}"), F.col(f"_lo{i}"))) for i in range(len(grid))]
        extent = reduce(F.greatest, spans) if len(spans) > 1 else spans[0]
    floor_r = F.greatest(extent / F.lit(2.0 ** 20), F.lit(1e-9))
    r0 = F.when(est.isNull() | (est <= 0), extent / F.lit(64.0)).otherwise(est)
    return s.select(*group, F.greatest(r0, floor_r).alias("_r0"), extent.alias("_extent"))


def _level(distance, r0):
    """Smallest level whose cell width r0 * 2^level covers ``distance``
    (NULL for a NULL distance)."""
    return F.when(distance.isNotNull(), F.greatest(F.lit(0), F.ceil(F.log2(distance / r0)).cast("int")))


def _cells(grid, width):
    return [F.floor(F.col(g) / width).cast("long").alias(f"_c{i}") for i, g in enumerate(grid)]


def _without_surplus(points: DataFrame, features, k: int, group, key) -> DataFrame:
    """Of equal reference points only the k + 1 earliest can be neighbours, as
    ties go to the smaller key and a point skips at most itself."""
    equal = Window.partitionBy(*group, *features).orderBy(key)
    return points.withColumn("_same", F.row_number().over(equal)).where(F.col("_same") <= k + 1).drop("_same")


#: Distances that a task holds at a time.
BLOCK = 1 << 20
#: Queries at most that are compared with the same points.
TOGETHER = 64
#: Points of a group that one task takes; larger groups are cut into cells.
WHOLE = 500_000


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(reduce(np.add, [np.square(x[:, None] - y[None, :]) for x, y in zip(a.T, b.T, strict=True)]))


def _nearest_of_all(asked: np.ndarray, points: np.ndarray, same, reach: np.ndarray, k: int):
    """``nearest`` by comparing every query with every point."""
    found = []
    step = max(1, BLOCK // len(points))
    for start in range(0, len(asked), step):
        part = slice(start, start + step)
        apart = _apart(asked[part], points)
        valid = ~(apart > reach[part, None])
        if same is not None:
            valid &= same[0][part, None] != same[1][None, :]
        apart[~valid] = np.inf
        if len(points) > k:
            valid &= ~(apart > np.partition(apart, k - 1, axis=1)[:, k - 1:k])
        query, point = np.nonzero(valid)
        apart = apart[query, point]
        order = np.lexsort((apart, query))
        query, point, apart = query[order], point[order], apart[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < k
        found.append((query[best] + start, point[best], apart[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def nearest(asked: np.ndarray, points: np.ndarray, same, reach: np.ndarray, k: int):
    """(query, point, distance) of the k nearest points within each query's reach, by
    query and distance; ties go to the earlier point. ``same`` holds the keys of queries
    and points if pairs with equal keys are to be skipped.

    Queries that lie close together form a block. They are first compared with the points
    next to the block; the k-th distance found there tells how far around it to search."""
    if len(points) <= 4 * TOGETHER:
        return _nearest_of_all(asked, points, same, reach, k)
    found = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    first, sides = k + TOGETHER, [np.ascontiguousarray(p) for p in points.T]
    for part in _blocks(asked):
        at, limit = asked[part], reach[part]
        # No query of the block is nearer to a point than the box around them.
        gap = reduce(np.maximum, [np.maximum(low - p, p - high) for p, low, high in zip(sides, at.min(axis=0), at.max(axis=0), strict=True)])
        if first < len(points):
            some = np.argpartition(gap, first)[:first]
            apart = _apart(at, points[some])
            if same is not None:
                apart[same[0][part, None] == same[1][some]] = np.inf
            limit = np.minimum(limit, np.partition(apart, k - 1, axis=1)[:, k - 1] * (1 + 1e-9) + 1e-300)
        margin = limit + (limit + np.abs(at).max(axis=1)) * 1e-9
        for few in np.array_split(np.argsort(limit, kind="stable"), [len(part) * 7 // 8]):
            if len(few):
                some = np.flatnonzero(gap <= margin[few].max())
                if len(some):
                    keys = None if same is None else (same[0][part[few]], same[1][some])
                    query, point, apart = _nearest_of_all(at[few], points[some], keys, limit[few], k)
                    found.append((part[few][query], some[point], apart))
    query, point, apart = [np.concatenate(x) for x in zip(*found, strict=True)]
    order = np.argsort(query, kind="stable")
    return query[order], point[order], apart[order]


def _blocks(x: np.ndarray) -> list[np.ndarray]:
    """The rows of ``x`` in blocks of close ones, halved along their widest feature."""
    done, todo = [], [np.arange(len(x))]
    while todo:
        part = todo.pop()
        if len(part) <= TOGETHER:
            done.append(part)
        else:
            widest = np.argmax(np.ptp(x[part], axis=0))
            part = part[np.argpartition(x[part, widest], len(part) // 2)]
            todo += [part[:len(part) // 2], part[len(part) // 2:]]
    return done


def _compared(queries: DataFrame, cells: DataFrame, on, features, k: int, group, key: str, exclude_self: bool) -> DataFrame:
    """Each query beside the points of one cell (equal ``on`` columns): a row for the query
    and cell, whose ``_near`` holds the k nearest of these points within ``_reach``."""

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        found = [np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)]
        if not (asked.num_rows and points.num_rows):
            asked = asked.slice(0, 0)
        else:
            points = points.sort_by("nb_key")
            same = (asked[key].to_numpy(), points["nb_key"].to_numpy()) if exclude_self else None
            columns = lambda table, names: np.column_stack([table[c].to_numpy().astype(float) for c in names])
            found = nearest(columns(asked, features), columns(points, [f"_r_{f}" for f in features]), same, asked["_reach"].to_numpy(), k)
        query, point, apart = found
        ends = np.searchsorted(query, np.arange(asked.num_rows + 1)).astype(np.int32)
        near = pa.StructArray.from_arrays([pa.array(apart), points["nb_key"].combine_chunks().take(pa.array(point))], ["distance", "nb_key"])
        return asked.select(kept).append_column("_near", pa.ListArray.from_arrays(pa.array(ends), near))

    kept = [*group, key, *features]
    near = T.StructType([T.StructField("distance", T.DoubleType()), T.StructField("nb_key", cells.schema["nb_key"].dataType)])
    schema = T.StructType([*[queries.schema[c] for c in kept], T.StructField("_near", T.ArrayType(near))])
    # Few bytes are much work here, so the partitions are not to be joined into fewer.
    parts, there = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), [f"_cell_{c}" for c in on]
    cells = cells.withColumnsRenamed(dict(zip(on, there, strict=True))).repartition(parts, *there)
    return queries.repartition(parts, *on).groupBy(*on).cogroup(cells.groupBy(*there)).applyInArrow(search, schema)


def _merged(lists: DataFrame, k: int, group, key: str) -> DataFrame:
    """One row per query with the k nearest points of all cells that it visited."""
    return lists.groupBy(*group, key).agg(F.slice(F.sort_array(F.flatten(F.collect_list("_near"))), 1, k).alias("_near"))


def _ranked(lists: DataFrame, group, key: str) -> DataFrame:
    return lists.select(*group, key, F.posexplode("_near").alias("_i", "_n")).select(
        *group, key, (F.col("_i") + 1).alias("nb_rank"), "_n.nb_key", "_n.distance")


def _distance(a, b):
    return F.sqrt(reduce(lambda x, y: x + y, [(i - j) * (i - j) for i, j in zip(a, b, strict=True)]))


def _once(value, then):
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def pivot_cells(reference: DataFrame, features, group, key: str, pivots: int, least: int) -> DataFrame:
    """Per group the array ``_pivots`` of up to ``pivots`` different reference points, drawn by
    a hash of their key, as the centres of its cells; one for every ``least`` points."""
    drawn = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
    enough = F.greatest(F.lit(1), F.count("*").over(Window.partitionBy(*group)) / least)
    some = reference.dropDuplicates([*group, *features]).withColumns({"_i": F.row_number().over(drawn), "_most": enough})
    some = some.where((F.col("_i") <= pivots) & (F.col("_i") <= F.col("_most")))
    return some.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_i", *features))).alias("_pivots"))


def pivot_knn_join(query: DataFrame, reference: DataFrame, features, k: int, group=("stationcode",), key: str = "time",
                   exclude_self: bool = True, pivots: int = 48) -> DataFrame:
    """``knn_join`` by pivots, for groups of any size and any number of features."""
    group, features = list(group), list(features)
    ensure_checkpoint_dir(query.sparkSession)
    notnull = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    q = query.where(notnull).select(*group, key, *features).checkpoint()
    base = q if reference is query else reference.where(notnull).select(*group, key, *features).checkpoint()
    centres = F.broadcast(pivot_cells(base, features, group, key, pivots, 4 * k).checkpoint())

    # The nearest pivot is the point's cell.
    away_from = lambda p: _distance([F.col(f) for f in features], [p[f] for f in features])
    nearest = F.array_min(F.transform("_pivots", lambda p, i: F.struct(away_from(p).alias("away"), i.alias("i"))))
    placed = lambda df: df.join(centres, group).withColumn("_home", nearest).withColumn("_cell", F.col("_home.i"))
    cells = placed(_without_surplus(base, features, k, group, key)).select(
        *group, "_cell", F.col("_home.away").alias("_from_pivot"), F.col(key).alias("nb_key"), *[F.col(f).alias(f"_r_{f}") for f in features]
    ).checkpoint()
    radii = F.broadcast(cells.groupBy(*group, "_cell").agg(F.max("_from_pivot").alias("radius")).groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("_cell", "radius"))).alias("_radii")))

    on, points = [*group, "_cell"], cells.drop("_from_pivot")
    asked = placed(q).select(*on, key, *features, F.lit(float("inf")).alias("_reach"))
    near = _compared(asked, points, on, features, k, group, key, exclude_self).checkpoint()
    reach = F.coalesce(F.get("_near", F.lit(k - 1))["distance"] * (1 + 1e-9) + 1e-300, F.lit(float("inf")))

    def worth(home, own, pivot, i):
        # The cell lies within its radius, and beyond the middle between both pivots.
        apart = _distance([pivot[f] for f in features], [own[f] for f in features])
        begins = lambda away: F.greatest(away - F.element_at("_radii", i), (away * away - home["away"] * home["away"]) / (2 * apart))
        near_enough = _once(away_from(pivot), lambda away: begins(away) <= F.col("_reach") + (F.col("_reach") + away) * 1e-9)
        return F.when((i != home["i"]) & near_enough, i)

    to_visit = _once(nearest, lambda home: _once(F.get("_pivots", home["i"]), lambda own: F.array_compact(
        F.transform("_pivots", lambda pivot, i: worth(home, own, pivot, i)))))
    others = near.withColumn("_reach", reach).join(centres, group).join(radii, group).select(
        *group, key, *features, "_reach", F.explode(to_visit).alias("_cell"))
    far = _compared(others, points, on, features, k, group, key, exclude_self)
    lists = near.select(*group, key, "_near").unionByName(far.where(F.size("_near") > 0).select(*group, key, "_near"))
    return _ranked(_merged(lists, k, group, key).checkpoint(), group, key)


def knn_join(query: DataFrame, reference: DataFrame, features, k: int, group=("stationcode",), key: str = "time",
             exclude_self: bool = True, grid=None, max_rounds: int = 60) -> DataFrame:
    """For every query row, its ``k`` nearest reference rows of the same
    group by Euclidean distance over ``features`` (ties: smaller reference
    key first). Returns (group..., key, nb_rank, nb_key, distance) with
    ranks 1..min(k, candidates). ``exclude_self`` skips the reference row
    with the query's own key. Rows with a NULL feature take no part."""
    group = list(group)
    features = list(features)
    ensure_checkpoint_dir(query.sparkSession)
    notnull = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    if grid is None:
        q = query.where(notnull).select(*group, key, *features).checkpoint()
        base = q if reference is query else reference.where(notnull).select(*group, key, *features).checkpoint()
        largest = max(df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0 for df in {id(q): q, id(base): base}.values())
        if largest > WHOLE:
            return pivot_knn_join(q, q if base is q else base, features, k, group, key, exclude_self)
        points = base.select(*group, F.col(key).alias("nb_key"), *[F.col(f).alias(f"_r_{f}") for f in features])
        asked = q.withColumn("_reach", F.lit(float("inf")))
        return _ranked(_compared(asked, points, group, features, k, group, key, exclude_self), group, key)
    # The inputs are read by every round: materialise them once so rounds
    # never recompute their lineage.
    q = query.where(notnull).select(*group, key, *features).checkpoint()
    base = q if reference is query else reference.where(notnull).select(*group, key, *features).checkpoint()
    thin = _without_surplus(base, features, k, group, key)
    ref = thin.select(*group, F.col(key).alias("nb_key"), *[F.col(f).alias(f"_r_{f}") for f in features]).checkpoint()
    stats = _group_stats(base, grid, group, k, None if base is q else q).checkpoint()
    ref = ref.join(stats.select(*group, "_r0"), group)
    pending = q.join(stats, group).withColumn("_lvl", F.lit(0))
    offsets = [-1, 0, 1]
    cells = [f"_n{i}" for i in range(len(grid))]
    results = []
    for _ in range(max_rounds):
        width = F.col("_r0") * F.pow(F.lit(2.0), F.col("_lvl"))
        qc = pending.select(*group, key, *features, "_lvl", F.lit(float("inf")).alias("_reach"), *_cells(grid, width))
        for i in range(len(grid)):
            qc = qc.withColumn(f"_n{i}", F.explode(F.array(*[F.col(f"_c{i}") + F.lit(o) for o in offsets])))
        # Reference cells at each level still pending in the group.
        levels = pending.select(*group, "_lvl").distinct()
        rc = ref.join(levels, group).select(
            *group, "_lvl", "nb_key", *[f"_r_{f}" for f in features],
            *[F.floor(F.col(f"_r_{g}") / width).cast("long").alias(f"_n{i}") for i, g in enumerate(grid)],
        )
        lists = _compared(qc, rc, [*group, "_lvl", *cells], features, k, group, key, exclude_self)
        top = _merged(lists, k, group, key).checkpoint()
        summary = top.select(*group, key, F.size("_near").alias("_cnt"), F.get("_near", F.size("_near") - 1)["distance"].alias("_kd"))
        status = pending.join(summary, [*group, key], "left").withColumn("_cnt", F.coalesce("_cnt", F.lit(0)))
        w_now = F.col("_r0") * F.pow(F.lit(2.0), F.col("_lvl"))
        final = ((F.col("_cnt") == k) & (F.col("_kd") <= w_now)) | (w_now >= F.col("_extent"))
        # With k candidates their k-th distance bounds the true one, so a
        # width covering it settles the point next round. Short of k, widen
        # at most 4x per round, never past the group's extent.
        tight = _level(F.col("_kd"), F.col("_r0"))
        loose = F.least(F.col("_lvl") + 2, _level(F.col("_extent"), F.col("_r0")))
        next_lvl = F.greatest(F.col("_lvl") + 1, F.when(F.col("_cnt") == k, tight).otherwise(loose))
        status = status.withColumns({"_final": F.coalesce(final, F.lit(False)), "_next": next_lvl}).checkpoint()
        done = status.where("_final").select(*group, key)
        results.append(_ranked(top.join(done, [*group, key], "left_semi"), group, key))
        pending = status.where(~F.col("_final")).select(*group, key, *features, "_r0", "_extent", F.col("_next").alias("_lvl"))
        if pending.isEmpty():
            break
    else:
        raise RuntimeError(f"some points have no settled neighbours after {max_rounds} rounds")
    return reduce(lambda a, b: a.unionByName(b), results)


def knn_brute_force(query: DataFrame, reference: DataFrame, features, k: int, group=("stationcode",), key="time",
                    exclude_self=True) -> DataFrame:
    """All-pairs version of ``knn_join`` for checking it on small inputs."""
    group = list(group)
    ref = reference.select(*group, F.col(key).alias("nb_key"), *[F.col(f).alias(f"_r_{f}") for f in features])
    pairs = query.select(*group, key, *features).join(ref, group)
    if exclude_self:
        pairs = pairs.where(F.col("nb_key") != F.col(key))
    dist = F.sqrt(reduce(lambda a, b: a + b, [(F.col(f) - F.col(f"_r_{f}")) * (F.col(f) - F.col(f"_r_{f}")) for f in features]))
    w = Window.partitionBy(*group, key).orderBy("distance", "nb_key")
    return pairs.select(*group, key, "nb_key", dist.alias("distance")).withColumn(
        "nb_rank", F.row_number().over(w)).where(F.col("nb_rank") <= k).select(*group, key, "nb_rank", "nb_key", "distance")

