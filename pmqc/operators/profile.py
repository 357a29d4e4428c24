"""Profiling statistics of the station-hour series, per group.

All statistics are aggregations keyed by the group columns (``by``, usually
the station) and, for per-species statistics, by the species after an
unpivot. Exact percentiles use Spark's ``percentile`` (linear interpolation
at rank q*(n-1)); it holds one group's values, which for the series is at
most one value per hour of the period. ``quantile_approx`` is the bounded
memory alternative for network-wide threshold setting.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmqc.functions.expressions import ratio


def long_species(df: DataFrame, cols, by=("stationcode",), keep=("time",), name="species",
                 value="value") -> DataFrame:
    """Unpivot species columns to (by..., keep..., species, value); NULLs kept."""
    ids = [c for c in [*by, *keep] if c in df.columns]
    return df.unpivot(ids, list(cols), name, value)


def completeness(df: DataFrame, cols, by=("stationcode",)) -> DataFrame:
    """Present and missing counts and the present share per group and column."""
    long = long_species(df, cols, by, keep=())
    return (
        long.groupBy(*by, "species")
        .agg(F.count("value").alias("present"), F.count_if(F.col("value").isNull()).alias("missing"))
        .withColumn("present_share", ratio(F.col("present").cast("double"), (F.col("present") + F.col("missing")).cast("double")))
    )


def percentile_name(q: float) -> str:
    return "p" + f"{round(q * 100):02d}"


def describe(df: DataFrame, cols, percentiles=(0.5, 0.7, 0.8, 0.85, 0.9, 0.95), by=("stationcode",)) -> DataFrame:
    """Count, mean, sample std, min, chosen exact percentiles and max of the
    non-NULL values of each column, per group."""
    long = long_species(df, cols, by, keep=()).where(F.col("value").isNotNull())
    qs = list(percentiles)
    agg = long.groupBy(*by, "species").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(*[F.lit(q) for q in qs])).alias("_p"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *by, "species", "n", "mean", "std", "min",
        *[F.col("_p")[i].alias(percentile_name(q)) for i, q in enumerate(qs)], "max",
    )


def quantile(df: DataFrame, cols, q: float = 0.95, by=("stationcode",), approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """One quantile of each column's non-NULL values per group: exact linear
    interpolation, or ``percentile_approx`` (bounded memory, rank error
    about 1/accuracy)."""
    long = long_species(df, cols, by, keep=()).where(F.col("value").isNotNull())
    expr = F.percentile_approx("value", F.lit(q), F.lit(accuracy)) if approx else F.percentile("value", F.lit(q))
    return long.groupBy(*by, "species").agg(expr.cast("double").alias("value"))


def mean_composition(df: DataFrame, families: dict, by=("stationcode",)) -> DataFrame:
    """Each species' mean and its share of the summed means of its family."""
    frames = []
    for family, cols in families.items():
        frames.append(long_species(df, cols, by, keep=()).withColumn("family", F.lit(family)))
    long = frames[0]
    for f in frames[1:]:
        long = long.unionByName(f)
    means = long.where(F.col("value").isNotNull()).groupBy(*by, "family", "species").agg(F.avg("value").alias("mean"))
    total = F.sum("mean").over(Window.partitionBy(*by, "family"))
    return means.withColumn("share", ratio(F.col("mean"), total))


def _pair_aggs(x: str, y: str, tag: str):
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return [
        F.count_if(both).alias(f"{tag}__n"),
        F.regr_sxx(F.col(y), F.col(x)).alias(f"{tag}__sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias(f"{tag}__syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias(f"{tag}__sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias(f"{tag}__ax"),
        F.regr_avgy(F.col(y), F.col(x)).alias(f"{tag}__ay"),
    ]


def pair_moments(df: DataFrame, pairs, by=("stationcode",)) -> DataFrame:
    """Co-moments of many column pairs: (by..., x, y, n, sxx, syy, sxy,
    avg_x, avg_y) over the rows where both are present.

    Each row emits one (pair, x, y) record per pair with both values
    present, and one small aggregation keyed by (group, pair) runs with
    map-side partial aggregation, so the shuffle carries one partial row per
    group, pair and map task however many rows there are."""
    recs = F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(x).alias("vx"), F.col(y).alias("vy")) for i, (x, y) in enumerate(pairs)
    ])
    keep = F.filter(recs, lambda r: r["vx"].isNotNull() & r["vy"].isNotNull())
    # A marker record (pair -1) per row keeps every group in the result, so
    # pairs never present together still get a row with n = 0.
    marker = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(None).cast("double").alias("vx"),
                              F.lit(None).cast("double").alias("vy")))
    long = df.select(*by, F.explode(F.concat(marker, keep)).alias("r")).select(*by, "r.pair", "r.vx", "r.vy")
    vy, vx = F.col("vy"), F.col("vx")
    m = long.groupBy(*by, "pair").agg(
        F.count(vx).alias("n"), F.regr_sxx(vy, vx).alias("sxx"), F.regr_syy(vy, vx).alias("syy"),
        F.regr_sxy(vy, vx).alias("sxy"), F.regr_avgx(vy, vx).alias("avg_x"), F.regr_avgy(vy, vx).alias("avg_y"),
    )
    names = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in pairs])
    # The few moments of a group come together, so the rows are read once.
    moments = F.struct("n", "sxx", "syy", "sxy", "avg_x", "avg_y")
    found = m.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("pair", moments))).alias("_found"))
    out = found.where(F.size("_found") > 0).select(*by, "_found", F.posexplode(names).alias("pair", "_xy"))
    out = out.withColumn("_m", F.element_at("_found", F.col("pair"))).select(*by, "_xy", "_m.*")
    return out.select(*by, F.col("_xy.x").alias("x"), F.col("_xy.y").alias("y"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "sxx", "syy", "sxy", "avg_x", "avg_y")


def pearson(sxy="sxy", sxx="sxx", syy="syy"):
    """Correlation from co-moments; NULL when a side is constant or n < 2."""
    return F.when((F.col(sxx) > 0) & (F.col(syy) > 0), F.col(sxy) / F.sqrt(F.col(sxx) * F.col(syy)))


def correlation_matrix(df: DataFrame, cols, by=("stationcode",)) -> DataFrame:
    """Pearson correlation of every unordered pair (a < b alphabetically) on
    pairwise-complete rows: (by..., col_a, col_b, n, r)."""
    pairs = [tuple(sorted(p)) for p in combinations(cols, 2)]
    m = pair_moments(df, pairs, by)
    return m.select(*by, F.col("x").alias("col_a"), F.col("y").alias("col_b"), "n", pearson().alias("r"))


def line_fits(df: DataFrame, pairs, by=("stationcode",)) -> DataFrame:
    """Least squares y = intercept + slope*x for each (x, y) pair on rows with
    both present: (by..., x, y, n, slope, intercept, r2). slope/intercept
    NULL when x is constant or n < 2; r2 NULL when either side is constant."""
    m = pair_moments(df, pairs, by)
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return m.select(
        *by, "x", "y", "n",
        slope.alias("slope"),
        (F.col("avg_y") - slope * F.col("avg_x")).alias("intercept"),
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def box_stats(df: DataFrame, cols, by=("stationcode",)) -> DataFrame:
    """Quartiles, whisker ends (last value within 1.5 IQR) and flier counts.

    The quartiles are computed as a window over the (group, species)
    partition, so the following aggregation reuses that partitioning and
    the data is shuffled once.
    """
    long = long_species(df, cols, by, keep=()).where(F.col("value").isNotNull())
    w = Window.partitionBy(*by, "species")
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    with_q = long.withColumn("_q", q).select(
        *by, "species", "value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    # A value below the low whisker is exactly a value below the low fence
    # (and likewise above), so fliers come from the same aggregation.
    return with_q.groupBy(*by, "species", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lo_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("hi_whisker"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("fliers"),
    )


def equal_width_bin(value, lo, hi, bins: int):
    """Bin 1..bins of [lo, hi] in equal widths; the maximum falls in the last
    bin and a degenerate range puts everything in bin 1."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int") + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def pair_histogram(df: DataFrame, x: str, y: str, bins: int = 10, by=("stationcode",)) -> DataFrame:
    """Joint equal-width bin counts of two columns per group."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    w = Window.partitionBy(*by)
    binned = both.select(
        *by,
        equal_width_bin(F.col(x), F.min(x).over(w), F.max(x).over(w), bins).alias("x_bin"),
        equal_width_bin(F.col(y), F.min(y).over(w), F.max(y).over(w), bins).alias("y_bin"),
    )
    return binned.groupBy(*by, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
