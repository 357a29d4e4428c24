"""Percentiles of groups that are too large for one task.

``exact_quantiles`` selects ranks in passes over counts and never sorts a group.
Monthly summaries (KLL sketches) answer the same question for any run of months
without rereading the values, within a stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmqc.session import ensure_checkpoint_dir

RANGES = 1024
# Keeps the rank error of a sketch, merged or not, below half a percent.
SKETCH_SIZE = 800


def exact_quantiles(values: DataFrame, column: str, quantiles: dict[str, float], by: list[str]) -> DataFrame:
    """One row per group with a column for each of ``quantiles`` (name: share),
    linearly interpolated between sorted values. NULLs take no part.

    Equal values are counted first. Then every pass cuts the span where a wanted rank
    lies into 1,024 ranges, counts them and goes on with the one that holds the rank,
    until it holds a single value. Two to four passes do for measured data. Only counts
    per range meet in a task, however large a group is."""
    ensure_checkpoint_dir(values.sparkSession)
    counts = values.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("_v")).agg(F.count("*").alias("_n")).checkpoint()
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    place = {name: (F.col("_total") - 1) * F.lit(float(q)) for name, q in quantiles.items()}
    ranks = F.array_distinct(F.array(*[end(p).cast("bigint") for p in place.values() for end in (F.floor, F.ceil)]))
    spans = totals.select(*by, F.explode(ranks).alias("_rank"), "_low", "_high", F.lit(0).cast("bigint").alias("_below")).checkpoint()
    found = spans.where("_low = _high")
    while not (spans := spans.where("_low < _high")).isEmpty():
        share = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        ranges = (
            counts.join(spans, by).where(F.col("_v").between(F.col("_low"), F.col("_high")))
            .groupBy(*by, "_rank", "_below", F.least(F.floor(share * RANGES), F.lit(RANGES - 1)).alias("_range"))
            .agg(F.sum("_n").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        )
        upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*by, "_rank").orderBy("_range"))
        spans = (
            ranges.withColumn("_upto", upto).where((F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_n")))
            .select(*by, "_rank", "_low", "_high", (F.col("_upto") - F.col("_n")).alias("_below")).checkpoint()
        )
        found = found.unionByName(spans.where("_low = _high"))
    at = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_at"))

    def between(p):
        low, high = F.element_at("_at", F.floor(p).cast("bigint")), F.element_at("_at", F.ceil(p).cast("bigint"))
        return low + (high - low) * (p - F.floor(p))

    return totals.join(at, by).select(*by, *[between(p).alias(name) for name, p in place.items()])


def month_summaries(values: DataFrame, column: str, by: list[str], size: int = SKETCH_SIZE) -> DataFrame:
    """(by..., month, n, sketch): one mergeable summary of the values of each month of ``time``."""
    month = F.date_format("time", "yyyyMM").alias("month")
    return values.where(F.col(column).isNotNull()).groupBy(*by, month).agg(F.count("*").alias("n"), F.kll_sketch_agg_double(column, size).alias("sketch"))


def period_quantile(summaries: DataFrame, q: float, months: int, first: str, last: str, by: list[str]) -> DataFrame:
    """(by..., first_month, last_month, n, threshold) for every run of ``months`` calendar
    months from ``first`` to ``last`` (YYYYMM). ``threshold`` is one of the values; its
    rank differs from ``q`` by less than 0.01, for long runs as for short ones."""
    number = lambda m: F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 5, 2).cast("int") - 1
    name = lambda i: F.format_string("%04d%02d", (i / 12).cast("int"), i % 12 + 1)
    month, start, end = number(F.col("month")), number(F.lit(first)), number(F.lit(last))
    low, high = F.greatest(month - (months - 1), start), F.least(month, end - (months - 1))
    inside = summaries.where(F.col("month").between(first, last)).where(low <= high)
    runs = inside.withColumn("_first", F.explode(F.sequence(low, high)))
    merged = runs.groupBy(*by, "_first").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        *by, name(F.col("_first")).alias("first_month"), name(F.col("_first") + (months - 1)).alias("last_month"), "n",
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("threshold"),
    )
