"""Levels and thresholds of every species: stations against the whole network,
and upper thresholds for any run of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.operators.percentiles import exact_quantiles, month_summaries, period_quantile
from pmqc.operators.profile import long_species
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL
from pmqc.session import ensure_checkpoint_dir, shared_output_dir

KEY = ["stationcode", "species"]


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_species(common.series(spark, data_dir), catalog.SPECIES_COLUMNS).where("value is not null")


def station_level_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's level of each species beside the network's 5th, 50th and 95th
    percentile. An instrument that reads too high has a large share of hours above the
    last; values equal to a limit count as within."""
    ensure_checkpoint_dir(spark)
    values = _values(spark, data_dir).checkpoint()
    network = exact_quantiles(values, "value", {"net_p05": 0.05, "net_median": 0.5, "net_p95": 0.95}, ["species"])
    rounding = 1e-9
    low = F.col("value") < F.col("net_p05") * (1 - rounding)
    high = F.col("value") > F.col("net_p95") * (1 + rounding)
    limits = ["net_p05", "net_median", "net_p95"]
    return values.join(network, "species").groupBy(*KEY).agg(
        F.count("*").alias("hours"), F.percentile("value", F.lit(0.5)).alias("median"), *[F.first(c).alias(c) for c in limits],
        (F.count_if(low) / F.count("*")).alias("low_share"), (F.count_if(high) / F.count("*")).alias("high_share"),
    )


_SPECIES = ", ".join(catalog.SPECIES_COLUMNS)
STATION_LEVEL_COMPARISON_SQL = f"""{SERIES_SQL},
l AS (SELECT stationcode, species, value FROM (SELECT stationcode, time, {_SPECIES} FROM s) UNPIVOT (value FOR species IN ({_SPECIES}))),
net AS (SELECT species, quantile_cont(value, 0.05) AS net_p05, quantile_cont(value, 0.5) AS net_median,
               quantile_cont(value, 0.95) AS net_p95 FROM l GROUP BY species)
SELECT stationcode, species, count(*) AS hours, quantile_cont(value, 0.5) AS median, any_value(net_p05) AS net_p05,
  any_value(net_median) AS net_median, any_value(net_p95) AS net_p95,
  count(*) FILTER (value < net_p05 * (1 - 1e-9)) / count(*) AS low_share, count(*) FILTER (value > net_p95 * (1 + 1e-9)) / count(*) AS high_share
FROM l JOIN net USING (species) GROUP BY stationcode, species"""


def seasonal_thresholds(spark: SparkSession, data_dir: str, q: float = 0.95, months: int = 3, first: str = "202301", last: str = "202312",
                        summary_dir: str | None = None) -> DataFrame:
    """Each station's upper threshold of each species for every run of ``months`` months.

    One summary per station, species and month is kept in ``summary_dir``, by month, so
    that a month can be summarised anew alone. All runs are answered from these summaries;
    ``stored_thresholds`` does so later for another share or length."""
    summary_dir = summary_dir or shared_output_dir(spark, "month-summaries")
    (month_summaries(_values(spark, data_dir), "value", KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(summary_dir))
    return stored_thresholds(spark, summary_dir, q, months, first, last)


def stored_thresholds(spark: SparkSession, summary_dir: str, q: float, months: int, first: str, last: str) -> DataFrame:
    stored = spark.read.schema("stationcode bigint, species string, n bigint, sketch binary, month string").parquet(summary_dir)
    found = period_quantile(stored, q, months, first, last, KEY)
    return found.select(*KEY, "first_month", "last_month", "n", "threshold")
