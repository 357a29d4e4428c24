"""Extract whole months: from readings to hourly files to one series per station."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import ntz_literal, round_half_even
from pmqc.operators import series as ops
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL
from pmqc.session import ensure_checkpoint_dir, shared_output_dir
from pmqc.sources import writers

YEAR = [f"2023{m:02d}" for m in range(1, 13)]


def month_rows(readings: DataFrame, positions: DataFrame, months: list[str]) -> DataFrame:
    """Every hour of every month for each station that reports in that month, with
    coordinates and species. A month without any station has rows with a time only."""
    spark = readings.sparkSession
    ensure_checkpoint_dir(spark)
    last = datetime.strptime(max(months), "%Y%m")
    start, end = datetime.strptime(min(months), "%Y%m"), datetime(last.year + last.month // 12, last.month % 12 + 1, 1)
    period = readings.where((F.col("lst") >= ntz_literal(start)) & (F.col("lst") < ntz_literal(end)))
    stations = ops.reporting_stations(period, months).checkpoint()
    wide = ops.wide_species(ops.kept_readings(period, stations.select("stationcode").distinct(), parameter_ids=catalog.CATALOG_IDS))
    first = F.to_timestamp_ntz(F.concat("month", F.lit("01")), F.lit("yyyyMMdd"))
    hours = F.sequence(first, first + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = (
        spark.createDataFrame([(m,) for m in months], "month string")
        .join(stations, "month", "left").join(positions, "stationcode", "left")
        .select("stationcode", F.explode(hours).alias("time"), round_half_even("longitude", 3).alias("longitude"), round_half_even("latitude", 3).alias("latitude"))
    )
    return grid.join(wide, ["stationcode", "time"], "left")


def _in_months(months: list[str]):
    return F.date_format("time", "yyyyMM").isin(months)


def regroup_months(spark: SparkSession, hour_dir: str, series_dir: str, months: list[str]) -> None:
    """Write the hourly files of these months into the series of their stations.

    A station's series keeps its other months. One that no longer reports in these
    months loses them."""
    new = writers.read_hourly_snapshots(spark, hour_dir).where(_in_months(months))
    try:
        old = writers.read_station_series(spark, series_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        replaced = old.where(_in_months(months)).select("stationcode")
        touched = new.select("stationcode").union(replaced).distinct().checkpoint()
        kept = old.where(~_in_months(months)).join(touched, "stationcode", "left_semi")
        # The blank line of each station makes sure that its old series goes.
        new = new.unionByName(kept).unionByName(touched, allowMissingColumns=True).checkpoint()
    writers.write_station_series(new, series_dir)


def extract_months(readings: DataFrame, positions: DataFrame, months: list[str], out_dir: str) -> DataFrame:
    """Write the hourly files (``out_dir``/hours) and station series (``out_dir``/series)
    of whole months, in place of what is there for these months. Returns their rows as
    the series hold them.

    Each of the two steps first writes beside the old files and changes them at its
    end. If a run fails, the files can be read as before, and the next run mends the rest."""
    spark = readings.sparkSession
    ensure_checkpoint_dir(spark)
    writers.write_hourly_snapshots(month_rows(readings, positions, months), f"{out_dir}/hours")
    regroup_months(spark, f"{out_dir}/hours", f"{out_dir}/series", months)
    return writers.read_station_series(spark, f"{out_dir}/series").where(_in_months(months))


def monthly_extraction_run(spark: SparkSession, data_dir: str, months: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Extract ``months`` (YYYYMM, default all of 2023) of all stations that report in them."""
    positions = ops.station_positions(common.station_list(spark, data_dir), common.table(spark, data_dir, "site_positions"))
    return extract_months(common.readings(spark, data_dir), positions, months or YEAR, out_dir or shared_output_dir(spark, "months"))


# The series of listed stations is taken over all stations that report.
MONTHLY_EXTRACTION_SQL = SERIES_SQL.replace("IN (SELECT stationcode FROM station_list)", "IS NOT NULL") + f""",
active AS (
  SELECT DISTINCT date_trunc('month', lst) AS month, TRY_CAST(trim(stationcode) AS BIGINT) AS stationcode
  FROM readings WHERE value IS NOT NULL AND regexp_full_match(trim(stationcode), '[0-9]+') AND year(lst) = 2023
),
hours AS (SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR)) AS time),
listed AS (SELECT * FROM station_list WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
placed AS (SELECT * FROM listed UNION ALL SELECT * FROM site_positions WHERE stationcode NOT IN (SELECT stationcode FROM listed))
SELECT a.stationcode, h.time, round_even(p.longitude * 1000, 0) / 1000 AS longitude, round_even(p.latitude * 1000, 0) / 1000 AS latitude,
  {', '.join('s.' + c for c in catalog.SPECIES_COLUMNS)}
FROM active a JOIN hours h ON date_trunc('month', h.time) = a.month
LEFT JOIN placed p ON p.stationcode = a.stationcode LEFT JOIN s ON s.stationcode = a.stationcode AND s.time = h.time"""
