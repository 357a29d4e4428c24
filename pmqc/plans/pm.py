"""PM10/PM2.5 consistency and step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.functions import chemistry as chem
from pmqc.operators import rules
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL


def pm_ratio_flags(spark: SparkSession, data_dir: str, hi: float = 12.8) -> DataFrame:
    """PM10/PM2.5 ratio, difference and fine share per hour, flagged when
    PM10 exceeds ``hi`` times PM2.5."""
    s = common.series(spark, data_dir, species=["pm10", "pm25"])
    return s.select(
        "stationcode", "time", chem.pm_ratio().alias("ratio"), (F.col("pm10") - F.col("pm25")).alias("diff"),
        chem.fine_share().alias("fine_share"), (chem.pm_ratio() > F.lit(hi)).alias("flag"),
    )


PM_RATIO_FLAGS_SQL = SERIES_SQL + """
SELECT stationcode, time, pm10/pm25 AS ratio, pm10 - pm25 AS diff, pm25/pm10 AS fine_share, pm10/pm25 > 12.8 AS flag FROM s"""


def pm_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abrupt PM changes: PM2.5 rise > 30, relative change > 0.3, absolute
    PM2.5 or PM10 change >= 27; PM2.5 adjusted by blanking rise/relative
    hours."""
    s = rules.flag_pm_steps(common.series(spark, data_dir, species=["pm10", "pm25"]))
    s = rules.mask_where(s, ["pm25"], F.col("rise_flag") | F.col("rel_flag"), suffix="_adjusted")
    return s.select("stationcode", "time", "rise_flag", "rel_flag", "abs_flag", "pm25_adjusted")


PM_STEP_FLAGS_SQL = SERIES_SQL + """,
d AS (SELECT *, pm25 - lag(pm25) OVER w AS st25, pm10 - lag(pm10) OVER w AS st10
      FROM s WINDOW w AS (PARTITION BY stationcode ORDER BY time))
SELECT stationcode, time, st25 > 30 AS rise_flag, abs(st25)/pm25 > 0.3 AS rel_flag,
  (abs(st25) >= 27 OR abs(st10) >= 27) AS abs_flag,
  CASE WHEN st25 > 30 OR abs(st25)/pm25 > 0.3 THEN NULL ELSE pm25 END AS pm25_adjusted
FROM d"""
