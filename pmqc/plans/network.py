"""Network-wide QC: per-hour verdicts of every deterministic rule and a
per-station summary of what the rules reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc.functions import chemistry as chem
from pmqc.functions.expressions import count_true, outside, ratio
from pmqc.operators import rules
from pmqc.plans import common
from pmqc.plans.carbon import COMPLETE, PASSES
from pmqc.plans.common import SERIES_UG_SQL
from pmqc.plans.elements import ELEMENTS
from pmqc.plans.elements import _out_sql as _element_out_sql
from pmqc.plans.ions import AE_SQL, BALANCE_SQL, CE_SQL

RULE_COLUMNS = ["pm_ratio", "pm_rise", "pm_rel", "sna_balance", "charge_ratio", "carbon_strict", "element_mass",
                "element_range"]


def verdicts(s: DataFrame) -> DataFrame:
    """All deterministic rules on the full series (elements in ug/m3), one
    row per station-hour. One window (previous PM2.5) and column
    arithmetic: the series is shuffled once for the window."""
    w = Window.partitionBy("stationcode").orderBy("time")
    s = s.withColumn("_step", F.col("pm25") - F.lag("pm25").over(w))
    s = rules.exempt_conditions(s)
    s = rules.strict_carbon_flags_all(s)
    s = element_qc_all(s)
    s = s.withColumns(
        {
            "pm_ratio": chem.pm_ratio() > F.lit(12.8),
            "pm_rise": F.col("_step") > F.lit(30.0),
            "pm_rel": ratio(F.abs(F.col("_step")), F.col("pm25")) > F.lit(0.3),
            "sna_balance": outside(chem.sna_balance(), 0.7, 1.3),
            "charge_ratio": chem.charge_ratio() >= F.lit(2.0),
            "exempt": F.col("exempt_both"),
        }
    )
    return s.withColumn("n_fired", count_true(RULE_COLUMNS))


def element_qc_all(s: DataFrame) -> DataFrame:
    """Element mass and range verdicts, NULL on hours without elements."""
    present = sum(F.col(c).isNotNull().cast("int") for c in ELEMENTS) > 0
    mass = F.when(present, rules.element_total(ELEMENTS) > F.col("pm25"))
    rng = F.when(present, sum(F.coalesce(rules.element_out_of_range(c), F.lit(False)).cast("int") for c in ELEMENTS) > 0)
    return s.withColumns({"element_mass": mass, "element_range": rng})


def hourly_qc_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict row per station-hour for downstream filtering, written as
    a Parquet table partitioned by month and returned as written."""
    from pmqc.session import shared_output_dir

    v = verdicts(common.series(spark, data_dir, micrograms=True)).select(
        "stationcode", "time", "pm_ratio", "pm_rise", "pm_rel", "sna_balance", "charge_ratio", "exempt",
        "carbon_strict", "element_mass", "element_range", "n_fired",
    )
    out_dir = out_dir or shared_output_dir(spark, "qc-verdicts")
    (v.withColumn("month", F.date_format("time", "yyyyMM")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_dir))
    return spark.read.parquet(out_dir).drop("month")


_STEP = "(pm25 - lag(pm25) OVER (PARTITION BY stationcode ORDER BY time))"
_PRESENT = " OR ".join(f"{c} IS NOT NULL" for c in ELEMENTS)
_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in ELEMENTS)
_RANGE = " + ".join(_element_out_sql(c) for c in ELEMENTS)

HOURLY_QC_VERDICTS_SQL = SERIES_UG_SQL + f""",
v AS (SELECT stationcode, time, pm10/pm25 > 12.8 AS pm_ratio, {_STEP} > 30 AS pm_rise,
        abs({_STEP})/pm25 > 0.3 AS pm_rel, ({BALANCE_SQL} < 0.7 OR {BALANCE_SQL} > 1.3) AS sna_balance,
        {AE_SQL} / {CE_SQL} >= 2 AS charge_ratio, (pm25 <= 15 AND pm25/pm10 < 0.3) AS exempt,
        CASE WHEN {COMPLETE} THEN NOT ({PASSES}) END AS carbon_strict,
        CASE WHEN {_PRESENT} THEN ({_TOTAL}) > pm25 END AS element_mass,
        CASE WHEN {_PRESENT} THEN ({_RANGE}) > 0 END AS element_range
      FROM s)
SELECT *, ({' + '.join(f'coalesce({c}, false)::INTEGER' for c in RULE_COLUMNS)})::INTEGER AS n_fired FROM v"""


def monthly_rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month (yyyyMM): hours in the series, hours each
    deterministic rule rejects and exempt hours. A rule whose count climbs
    month after month at one station points at a drifting instrument.

    The verdict window already hash-partitions the series by station, which
    also clusters (station, month), so the roll-up adds no shuffle."""
    v = verdicts(common.series(spark, data_dir, micrograms=True))
    return v.groupBy("stationcode", F.date_format("time", "yyyyMM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.count_if(F.col(c)).alias(c) for c in RULE_COLUMNS],
        F.count_if(F.col("exempt")).alias("exempt"),
    )


MONTHLY_RULE_REJECTIONS_SQL = f"""WITH hv AS ({HOURLY_QC_VERDICTS_SQL})
SELECT stationcode, strftime(time, '%Y%m') AS month, count(*) AS hours,
  {', '.join(f'count(*) FILTER (WHERE {c}) AS {c}' for c in RULE_COLUMNS)},
  count(*) FILTER (WHERE exempt) AS exempt
FROM hv GROUP BY stationcode, strftime(time, '%Y%m')"""


def network_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: hours, and hours rejected by the PM ratio, SNA balance,
    strict carbon and element mass rules."""
    s = common.series(spark, data_dir, micrograms=True,
                      species=["pm10", "pm25", "so4", "no3", "nh4", "oc", "ec", *ELEMENTS])
    s = rules.strict_carbon_flags_all(s)
    mass = rules.element_total(ELEMENTS) > F.col("pm25")
    return s.groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(chem.pm_ratio() > F.lit(12.8)).alias("pm_ratio"),
        F.count_if(outside(chem.sna_balance(), 0.7, 1.3)).alias("sna_balance"),
        F.count_if(F.col("carbon_strict")).alias("carbon"),
        F.count_if(mass).alias("element_mass"),
    )


NETWORK_QC_SUMMARY_SQL = SERIES_UG_SQL + f"""
SELECT stationcode, count(*) AS hours, count(*) FILTER (WHERE pm10/pm25 > 12.8) AS pm_ratio,
  count(*) FILTER (WHERE {BALANCE_SQL} < 0.7 OR {BALANCE_SQL} > 1.3) AS sna_balance,
  count(*) FILTER (WHERE {COMPLETE} AND NOT ({PASSES})) AS carbon,
  count(*) FILTER (WHERE ({_TOTAL}) > pm25) AS element_mass
FROM s GROUP BY stationcode"""
