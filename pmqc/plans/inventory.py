"""Inventory jobs on the raw tables: QC code counts, station activity per
month, one station's family pull, and matching an external site list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import ntz_literal, strip
from pmqc.plans import common


def qc_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a value per month and QC code (NULL code included),
    named from the QC code table (undocumented codes get NULL)."""
    r = common.readings(spark, data_dir)
    counts = r.groupBy(F.date_format("lst", "yyyyMM").alias("month"), "qccode").agg(F.count("value").alias("n"))
    codes = common.table(spark, data_dir, "qc_codes")
    # The code table is a fixed short list; aggregate first, then look up.
    return counts.join((codes), "qccode", "left").select("month", "qccode", "name", "n")


QC_CODE_DISTRIBUTION_SQL = """
SELECT c.month, c.qccode, q.name, c.n FROM
 (SELECT strftime(lst, '%Y%m') AS month, qccode, count(value) AS n FROM readings GROUP BY ALL) c
 LEFT JOIN qc_codes q ON q.qccode = c.qccode"""


def active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations (code as stored) with non-NULL readings per month, any QC code."""
    r = common.readings(spark, data_dir).where(F.col("value").isNotNull())
    return r.groupBy(F.date_format("lst", "yyyyMM").alias("month"), "stationcode").agg(F.count(F.lit(1)).alias("n"))


ACTIVE_STATIONS_SQL = """
SELECT strftime(lst, '%Y%m') AS month, stationcode, count(*) AS n FROM readings WHERE value IS NOT NULL GROUP BY ALL"""


def monthly_activity_matrix(spark: SparkSession, data_dir: str, year: int = 2023, out_dir: str | None = None) -> DataFrame:
    """Station-by-month matrix of non-NULL reading counts for one year (NULL
    for an inactive month). A station that reports in other years only has a
    row of NULLs. Written as a headed CSV when ``out_dir`` is
    given (by default under the shared folder). One aggregation with a
    conditional count per month."""
    r = common.readings(spark, data_dir).where(F.col("value").isNotNull())
    in_year = F.year("lst") == year
    cols = [F.count(F.when(in_year & (F.month("lst") == m), F.lit(1))).alias(f"_c{m}") for m in range(1, 13)]
    g = r.groupBy("stationcode").agg(*cols)
    out = g.select("stationcode", *[F.when(F.col(f"_c{m}") > 0, F.col(f"_c{m}")).alias(f"m{m:02d}") for m in range(1, 13)])
    from pmqc.session import shared_output_dir
    from pmqc.sources.writers import write_report

    return write_report(out, out_dir or shared_output_dir(spark, "activity-matrix"))


MONTHLY_ACTIVITY_MATRIX_SQL = "SELECT stationcode, " + ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE year(lst) = 2023 AND month(lst) = {m}) > 0 THEN count(*) FILTER (WHERE year(lst) = 2023 AND month(lst) = {m}) END AS m{m:02d}"
    for m in range(1, 13)
) + " FROM readings WHERE value IS NOT NULL GROUP BY stationcode"


def station_family_month(spark: SparkSession, data_dir: str, stationcode: str = "610100001", family: str = "carbon",
                         month: str = "202301") -> DataFrame:
    """One station's QC-code-0 readings of one species family in one month,
    values unfiltered, with parameter names and site attributes."""
    from datetime import datetime

    start = datetime.strptime(month, "%Y%m")
    end = datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    r = common.readings(spark, data_dir).where(
        (F.col("lst") >= ntz_literal(start)) & (F.col("lst") < ntz_literal(end))
        & (F.col("qccode") == 0) & F.col("parameterid").isin(catalog.FAMILY_IDS[family])
        & (strip("stationcode") == F.lit(stationcode))
    )
    names = common.table(spark, data_dir, "parameter_info").withColumnRenamed("name", "parameter_name")
    sites = common.table(spark, data_dir, "sites").select(
        F.col("stationcode").alias("_code"), "statecode", F.col("name").alias("site_name")
    )
    out = (
        r.withColumn("_code", F.lit(stationcode))
        .join((names), "parameterid", "left")
        .join(sites, "_code", "left")
    )
    return out.select("lst", "stationcode", "parameterid", "value", "qccode", "parameter_name", "statecode", "site_name")


STATION_FAMILY_MONTH_SQL = f"""
SELECT r.lst, r.stationcode, r.parameterid, r.value, r.qccode, p.name AS parameter_name, s.statecode, s.name AS site_name
FROM readings r LEFT JOIN parameter_info p ON p.parameterid = r.parameterid
LEFT JOIN sites s ON s.stationcode = '610100001'
WHERE trim(r.stationcode) = '610100001' AND r.qccode = 0 AND r.parameterid IN ({', '.join(map(str, catalog.FAMILY_IDS['carbon']))})
  AND r.lst >= TIMESTAMP '2023-01-01' AND r.lst < TIMESTAMP '2023-02-01'"""


def site_code_matching(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach the database station code to each external site-list row by
    code and exact name; the smallest code wins when several sites match
    (a relocated site). Sites are reduced to one row per (statecode, name)
    before the join, so the join never multiplies rows."""
    register = common.table(spark, data_dir, "site_register")
    sites = common.table(spark, data_dir, "sites").groupBy("statecode", "name").agg(
        F.min(F.col("stationcode").try_cast("bigint")).alias("stationcode")
    )
    cond = (F.col("uniquecode").cast("string") == F.col("statecode")) & (F.col("position") == F.col("name"))
    out = register.join(sites, cond, "left").select("uniquecode", "position", "stationcode")
    from pmqc.session import shared_output_dir
    from pmqc.sources.writers import write_report

    return write_report(out, out_dir or shared_output_dir(spark, "site-matching"))


SITE_CODE_MATCHING_SQL = """
SELECT r.uniquecode, r.position, m.stationcode FROM site_register r
LEFT JOIN (SELECT statecode, name, min(TRY_CAST(stationcode AS BIGINT)) AS stationcode FROM sites GROUP BY ALL) m
  ON CAST(r.uniquecode AS VARCHAR) = m.statecode AND r.position = m.name"""


def site_register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """External site-list rows whose (code, name) matches no site or more
    than one station code, one row per candidate code: (uniquecode,
    position, n_candidates, candidate), candidate NULL when nothing
    matches. These are the rows the matching job can only resolve by a
    default; long form keeps every candidate without collecting lists."""
    register = common.table(spark, data_dir, "site_register").select("uniquecode", "position")
    code = F.col("stationcode").try_cast("bigint")
    sites = (common.table(spark, data_dir, "sites").where(code.isNotNull())
             .select("statecode", "name", code.alias("candidate")).distinct())
    counts = sites.groupBy("statecode", "name").agg(F.count(F.lit(1)).alias("n_candidates"))

    def on(other):
        return (F.col("uniquecode").cast("string") == other["statecode"]) & (F.col("position") == other["name"])

    r = register.join(counts, on(counts), "left").select(
        "uniquecode", "position", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"))
    r = r.where(F.col("n_candidates") != 1)
    return r.join(sites, on(sites), "left").select("uniquecode", "position", "n_candidates", "candidate")


SITE_REGISTER_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT statecode, name, TRY_CAST(stationcode AS BIGINT) AS candidate FROM sites
           WHERE TRY_CAST(stationcode AS BIGINT) IS NOT NULL),
c AS (SELECT statecode, name, count(*) AS n FROM d GROUP BY statecode, name),
r AS (SELECT r.uniquecode, r.position, coalesce(c.n, 0) AS n_candidates FROM site_register r
      LEFT JOIN c ON CAST(r.uniquecode AS VARCHAR) = c.statecode AND r.position = c.name)
SELECT r.uniquecode, r.position, r.n_candidates, d.candidate FROM r
LEFT JOIN d ON CAST(r.uniquecode AS VARCHAR) = d.statecode AND r.position = d.name
WHERE r.n_candidates <> 1"""
