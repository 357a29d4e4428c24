"""Organic and elemental carbon QC jobs.

Carbon hours are station-hours of the series with PM2.5, OC and EC present
("complete"). Four plausibility rules judge them: OC share of PM2.5 > 0.3,
EC share > 0.2, total-carbon share > 0.5 and OC/EC outside [0.6, 10]; an
hour passing all four is "strict". The strict verdict labels the hours for
the classifiers, selects the hours for correlations and fits, and drives the
adjusted OC series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.operators import profile, rules
from pmqc.operators import series as series_ops
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL

CARBON_SPECIES = ["pm10", "pm25", "oc", "ec"]
# Readings needed for complete carbon hours: PM and every carbon channel.
CARBON_IDS = sorted([*catalog.PM, *catalog.CARBON])

COMPLETE = "pm25 IS NOT NULL AND oc IS NOT NULL AND ec IS NOT NULL"
PASSES = "oc/pm25 <= 0.3 AND ec/pm25 <= 0.2 AND (oc+ec)/pm25 <= 0.5 AND oc/ec >= 0.6 AND oc/ec <= 10"


def carbon_series(spark: SparkSession, data_dir: str, rows: str = "complete") -> DataFrame:
    """PM and carbon columns of the series.

    ``rows="complete"``: hours with PM2.5, OC and EC; ``"carbon"``: hours
    with a PM or carbon reading; ``"all"``: every hour of the series. For
    the first two only PM and carbon readings are aggregated (no other
    species can contribute), which shrinks the shuffle.
    """
    ids = None if rows == "all" else CARBON_IDS
    s = series_ops.wide_species(common.kept(spark, data_dir, parameter_ids=ids), CARBON_SPECIES)
    return complete_hours(s) if rows == "complete" else s


def complete_hours(s: DataFrame) -> DataFrame:
    return s.where(F.col("pm25").isNotNull() & F.col("oc").isNotNull() & F.col("ec").isNotNull())


def carbon_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """OC, EC and total-carbon shares of PM2.5 and OC/EC per complete hour."""
    s = carbon_series(spark, data_dir)
    return s.select(
        "stationcode", "time",
        chem.oc_share().alias("oc_share"), chem.ec_share().alias("ec_share"),
        chem.tc_share().alias("tc_share"), chem.oc_ec_ratio().alias("oc_ec"),
    )


CARBON_RATIOS_SQL = SERIES_SQL + f"""
SELECT stationcode, time, oc/pm25 AS oc_share, ec/pm25 AS ec_share, (oc+ec)/pm25 AS tc_share, oc/ec AS oc_ec
FROM s WHERE {COMPLETE}"""


def strict_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four carbon rules on every complete hour and whether it passes."""
    s = rules.strict_carbon(carbon_series(spark, data_dir))
    return s.select("stationcode", "time", "oc_flag", "ec_flag", "tc_flag", "ratio_flag", "passes")


STRICT_FLAGS_SQL = """oc/pm25 > 0.3 AS oc_flag, ec/pm25 > 0.2 AS ec_flag, (oc+ec)/pm25 > 0.5 AS tc_flag,
  (oc/ec < 0.6 OR oc/ec > 10) AS ratio_flag"""

STRICT_CARBON_SQL = SERIES_SQL + f"""
SELECT stationcode, time, {STRICT_FLAGS_SQL}, ({PASSES}) AS passes FROM s WHERE {COMPLETE}"""


def strict_carbon_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: complete carbon hours, hours passing all four rules and the
    passing share."""
    s = rules.strict_carbon(carbon_series(spark, data_dir))
    return s.groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("complete_hours"), F.count_if("passes").alias("passed_hours")
    ).withColumn("pass_share", F.col("passed_hours") / F.col("complete_hours"))


STRICT_CARBON_PASS_COUNTS_SQL = SERIES_SQL + f"""
SELECT stationcode, count(*) AS complete_hours, count(*) FILTER (WHERE {PASSES}) AS passed_hours,
  (count(*) FILTER (WHERE {PASSES}))::DOUBLE / count(*) AS pass_share
FROM s WHERE {COMPLETE} GROUP BY stationcode"""


def carbon_rule_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and carbon rule: complete hours, hours rejected, kept share."""
    s = rules.strict_carbon(carbon_series(spark, data_dir)).withColumn("strict", ~F.col("passes"))
    r = rules.retention(
        s, {"oc_share": "oc_flag", "ec_share": "ec_flag", "tc_share": "tc_flag", "oc_ec": "ratio_flag", "strict": "strict"}
    )
    return r.select("stationcode", "rule", F.col("evaluable").alias("complete"), "rejected", "kept_share")


CARBON_RULE_RETENTION_SQL = SERIES_SQL + f""",
f AS (SELECT stationcode, {STRICT_FLAGS_SQL}, NOT ({PASSES}) AS strict FROM s WHERE {COMPLETE}),
u AS (
  SELECT stationcode, 'oc_share' AS rule, oc_flag AS fired FROM f UNION ALL
  SELECT stationcode, 'ec_share', ec_flag FROM f UNION ALL
  SELECT stationcode, 'tc_share', tc_flag FROM f UNION ALL
  SELECT stationcode, 'oc_ec', ratio_flag FROM f UNION ALL
  SELECT stationcode, 'strict', strict FROM f)
SELECT stationcode, rule, count(*) AS complete, count(*) FILTER (WHERE fired) AS rejected,
  1 - (count(*) FILTER (WHERE fired))::DOUBLE / count(*) AS kept_share
FROM u GROUP BY stationcode, rule"""


def oc_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """OC blanked where its PM2.5 share or the total-carbon share is
    implausible; every station-hour of the series."""
    s = carbon_series(spark, data_dir, rows="all")
    s = s.withColumns({"oc_flag": chem.oc_share() > F.lit(0.3), "tc_flag": chem.tc_share() > F.lit(0.5)})
    s = rules.mask_where(s, ["oc"], F.col("oc_flag") | F.col("tc_flag"))
    return s.select("stationcode", "time", "oc_flag", "tc_flag", "oc_adj")


OC_ADJUSTED_SQL = SERIES_SQL + """
SELECT stationcode, time, oc/pm25 > 0.3 AS oc_flag, (oc+ec)/pm25 > 0.5 AS tc_flag,
  CASE WHEN (oc/pm25 > 0.3) OR ((oc+ec)/pm25 > 0.5) THEN NULL ELSE oc END AS oc_adj
FROM s"""


def strict_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete carbon hours that pass all four rules."""
    return rules.strict_carbon(carbon_series(spark, data_dir)).where("passes")


def strict_carbon_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of PM10, PM2.5, OC and EC per station over the
    strict hours only."""
    return profile.correlation_matrix(strict_hours(spark, data_dir), CARBON_SPECIES)


def _corr_sql(source: str, cols, where: str = "TRUE") -> str:
    pairs = []
    cs = sorted(cols)
    for i, a in enumerate(cs):
        for b in cs[i + 1:]:
            pairs.append(
                f"SELECT stationcode, '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
                f"FROM {source} WHERE {where} GROUP BY stationcode"
            )
    return "\nUNION ALL\n".join(pairs)


STRICT_CARBON_CORRELATION_SQL = SERIES_SQL + f""",
p AS (SELECT * FROM s WHERE {COMPLETE} AND {PASSES})
{_corr_sql('p', CARBON_SPECIES)}"""


def impute_ec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing EC from the station's line tc_share = a + b*oc_share fitted
    on its strict hours: ec = (a + b*oc/pm25)*pm25 - oc."""
    s = carbon_series(spark, data_dir, rows="carbon").where(F.col("pm25").isNotNull() & F.col("oc").isNotNull())
    passing = rules.strict_carbon(s).where("passes").select(
        "stationcode", chem.oc_share().alias("x"), chem.tc_share().alias("y")
    )
    fit = profile.line_fits(passing, [("x", "y")]).where((F.col("n") >= 2) & F.col("slope").isNotNull())
    gaps = s.where(F.col("ec").isNull())
    out = gaps.join(fit.select("stationcode", "slope", "intercept"), "stationcode")
    ec = (F.col("intercept") + F.col("slope") * (F.col("oc") / F.col("pm25"))) * F.col("pm25") - F.col("oc")
    return out.select("stationcode", "time", "oc", "pm25", ec.alias("ec"))


IMPUTE_EC_SQL = SERIES_SQL + f""",
fit AS (
  SELECT stationcode, regr_sxy(y, x) / regr_sxx(y, x) AS b,
         regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) AS a
  FROM (SELECT stationcode, oc/pm25 AS x, (oc+ec)/pm25 AS y FROM s WHERE {COMPLETE} AND {PASSES})
  GROUP BY stationcode HAVING count(*) >= 2 AND regr_sxx(y, x) > 0)
SELECT s.stationcode, time, oc, pm25, (a + b * (oc/pm25)) * pm25 - oc AS ec
FROM s JOIN fit ON s.stationcode = fit.stationcode
WHERE ec IS NULL AND oc IS NOT NULL AND pm25 IS NOT NULL"""


def training_rows(spark: SparkSession, data_dir: str, drop_top: int = 6) -> DataFrame:
    """Labelled carbon feature rows: hours with PM10, PM2.5, OC and EC, less
    each station's ``drop_top`` highest-OC hours (earlier time ranks higher
    on ties); label 0 when the strict check passes, else 1."""
    return labelled_hours(carbon_series(spark, data_dir), drop_top)


def labelled_hours(complete: DataFrame, drop_top: int = 6) -> DataFrame:
    """``training_rows`` of complete carbon hours that are at hand."""
    s = complete.where(F.col("pm10").isNotNull())
    rank = F.row_number().over(Window.partitionBy("stationcode").orderBy(F.col("oc").desc(), F.col("time")))
    s = s.withColumn("_rank", rank).where(F.col("_rank") > F.lit(drop_top)).drop("_rank")
    s = rules.strict_carbon(s)
    return s.select(
        "stationcode", "time", "pm10", "pm25", "oc", "ec",
        chem.oc_share().alias("oc_share"), chem.ec_share().alias("ec_share"),
        chem.tc_share().alias("tc_share"), chem.oc_ec_ratio().alias("oc_ec"),
        F.when(F.col("passes"), F.lit(0)).otherwise(F.lit(1)).alias("label"),
    )


FEATURE_COLUMNS = ["pm10", "pm25", "oc", "ec", "oc_share", "ec_share", "tc_share", "oc_ec"]


def carbon_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


TRAINING_ROWS_SQL = SERIES_SQL + f""",
c AS (SELECT *, row_number() OVER (PARTITION BY stationcode ORDER BY oc DESC, time) AS rk
      FROM s WHERE {COMPLETE} AND pm10 IS NOT NULL),
t AS (SELECT stationcode, time, pm10, pm25, oc, ec, oc/pm25 AS oc_share, ec/pm25 AS ec_share,
        (oc+ec)/pm25 AS tc_share, oc/ec AS oc_ec, CASE WHEN {PASSES} THEN 0 ELSE 1 END::INTEGER AS label
      FROM c WHERE rk > 6)"""

CARBON_TRAINING_LABELS_SQL = TRAINING_ROWS_SQL + "\nSELECT * FROM t"


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled carbon hours per station and label."""
    return training_rows(spark, data_dir).groupBy("stationcode", "label").agg(F.count(F.lit(1)).alias("n"))


LABEL_COUNTS_SQL = TRAINING_ROWS_SQL + "\nSELECT stationcode, label, count(*) AS n FROM t GROUP BY stationcode, label"


def carbon_step_flags(spark: SparkSession, data_dir: str, hi: float = 5.0) -> DataFrame:
    """OC and EC hour-to-hour jumps of ``hi`` ug/m3 or more, per station."""
    s = carbon_series(spark, data_dir, rows="all")
    s = rules.flag_absolute_step(s, ["oc", "ec"], hi)
    return s.select("stationcode", "time", "oc_flag", "ec_flag")


CARBON_STEP_FLAGS_SQL = SERIES_SQL + """
SELECT stationcode, time,
  abs(oc - lag(oc) OVER w) >= 5 AS oc_flag, abs(ec - lag(ec) OVER w) >= 5 AS ec_flag
FROM s WINDOW w AS (PARTITION BY stationcode ORDER BY time)"""
