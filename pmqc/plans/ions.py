"""Water-soluble ion QC jobs.

Ion balance measures (ion sums, the sulfate-nitrate-ammonium balance, the
anion to cation equivalent ratio), balance and step rules with their
clean/dusty exemptions, regression residual checks and the linear
imputation of sulfate and, chained on it, nitrate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.functions.expressions import outside, ratio, round_half_even
from pmqc.functions.hashing import unit_draw, unit_draw_sql
from pmqc.operators import regression, rules
from pmqc.operators import series as series_ops
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL

ION_SPECIES = catalog.PM_COLUMNS + catalog.ION_COLUMNS
ION_IDS = sorted([*catalog.PM, *catalog.IONS])


def ion_series(spark: SparkSession, data_dir: str, rows: str = "all") -> DataFrame:
    """PM and ion columns of the series: every hour (``rows="all"``) or only
    hours with a PM or ion reading (``"ion"``, aggregating fewer readings)."""
    ids = None if rows == "all" else ION_IDS
    return series_ops.wide_species(common.kept(spark, data_dir, parameter_ids=ids), ION_SPECIES)


def ion_balance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ion sums, SNA share and counts, ammonium balance and AE/CE per hour."""
    s = ion_series(spark, data_dir)
    return s.select(
        "stationcode", "time",
        chem.ionic_sum().alias("ionic"), chem.sna_sum().alias("sna"),
        (chem.ionic_sum() - chem.sna_sum()).alias("others"), chem.ions_present().alias("n_ions"),
        chem.anion_equivalents().alias("anion_eq"), chem.ammonium_equivalents().alias("nh4_eq"),
        chem.sna_balance().alias("balance"), chem.anion_charge().alias("ae"),
        chem.cation_charge().alias("ce"), chem.charge_ratio().alias("ae_ce"),
    )


def _nz(c):
    return f"coalesce({c}, 0)"


IONIC_SQL = " + ".join(_nz(c) for c in catalog.ION_COLUMNS)
SNA_SQL = " + ".join(_nz(c) for c in ["so4", "no3", "nh4"])
N_IONS_SQL = " + ".join(f"({c} IS NOT NULL)::INTEGER" for c in catalog.ION_COLUMNS)
ANION_EQ_SQL = "(so4*2/96 + no3/62)"
NH4_EQ_SQL = "(nh4/18)"
BALANCE_SQL = f"({ANION_EQ_SQL} / {NH4_EQ_SQL})"
AE_SQL = "(so4/48 + no3/62 + cl/35.5)"
CE_SQL = "(na_ion/23 + nh4/18 + k_ion/39 + mg_ion/12 + ca_ion/20)"

ION_BALANCE_MEASURES_SQL = SERIES_SQL + f"""
SELECT stationcode, time, {IONIC_SQL} AS ionic, {SNA_SQL} AS sna, ({IONIC_SQL}) - ({SNA_SQL}) AS others,
  ({N_IONS_SQL})::INTEGER AS n_ions, {ANION_EQ_SQL} AS anion_eq, {NH4_EQ_SQL} AS nh4_eq, {BALANCE_SQL} AS balance,
  {AE_SQL} AS ae, {CE_SQL} AS ce, {AE_SQL} / {CE_SQL} AS ae_ce
FROM s"""


def sna_balance_flags(spark: SparkSession, data_dir: str, lo: float = 0.7, hi: float = 1.3) -> DataFrame:
    """Hours whose SNA balance is outside [lo, hi], with adjusted SO4, NO3, NH4."""
    s = ion_series(spark, data_dir).withColumn("balance", chem.sna_balance())
    s = s.withColumn("flag", (F.col("balance") < F.lit(lo)) | (F.col("balance") > F.lit(hi)))
    s = rules.mask_where(s, ["so4", "no3", "nh4"], "flag")
    return s.select("stationcode", "time", "balance", "flag", "so4_adj", "no3_adj", "nh4_adj")


SNA_BALANCE_FLAGS_SQL = SERIES_SQL + f""",
b AS (SELECT *, {BALANCE_SQL} AS balance FROM s),
f AS (SELECT *, (balance < 0.7 OR balance > 1.3) AS flag FROM b)
SELECT stationcode, time, balance, flag,
  CASE WHEN flag THEN NULL ELSE so4 END AS so4_adj, CASE WHEN flag THEN NULL ELSE no3 END AS no3_adj,
  CASE WHEN flag THEN NULL ELSE nh4 END AS nh4_adj
FROM f"""


def charge_ratio_flags(spark: SparkSession, data_dir: str, hi: float = 2.0) -> DataFrame:
    """Hours whose anion to cation equivalent ratio is ``hi`` or more."""
    s = ion_series(spark, data_dir).withColumn("ratio", chem.charge_ratio())
    return s.select("stationcode", "time", "ratio", (F.col("ratio") >= F.lit(hi)).alias("flag"))


CHARGE_RATIO_FLAGS_SQL = SERIES_SQL + f"""
SELECT stationcode, time, {AE_SQL} / {CE_SQL} AS ratio, ({AE_SQL} / {CE_SQL}) >= 2 AS flag FROM s"""


def exempt_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and dusty hours under the coded (both) and stated (either) rule."""
    s = rules.exempt_conditions(ion_series(spark, data_dir))
    return s.select("stationcode", "time", "clean", "dust", "exempt_both", "exempt_either")


EXEMPT_HOURS_SQL = SERIES_SQL + """,
e AS (SELECT stationcode, time, pm25 <= 15 AS clean, pm25/pm10 < 0.3 AS dust FROM s)
SELECT stationcode, time, clean, dust, clean AND dust AS exempt_both, clean OR dust AS exempt_either FROM e"""


def sulfate_step_flags(spark: SparkSession, data_dir: str, rule_hi: float = 0.4, stat_hi: float = 0.31) -> DataFrame:
    """Sulfate relative steps outside clean-and-dusty hours: the rule
    threshold and the statistical one, with the adjusted sulfate series.
    The previous hour is taken before exempt hours are removed."""
    s = rules.exempt_conditions(ion_series(spark, data_dir)).withColumn("rel", rules.relative_step("so4"))
    s = s.where(~F.coalesce(F.col("exempt_both"), F.lit(False)))
    s = s.withColumns({"rule_flag": F.col("rel") > F.lit(rule_hi), "stat_flag": F.col("rel") > F.lit(stat_hi)})
    s = rules.mask_where(s, ["so4"], "rule_flag")
    return s.select("stationcode", "time", "rel", "rule_flag", "stat_flag", "so4_adj")


SULFATE_STEP_FLAGS_SQL = SERIES_SQL + """,
r AS (SELECT *, abs(so4 - lag(so4) OVER (PARTITION BY stationcode ORDER BY time)) / so4 AS rel,
        (pm25 <= 15 AND pm25/pm10 < 0.3) AS ex FROM s)
SELECT stationcode, time, rel, rel > 0.4 AS rule_flag, rel > 0.31 AS stat_flag,
  CASE WHEN rel > 0.4 THEN NULL ELSE so4 END AS so4_adj
FROM r WHERE ex IS NOT TRUE"""


def regression_residual_flags(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Hours far from the station's ion-sum vs PM2.5 line or its ammonium
    balance line: |residual| > z sample standard deviations of the
    station's residuals. A station with fewer than 3 complete hours or a
    constant predictor in either line gets NULLs in all four columns."""
    s = ion_series(spark, data_dir, rows="ion")
    complete = s.where(F.col("pm25").isNotNull())
    for c in catalog.ION_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    complete = complete.select(
        "stationcode", "time", F.col("pm25"), chem.ionic_sum().alias("ionic"),
        chem.anion_equivalents().alias("anion_eq"), chem.ammonium_equivalents().alias("nh4_eq"),
    )
    w = Window.partitionBy("stationcode")
    out = complete
    for name, y, x in [("ion", "ionic", "pm25"), ("sna", "nh4_eq", "anion_eq")]:
        out = regression.residual_flags(out, y, x, name, z, window=w, min_rows=3)
    fitted = F.col("ion_resid").isNotNull() & F.col("sna_resid").isNotNull()
    return out.select("stationcode", "time", *[F.when(fitted, F.col(c)).alias(c) for c in ("ion_resid", "ion_flag", "sna_resid", "sna_flag")])


def _resid_sql(y, x, name):
    fit_ok = f"(count(*) OVER w >= 3 AND regr_sxx({y}, {x}) OVER w > 0)"
    slope = f"(regr_sxy({y}, {x}) OVER w / regr_sxx({y}, {x}) OVER w)"
    intercept = f"(regr_avgy({y}, {x}) OVER w - {slope} * regr_avgx({y}, {x}) OVER w)"
    return f"CASE WHEN {fit_ok} THEN {y} - ({intercept} + {slope} * {x}) END AS {name}_resid"


REGRESSION_RESIDUAL_FLAGS_SQL = SERIES_SQL + f""",
c AS (SELECT stationcode, time, pm25, {IONIC_SQL} AS ionic, {ANION_EQ_SQL} AS anion_eq, {NH4_EQ_SQL} AS nh4_eq
      FROM s WHERE pm25 IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in catalog.ION_COLUMNS)}),
r AS (SELECT stationcode, time, {_resid_sql('ionic', 'pm25', 'ion')}, {_resid_sql('nh4_eq', 'anion_eq', 'sna')}
      FROM c WINDOW w AS (PARTITION BY stationcode)),
f AS (SELECT stationcode, time, CASE WHEN sna_resid IS NOT NULL THEN ion_resid END AS ion_resid,
        CASE WHEN ion_resid IS NOT NULL THEN sna_resid END AS sna_resid FROM r)
SELECT stationcode, time, ion_resid, abs(ion_resid) > 3 * stddev_samp(ion_resid) OVER w AS ion_flag,
  sna_resid, abs(sna_resid) > 3 * stddev_samp(sna_resid) OVER w AS sna_flag
FROM f WINDOW w AS (PARTITION BY stationcode)"""


# ---- imputation -----------------------------------------------------------


def holdout(df: DataFrame, test: float, seed: int = 0) -> DataFrame:
    """Adds ``in_test``: a reproducible ``test`` share of rows held out,
    decided per row from its (station, hour) key and ``seed``."""
    return df.withColumn("in_test", unit_draw("stationcode", "time", seed) < F.lit(float(test)))


def holdout_sql(test: float, seed: int = 0) -> str:
    return f"({unit_draw_sql('stationcode', 'time', seed)} < {float(test)})"


def sulfate_fill(s: DataFrame, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Per station: fit so4 = a + b*nh4 on complete training hours (a
    reproducible ``test`` share held out) and predict so4 on hours that have
    ammonium but no sulfate, rounded half to even to 3 decimals.
    Returns (stationcode, time, nh4, so4, no3) for those hours."""
    train = holdout(s.where(F.col("so4").isNotNull() & F.col("nh4").isNotNull()), test, seed).where(~F.col("in_test"))
    fit = regression.fit_line(train, "so4", "nh4").where(F.col("slope").isNotNull())
    gaps = s.where(F.col("so4").isNull() & F.col("nh4").isNotNull())
    pred = F.col("intercept") + F.col("slope") * F.col("nh4")
    return gaps.join(fit.select("stationcode", "slope", "intercept"), "stationcode").select(
        "stationcode", "time", "nh4", round_half_even(pred, 3).alias("so4"), "no3"
    )


def impute_sulfate(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Sulfate filled from ammonium with a per-station linear model."""
    s = ion_series(spark, data_dir, rows="ion")
    return sulfate_fill(s, test, seed).select("stationcode", "time", "nh4", "so4")


def _impute_sulfate_sql(test: float = 0.2, seed: int = 0) -> str:
    return SERIES_SQL + f""",
train AS (SELECT stationcode, so4, nh4 FROM s WHERE so4 IS NOT NULL AND nh4 IS NOT NULL AND NOT {holdout_sql(test, seed)}),
fit AS (SELECT stationcode, regr_sxy(so4, nh4) / regr_sxx(so4, nh4) AS b,
          regr_avgy(so4, nh4) - regr_sxy(so4, nh4) / regr_sxx(so4, nh4) * regr_avgx(so4, nh4) AS a
        FROM train GROUP BY stationcode HAVING regr_sxx(so4, nh4) > 0),
fill AS (SELECT s.stationcode, s.time, s.nh4, round_even((a + b * s.nh4) * 1000, 0) / 1000 AS so4, s.no3
         FROM s JOIN fit ON s.stationcode = fit.stationcode WHERE s.so4 IS NULL AND s.nh4 IS NOT NULL)"""


IMPUTE_SULFATE_SQL = _impute_sulfate_sql() + "\nSELECT stationcode, time, nh4, so4 FROM fill"


def impute_nitrate_chained(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """After filling sulfate, nitrate on the same hours from ammonium and the
    imputed sulfate with a per-station two-predictor linear model; measured
    nitrate is kept and ``no3_imputed`` says which values were filled."""
    return nitrate_fill(ion_series(spark, data_dir, rows="ion"), test, seed)


def nitrate_fill(s: DataFrame, test: float = 0.2, seed: int = 0) -> DataFrame:
    """``impute_nitrate_chained`` on an ion series that is at hand."""
    filled = sulfate_fill(s, test, seed)
    train = holdout(
        s.where(F.col("no3").isNotNull() & F.col("nh4").isNotNull() & F.col("so4").isNotNull()), test, seed
    ).where(~F.col("in_test"))
    fit = regression.fit_plane(train, "no3", "nh4", "so4").where(F.col("b1").isNotNull())
    pred = F.col("a") + F.col("b1") * F.col("nh4") + F.col("b2") * F.col("so4")
    out = filled.join(fit, "stationcode")
    return out.select(
        "stationcode", "time", "so4",
        F.coalesce(F.col("no3"), round_half_even(pred, 3)).alias("no3"),
        F.col("no3").isNull().alias("no3_imputed"),
    )


def _impute_nitrate_sql(test: float = 0.2, seed: int = 0) -> str:
    return _impute_sulfate_sql(test, seed) + f""",
t2 AS (SELECT stationcode, no3 AS y, nh4 AS x1, so4 AS x2 FROM s
       WHERE no3 IS NOT NULL AND nh4 IS NOT NULL AND so4 IS NOT NULL AND NOT {holdout_sql(test, seed)}),
mm AS (SELECT stationcode, var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
        covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
      FROM t2 GROUP BY stationcode),
d AS (SELECT *, v11 * v22 - v12 * v12 AS det FROM mm),
fit2 AS (SELECT stationcode, (v22 * c1 - v12 * c2) / det AS b1, (v11 * c2 - v12 * c1) / det AS b2, m1, m2, my
         FROM d WHERE det > {regression.SINGULAR_TOL} * v11 * v22 AND v11 > 0 AND v22 > 0),
fit3 AS (SELECT *, my - b1 * m1 - b2 * m2 AS a FROM fit2)
SELECT fill.stationcode, fill.time, fill.so4,
  coalesce(fill.no3, round_even((a + b1 * fill.nh4 + b2 * fill.so4) * 1000, 0) / 1000) AS no3,
  fill.no3 IS NULL AS no3_imputed
FROM fill JOIN fit3 ON fill.stationcode = fit3.stationcode"""


IMPUTE_NITRATE_CHAINED_SQL = _impute_nitrate_sql()


def ion_imputation_accuracy(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Hold-out error of the ion imputations per station and target:
    ``so4`` (sulfate from ammonium), ``no3`` (nitrate from ammonium and
    measured sulfate) and ``no3_chained`` (nitrate from ammonium and the
    sulfate fill, as the chained imputation runs). The models are fitted on
    the same training hours as the fills and scored, with the fills'
    rounding, on the held-out hours that have the target measured:
    (stationcode, target, n, mae, rmse, bias), bias = mean(predicted - measured).
    The fits are one small row per station; each target is a join with
    them and one aggregation."""
    s = ion_series(spark, data_dir, rows="ion")

    def have(*cols):
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])

    pairs = holdout(s.where(have("so4", "nh4")), test, seed)
    line = regression.fit_line(pairs.where(~F.col("in_test")), "so4", "nh4").where(F.col("slope").isNotNull())
    triples = holdout(s.where(have("no3", "nh4", "so4")), test, seed)
    plane = regression.fit_plane(triples.where(~F.col("in_test")), "no3", "nh4", "so4").where(F.col("b1").isNotNull())
    so4_hat = round_half_even(F.col("intercept") + F.col("slope") * F.col("nh4"), 3)

    def no3_hat(so4):
        return round_half_even(F.col("a") + F.col("b1") * F.col("nh4") + F.col("b2") * so4, 3)

    line = line.select("stationcode", "slope", "intercept")
    held_pairs = pairs.where(F.col("in_test")).join(line, "stationcode")
    held_triples = triples.where(F.col("in_test")).join(plane, "stationcode")
    errors = held_pairs.select("stationcode", F.lit("so4").alias("target"), (so4_hat - F.col("so4")).alias("err"))
    errors = errors.unionByName(
        held_triples.select("stationcode", F.lit("no3").alias("target"), (no3_hat(F.col("so4")) - F.col("no3")).alias("err")))
    errors = errors.unionByName(
        held_triples.join(line, "stationcode").select(
            "stationcode", F.lit("no3_chained").alias("target"), (no3_hat(so4_hat) - F.col("no3")).alias("err")))
    return errors.groupBy("stationcode", "target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"), F.avg("err").alias("bias"),
    )


def _accuracy_sql(test: float = 0.2, seed: int = 0) -> str:
    so4_hat = "round_even((line.a0 + line.b * h.nh4) * 1000, 0) / 1000"

    def no3_hat(so4):
        return f"round_even((p.a + p.b1 * h.nh4 + p.b2 * {so4}) * 1000, 0) / 1000"

    return SERIES_SQL + f""",
h AS (SELECT stationcode, time, so4, no3, nh4, {holdout_sql(test, seed)} AS in_test FROM s),
line AS (SELECT stationcode, regr_sxy(so4, nh4) / regr_sxx(so4, nh4) AS b,
           regr_avgy(so4, nh4) - regr_sxy(so4, nh4) / regr_sxx(so4, nh4) * regr_avgx(so4, nh4) AS a0
         FROM h WHERE so4 IS NOT NULL AND nh4 IS NOT NULL AND NOT in_test GROUP BY stationcode HAVING regr_sxx(so4, nh4) > 0),
mm AS (SELECT stationcode, var_pop(nh4) AS v11, var_pop(so4) AS v22, covar_pop(nh4, so4) AS v12,
         covar_pop(nh4, no3) AS c1, covar_pop(so4, no3) AS c2, avg(nh4) AS m1, avg(so4) AS m2, avg(no3) AS my
       FROM h WHERE no3 IS NOT NULL AND nh4 IS NOT NULL AND so4 IS NOT NULL AND NOT in_test GROUP BY stationcode),
d AS (SELECT *, v11 * v22 - v12 * v12 AS det FROM mm),
f2 AS (SELECT stationcode, (v22 * c1 - v12 * c2) / det AS b1, (v11 * c2 - v12 * c1) / det AS b2, m1, m2, my
       FROM d WHERE det > {regression.SINGULAR_TOL} * v11 * v22 AND v11 > 0 AND v22 > 0),
p AS (SELECT *, my - b1 * m1 - b2 * m2 AS a FROM f2),
e AS (SELECT h.stationcode, 'so4' AS target, {so4_hat} - h.so4 AS err
        FROM h JOIN line ON h.stationcode = line.stationcode WHERE h.in_test AND h.so4 IS NOT NULL AND h.nh4 IS NOT NULL
      UNION ALL
      SELECT h.stationcode, 'no3', {no3_hat('h.so4')} - h.no3
        FROM h JOIN p ON h.stationcode = p.stationcode
        WHERE h.in_test AND h.no3 IS NOT NULL AND h.nh4 IS NOT NULL AND h.so4 IS NOT NULL
      UNION ALL
      SELECT h.stationcode, 'no3_chained', {no3_hat(so4_hat)} - h.no3
        FROM h JOIN p ON h.stationcode = p.stationcode JOIN line ON h.stationcode = line.stationcode
        WHERE h.in_test AND h.no3 IS NOT NULL AND h.nh4 IS NOT NULL AND h.so4 IS NOT NULL)
SELECT stationcode, target, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias
FROM e GROUP BY stationcode, target"""


ION_IMPUTATION_ACCURACY_SQL = _accuracy_sql()


# ---- retention and exports --------------------------------------------------


def ion_rule_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and ion/PM rule: hours it can evaluate, hours it rejects
    and the kept share."""
    s = ion_series(spark, data_dir)
    s = s.withColumn("_prev", F.lag("pm25").over(Window.partitionBy("stationcode").orderBy("time")))
    step = F.col("pm25") - F.col("_prev")
    flags = {
        "pm_ratio": chem.pm_ratio() > F.lit(12.8),
        "pm_rise": step > F.lit(30.0),
        "pm_rel": ratio(F.abs(step), F.col("pm25")) > F.lit(0.3),
        "sna_balance": outside(chem.sna_balance(), 0.7, 1.3),
        "charge_ratio": chem.charge_ratio() >= F.lit(2.0),
    }
    s = s.withColumns({f"_{k}": v for k, v in flags.items()})
    r = rules.retention(s, {k: f"_{k}" for k in flags})
    return r.select("stationcode", "rule", "evaluable", "rejected", "kept_share")


ION_RULE_RETENTION_SQL = SERIES_SQL + f""",
p AS (SELECT *, lag(pm25) OVER (PARTITION BY stationcode ORDER BY time) AS prev FROM s),
f AS (SELECT stationcode, pm10/pm25 > 12.8 AS pm_ratio, pm25 - prev > 30 AS pm_rise,
        abs(pm25 - prev)/pm25 > 0.3 AS pm_rel, ({BALANCE_SQL} < 0.7 OR {BALANCE_SQL} > 1.3) AS sna_balance,
        {AE_SQL} / {CE_SQL} >= 2 AS charge_ratio FROM p),
u AS (SELECT stationcode, 'pm_ratio' AS rule, pm_ratio AS fired FROM f UNION ALL
      SELECT stationcode, 'pm_rise', pm_rise FROM f UNION ALL
      SELECT stationcode, 'pm_rel', pm_rel FROM f UNION ALL
      SELECT stationcode, 'sna_balance', sna_balance FROM f UNION ALL
      SELECT stationcode, 'charge_ratio', charge_ratio FROM f)
SELECT stationcode, rule, count(fired) AS evaluable, count(*) FILTER (WHERE fired) AS rejected,
  CASE WHEN count(fired) > 0 THEN 1 - (count(*) FILTER (WHERE fired))::DOUBLE / count(fired) END AS kept_share
FROM u GROUP BY stationcode, rule"""


EXPORT_COLUMNS = ["pm25", *catalog.ION_COLUMNS]


def ion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 and the eight ions of every complete hour; outliers stay in."""
    return complete_ion_hours(ion_series(spark, data_dir, rows="ion"))


def complete_ion_hours(s: DataFrame) -> DataFrame:
    """``ion_features`` of an ion series that is at hand."""
    for c in EXPORT_COLUMNS:
        s = s.where(F.col(c).isNotNull())
    return s.select("stationcode", "time", *EXPORT_COLUMNS)


def export_ion_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ion feature table as one headed CSV folder per station and
    return the rows as written."""
    from pmqc.session import shared_output_dir
    from pmqc.sources import writers

    out_dir = out_dir or shared_output_dir(spark, "ion-features")
    writers.write_station_csv(ion_features(spark, data_dir), out_dir)
    return writers.read_station_csv(spark, out_dir, EXPORT_COLUMNS)


EXPORT_ION_FEATURES_SQL = SERIES_SQL + f"""
SELECT stationcode, time, {', '.join(EXPORT_COLUMNS)} FROM s
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in EXPORT_COLUMNS)}"""


def sulfate_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours lacking sulfate but having ammonium (what imputation can fill)."""
    s = ion_series(spark, data_dir, rows="ion")
    return s.where(F.col("so4").isNull() & F.col("nh4").isNotNull()).select("stationcode", "time", "nh4", "no3")


SULFATE_GAP_HOURS_SQL = SERIES_SQL + "\nSELECT stationcode, time, nh4, no3 FROM s WHERE so4 IS NULL AND nh4 IS NOT NULL"


def neighbour_spike_flags(spark: SparkSession, data_dir: str, hi: float = 0.4) -> DataFrame:
    """NH4, NO3 and SO4 values more than ``hi`` away from both neighbours."""
    s = rules.flag_neighbour_spike(ion_series(spark, data_dir), ("nh4", "no3", "so4"), hi)
    return s.select("stationcode", "time", "nh4_spike", "no3_spike", "so4_spike")


def _spike_sql(c):
    p = f"abs({c} - lag({c}) OVER w) / {c}"
    n = f"abs({c} - lead({c}) OVER w) / {c}"
    return f"CASE WHEN {p} IS NOT NULL AND {n} IS NOT NULL THEN {p} > 0.4 AND {n} > 0.4 END AS {c}_spike"


NEIGHBOUR_SPIKE_FLAGS_SQL = SERIES_SQL + f"""
SELECT stationcode, time, {_spike_sql('nh4')}, {_spike_sql('no3')}, {_spike_sql('so4')}
FROM s WINDOW w AS (PARTITION BY stationcode ORDER BY time)"""

